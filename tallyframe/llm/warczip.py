"""WARC records in ZIP packages, read by range without extracting anything.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member per
record, and ``indexes/index.jsonl``, the place of every record in it. A reader finds the central
directory from the end of the file, follows the ZIP64 fields where sizes or offsets need them,
reads the index, and then only the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import storage

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Neighbouring records are read together up to this many bytes.
READ_BYTES = 4 << 20

_END = struct.Struct("<4s4H2LH")
_END64_PLACE = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")


class Member(NamedTuple):
    """A member of a ZIP file: compression method, stored size and where its header starts."""

    method: int
    size: int
    header: int


def _read(source, at: int, size: int) -> bytes:
    source.seek(at)
    return source.read(size)


def members(source) -> dict[str, Member]:
    """The central directory of a ZIP file, ZIP64 included; ``source`` is seekable and knows its size."""
    size = source.size()
    tail_at = max(0, size - _END.size - 0xFFFF)
    tail = _read(source, tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    *_, length, start, _ = _END.unpack_from(tail, end)
    place = end - _END64_PLACE.size
    if place >= 0 and tail[place:place + 4] == b"PK\6\7":
        _, _, at, _ = _END64_PLACE.unpack_from(tail, place)
        *_, length, start = _END64.unpack(_read(source, at, _END64.size))
    directory, at, found = _read(source, start, length), 0, {}
    while at < len(directory):
        entry = _ENTRY.unpack_from(directory, at)
        _, _, _, flags, method, _, _, _, packed, full, names, extras, notes, _, _, _, header = entry
        at += _ENTRY.size
        name, extra = directory[at:at + names], directory[at + names:at + names + extras]
        at += names + extras + notes
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        found[name.decode("utf-8" if flags & 0x800 else "cp437")] = Member(method, packed, header)
    return found


def data_start(source, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError("the member is compressed and can't be read by range")
    *_, names, extras = _LOCAL.unpack(_read(source, member.header, _LOCAL.size))
    return member.header + _LOCAL.size + names + extras


class Record(NamedTuple):
    """A web page as a WARC record; ``payload`` is None for a revisit, ``record_id`` for a page without an id."""

    record_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def to_warc(record: Record, date: str) -> bytes:
    """The record's bytes. Line breaks in a URL are percent-encoded, so they can't end a header."""
    url = (record.url or "").replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    block = http + (record.payload or b"")
    own_id = f"urn:uuid:{uuid.uuid4()}" if record.record_id is None else f"urn:page:{record.record_id}"
    head = [f"WARC-Type: {'response' if record.refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Target-URI: {url}"] if record.url is not None else []
    head += [f"WARC-Refers-To: <urn:page:{record.refers_to}>", f"WARC-Profile: {PROFILE}"] if record.refers_to is not None else []
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def from_warc(data: bytes) -> Record:
    """The record of one WARC record's bytes. A response's digest is computed anew and checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: ")).split(": ")[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit:
        import hashlib

        if len(payload) != length or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return Record(number("WARC-Record-ID"), fields.get("WARC-Target-URI"), length, digest, number("WARC-Refers-To"), None if revisit else payload)


def write_package(stream, records: Iterable[Record], date: str) -> int:
    """Writes one package to an output stream as the records come and returns their number."""
    places = []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as out:
            at = 0
            for record in records:
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = pack.compress(to_warc(record, date)) + pack.flush()
                out.write(data)
                places.append(json.dumps({"id": record.record_id, "offset": at, "length": len(data)}))
                at += len(data)
        package.writestr(INDEX, "\n".join(places))
    return len(places)


def read_package(source, wanted: set[int] | None = None) -> Iterator[Record]:
    """The records of a package, or those with the ``wanted`` ids; neighbours are read together."""
    found = members(source)
    index, start = found[INDEX], data_start(source, found[DATA])
    places = [json.loads(x) for x in _read(source, data_start(source, index), index.size).splitlines()]
    places = [p for p in places if wanted is None or p["id"] in wanted]
    i = 0
    while i < len(places):
        first, j = places[i]["offset"], i + 1
        while j < len(places) and places[j]["offset"] == places[j - 1]["offset"] + places[j - 1]["length"] and places[j]["offset"] - first < READ_BYTES:
            j += 1
        data = _read(source, start + first, places[j - 1]["offset"] + places[j - 1]["length"] - first)
        for p in places[i:j]:
            yield from_warc(zlib.decompress(data[p["offset"] - first:p["offset"] - first + p["length"]], 31))
        i = j


def with_revisits(pages: DataFrame, payload: str = "payload", record_id: str = "record_id", least: int = 1000) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to``: the largest id with an equal payload of ``least`` bytes or more.

    ``refers_to`` is null for that largest id, for shorter payloads, for those that occur once and
    for those whose rows all lack an id.
    """
    hashed = pages.withColumn("payload_digest", F.sha1(F.col(payload)))
    repeated = (hashed.where(F.octet_length(payload) >= least).groupBy("payload_digest")
                .agg(F.max(record_id).alias("__last"), F.count("*").alias("__n")).where("__n > 1").drop("__n"))
    joined = hashed.join(repeated, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("__last").eqNullSafe(F.col(record_id)), F.col("__last"))).drop("__last")


def write(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: Column | str = "html", date: str = "2020-01-01T00:00:00Z") -> str:
    """Writes every page as a WARC record and returns the folder of the packages.

    Payloads are the text in UTF-8; a null text is an empty payload. A payload that repeats is
    stored once, unless no page that has it has an id to refer to. A page without an id gets a random
    record id and is read back without one; a repeated id gives a record for each row. The list of
    finished packages is written last, so those of failed attempts are never read.
    """
    folder = storage.work_folder(pages.sparkSession, "web-archives")
    rows = pages.select(F.col(page_id).cast("bigint").alias("record_id"), F.col(url).alias("url"),
                        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for number, target, data, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                yield Record(number, target, len(data), digest, refers, data if refers is None else None)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage.open_folder(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        with files.open_output_stream(f"{root}/{name}") as out:
            n = write_package(out, records(batches), date)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    (with_revisits(rows).select("record_id", "url", "payload", "payload_digest", "refers_to")
     .mapInArrow(written, "file string, records bigint").write.parquet(f"{folder}/files"))
    return folder


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all packages in a folder: record_id, url, payload_bytes, payload_digest, refers_to and payload.

    ``payload`` is null for a revisit; ``refers_to`` is the record that holds it.
    """
    listed = spark.read.parquet(f"{folder}/files").where("records > 0")
    schema = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary())])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage.open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_file(f"{root}/{name}") as source:
                    for record in read_package(source):
                        rows.append(record._asdict())
                        size += len(record.payload or b"") + 200
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return listed.select("file").repartition(max(1, listed.count()), "file").mapInArrow(
        contents, "record_id bigint, url string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")

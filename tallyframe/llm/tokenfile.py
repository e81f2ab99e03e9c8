"""Token-id files: each document compressed on its own with one shared dictionary.

A folder holds the dictionary and data files. A data file is::

    magic, SHA-256 of the dictionary, bytes per id
    one zstandard frame per document: its ids, little-endian
    index: document ids, id flags, numbers of ids, frame offsets
    number of documents, position of the index, magic

so a short document is read with one small request, and a reader can tell whether it has the
dictionary the file was written with.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import storage, tokens
from tallyframe.llm.packing import encoded_rows

MAGIC = b"TOKENS1\n"
HEAD = struct.Struct("<8s32sB")
TAIL = struct.Struct("<QQ8s")
# Training sample of the dictionary: whole documents, this many and this much of their ids.
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
# Frames read at once.
READ_BYTES = 8 << 20


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; raw sample content where there is too little to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


class Writer:
    """Writes one data file to an output stream, document by document."""

    def __init__(self, stream, dictionary: bytes, width: int):
        import zstandard

        self.stream, self.width = stream, width
        self.compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        self.at = stream.write(HEAD.pack(MAGIC, hashlib.sha256(dictionary).digest(), width)) or HEAD.size
        self.docs: list[int | None] = []
        self.counts: list[int] = []
        self.offsets = [self.at]

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        frame = self.compress(ids.astype(f"<u{self.width}").tobytes())
        self.stream.write(frame)
        self.at += len(frame)
        self.docs.append(doc)
        self.counts.append(len(ids))
        self.offsets.append(self.at)

    def close(self) -> None:
        for kind, values in (("<i8", [d or 0 for d in self.docs]), ("u1", [d is not None for d in self.docs]),
                             ("<u8", self.counts), ("<u8", self.offsets)):
            self.stream.write(np.array(values, dtype=kind).tobytes())
        self.stream.write(TAIL.pack(len(self.docs), self.at, MAGIC))
        self.stream.close()


class Reader:
    """Random access to the documents of one data file; ``source`` is a seekable file."""

    def __init__(self, source, dictionary: bytes):
        import zstandard

        self.source = source
        size = source.size()
        magic, digest, self.width = HEAD.unpack(self._read(0, HEAD.size))
        n, at, end = TAIL.unpack(self._read(size - TAIL.size, TAIL.size))
        if magic != MAGIC or end != MAGIC:
            raise ValueError("not a token-id file")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        index = self._read(at, size - TAIL.size - at)
        flags = np.frombuffer(index, "u1", n, 8 * n)
        self.docs = [d if f else None for d, f in zip(np.frombuffer(index, "<i8", n).tolist(), flags.tolist())]
        self.counts = np.frombuffer(index, "<u8", n, 9 * n)
        self.offsets = np.frombuffer(index, "<u8", n + 1, 17 * n)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, number: int) -> np.ndarray:
        """The ids of one document, read on its own."""
        a, b = int(self.offsets[number]), int(self.offsets[number + 1])
        return np.frombuffer(self.decompress(self._read(a, b - a)), f"<u{self.width}")

    def all(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every document's number and ids, reading several frames at a time."""
        first = 0
        while first < len(self.docs):
            stop = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + np.uint64(READ_BYTES), side="right")) - 1)
            base = int(self.offsets[first])
            data = self._read(base, int(self.offsets[stop]) - base)
            for i in range(first, stop):
                frame = data[int(self.offsets[i]) - base:int(self.offsets[i + 1]) - base]
                yield i, np.frombuffer(self.decompress(frame), f"<u{self.width}")
            first = stop


def _sample(docs: DataFrame, tokenizer_file: str, end_id: int, lower_case: bool, width: int) -> list[bytes]:
    rows = docs.select("text").where("text is not null").limit(SAMPLE_DOCS).toArrow()
    out, size = [], 0
    if rows.num_rows:
        for _, _, ids, counts in encoded_rows(tokens.encoder(tokenizer_file, lower_case), rows.column(0), end_id):
            for own in np.split(ids, np.cumsum(counts)[:-1]):
                if size < SAMPLE_BYTES:
                    out.append(own.astype(f"<u{width}").tobytes())
                    size += len(out[-1])
    return out


def write(docs: DataFrame, tokenizer_file: str, end_id: int, lower_case: bool = False, folder: str | None = None,
          doc_id: str = "doc_id", text: str = "text") -> str:
    """Writes the ids of all documents, in ascending order of ``doc_id``, and returns the folder.

    Every document's ids end with ``end_id``; a null or empty text has that id alone. Null document
    ids come first and repeated ones are kept. ``folder`` must be new and within reach of every
    executor; by default it is made under the checkpoint folder. The list of finished files is
    written last, so files left by failed attempts are never read.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    folder = folder or storage.work_folder(spark, "token-files")
    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(_sample(rows, tokenizer_file, end_id, lower_case, width))
    files, root = storage.open_folder(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage.open_folder(folder)
        writer, encoder, name = None, tokens.encoder(tokenizer_file, lower_case), f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for first, stop, ids, counts in encoded_rows(encoder, batch.column(1), end_id):
                writer = writer or Writer(files.open_output_stream(f"{root}/{name}"), dictionary, width)
                ends = np.cumsum(counts)
                for doc, a, b in zip(batch.column(0).slice(first, stop - first).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                    writer.add(doc, ids[a:b])
        if writer:
            writer.close()
            lowest = writer.docs[0]
            yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": pa.array([lowest], pa.int64()), "n_tokens": [int(sum(writer.counts))]})

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(written, "file string, first_doc bigint, n_tokens bigint").write.parquet(f"{folder}/files"))
    return folder


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers. The list of files has one row per file.
    """
    listed = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage.open_folder(folder)
        with files.open_input_stream(f"{root}/dictionary") as source:
            dictionary = source.read()
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{root}/{name}") as source:
                    reader = Reader(source, dictionary)
                    starts = np.cumsum(reader.counts) - reader.counts + np.uint64(start)
                    rows: list[tuple] = []
                    size = 0
                    for i, ids in reader.all():
                        rows.append((reader.docs[i], int(starts[i]), len(ids), ids.astype("<u4").tobytes()))
                        size += len(rows[-1][3])
                        if size > READ_BYTES:
                            yield _rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _rows(rows)

    spread = placed.repartition(max(1, listed.count()), "file")
    return spread.mapInArrow(contents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, n, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

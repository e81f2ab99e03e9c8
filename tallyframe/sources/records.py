"""Rows read from the documents in a column, one document after another.

A parser that returns all records of a document as one array makes a task hold the records of every
document it was handed at once. Here the records leave a task in small batches while it is still reading.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Rows are passed on once there are this many, or once their texts are this long in all.
BATCH_ROWS = 10_000
BATCH_CHARACTERS = 4_000_000
# Long texts reach a task's Python in pieces of this size.
PIECE_BYTES = 1_000_000


def characters(value) -> int:
    """The length of all texts in a value, those in its lists included."""
    if isinstance(value, str):
        return len(value)
    return sum(map(characters, value)) if isinstance(value, (list, tuple)) else 0


def bounded_batches(documents: Iterable[tuple[pa.RecordBatch, Iterable[tuple]]], types: list[pa.DataType],
                    names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of all documents in batches of bounded size, beside each document's other columns (a batch of one row)."""
    rows, sources, beside, size = [], [], [], 0

    def built() -> pa.RecordBatch:
        found = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        repeated = [pa.concat_arrays(column).take(pa.array(sources, pa.int64())) for column in zip(*[b.columns for b in beside])]
        return pa.RecordBatch.from_arrays([*repeated, *found], names=[*beside[0].schema.names, *names])

    for others, records in documents:
        for row in records:
            if not beside or beside[-1] is not others:
                beside.append(others)
            rows.append(row)
            sources.append(len(beside) - 1)
            size += characters(row)
            if len(rows) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
                yield built()
                rows, sources, beside, size = [], [], [], 0
    if rows:
        yield built()


def row_batches(batch: pa.RecordBatch, text: str, records: Callable[[str | None], Iterable[tuple]], types: list[pa.DataType],
                names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one batch of documents, in batches of bounded size."""
    others = batch.select([c for c in batch.schema.names if c != text])
    return bounded_batches(((others.slice(i, 1), records(document.as_py())) for i, document in enumerate(batch.column(text))), types, names)


def document_rows(docs: DataFrame, text: str, records: Callable[[str | None], Iterable[tuple]], schema: StructType) -> DataFrame:
    """A row for each of the ``records`` of every document's ``text``, beside the document's other columns.

    ``records`` yields tuples with the fields of ``schema``, a map as a list of its pairs. The other columns are repeated
    in every row, so they should be short.
    """
    types = [to_arrow_type(f.dataType) for f in schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from row_batches(batch, text, records, types, schema.names)

    return docs.mapInArrow(read, StructType([f for f in docs.schema if f.name != text] + list(schema)))


class _Joined(io.RawIOBase):
    """Pieces of a text as one file of bytes; each piece is asked for once the one before is read."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while not self.rest:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(target), len(self.rest))
        target[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def text_pieces(text: str) -> Column:
    """A text's UTF-8 bytes as an array of pieces; an empty text is one empty piece, null stays null."""
    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.length(whole) - 1, F.lit(0)), F.lit(PIECE_BYTES))
        return F.transform(starts, lambda start: F.substring(whole, start + 1, F.lit(PIECE_BYTES)))

    # as an array's element the bytes are copied once, not again for every piece
    return F.get(F.transform(F.array(F.col(text).cast("binary")), cut), 0)


def open_texts(batches: Iterable[pa.RecordBatch], number: str, text: str) -> Iterator[tuple[pa.RecordBatch, TextIO | None]]:
    """Each text as an open file, beside its other columns, from numbered pieces in order. A null text is None."""
    texts = 0

    def text_of(place: tuple[pa.RecordBatch, int]) -> int:
        nonlocal texts
        batch, i = place
        texts += not batch.column(number)[i].as_py()
        return texts

    for _, places in groupby(((batch, i) for batch in batches for i in range(batch.num_rows)), text_of):
        batch, i = next(places)
        # a copy, which doesn't hold on to the batch
        others = batch.select([c for c in batch.schema.names if c not in (number, text)]).take(pa.array([i]))
        first = batch.column(text)[i].as_py()
        rest = (b.column(text)[j].as_py() for b, j in places)
        yield others, None if first is None else io.TextIOWrapper(io.BufferedReader(_Joined(chain([first], rest))), encoding="utf-8", newline="")


def streamed_rows(docs: DataFrame, text: str, records: Callable[[TextIO | None], Iterable[tuple]], schema: StructType) -> DataFrame:
    """As ``document_rows``, for texts of any length: ``records`` gets each text as an open file.

    Spark cuts the texts, so a task's Python never holds more of them than some pieces.
    """
    types, number = [to_arrow_type(f.dataType) for f in schema], "piece_number"
    others = [f for f in docs.schema if f.name != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bounded_batches(((beside, records(file)) for beside, file in open_texts(batches, number, text)), types, schema.names)

    pieces = docs.select(*[f.name for f in others], F.posexplode_outer(text_pieces(text)).alias(number, text))
    return pieces.mapInArrow(read, StructType(others + list(schema)))

"""Packing tokenized documents into training sequences with hardly any padding.

Each task packs blocks of its documents. Whole windows of long documents are sequences of their
own; what is left of each document has a length below the window. Combinations of up to three
lengths that fill a window exactly are columns of a non-negative least-squares problem whose
right-hand side is the histogram of those lengths. The rounded solution says how often to use each
combination. The few pieces that remain are packed greedily and cut where a window would not fill.
A sequence still open at the end of a block is filled from the next one, so a task pads one
sequence at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import spans, tokens

# Text packed at once, in bytes; its token ids take up to four times as much memory.
PACK_BYTES = 4 << 20
# Short lengths that combinations of three may start with: the most frequent ones.
THIRD_PIECES = 12
STEPS = 150


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths (0: none) that occur in the histogram and add up to the window.

    ``histogram[n]`` counts the pieces of length ``n``, for lengths below the window.
    """
    window = len(histogram)
    there = np.flatnonzero(histogram)
    short = there[there <= window // 3]
    short = short[np.argsort(-histogram[short], kind="stable")[:THIRD_PIECES]]
    found = []
    for third in [0, *short.tolist()]:
        rest = window - third
        small = there[(there >= max(third, 1)) & (2 * there <= rest)]
        small = small[histogram[rest - small] > 0]
        found.append(np.stack([np.full(len(small), third), small, rest - small], axis=1))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def solve(columns: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeat counts that bring the combinations' pieces closest to the histogram.

    Accelerated projected gradient descent; each column has at most three entries, so the matrix
    is never built.
    """
    target = histogram.astype(float)
    target[0] = 0
    used = columns > 0
    heaviest = np.bincount(columns[used], minlength=len(target)).max(initial=1)
    rate = 1 / (3 * heaviest)
    x = np.zeros(len(columns))
    y, speed = x, 1.0
    for _ in range(steps):
        made = np.bincount(columns.ravel(), weights=np.repeat(y, 3), minlength=len(target))
        made[0] = 0
        new = np.maximum(0, y - rate * (made - target)[columns].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        y = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of pieces that each fill a window exactly, and the pieces left over, longest first."""
    histogram = np.bincount(lengths, minlength=window)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(histogram)
    free = {n: order[ends[n] - histogram[n]:ends[n]].tolist() for n in np.flatnonzero(histogram).tolist()}
    filled: list[list[int]] = []
    columns = combinations(histogram)
    if len(columns):
        counts = np.rint(solve(columns, histogram)).astype(int)
        for i in np.argsort(-counts, kind="stable"):
            parts = [n for n in columns[i].tolist() if n]
            for _ in range(counts[i]):
                if any(len(free[n]) < parts.count(n) for n in parts):
                    break
                filled.append([free[n].pop() for n in parts])
    return filled, [p for n in sorted(free, reverse=True) for p in free[n]]


class Packer:
    """Assigns pieces ``(document, start, length)`` to sequences, block after block."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.next, self.open, self.used = window, first_sequence, None, 0

    def _take(self) -> int:
        self.next += 1
        return self.next - 1

    def pack(self, totals: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yields (document, start, length, sequence, offset) for documents of ``totals`` ids."""
        window = self.window
        for doc in np.flatnonzero(totals >= window).tolist():
            for start in range(0, int(totals[doc]) - window + 1, window):
                yield doc, start, window, self._take(), 0
        rest = totals % window
        docs = np.flatnonzero(rest)
        lengths, starts = rest[docs], (totals - rest)[docs]
        filled, left = plan(lengths, window)
        for group in filled:
            sequence, offset = self._take(), 0
            for p in group:
                yield int(docs[p]), int(starts[p]), int(lengths[p]), sequence, offset
                offset += int(lengths[p])
        yield from self._greedy([(int(docs[p]), int(starts[p]), int(lengths[p])) for p in left])

    def _greedy(self, pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        """Longest first into the open sequence, with the shortest as filling; one that is too long is cut."""
        first, last = 0, len(pieces) - 1
        while first <= last:
            if self.open is None:
                self.open, self.used = self._take(), 0
            gap = self.window - self.used
            if pieces[first][2] > gap >= pieces[last][2]:
                (doc, start, length), last = pieces[last], last - 1
            else:
                (doc, start, length), first = pieces[first], first + 1
            if length > gap:
                first -= 1
                pieces[first] = (doc, start + gap, length - gap)
                length = gap
            yield doc, start, length, self.open, self.used
            self.used += length
            if self.used == self.window:
                self.open = None


PIECES = "id {}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024, doc_id: str = "doc_id",
         text: str = "text", lower_case: bool = False) -> DataFrame:
    """The pieces of all documents with their place in sequences of ``window`` ids.

    A document's ids are those of its whole text followed by ``end_id``; a null or empty text has
    that id alone. Columns: the id column, start (ids of the document before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Repeated ids are packed as rows of their own. There is no shuffle.
    """
    kind = dict(docs.dtypes)[doc_id]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_file, lower_case)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first, stop, ids, counts in encoded_rows(encoder, batch.column(1), end_id):
                before = np.cumsum(counts) - counts
                rows = np.array(list(packer.pack(counts)), dtype=np.int64).reshape(-1, 5)
                doc, start, length, sequence, offset = rows.T
                at = before[doc] + start
                data = spans.gather(ids, at, length)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                keys = batch.column(0).slice(first, stop - first).take(pa.array(doc))
                for a in range(0, len(doc), 4096):
                    b = min(a + 4096, len(doc))
                    part = (ends[a:b + 1] - ends[a]).astype(np.int32)
                    pieces = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(part), pa.py_buffer(data[ends[a] // 4:ends[b] // 4])])
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(a, b - a), pa.array(start[a:b]), pa.array(length[a:b]), pieces, pa.array(counts[doc[a:b]]),
                         pa.array(sequence[a:b]), pa.array(offset[a:b])],
                        names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(packed, PIECES.format(kind)).withColumnRenamed("id", doc_id)


def encoded_rows(encoder: tokens.PieceEncoder, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their ids, each row's followed by ``end_id``, and the rows' numbers of ids."""
    for first, stop, raw, offsets in spans.text_blocks(texts, PACK_BYTES):
        ids, counts = encoder.encode(raw, offsets)
        yield first, stop, np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1

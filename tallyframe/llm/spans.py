"""Vectorised access to the words of Arrow text columns.

Texts are handled as one byte buffer with offsets, so splitting and hashing run in numpy over
millions of words at once instead of word by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; temporary arrays take up to about forty times as much.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Splits a text column into runs of rows with about ``limit`` bytes each (one row at least).

    Yields the first row, the row after the last, the run's bytes and the offsets of its rows in
    them; null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0, np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        part = texts.slice(start, stop - start)
        offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        data = part.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        yield start, stop, raw, offsets - offsets[0]
        start = stop


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else unchanged."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs free of ASCII white space, and the row each belongs to."""
    space = _SPACE[raw]
    first = np.empty(len(raw), dtype=bool)
    if len(raw):
        first[0] = True
        first[1:] = space[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(raw))]
        first[inner] = True
    word = ~space
    starts = np.flatnonzero(first & word)
    last = np.ones(len(raw), dtype=bool)
    last[:-1] = space[1:]
    if len(raw):
        last[inner - 1] = True
    ends = np.flatnonzero(last & word) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n + 1:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor & _MASK, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection, so distinct values stay distinct)."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans get equal values in every process.

    The spans must be in order. A polynomial over the ring of 64-bit integers is summed once over
    a block of bytes, and each span's value is a difference of two sums.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        size = int(ends[stop - 1]) - base
        up, down = _power_tables(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw[base:base + size]] * up[:size], out=sums[1:])
        s, e = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return mix(out)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First positions of the distinct values, the distinct values, and each value's number among them."""
    import pandas as pd

    codes, found = pd.factorize(values)
    first = np.zeros(len(found), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(values) - 1, -1, -1)
    return first, np.asarray(found), codes


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pool[start:start + length]`` one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(total)]

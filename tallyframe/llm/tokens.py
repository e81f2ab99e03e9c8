"""Encoding whole text columns with a tokenizers vocabulary, each distinct piece of text once.

A byte-pair tokenizer treats the pieces between certain boundaries on their own. Running text
repeats its words, so every distinct piece is encoded once and its ids are copied to each place
where it occurs; the ids are exactly those of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np

from tallyframe.llm import spans

# Distinct pieces a worker keeps between batches; the memory is about thirty bytes a piece.
CACHED_PIECES = 2_000_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[0x2C, 0x2E, 0x21]] = True  # , . !
# Last bytes and first bytes of the white-space characters outside ASCII.
_WIDE_END = np.zeros(256, dtype=bool)
_WIDE_END[[0xA0, 0x85, 0x9F, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)]] = True
_WIDE_START = np.zeros(256, dtype=bool)
_WIDE_START[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_encoders: dict[tuple[str, bool], "PieceEncoder"] = {}


def encoder(path: str, lower_case: bool) -> "PieceEncoder":
    """The worker's encoder for a vocabulary file, kept with what it has encoded so far."""
    key = (path, lower_case)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, lower_case)
    return _encoders[key]


class PieceEncoder:
    """Encodes blocks of texts.

    ``lower_case`` says that the vocabulary ignores case and white space; its pieces are then the
    lower-cased words. Otherwise a piece starts at a single space between two words and keeps it.
    """

    def __init__(self, path: str, lower_case: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lower_case = lower_case
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _pieces(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces; a row's pieces cover all of its text that yields ids."""
        first = np.zeros(len(raw) + 1, dtype=bool)
        before, here = raw[:-1], raw[1:]
        first[1:-1] = _LETTER[before] & _STOP[here]
        if self.lower_case:
            starts, ends, _ = spans.word_spans(raw, offsets)
            first[starts] = True
            cut = np.flatnonzero(first[:-1])
            return cut, np.minimum(np.append(cut[1:], len(raw)), ends[np.searchsorted(starts, cut, side="right") - 1])
        after = np.append(raw[2:], np.uint8(0x20))
        single = (here == 0x20) & ~spans._SPACE[before] & ~spans._SPACE[after]
        first[1:-1] |= single & ~(_WIDE_END[before] & _WIDE_START[after])
        first[offsets[:-1]] = True
        cut = np.flatnonzero(first[:-1])
        return cut, np.append(cut[1:], len(raw))

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after the other, and each row's number of ids."""
        rows = len(offsets) - 1
        if not len(raw):
            return np.zeros(0, dtype=np.uint32), np.zeros(rows, dtype=np.int64)
        if self.lower_case:
            raw = spans.lower_ascii(raw)
        starts, ends = self._pieces(raw, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(rows, dtype=np.int64)
        first, found, codes = spans.distinct(spans.span_hashes(raw, starts, ends))
        at = self._known(found, raw, starts[first], ends[first])
        lengths = self.lengths[at][codes]
        ids = spans.gather(self.pool, self.starts[at][codes], lengths)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def _known(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each distinct piece's ids are kept, after encoding those not seen before."""
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data = raw.tobytes()
            texts = [data[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            flat = np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum()))
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes = merged[order]
            self.starts = np.concatenate([self.starts, np.cumsum(lengths) - lengths + len(self.pool)])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            self.pool = np.concatenate([self.pool, flat])
            at = np.searchsorted(self.hashes, hashes)
        return at

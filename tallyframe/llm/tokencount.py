"""Token counts of whole texts under a byte-level byte-pair vocabulary, without building the tokens.

Pre-tokens are held together as one ragged array of symbols, cut further between bytes that no token
holds side by side. Each step merges, in every sequence at once, all places of its lowest-ranked pair;
sequences without a pair to merge leave the array, and their surviving symbols are their tokens. Running
text repeats itself, so each worker does this once for every distinct stretch between two spaces and
keeps the count.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm import spans

# Distinct stretches of text a worker remembers; each takes 16 bytes.
REMEMBERED = 4_000_000
# Characters of distinct text merged together; each takes about 100 bytes meanwhile.
MERGED_CHARS = 1 << 20
NO_RANK = np.iinfo(np.int64).max

# Last bytes of the white-space characters outside ASCII: a space after one continues its run.
_WIDE_SPACE_ENDS = [0x80, 0x81, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
_NO_SPACE = np.ones(256, dtype=bool)
_NO_SPACE[[*range(0x21), 0x7F, *_WIDE_SPACE_ENDS]] = False

_counters: dict[str, "TokenCounter"] = {}


def counter(path: str) -> "TokenCounter":
    """The worker's counter for a vocabulary file, with the counts that it remembers."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


class TokenCounter:
    """Counts tokens as the tokenizers library gives them for the JSON file ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary = described["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.size = max(vocabulary.values()) + 1
        left, right, made = (np.array([vocabulary[t] for t in part], dtype=np.int64)
                             for part in (*zip(*merges), ["".join(m) for m in merges]))
        pairs = left * self.size + right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order, made
        # the symbols of single bytes, by the character that stands for the byte
        self.symbols = np.zeros(512, dtype=np.int64)
        for token, number in vocabulary.items():
            if len(token) == 1:
                self.symbols[ord(token)] = number
        # bytes that stand side by side in some token; between any others a pre-token can be cut
        self.joined = np.zeros((512, 512), dtype=bool)
        beside = {token[i:i + 2] for token in map("".join, merges) for i in range(len(token) - 1)}
        self.joined[[ord(b[0]) for b in beside], [ord(b[1]) for b in beside]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def rank(self, symbols: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """The merge rank of every symbol with the next one; none at the last symbol of a pre-token."""
        pairs = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        ranks = np.full(len(symbols), NO_RANK)
        ranks[:-1] = np.where(self.pairs[at] == pairs, self.ranks[at], NO_RANK)
        ranks[lasts] = NO_RANK
        return ranks

    def merged_sizes(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The symbols left of each pre-token; ``sizes`` (all above 0) says how many each starts with."""
        left = np.zeros(len(sizes), dtype=np.int64)
        active = np.arange(len(sizes))
        while len(active):
            starts = np.cumsum(sizes) - sizes
            ranks = self.rank(symbols, starts + sizes - 1)
            lowest = np.minimum.reduceat(ranks, starts)
            here = np.repeat(lowest, sizes)
            hits = np.flatnonzero((ranks == here) & (here != NO_RANK))
            # in a run such as aaaa the pairs overlap: every other one, from the left, is merged
            first = np.ones(len(hits), dtype=bool)
            first[1:] = np.diff(hits) != 1
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.made[ranks[hits]]
            stay = np.repeat(lowest != NO_RANK, sizes)
            stay[hits + 1] = False
            done = lowest == NO_RANK
            left[active[done]] = sizes[done]
            removed = np.bincount(np.searchsorted(starts, hits, side="right") - 1, minlength=len(sizes))
            symbols, sizes, active = symbols[stay], (sizes - removed)[~done], active[~done]
        return left

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text, special tokens named in it included."""
        totals = np.zeros(len(texts), dtype=np.int64)
        owners: list[int] = []
        words: list[str] = []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special is not None and self.special.search(text):
                parts = self.special.split(text)
                totals[i] += len(parts) - 1
            for part in parts:
                found = self.split(part) if part else []
                words.extend(w for w, _ in found)
                owners.extend([i] * len(found))
        if words:
            codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes)
            last = np.ones(len(codes), dtype=bool)
            last[:-1] = ~self.joined[codes[:-1], codes[1:]]
            last[ends - 1] = True
            parts = np.flatnonzero(last) + 1
            left = self.merged_sizes(self.symbols[codes], np.diff(parts, prepend=0))
            np.add.at(totals, np.repeat(owners, sizes)[parts - 1], left)
        return totals

    def count(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each row of a block of texts.

        A space after a character other than white space always starts a pre-token, so the texts may
        be cut there.
        """
        rows = len(offsets) - 1
        if not len(raw):
            return np.zeros(rows, dtype=np.int64)
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[1:-1] = (raw[1:] == 0x20) & _NO_SPACE[raw[:-1]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        first, found, codes = spans.distinct(spans.span_hashes(raw, starts, ends))
        per_stretch = self._remembered(found, raw, starts[first], ends[first])[codes]
        total = np.concatenate([[0], np.cumsum(per_stretch)])
        return np.diff(total[np.searchsorted(starts, offsets)])

    def _remembered(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The counts of distinct stretches; those not seen before are merged first."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data, new_starts, new_ends = raw.tobytes(), starts[new], ends[new]
            counts, sizes, begin = [], np.cumsum(new_ends - new_starts), 0
            while begin < len(sizes):
                done = sizes[begin - 1] if begin else 0
                stop = max(begin + 1, int(np.searchsorted(sizes, done + MERGED_CHARS, side="right")))
                counts.append(self.count_texts([data[s:e].decode() for s, e in zip(new_starts[begin:stop].tolist(), new_ends[begin:stop].tolist())]))
                begin = stop
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.counts = merged[order], np.concatenate([self.counts, *counts])[order]
            at = np.searchsorted(self.hashes, hashes)
        return self.counts[at]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a whole text, 0 for null and empty ones.

    ``tokenizer_file`` is a byte-level byte-pair vocabulary in the tokenizers library's JSON format.
    Counts are the library's for the text without added begin and end tokens; the name of a special
    token in a text counts as that token. Rows are independent of each other, so nothing is shuffled. A
    text is held whole by its task, with working arrays of about forty times its size.
    """

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        here = counter(tokenizer_file)
        parts = [here.count(raw, offsets) for _, _, raw, offsets in spans.text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64))

    return counted(text)

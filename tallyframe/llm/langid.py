"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary of byte strings gives the pieces. Every language has a probability for
each piece, learned by expectation maximisation from labelled texts. A word's probability is the
sum over all ways to cut it into pieces, which a forward pass over its bytes yields; a text's
probability is the product over its words. Words repeat, so each distinct one is scored once.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm import spans

# Training sample: this many whole texts of each language.
TEXTS_PER_LANGUAGE = 400
ROUNDS = 3
# Longer pieces of the vocabulary aren't used; longer words are scored in parts.
PIECE_BYTES, WORD_BYTES = 8, 24
# Count that every piece has beforehand in every language.
PRIOR = 0.05
CACHED_WORDS = 2_000_000
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[0x80:] = True


class Vocabulary(NamedTuple):
    """Hashes of the pieces, in order; where to start looking for a hash, and how far to go on."""

    hashes: np.ndarray
    first: np.ndarray
    depth: int


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The pieces of a rank file (base64 bytes and a rank per line); all single bytes are pieces."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    pieces = sorted({p for p in pieces if len(p) <= PIECE_BYTES} | {bytes([b]) for b in range(256)})
    raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    hashes = np.unique(spans.span_hashes(raw, np.append(0, ends[:-1]), ends))
    slots = hashes >> np.uint64(46)
    return Vocabulary(hashes, np.searchsorted(slots, np.arange(1 << 18, dtype=np.uint64)), int(np.unique(slots, return_counts=True)[1].max()))


def pieces_of(words: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """The number of the piece with each hash, or -1."""
    at = words.first[hashes >> np.uint64(46)]
    found = np.full(hashes.shape, -1, dtype=np.int32)
    for _ in range(words.depth):
        at_most = np.minimum(at, len(words.hashes) - 1)
        found = np.where(words.hashes[at_most] == hashes, at_most, found)
        at = at + 1
    return found


def lattice(pieces: Vocabulary, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Piece numbers by word, end and length; ``data`` holds a word in each row, which a space precedes."""
    up, down = spans._power_tables(data.shape[1] + 1)
    padded = np.concatenate([np.full((len(data), 1), 0x20, np.uint8), data], axis=1)
    sums = np.zeros((len(data), padded.shape[1] + 1), dtype=np.uint64)
    np.cumsum(spans._BYTE_VALUES[padded] * up[:padded.shape[1]], axis=1, out=sums[:, 1:])
    width = padded.shape[1]
    found = np.full((len(data), width + 1, PIECE_BYTES + 1), -1, dtype=np.int32)
    for k in range(1, PIECE_BYTES + 1):
        if k <= width:
            found[:, k:, k] = pieces_of(pieces, spans.mix((sums[:, k:] - sums[:, :-k]) * down[:width - k + 1]))
    found[np.arange(width + 1)[None, :] > lengths[:, None] + 1] = -1
    return found


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The summed probability of all segmentations up to each byte, by word, position and language."""
    sums = np.zeros((*found.shape[:2], chances.shape[1]))
    sums[:, 0] = 1
    padded = np.vstack([chances, np.zeros(chances.shape[1])])  # number -1 is the last row: no such piece
    for end in range(1, found.shape[1]):
        for k in range(1, min(end, PIECE_BYTES) + 1):
            sums[:, end] += sums[:, end - k] * padded[found[:, end, k]]
    return sums


def words_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes and the starts, ends and rows of the runs of letters, long runs in parts."""
    low = spans.lower_ascii(raw)
    wide = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)) + 1
    low[wide] += 0x20  # capital letters with accents
    letter = np.concatenate([[False], _LETTER[low], [False]])
    cut = np.zeros(len(low) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
    parts = -(-(ends - starts) // WORD_BYTES)
    if len(parts) and parts.max() > 1:
        step = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(ends, parts)
        starts = np.repeat(starts, parts) + step * WORD_BYTES
        ends = np.minimum(starts + WORD_BYTES, ends)
    return low, starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _rows(low: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    width = int(lengths.max())
    at = starts[:, None] + np.arange(width)[None, :]
    return np.where(np.arange(width)[None, :] < lengths[:, None], low[np.minimum(at, len(low) - 1)], 0).astype(np.uint8)


def _by_length(lengths: np.ndarray, most: int = 20_000):
    """Numbers of words of similar length, in groups of bounded size."""
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order] // 3)) + 1
    for group in np.split(order, edges):
        yield from (group[i:i + most] for i in range(0, len(group), most))


class Model(NamedTuple):
    """The languages and each piece's probability in each of them."""

    languages: list[str]
    vocabulary_file: str
    chances: np.ndarray


def word_scores(model: Model, low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The log probability of each word in each language."""
    lengths = ends - starts
    out = np.zeros((len(starts), len(model.languages)))
    pieces = vocabulary(model.vocabulary_file)
    for group in _by_length(lengths):
        if len(group):
            found = lattice(pieces, _rows(low, starts[group], lengths[group]), lengths[group])
            out[group] = np.log(forward(found, model.chances)[np.arange(len(group)), lengths[group] + 1])
    return out


def train(texts: list[str], labels: list[str], vocabulary_file: str, rounds: int = ROUNDS) -> Model:
    """Learns every language's piece probabilities by expectation maximisation over all segmentations."""
    languages = sorted(set(labels))
    pieces = vocabulary(vocabulary_file)
    size = len(pieces.hashes)
    low, starts, ends, rows = _joined_words(texts)
    first, _, codes = spans.distinct(spans.span_hashes(low, starts, ends))
    label = np.array([languages.index(x) for x in labels])[rows]
    counts = np.bincount(codes * len(languages) + label, minlength=len(first) * len(languages)).reshape(len(first), len(languages))
    starts, lengths = starts[first], (ends - starts)[first]
    groups = [(g, lattice(pieces, _rows(low, starts[g], lengths[g]), lengths[g])) for g in _by_length(lengths, 5000) if len(g)]
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        expected = np.full_like(chances, PRIOR)
        padded = np.vstack([chances, np.zeros(len(languages))])
        for group, found in groups:
            ahead, own = forward(found, chances), lengths[group] + 1
            behind = np.zeros_like(ahead)
            whole = ahead[np.arange(len(group)), own]
            behind[np.arange(len(group)), own] = counts[group] / whole
            for end in range(found.shape[1] - 1, 0, -1):
                for k in range(1, min(end, PIECE_BYTES) + 1):
                    number = found[:, end, k]
                    share = padded[number] * behind[:, end]
                    behind[:, end - k] += share
                    used = number >= 0
                    for language in range(len(languages)):
                        expected[:, language] += np.bincount(number[used], weights=(share * ahead[:, end - k])[used, language], minlength=size)
        chances = expected / expected.sum(axis=0)
    return Model(languages, vocabulary_file, chances)


def _joined_words(texts: list[str]):
    raw = [t.encode() for t in texts]
    return words_of(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))


class Scorer:
    """Scores blocks of texts and remembers the words it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, len(self.model.languages)), dtype=np.float32)

    def score(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log probability of each text in each language."""
        out = np.zeros((len(offsets) - 1, len(self.model.languages)))
        low, starts, ends, rows = words_of(raw, offsets) if len(raw) else (raw, *[np.zeros(0, np.int64)] * 3)
        if not len(starts):
            return out
        first, found, codes = spans.distinct(spans.span_hashes(low, starts, ends))
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        new = ~np.isin(found, self.hashes)
        if new.any():
            merged = np.concatenate([self.hashes, found[new]])
            order = np.argsort(merged, kind="stable")
            scores = word_scores(self.model, low, starts[first[new]], ends[first[new]])
            self.hashes, self.scores = merged[order], np.concatenate([self.scores, scores.astype(np.float32)])[order]
        words = self.scores[np.searchsorted(self.hashes, found)]
        for language in range(out.shape[1]):
            out[:, language] = np.bincount(rows, weights=words[codes, language], minlength=len(out))
        return out


_scorers: dict[bytes, Scorer] = {}


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


def identify(text: Column, model: Model) -> Column:
    """A struct of the most likely language of a text and its probability among the known ones.

    A text that is null or has no letter gets ``und`` and the score zero; ties go to the language
    first in the alphabet.
    """
    key = model.chances.tobytes()[:4096] + repr(model.languages).encode()

    @F.arrow_udf("struct<language: string, score: double>")
    def found(texts: pa.Array) -> pa.Array:
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = Scorer(model)
        languages, scores = [], []
        for _, _, raw, offsets in spans.text_blocks(texts):
            points = _scorers[key].score(raw, offsets)
            best = points.argmax(axis=1) if points.shape[1] else np.zeros(len(points), dtype=int)
            share = 1 / np.exp(points - points.max(axis=1, keepdims=True)).sum(axis=1) if points.shape[1] else np.zeros(len(points))
            ascii_letter = np.concatenate([[0], np.cumsum(_LETTER[spans.lower_ascii(raw)] & (raw < 0x80))])
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                known = points.shape[1] and (ascii_letter[b] > ascii_letter[a] or _has_letter(raw[a:b].tobytes()))
                languages.append(model.languages[best[row]] if known else UNKNOWN)
                scores.append(float(share[row]) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["language", "score"])

    return found.asNondeterministic()(text)


def learn(labelled: DataFrame, vocabulary_file: str, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
          per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Trains a model on up to ``per_language`` whole texts of each label.

    The texts are those with the smallest hashes of their ids; rows without text or label are left
    out. Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{language}`").alias("label"), F.col(f"`{text}`").alias("text"))
    rows = rows.where("label is not null and text is not null")
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "label").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("id").distinct()
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").select("text", "label").toArrow()
    if not sample.num_rows:
        return Model([], vocabulary_file, np.zeros((len(vocabulary(vocabulary_file).hashes), 0)))
    return train(sample["text"].to_pylist(), sample["label"].to_pylist(), vocabulary_file)

"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts and documents are reduced to their words (letters, digits and everything outside
ASCII, in lower case). Every run of ``window`` consecutive benchmark words is a pattern, and a
text is scanned once for all of them. Hits are reported as word numbers and as character offsets
of the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import spans

# Benchmark text that one automaton takes, in characters; larger benchmarks are scanned for in blocks.
AUTOMATON_CHARS = 4_000_000

_WORDS = bytes(c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_IS_WORD = np.frombuffer(_WORDS, dtype=np.uint8) != 32

OVERLAP = ("struct<n_words: bigint, hits: array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint>>,"
           " items: array<string>>")
_HIT = pa.struct([(n, pa.int64()) for n in ("first_word", "last_word", "start", "end")])
_OVERLAP = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT)), ("items", pa.list_(pa.string()))])

_automata: dict[int, object] = {}


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(_WORDS).split()


def patterns(items: list[tuple[str, str | None]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Each window of the items' words, with its number of words and the items that hold it.

    An item with fewer words than ``window`` is one pattern; one without words has none.
    """
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            key = (b" " + b" ".join(own[i:i + size]) + b" ").decode("latin-1")
            holders = found.setdefault(key, (size, []))[1]
            if item not in holders:
                holders.append(item)
    return found


def _automaton(key: int, items: list[tuple[str, str | None]], window: int):
    """The automaton of a block of items, built once in each worker."""
    import ahocorasick

    if key not in _automata:
        _automata.clear()
        found = ahocorasick.Automaton()
        for text, value in patterns(items, window).items():
            found.add_word(text, value)
        found.make_automaton()
        _automata[key] = found
    return _automata[key]


def _scan(automaton, text: bytes) -> tuple[int, list[list[int]], set[str]]:
    """The number of words, the hit runs of words (first and last) and the items found."""
    own = text.translate(_WORDS).split()
    runs: list[list[int]] = []
    items: set[str] = set()
    if len(automaton) and own:
        line = (b" " + b" ".join(own) + b" ").decode("latin-1")
        at = word = 0
        for end, (size, holders) in automaton.iter(line):
            word += line.count(" ", at, end)  # spaces before this one: one more than the last word's number
            at = end
            first, last = word - size, word - 1
            while runs and runs[-1][1] >= first - 1:
                first = min(first, runs.pop()[0])
            runs.append([first, last])
            items.update(holders)
    return len(own), runs, items


def _located(text: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """The runs with the character offsets of their first and last word in the original text."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], _IS_WORD[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [{"first_word": a, "last_word": b, "start": int(chars[edges[2 * a]]), "end": int(chars[edges[2 * b + 1]])}
            for a, b in runs]


def overlap(text: Column, items: list[tuple[str, str | None]], window: int) -> Column:
    """A struct of the text's number of words, its hit runs and the ids of the items found in it."""
    key = hash((window, tuple(items)))

    @F.arrow_udf(OVERLAP)
    def found(texts: pa.Array) -> pa.Array:
        automaton, out = _automaton(key, items, window), []
        for _, _, raw, offsets in spans.text_blocks(texts):
            data, ends = raw.tobytes(), offsets.tolist()
            for a, b in zip(ends, ends[1:]):
                n, runs, holders = _scan(automaton, data[a:b])
                out.append({"n_words": n, "hits": _located(data[a:b], runs) if runs else [], "items": sorted(holders)})
        return pa.array(out, type=_OVERLAP)

    return found.asNondeterministic()(text)  # keeps a later filter from running it twice


def _blocks(items: DataFrame, item_id: str, text: str) -> list[list[tuple[str, str | None]]]:
    """The benchmark in blocks of bounded size, read one after the other."""
    keyed = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text")).where("item is not null")
    size = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // AUTOMATON_CHARS) or 1
    part = F.pmod(F.xxhash64("item"), F.lit(n))
    return [sorted((r.item, r.text or "") for r in keyed.where(part == i).collect()) for i in range(n)]


def _joined(a: Column, b: Column) -> Column:
    """Two lists of hit runs as one list of runs that neither touch nor overlap."""
    ordered = F.array_sort(F.concat(a, b))

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last_word"] >= run["first_word"] - 1)
        longer = F.struct(last["first_word"].alias("first_word"), F.greatest(last["last_word"], run["last_word"]).alias("last_word"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(done, F.array(run)))

    return F.aggregate(ordered, F.slice(ordered, 1, 0), add)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``overlap``: n_words, hits and items (ids as text, sorted).

    A null or wordless text has no words and no hits. Items without an id are left out, and items
    that repeat count once. An ``overlap`` column that ``docs`` already has is replaced.
    """
    from tallyframe.llm.storage import replacing

    docs = replacing(docs, ["overlap"])
    for number, block in enumerate(_blocks(items, item_id, item_text)):
        new = overlap(F.col(f"`{text}`"), block, window)
        if not number:
            docs = docs.withColumn("overlap", new)
            continue
        both = docs.withColumn("__more", new)
        docs = both.withColumn("overlap", F.struct(
            F.col("overlap.n_words").alias("n_words"), _joined(F.col("overlap.hits"), F.col("__more.hits")).alias("hits"),
            F.array_sort(F.array_union("overlap.items", "__more.items")).alias("items"))).drop("__more")
    return docs


def hit_words(overlap_column: str = "overlap") -> Column:
    """The number of words inside any hit run."""
    return F.aggregate(F.col(f"{overlap_column}.hits"), F.lit(0).cast("bigint"),
                       lambda n, run: n + run["last_word"] - run["first_word"] + 1)


def contaminated(overlap_column: str = "overlap", share: float = 0.05) -> Column:
    """Whether at least ``share`` of the words, and one at least, repeat benchmark passages."""
    n = hit_words(overlap_column)
    return (n > 0) & (n >= F.ceil(F.col(f"{overlap_column}.n_words") * F.lit(share).cast("decimal(9,6)")))

"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Two 64-bit fingerprints that differ in at most ``distance`` bits must agree closely in one of
several groups of bits: if the groups' thresholds add up to ``distance - groups + 1``, some group
differs in no more bits than its own threshold. Correlated bits share a group, and dynamic
programming gives the groups the thresholds with the fewest expected candidates. Every
fingerprint is filed under the values within its groups' thresholds, and fingerprints filed
together are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import spans
from tallyframe.llm.components import components
from tallyframe.session import materialize

BITS = 64
# Fingerprints from which the thresholds' candidate counts are estimated.
SAMPLE = 2000
# Groups of filed fingerprints up to this size are compared pair by pair.
SMALL_GROUP = 8


def fingerprints(data: bytes, ends: list[int], shingle: int) -> np.ndarray:
    """SimHash of each text in ``data``: a bit is set if more than half of the shingles' hashes have it."""
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    counts = np.zeros(len(ends) - 1, dtype=np.int64)
    for row, (a, b) in enumerate(zip(ends, ends[1:])):
        words = data[a:b].lower().split()
        if not words:
            continue
        line = b" ".join(words)
        stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = [0, *stops[:-shingle].tolist()]
        hashes.extend([xxh64_intdigest(line[s:e - 1], 42) for s, e in zip(starts, stops[min(shingle, len(words)) - 1:].tolist())])
        counts[row] = max(1, len(words) - shingle + 1)
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        before = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, before, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text as a signed 64-bit number.

    Words are runs free of ASCII white space, with A-Z in lower case. A text with fewer words than
    ``shingle`` is one shingle; a null text or one without words has the fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(raw.tobytes(), offsets.tolist(), shingle) for _, _, raw, offsets in spans.text_blocks(texts, 1 << 20)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return hashed.asNondeterministic()(text)


def group_bits(agreement: np.ndarray, groups: int) -> list[list[int]]:
    """Splits the bits into groups of nearly equal size, each gathering the bits most correlated with it."""
    strength = np.abs(np.nan_to_num(agreement)) - np.eye(BITS)
    free, found = set(range(BITS)), []
    for g in range(groups, 0, -1):
        own = [max(free, key=lambda b: (strength[b, sorted(free)].sum(), -b))]
        free.discard(own[0])
        while len(own) < -(-(len(free) + len(own)) // g):
            own.append(max(free, key=lambda b: (strength[b, own].sum(), -b)))
            free.discard(own[-1])
        found.append(sorted(own))
    return found


def allocate(costs: np.ndarray, total: int) -> list[int]:
    """The thresholds with the least summed cost that add up to ``total``.

    ``costs[g][t + 1]`` is the cost of threshold ``t`` in group ``g``; -1 leaves the group out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in enumerate(row.tolist(), start=-1):
                if done + t not in new or cost + more < new[done + t][0]:
                    new[done + t] = (cost + more, [*chosen, t])
        best = new
    return best[total][1]


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def thresholds(groups: list[list[int]], distance: int, sample: np.ndarray, count: int) -> list[int]:
    """Allocates the groups' thresholds from the distances that a sample shows within each group."""
    costs = np.zeros((len(groups), distance + 2))
    for g, bits in enumerate(groups):
        part = sample & np.uint64(_mask(bits))
        near = np.zeros(distance + 1)
        for i in range(0, len(part), 256):
            apart = np.bitwise_count(part[i:i + 256, None] ^ part[None, :])
            near += np.bincount(np.minimum(apart, distance + 1).ravel(), minlength=distance + 2)[:-1]
        share = np.maximum(np.cumsum(near) - len(part), 0) / max(1, len(part) * (len(part) - 1))
        probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)])
        costs[g, 1:] = probes + count * np.maximum(share, probes / 2.0 ** len(bits))
    return allocate(costs, distance - len(groups) + 1)


def _correlation(classes: DataFrame) -> np.ndarray:
    """The correlation of the fingerprints' bits, from counts of each pair of bits."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(both.size)), pa.array(both.ravel())], names=["cell", "n"])

    both = np.zeros((BITS + 1) ** 2)
    for cell, n in classes.select("fingerprint").mapInArrow(counted, "cell bigint, n double").groupBy("cell").agg(F.sum("n")).collect():
        both[cell] = n
    both = both.reshape(BITS + 1, BITS + 1) / max(both[-1], 1)
    share = both[-1, :-1]
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return (both[:-1, :-1] - np.outer(share, share)) / np.outer(spread, spread)


def links_within(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of close fingerprints, enough of them to connect all that are linked within the group.

    Each fingerprint reached is compared with those not reached yet, so a dense group costs little
    more than one comparison for each member and yields one link for each.
    """
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            p = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[p]) <= distance
            if close.any():
                new = left[close]
                yield np.full(len(new), p), new
                reached.extend(new.tolist())
                left = left[~close]


def _compare(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links among rows with equal keys; the keys are in order."""
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(edges, len(keys)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    small = np.flatnonzero((size > 1) & (size <= SMALL_GROUP))
    for step in range(1, SMALL_GROUP):
        a = small[small + step < len(keys)]
        a = a[keys[a] == keys[a + step]]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        left.append(a)
        right.append(a + step)
    for start, n in zip(edges[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        for a, b in links_within(prints[start:start + n], distance):
            left.append(a + start)
            right.append(b + start)
    a, b = np.concatenate(left), np.concatenate(right)
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], names=["a", "b"])


def close_pairs(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``first_doc`` values of distinct fingerprints.

    The links connect all fingerprints that are within ``distance`` bits of each other, directly
    or through others; they aren't all such pairs. ``classes`` has one row for each distinct
    fingerprint and is read more than once.
    """
    count = classes.count()
    groups = max(1, min(distance + 1, int(BITS // (log2(count + 1) + 1))))
    sample = classes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    parts = group_bits(_correlation(classes), groups)
    flips = []
    for number, (bits, most) in enumerate(zip(parts, thresholds(parts, distance, sample, count))):
        masks = [_mask(list(c)) for t in range(most + 1) for c in combinations(bits, t)]
        if masks:
            flips.append((number, _mask(bits), np.array(masks, dtype=np.uint64)))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for number, mask, own in flips:
                for some in np.array_split(own, -(-len(own) // 64)):
                    keys = spans.mix(((prints & np.uint64(mask))[:, None] ^ some[None, :]).ravel() + np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64)))
                    rows = pa.array(np.repeat(np.arange(len(prints)), len(some)))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows)],
                                                     names=["key", "fingerprint", "first_doc"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []  # of the last key so far
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(new[0]):
                continue
            if kept and new[0][-1] == kept[0][0][0]:
                kept.append(new)
                continue
            keys, prints, docs = (np.concatenate(c) for c in zip(*kept, new))
            cut = int(np.searchsorted(keys, keys[-1]))
            kept = [[keys[cut:], prints[cut:], docs[cut:]]]
            if cut:
                yield from _compare(keys[:cut], prints[:cut].view(np.uint64), docs[:cut], distance)
        if kept:
            keys, prints, docs = (np.concatenate(c) for c in zip(*kept))
            yield from _compare(keys, prints.view(np.uint64), docs, distance)

    entries = classes.select("fingerprint", "first_doc").mapInArrow(filed, "key bigint, fingerprint bigint, first_doc bigint")
    # a key is a mixed hash of a group's number and value; keys that collide only add comparisons
    return (entries.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compared, "a bigint, b bigint").distinct())


def _components_of(classes: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``first_doc`` reachable, for each distinct fingerprint."""
    found = components(close_pairs(classes, distance))
    return classes.join(found, classes.first_doc == found.node, "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id"))


def near_duplicates(docs: DataFrame, distance: int = 3, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over such links. Texts without words share the
    fingerprint zero and are linked like any others. A null id takes part through its text only.
    """
    prints = materialize(docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), fingerprint(F.col(f"`{text}`"), shingle).alias("fingerprint")))
    classes = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    return prints.join(_components_of(classes, distance), "fingerprint", "left").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one(docs: DataFrame, distance: int = 3, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest id, or with none if no row has an id.

    Ids may repeat or be null, so rows are told apart by a number of their own that is stored with them.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    own = F.col(f"`{doc_id}`")
    prints = rows.select(fingerprint(F.col(f"`{text}`"), shingle).alias("fingerprint"), F.struct(own.isNull().alias("unnamed"), own.alias("id"), "__row").alias("place"))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("place").alias("place")).withColumn("first_doc", F.col("place.__row")))
    first = classes.join(_components_of(classes, distance), "fingerprint").groupBy("component_id").agg(F.min("place").alias("place"))
    return rows.join(first.select("place.__row"), "__row", "left_semi").select(*[f"`{c}`" for c in docs.columns])

"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots in order. Each block of vectors has an inverted file
per pivot that lists the vectors with that pivot among their nearest and its place. A query adds
up, over the files of its own nearest pivots, how far the places are apart (the footrule
distance), takes the closest part of the block, and ranks it by the true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import materialize

PIVOTS = 128
# Nearest pivots that describe a vector; here all of them, in order.
PLACES = 128
# The part of every block whose true distance is computed, and the least number of vectors.
CANDIDATES = 0.25
LEAST = 200
BLOCK = 8192
QUERY_BLOCK = 1024


def usable(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (double precision) of a batch, without vectors that are null, zero or partly missing."""
    lists = batch.column(1).cast(pa.large_list(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    if width is None:
        width = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    fits = (sizes == width) & (width > 0) & pc.is_valid(batch.column(0)).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(fits)
    values = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return batch.column(0).to_numpy(zero_copy_only=False)[rows[good]].astype(np.int64), values[good]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    apart = (pivots ** 2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T
    return np.argsort(apart, axis=1, kind="stable")[:, :PLACES]


def _filed(order: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inverted files one after the other: vectors, places, and where each pivot's file ends."""
    flat = order.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    return ((by_pivot // order.shape[1]).astype(np.int32), (by_pivot % order.shape[1]).astype(np.int16),
            np.cumsum(np.bincount(flat, minlength=pivots)).astype(np.int32))


_BLOCK = "ids binary, vectors binary, members binary, places binary, ends binary"


def build_index(vectors: DataFrame, pivots: np.ndarray, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per block of up to ``BLOCK`` vectors: ids, vectors and the pivots' inverted files."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, size = [], [], 0
        for batch in batches:
            found = usable(batch, pivots.shape[1])
            ids.append(found[0])
            rows.append(found[1])
            size += len(found[0])
            if size >= BLOCK:
                yield from block(np.concatenate(ids), np.concatenate(rows))
                ids, rows, size = [], [], 0
        if size:
            yield from block(np.concatenate(ids), np.concatenate(rows))

    def block(ids: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        by_id = np.argsort(ids, kind="stable")  # equal vectors are then found by smallest id
        for part in np.array_split(by_id, -(-len(by_id) // BLOCK)):
            members, places, ends = _filed(nearest_pivots(rows[part], pivots), len(pivots))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids[part], rows[part], members, places, ends)],
                                             names=["ids", "vectors", "members", "places", "ends"])

    return vectors.select(F.col(f"`{vec_id}`").cast("bigint"), f"`{embedding}`").mapInArrow(blocks, _BLOCK)


def search_block(query_ids: np.ndarray, queries: np.ndarray, order: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 members: np.ndarray, places: np.ndarray, ends: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` nearest of a block for each query: its id, the ids found and their distances."""
    take = min(len(ids), max(LEAST, int(len(ids) * CANDIDATES)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    for query, vector, pivots in zip(query_ids.tolist(), queries, order):
        apart = np.full(len(ids), len(pivots) * order.shape[1], dtype=np.int64)
        for place, pivot in enumerate(pivots.tolist()):
            own = slice(starts[pivot], ends[pivot])
            apart[members[own]] += np.abs(places[own] - place) - order.shape[1]
        near = np.argpartition(apart * len(ids) + np.arange(len(ids)), take - 1)[:take]
        near = near[ids[near] != query]
        distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        yield query, ids[near][best], distance[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id and score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. A query
    isn't its own neighbour. Vectors that are null, zero, of another length than most, or hold null
    or non-finite components take no part, as queries too. The pivots are a bounded sample of the
    vectors. Queries meet the index block by block, and each pair of blocks returns ``k`` rows a
    query.
    """
    sample = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.col(f"`{embedding}`").alias("v")).where("v is not null and id is not null")
    chosen = sample.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).toArrow().combine_chunks().to_batches()
    _, pivots = usable(chosen[0]) if chosen else (None, np.zeros((0, 0)))
    result = "query_id bigint, vec_id bigint, score double"
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = np.unique(pivots, axis=0)
    pivots = pivots[np.random.default_rng(7).permutation(len(pivots))[:PIVOTS]]
    index = materialize(build_index(vectors, pivots, vec_id, embedding))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = usable(batch, pivots.shape[1])
            for i in range(0, len(ids), QUERY_BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([x[i:i + QUERY_BLOCK].tobytes()], pa.binary()) for x in (ids, rows)], names=["query_ids", "queries"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wanted = np.frombuffer(row["queries"]).reshape(-1, pivots.shape[1])
                found = list(search_block(
                    np.frombuffer(row["query_ids"], np.int64), wanted, nearest_pivots(wanted, pivots), np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"]).reshape(-1, pivots.shape[1]), np.frombuffer(row["members"], np.int32),
                    np.frombuffer(row["places"], np.int16), np.frombuffer(row["ends"], np.int32), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([d for _, _, d in found]))],
                    names=["query_id", "vec_id", "score"])

    asked = queries.select(F.col(f"`{vec_id}`").cast("bigint"), f"`{embedding}`").coalesce(8).mapInArrow(gathered, "query_ids binary, queries binary")
    asked = materialize(asked)
    # the stated queries against every vector, one task for each pair of blocks
    pairs = index.crossJoin(asked).repartition(max(1, index.count() * asked.count()))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.mapInArrow(searched, result).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

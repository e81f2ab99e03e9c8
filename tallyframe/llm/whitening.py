"""Whitening of embeddings: projections on their main directions, scaled to unit variance.

The directions are fitted to the distinct vectors. Each task reduces its centred vectors to a small
triangular matrix, block by block, by QR; the triangles are stacked and reduced again, and the
singular values and directions of the last one come from :mod:`bidiagonal`.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.bidiagonal import EPS, right_singular
from tallyframe.session import materialize

# Rows reduced at once.
BLOCK = 4096
# Tasks that the triangles of all partitions are stacked in before the last one.
STACKS = 32


def grid_vector(embedding: Column, steps: int) -> Column:
    """The vector's entries as whole numbers of ``1 / steps``, rounded down; null where it can't be used.

    Unusable are vectors that are null or empty, or hold null or non-finite entries.
    """
    finite = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def totals(fitted: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors in column ``x`` and the exact sum of each of their entries."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            # halves of the 64 bits are added apart, so that no sum overflows
            sums = [(int(a) << 32) + int(b) for a, b in zip((rows >> 32).sum(axis=0), (rows & 0xFFFFFFFF).sum(axis=0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(rows)]), pa.array([[Decimal(s) for s in sums]], pa.list_(pa.decimal128(38, 0)))], names=["n", "sums"])

    parts = fitted.select("x").mapInArrow(summed, "n bigint, sums array<decimal(38,0)>")
    row = parts.agg(F.sum("n"), *[F.sum(F.get("sums", i)) for i in range(width)]).first()
    return row[0] or 0, [int(s or 0) for s in row[1:]]


class Centre:
    """Subtracts the mean ``sums / n`` from whole-number vectors with hardly any rounding."""

    def __init__(self, n: int, sums: list[int]):
        self.whole = np.array([s // n for s in sums], dtype=np.int64)
        self.rest = np.array([s % n / n for s in sums])

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest


def triangle(fitted: DataFrame, centre: Centre, width: int) -> np.ndarray:
    """The triangular factor of all centred vectors in column ``x``, reduced partition by partition."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((width, width))
        for rows in blocks:
            for i in range(0, len(rows), BLOCK):
                held = np.linalg.qr(np.vstack([held, rows[i:i + BLOCK]]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], names=["r"])

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centre(_matrix(b.column(0), width)) for b in batches)

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(r).reshape(width, width) for b in batches for r in b.column(0).to_pylist())

    parts = fitted.select("x").mapInArrow(of_vectors, "r binary")
    stacked = parts.repartition(STACKS).mapInArrow(of_triangles, "r binary")
    row = stacked.repartition(1).mapInArrow(of_triangles, "r binary").first()
    return np.frombuffer(row.r).reshape(width, width)


def identity_error(fitted: DataFrame, centre: Centre, width: int, scaled: np.ndarray, n: int) -> float | None:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    k = scaled.shape[1]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = centre(_matrix(batch.column(0), width)) @ scaled
            sums = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], names=["sums"])

    if not k:
        return None
    parts = fitted.select("x").mapInArrow(moments, "sums array<double>")
    found = np.array(parts.agg(*[F.sum(F.get("sums", i)) for i in range(k + k * k)]).first(), dtype=float) / n
    covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    return float(np.abs(covariance - np.eye(k)).max())


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum of ``(n * x - sums) ** 2`` of every row; null where 64 bits can't hold it."""
    top = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    exact = np.int64 if rows.shape[1] * top * top < 2 ** 63 and np.iinfo(np.int64).min not in rows else object
    apart = rows.astype(exact) * n - np.array(sums, dtype=exact)
    return [v if v < 2 ** 63 else None for v in (apart * apart).sum(axis=1).tolist()]


RESULT = "id {}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every usable vector's projections on the ``components`` directions of greatest variance.

    Entries are first rounded down to multiples of ``1 / steps`` and counted in them. Mean and covariance
    are those of the distinct vectors that result, so copies don't weigh in. One row per vector and
    component (from 1): the id column, ``n`` (distinct vectors), ``deviation`` (n squared times the
    squared distance from the mean, exact; null where 64 bits can't hold it), ``whitened``, ``explained``
    (the component's part of all variance) and ``identity_error`` (how far the whitened covariance is
    from the identity, the same in every row).

    Vectors that are null, empty, of another length than most, or hold null or non-finite entries are
    left out. Rows with a null or repeated id count like others. A component without variance has null
    as ``whitened``. Other columns of ``vectors`` play no part.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)[vec_id]
    usable = vectors.select(F.col(f"`{vec_id}`").alias("id"), grid_vector(F.col(f"`{embedding}`"), steps).alias("x")).where("x is not null")
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], RESULT.format(kind)).withColumnRenamed("id", vec_id)
    width = common.width
    usable = usable.where(F.size("x") == width)
    fitted = materialize(usable.select("x").distinct())
    n, sums = totals(fitted, width)
    centre = Centre(n, sums)
    values, directions = right_singular(triangle(fitted, centre, width) / np.sqrt(n))
    total = values.sum()
    k = min(components, width)
    varying = int((values[:k] > total * (width * EPS) ** 2).sum())
    scaled = directions[:, :varying] / np.sqrt(values[:varying])
    error = identity_error(fitted, centre, width, scaled, n)
    explained = (values[:k] / total).tolist() if total else [None] * k

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            white = np.full((len(rows), k), np.nan)
            white[:, :varying] = centre(rows) @ scaled
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(each), n)), pa.array(deviations(rows, n, sums), pa.int64()).take(pa.array(each)),
                 pa.array(white.ravel(), from_pandas=True), pa.array(explained * len(rows), pa.float64()),
                 pa.array([error] * len(each), pa.float64())],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(projected, RESULT.format(kind)).withColumnRenamed("id", vec_id)

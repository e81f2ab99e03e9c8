"""Random sampling of units, distributed and reproducible from a seed.

A unit's random key is a hash of its identity and the seed, so every row of a unit gets the
same key on every executor and on any recomputation after a lost task.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = float(1 << 53)


def new_seed() -> int:
    """A fresh random seed for one sampling run."""
    return secrets.randbits(31)


def unit_key(cols: list[str], seed: int) -> Column:
    """A uniform key in [0, 1) for the unit identified by ``cols`` under ``seed``."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SPAN))


def bernoulli_units(units: DataFrame, id_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Each unit kept independently with probability ``fraction``."""
    return units.where(unit_key(id_cols, seed) < F.lit(fraction))


def smallest_k_per_group(df: DataFrame, group_cols: list[str], key: str, k: str, buckets: int = 1024) -> DataFrame:
    """Rows with the ``k`` smallest ``key`` values (``key`` in [0, 1), ``k`` a column) per group.

    Exact without sorting a whole group in one task: a histogram of keys over ``buckets``
    equal ranges gives, per group, the bucket where the k-th key falls; rows below it are kept
    outright and only that one bucket is ranked. A group of n rows ranks about n / buckets.
    """
    b = F.least(F.floor(F.col(key) * buckets).cast("int"), F.lit(buckets - 1))
    with_bucket = df.withColumn("_bucket", b)
    hist = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.first(k).alias("_k"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    # the boundary bucket of each group: the first whose cumulative count reaches k
    cut = (hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_before") < F.col("_k")))
           .select(*group_cols, F.col("_bucket").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need")))
    tagged = with_bucket.join(cut, group_cols, "left")
    below = tagged.where(F.col("_cut").isNull() | (F.col("_bucket") < F.col("_cut")))
    below = below.where(F.col("_cut").isNotNull())
    edge = tagged.where(F.col("_bucket") == F.col("_cut"))
    rank = Window.partitionBy(*group_cols, "_bucket").orderBy(key, *[c for c in df.columns if c not in group_cols and c != key])
    edge = edge.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") <= F.col("_need")).drop("_rn")
    return below.unionByName(edge).drop("_bucket", "_cut", "_need")

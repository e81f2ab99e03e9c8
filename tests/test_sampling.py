"""Exact per-group sampling against a brute-force ranking, and Bernoulli sampling rates."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tallyframe.operators.sampling import bernoulli_units, smallest_k_per_group, unit_key


def test_smallest_k_matches_brute_force(spark):
    # units made up for the test
    # one group holds most of the rows (skewed), one is tiny, one has k larger than a bucket
    rows = [(g, i) for g, n in (("big", 5000), ("small", 3), ("mid", 400)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i bigint").withColumn("key", unit_key(["g", "i"], 7))
    sizes = df.groupBy("g").agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.ceil(F.col("n") * 0.05))
    keyed = df.join(sizes.select("g", "k"), "g")
    got = {(r.g, r.i) for r in smallest_k_per_group(keyed, ["g"], "key", "k", buckets=64).collect()}
    by_group = defaultdict(list)
    for r in keyed.collect():
        by_group[r.g].append((r.key, r.i, r.k))
    want = set()
    for g, items in by_group.items():
        items.sort()
        want |= {(g, i) for _, i, _ in items[: items[0][2]]}
    assert got == want
    assert len([1 for g, _ in got if g == "big"]) == math.ceil(5000 * 0.05)


def test_bernoulli_rate_and_consistency(spark):
    units = spark.range(20000).withColumnRenamed("id", "u")
    n = bernoulli_units(units, ["u"], 0.1, 11).count()
    assert abs(n - 2000) <= 4 * math.sqrt(20000 * 0.09) + 1
    again = bernoulli_units(units, ["u"], 0.1, 11).count()
    assert n == again

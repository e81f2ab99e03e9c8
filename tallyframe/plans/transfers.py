"""How first-round voters divided among the run-off options, estimated from the tables' results.

The rates solve a least-squares problem under constraints: no rate is negative, and those of one first-round
option add up to 1. Spark sums the products of the options' shares over all polling tables. What is left
is a small matrix with a row for each ballot option, whatever the number of tables, and its solution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.cleaning import candidates_only
from tallyframe.plans.analysis import NAME, wide_by_table
from tallyframe.plans.results import SITES, presidential_results
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import fetches as read_fetches

NO_CANDIDATE = "null or blank"
# The sum of squares may exceed its minimum by this share.
TOLERANCE = 1e-5


def nearest_shares(values: np.ndarray) -> np.ndarray:
    """The closest vector without negative entries that adds up to 1."""
    falling = np.sort(values)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(values) + 1)
    return np.maximum(values - excess[falling > excess][-1], 0)


def transfer_rates(first: np.ndarray, both: np.ndarray, runoff: float, max_sweeps: int = 100_000) -> np.ndarray:
    """Rates with the least sum of squares, from the products of shares summed over the tables.

    ``first`` holds the products of first-round options with each other, ``both`` those of first-round with
    run-off options, and ``runoff`` the sum of squared run-off shares. Each option's rates are set in
    turn to the best ones beside the others'. The gradient bounds the distance to the minimum, which ends the search.
    """
    rates = np.full(both.shape, 1 / both.shape[1])
    for _ in range(max_sweeps):
        for i in np.flatnonzero(np.diag(first) > 0):
            rest = both[i] - first[i] @ rates + first[i, i] * rates[i]
            rates[i] = nearest_shares(rest / first[i, i])
        slope = 2 * (first @ rates - both)
        distance = np.sum(slope * rates) - np.sum(slope.min(axis=1))
        squares = runoff - 2 * np.sum(both * rates) + np.sum(rates * (first @ rates))
        if distance <= TOLERANCE * max(squares, 1e-9 * runoff):
            break
    return rates


def voter_transfer(results: DataFrame, sites: tuple[str, str] = SITES) -> DataFrame:
    """The rate of every pair of first-round and run-off option, and the number of tables it rests on.

    Tables with votes cast in both rounds count. Null and blank votes are one option.
    """
    spark = results.sparkSession
    results = materialize(results)
    options = [sorted(r[0] for r in candidates_only(results).where(F.col("site") == s).select(NAME).distinct().collect())
               + [NO_CANDIDATE] for s in sites]
    wide = wide_by_table(results).where("cast > 0")

    def shares(side: int) -> DataFrame:
        blank = F.coalesce("nulos", F.lit(0)) + F.coalesce("blancos", F.lit(0))
        votes = [F.coalesce(F.col("votes")[F.lit(o)], F.lit(0)) for o in options[side][:-1]] + [blank]
        entries = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(i).alias("option"), (v / F.col("cast")).alias("share"))
                            for i, v in enumerate(votes)])
        return wide.where(F.col("site") == sites[side]).select("mesas_c", F.filter(entries, lambda e: e["share"] != 0).alias(f"e{side}"))

    tables = materialize(shares(0).join(shares(1), "mesas_c").select("e0", F.concat("e0", "e1").alias("all"), "e1"))
    pairs = tables.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")).where(
        "a.side = 0 or (b.side = 1 and a.option = b.option)")
    products = pairs.groupBy("a.side", F.col("a.option").alias("i"), F.col("b.side").alias("other"), F.col("b.option").alias("j")).agg(
        F.sum(F.col("a.share") * F.col("b.share")).alias("product")).collect()
    first = np.zeros((len(options[0]), len(options[0])))
    both = np.zeros((len(options[0]), len(options[1])))
    for side, i, other, j, product in products:
        if side == 0:
            (both if other else first)[i, j] = product
    runoff = sum(p.product for p in products if p.side == 1)
    n = tables.count()
    rates = transfer_rates(first, both, runoff)
    rows = [(a, b, float(rates[i, j]), n) for i, a in enumerate(options[0]) for j, b in enumerate(options[1])]
    return spark.createDataFrame(rows, "pv_option string, sv_option string, rate double, tables bigint")


def voter_transfer_between_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated division of each first-round option's voters among the run-off options."""
    apply_job_settings(spark)
    return voter_transfer(presidential_results(read_fetches(spark, data_dir), list(SITES)))

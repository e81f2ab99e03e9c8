"""Connected components of a link table, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import materialize


def _to_lowest_of_all(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node that it knows."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_lowest_of_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in a link.

    ``links`` has two integer columns; direction, repeats and links of a node to itself don't
    matter, and nodes linked to nothing but themselves are left out. The number of rounds grows
    with the logarithm of the longest chain; each round's links are written to the shared folder,
    so no lineage builds up and no node's neighbours meet in one task.
    """
    current = materialize(links.toDF("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.toDF("node", "component")
        seen = state
        current = materialize(_to_lowest_of_smaller(_to_lowest_of_all(current)))

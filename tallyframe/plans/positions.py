"""Where assembly members stand on the line that best separates them by their committee votes.

A vote gives each member that voted for or against a value, less the vote's mean. The line is the main
direction of these values: Spark adds up the products of members' values over all votes, and what is left
is a small matrix with a row for each member, however many votes there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.assembly import VOTE_OPTIONS, members_from, options_cast
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import assembly_docs as read_docs, assembly_lists as read_lists

# Cells of votes and members that a task holds at once.
CELLS = 2_000_000


def main_direction(products: np.ndarray) -> np.ndarray:
    """The unit vector along which the values differ most; its entry farthest from 0 (the first of equals) is positive."""
    direction = np.linalg.eigh(products)[1][:, -1]
    size = np.abs(direction)
    return direction * np.sign(direction[np.argmax(size >= size.max() * (1 - 1e-9))])


def positions(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's name, number of votes for or against, and position; the squares of the positions add up to 1."""
    spark = docs.sparkSession
    value = F.when(F.col("option") == VOTE_OPTIONS["a_favor"], 1).when(F.col("option") == VOTE_OPTIONS["en_contra"], -1)
    values = materialize(options_cast(docs).withColumn("value", value).dropna(subset=["value"]))
    counts = values.groupBy("member").agg(F.count(F.lit(1)).alias("votes")).orderBy("member").collect()
    ids = np.array([r.member for r in counts], dtype=np.int64)
    votes = values.groupBy("committee_id", "vote_id").agg(F.collect_list("member").alias("members"), F.collect_list("value").alias("values"))

    step = max(CELLS // max(len(ids), 1), 1)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ids), len(ids)))
        for part in (b.slice(start, step) for b in batches for start in range(0, len(b), step)):
            voters, cast = part.columns
            row = np.repeat(np.arange(len(part)), voters.value_lengths())
            value = cast.flatten().to_numpy()
            cells = np.zeros((len(part), len(ids)))
            cells[row, np.searchsorted(ids, voters.flatten())] = value - (np.bincount(row, value) / np.bincount(row))[row]
            total += cells.T @ cells
        yield pa.RecordBatch.from_pydict({"i": np.repeat(np.arange(len(ids)), len(ids)), "j": np.tile(np.arange(len(ids)), len(ids)), "product": total.ravel()})

    sums = votes.select("members", "values").mapInArrow(added, "i bigint, j bigint, product double").groupBy("i", "j").agg(F.sum("product"))
    products = np.zeros((len(ids), len(ids)))
    for i, j, product in sums.collect() if len(ids) else []:
        products[i, j] = product
    found = main_direction(products) if len(ids) else []
    rows = [(r.member, r.votes, float(p)) for r, p in zip(counts, found)]
    names = members.select(F.col("ConvencionalId").alias("member_id"), "Nombre").dropDuplicates(["member_id"])
    placed = spark.createDataFrame(rows, "member_id bigint, votes bigint, position double")
    return placed.join(names, "member_id", "left").select("member_id", "Nombre", "votes", "position")


def member_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly members on the line that best separates them by how they voted in committees."""
    apply_job_settings(spark)
    return positions(read_docs(spark, data_dir), members_from(read_lists(spark, data_dir)))

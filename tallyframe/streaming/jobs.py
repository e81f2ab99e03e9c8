"""Structured Streaming versions of the document and vote jobs.

The first report per polling table, the seen fetch ids and the per-window counts are streaming
aggregations in Spark's checkpointed state store. Current documents need no state: each
micro-batch is merged into a document store, which a repeated batch leaves as it is. Each other job's rows are written by ``foreachBatch`` into a change log
partitioned by batch id with dynamic overwrite, so a batch replayed after a restart rewrites its
own partition instead of adding rows: output is exactly once. The final tables are folds of
that log, and none depends on batch boundaries. No watermark is set, because late rows must
never be dropped; state therefore keeps every key (use the RocksDB state store at scale).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.jsontext import json_top_type
from tallyframe.functions.scalars import parse_count
from tallyframe.operators.cleaning import PRESIDENTIAL
from tallyframe.operators.docstore import DocumentStore
from tallyframe.operators.storage import kept_path, read_if_exists
from tallyframe.operators.tallies import candidate_votes
from tallyframe.sources.xmldoc import xml_leaf_rows

EPOCH = "_batch"


# The most that a micro-batch reads, unless a single file is larger.
BATCH_BYTES = 8 << 30


def table_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table read as a stream of its files in arrival order, about ``batch_bytes`` at a time.

    ``path`` may be a folder of Parquet files or a single file (then its folder is watched
    for files of that name).
    """
    schema = spark.read.parquet(path).schema
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def epoch_log_writer(log_path: str, prepare=None):
    """A ``foreachBatch`` function appending each batch to ``log_path`` under its own batch id.

    ``prepare`` turns a batch into the rows to store.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if prepare is None else prepare(batch)
        (rows.withColumn(EPOCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(log_path))

    return write


def run_to_end(stream: DataFrame, log_path: str, checkpoint: str, output_mode: str = "update",
               prepare=None) -> StreamingQuery:
    """Processes everything available, then stops (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(epoch_log_writer(log_path, prepare))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def continue_job(spark: SparkSession, stream: DataFrame, root: str, output_mode: str = "update",
                 prepare=None) -> DataFrame:
    """Runs ``stream`` over what has arrived since the job's last run and returns its whole change log.

    ``root`` is the job's lasting folder, holding its checkpoint and its log.
    """
    run_to_end(stream, f"{root}/log", f"{root}/checkpoint", output_mode, prepare)
    log = read_if_exists(spark, f"{root}/log")
    if log is None:
        empty = spark.createDataFrame([], stream.schema)
        log = (empty if prepare is None else prepare(empty)).withColumn(EPOCH, F.lit(0).cast("bigint"))
    return log


# Current tally documents ------------------------------------------------------------------------

def kept_tally_documents(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The current document of every tally URL, with its number of distinct texts.

    Files of the fetch log ``source`` that arrived since the last run are merged into the source's
    lasting store; the files merged before are not read again. An older fetch that arrives late never
    replaces a newer document.
    """
    root = kept_path(spark, source, "tally_documents")
    store = DocumentStore(spark, root)
    tallies = table_stream(spark, source, batch_bytes).where(F.col("kind") == "computo")
    merging = tallies.writeStream.foreachBatch(lambda batch, _: store.merge(batch) and None)
    merging.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return store.with_bodies(store.current())


# Fetch errors per hour ----------------------------------------------------------------------------

ERROR_KEYS = ["site", "election", "level", "window_start"]


def fetch_error_updates(fetches: DataFrame) -> DataFrame:
    """Streaming counts per (site, election, level, hour) of distinct requests, errors and unusable
    responses; copies of a fetch id are dropped by the stateful de-duplication."""
    once = fetches.dropDuplicates(["fetch_id"])
    typed = once.withColumn("top_type", json_top_type("body"))
    unusable = (F.col("status") == "ok") & F.col("top_type").isNull()
    return typed.groupBy("site", "election", "level", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        F.count(F.when(unusable, 1)).alias("unusable")).select(
        "site", "election", "level", F.col("w.start").alias("window_start"), "requests", "errors", "unusable")


def fetch_errors_table(log: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("requests", "errors", "unusable"), F.col(EPOCH))
    return log.groupBy(*ERROR_KEYS).agg(last.alias("c")).select(*ERROR_KEYS, "c.requests", "c.errors", "c.unusable")


# First reports per ten minutes --------------------------------------------------------------------

def first_report_updates(fetches: DataFrame) -> DataFrame:
    """Streaming aggregation: the earliest usable fetch of every polling-table tally URL."""
    usable = (fetches.where((F.col("kind") == "computo") & (F.col("level") == "mesas") & (F.col("status") == "ok")
                            & F.col("body").isNotNull())
              .withColumn("top_type", json_top_type("body")).where(F.col("top_type").isNotNull()))
    return usable.groupBy("site", "election", "url").agg(F.min("fetched_at").alias("first_at"))


def reporting_progress_table(log: DataFrame) -> DataFrame:
    first = log.groupBy("site", "election", "url").agg(F.min("first_at").alias("first_at"))
    per = first.groupBy("site", "election", F.window("first_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("reported")).select("site", "election", F.col("w.start").alias("window_start"),
                                                     "reported")
    running = Window.partitionBy("site", "election").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative", F.sum("reported").over(running).cast("bigint"))


# Candidates' votes at the end of every hour --------------------------------------------------------

def hourly_tally_updates(fetches: DataFrame) -> DataFrame:
    """Streaming aggregation: the last usable presidential tally of each polling-table URL in every hour.

    ``last`` has when it was fetched, its fetch id and its candidates' votes.
    """
    usable = fetches.where((F.col("kind") == "computo") & (F.col("level") == "mesas") & (F.col("status") == "ok")
                           & (F.col("election") == PRESIDENTIAL.name) & json_top_type("body").isNotNull())
    last = F.struct("fetched_at", "fetch_id", candidate_votes("body").alias("votes"))
    return usable.groupBy("site", "url", F.date_trunc("hour", "fetched_at").alias("hour_start")).agg(F.max(last).alias("last"))


def candidate_standings_table(log: DataFrame) -> DataFrame:
    """Each candidate's votes and share at the end of every hour in which its site gave a usable tally.

    A URL's tally counts from its hour on until a later one replaces it, so an hour only adds and takes
    away what changed, and the standings are running sums over a few rows for each site.
    """
    last = log.groupBy("site", "url", "hour_start").agg(F.max("last").alias("last"))
    replaced = F.lead("hour_start").over(Window.partitionBy("site", "url").orderBy("hour_start"))
    changes = last.withColumn("changes", F.array(F.struct(F.col("hour_start").alias("hour"), F.lit(1).alias("n")),
                                                 F.struct(replaced.alias("hour"), F.lit(-1).alias("n"))))
    changes = changes.select("site", F.inline("changes"), "last.votes").where("hour is not null")
    hours = changes.groupBy("site", "hour").agg(F.sum("n").alias("tables"))
    per = changes.select("site", "hour", "n", F.inline("votes")).groupBy("site", "hour", "candidate").agg(
        F.sum(F.col("n") * F.coalesce("votes", F.lit(0))).alias("votes"), F.sum("n").alias("rows"))
    running = lambda *keys: Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = hours.withColumn("tables", F.sum("tables").over(running("site"))).join(per.select("site", "candidate").distinct(), "site")
    standing = every.join(per, ["site", "hour", "candidate"], "left")
    for column in ("votes", "rows"):
        standing = standing.withColumn(column, F.coalesce(F.sum(column).over(running("site", "candidate")), F.lit(0)))
    total = F.sum("votes").over(Window.partitionBy("site", "hour"))
    return standing.where("rows > 0").select("site", F.col("hour").alias("hour_start"), "candidate", "votes",
                                             F.when(total != 0, F.col("votes") / total).alias("share"), "tables")


# Committee votes ---------------------------------------------------------------------------------

VOTE_COLUMNS = ("Id", "Fecha", "Materia", "Resultado", "ConvencionalId", "Nombre", "Opcion")


def committee_vote_rows(pages: DataFrame, committees: DataFrame) -> DataFrame:
    """Vote pages of listed committees flattened to one row per leaf record (stream or batch)."""
    listed = committees.select(F.col("ComisionID").alias("committee_id")).dropDuplicates()
    usable = pages.where((F.col("feed") == "votes") & (F.col("status") == "ok") & F.col("body").isNotNull())
    usable = usable.join(listed, "committee_id", "left_semi")
    rows = xml_leaf_rows(usable.select("doc_id", "committee_id", "body"))
    f = F.col("fields")
    cols = []
    for c in VOTE_COLUMNS:
        v = f[c]
        if c in ("Id", "ConvencionalId"):
            v = parse_count(v)
        cols.append(v.alias(c))
    return rows.select("committee_id", *cols)

"""Stored outputs: per-precinct partitions with a manifest, partition refresh, and CSV export.

Staged tallies are written partitioned by election, precinct and run, and a manifest records
each finished partition *after* its data. The current version of a partition is the one the
manifest names, so a rewrite never deletes files it did not make, a crash between data and
manifest leaves the previous version current, and a refresh to an empty result simply records
an empty current version. Writes are rebalanced on (election, unit) at run time, so a precinct
holding a large share of the rows is written by several tasks instead of one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.cleaning import PRESIDENTIAL, TURNOUT
from tallyframe.operators.documents import site_origins
from tallyframe.operators.hierarchy import LEVELS, path_columns, tally_level, walk
from tallyframe.operators.storage import read_csv_text, read_if_exists, write_csv
from tallyframe.operators.tallies import tally_rows
from tallyframe.plans.results import nodes_with_tallies, results_with_turnout, shared_edges
from tallyframe.session import apply_job_settings, materialize, new_run_dir
from tallyframe.sources.tables import fetches as read_fetches

PATH_COLUMNS = path_columns("regiones", "mesas")
MANIFEST_COLUMNS = ["election", "unit", "run_id", "status", "rows_written", "documents", "started_at", "finished_at"]
MANIFEST_SCHEMA = ("election string, unit bigint, run_id string, status string, rows_written bigint, documents bigint, "
                   "started_at timestamp, finished_at timestamp")


def staged_tally_rows(fetches: DataFrame, site: str = "pv", elections: tuple[str, ...] = (PRESIDENTIAL.name, TURNOUT.name),
                      units: DataFrame | None = None, listing_election: str | None = None,
                      edges: DataFrame | None = None) -> DataFrame:
    """Every reached tally of the chosen elections as rows named by title position (nothing filtered).

    ``units`` (column unit) chooses precincts; ``listing_election`` names the election whose
    listings lead to the tallies, when it is not the tallies' own. ``edges`` are the listings' stored
    edges, for callers that need them more than once.
    """
    if edges is None:
        edges = shared_edges(fetches, [listing_election] if listing_election else list(elections), [site])
    origins = site_origins(fetches)
    parts = []
    for election in elections:
        level = tally_level(election)
        keep = ["url"] + path_columns("regiones", level)
        docs = nodes_with_tallies(fetches, election, level, [site], doc_columns=("body",), edges=edges,
                                  origins=origins, units=units, listing_election=listing_election)
        rows = tally_rows(docs, keep)
        kept = F.filter(F.arrays_zip("labels", "values"), lambda p: F.coalesce(p["labels"], F.lit("")) != "")
        out = rows.select(F.lit(election).alias("election"), F.col("circ_electoral_c").alias("unit"), *keep,
                          "section", "row_pos", F.transform(kept, lambda p: p["labels"]).alias("labels"),
                          F.transform(kept, lambda p: p["values"]).alias("values"))
        for c in PATH_COLUMNS:
            if c not in out.columns:
                out = out.withColumn(c, F.lit(None).cast("bigint" if c.endswith("_c") else "string"))
        parts.append(out.select("election", "unit", "url", *PATH_COLUMNS, "section", "row_pos", "labels", "values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _manifest_path(root: str) -> str:
    return f"{root}/manifest"


def _data_path(root: str) -> str:
    return f"{root}/data"


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a stored table (empty when nothing has been recorded yet)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))


def current_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """(election, unit, run_id, rows_written, documents) of each partition's current version."""
    manifest = read_manifest(spark, root)
    latest = F.max_by(F.struct("run_id", "rows_written", "documents"), F.struct("finished_at", "run_id"))
    return (manifest.where(F.col("status") == "done").groupBy("election", "unit").agg(latest.alias("c"))
            .select("election", "unit", "c.run_id", "c.rows_written", "c.documents"))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored rows of every partition's current version (older versions are ignored)."""
    current = current_versions(spark, root)
    data = read_if_exists(spark, _data_path(root))
    if data is None:
        return None
    return data.join(current.select("election", "unit", "run_id"), ["election", "unit", "run_id"], "left_semi")


def write_partitions(spark: SparkSession, rows: DataFrame, root: str, empty_units: DataFrame | None = None) -> str:
    """Writes ``rows`` as a new version of their (election, unit) partitions, then records them.

    ``empty_units`` (election, unit) lists partitions whose new version has no rows. The
    manifest entries are appended only after the data write has finished.
    """
    run_id = uuid.uuid4().hex
    _ensure_folder(spark, _data_path(root))
    _ensure_folder(spark, _manifest_path(root))
    started = F.timestamp_micros(F.lit(time.time_ns() // 1000))  # fixed before the data are written
    tagged = rows.withColumn("run_id", F.lit(run_id))
    spread = tagged.hint("rebalance", F.col("election"), F.col("unit"))
    spread.write.mode("append").partitionBy("election", "unit", "run_id").parquet(_data_path(root))
    written = spark.read.schema(tagged.schema).parquet(_data_path(root)).where(F.col("run_id") == run_id)
    stats = written.groupBy("election", "unit").agg(F.count(F.lit(1)).alias("rows_written"),
                                                    F.countDistinct("url").alias("documents"))
    if empty_units is not None:
        missing = empty_units.join(stats.select("election", "unit"), ["election", "unit"], "left_anti")
        stats = stats.unionByName(missing.select("election", "unit", F.lit(0).cast("bigint").alias("rows_written"),
                                                 F.lit(0).cast("bigint").alias("documents")))
    entries = stats.select("election", F.col("unit").cast("bigint").alias("unit"), F.lit(run_id).alias("run_id"),
                           F.lit("done").alias("status"), "rows_written", "documents",
                           started.alias("started_at"), F.current_timestamp().alias("finished_at"))
    entries.select(*MANIFEST_COLUMNS).write.mode("append").parquet(_manifest_path(root))
    return run_id


def _ensure_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path`` (on any Hadoop file system) so an empty table can be read with a schema."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(p)


def partition_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per partition whose current version holds rows: election, unit, rows, documents."""
    current = current_versions(spark, root)
    return current.where(F.col("rows_written") > 0).select(
        "election", "unit", F.col("rows_written").alias("rows"), "documents")


def stage_outputs(spark: SparkSession, fetches: DataFrame, root: str, site: str = "pv") -> DataFrame:
    """Writes every reached tally's rows under (election, precinct) and reports the partitions."""
    write_partitions(spark, staged_tally_rows(fetches, site), root)
    return partition_report(spark, root)


def stage_precinct_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened tallies written partitioned by election and precinct, with a manifest."""
    apply_job_settings(spark)
    root = new_run_dir(spark, "stage_precinct_outputs")
    return stage_outputs(spark, read_fetches(spark, data_dir), root)


# Tallies staged in one step, apart from a precinct that has more of its own.
GROUP_TALLIES = 200_000


def stage_pending(spark: SparkSession, fetches: DataFrame, pending: DataFrame, root: str, election: str,
                  site: str = "pv", listing_election: str | None = None, group_tallies: int = GROUP_TALLIES) -> DataFrame:
    """Stages ``election``'s tallies of the precincts in ``pending`` (column unit) and reports the partitions.

    Precincts are staged in groups of about ``group_tallies``, each recorded before the next one starts.
    Those already recorded under ``root`` are left as they are, so a run stopped at any point loses one
    group at most. A precinct without any fetched tally gets no entry and stays pending.
    """
    _ensure_folder(spark, _manifest_path(root))
    _ensure_folder(spark, _data_path(root))
    done = current_versions(spark, root).where(F.col("election") == election)
    units = materialize(pending.select("unit").distinct().join(done.select("unit"), "unit", "left_anti"))
    listings = listing_election or election
    edges = shared_edges(fetches, [listings], [site])
    places = walk(edges, "regiones", tally_level(election)).join(units.withColumnRenamed("unit", "circ_electoral_c"), "circ_electoral_c", "left_semi")
    groups = -(-places.count() // group_tallies)
    for group in range(groups):
        chosen = units.where(F.pmod(F.xxhash64("unit"), F.lit(groups)) == group)
        if groups == 1 or not chosen.isEmpty():
            write_partitions(spark, staged_tally_rows(fetches, site, (election,), chosen, listing_election, edges), root)
    return partition_report(spark, root)


def refresh(spark: SparkSession, fetches: DataFrame, root: str, election: str, units: list[int],
            site: str = "pv") -> DataFrame:
    """Rebuilds the chosen precincts' partitions from current documents; others stay as they are.

    A chosen precinct with no reached tally gets an empty current version, so none of its old
    rows remain visible. Running it twice gives the same current table.
    """
    chosen = spark.createDataFrame([(election, int(u)) for u in units], "election string, unit bigint")
    rows = staged_tally_rows(fetches, site, elections=(election,), units=chosen)
    write_partitions(spark, rows, root, empty_units=chosen)
    report = partition_report(spark, root)
    flag = F.col("unit").isin([int(u) for u in units]) & (F.col("election") == election)
    return report.withColumn("refreshed", flag)


def refresh_precincts(spark: SparkSession, data_dir: str, election: str = "participacion",
                      units: tuple[int, ...] = (7001,)) -> DataFrame:
    """Stages every precinct, then rebuilds the chosen ones from current documents."""
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    root = new_run_dir(spark, "refresh_precincts")
    stage_outputs(spark, fetches, root)
    return refresh(spark, fetches, root, election, list(units))


EXPORT_COLUMNS = [c for lvl in LEVELS for c in (f"{lvl}_c", f"{lvl}_d")] + [
    "Nombre_de_los_Candidatos", "Partido", "Votos", "Porcentaje", "Electo", "tipo_mesa", "reg_cod", "Mesa",
    "Total_Electores"]


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as UTF-8 CSV with a header and returns the files read back as text."""
    write_csv(df, path)
    return read_csv_text(spark, path, df.columns)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round results with turnout written as CSV and read back as text."""
    apply_job_settings(spark)
    joined, _ = results_with_turnout(read_fetches(spark, data_dir), "pv")
    path = new_run_dir(spark, "export_results_csv") + "/csv"
    return export_csv(spark, joined.select(*EXPORT_COLUMNS), path)

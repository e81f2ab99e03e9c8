"""Staged per-precinct CSV files and the run manifest of the run that wrote them.

Files written by different runs do not share a column order, so columns are always matched by
header name: each record is zipped with its own file's header. Manifest folding keeps the
latest entry per (election, precinct) with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.scalars import parse_grouped_count, region_number, table_type
from tallyframe.operators.cleaning import PRESIDENTIAL, RESULT_TOTAL_LABELS, drop_label_rows
from tallyframe.operators.hierarchy import path_columns, walk
from tallyframe.operators.storage import kept_path, stored, write_parquet
from tallyframe.operators.tallies import value_for_label
from tallyframe.plans.crawl import territory
from tallyframe.plans.results import SQL_BASE_CTES, presidential_results, result_columns, shared_edges, sql_walk_ctes
from tallyframe.plans.storage import stage_pending
from tallyframe.session import apply_job_settings, materialize, new_run_dir
from tallyframe.sources.csvtext import csv_layouts, csv_rows
from tallyframe.sources.tables import (fetches as read_fetches, read_table, run_manifest as read_manifest,
                                       staged_files as read_staged, table_path)

RESULT_LABELS = ("Nombre de los Candidatos", "Partido", "Votos", "Porcentaje", "Electo")
COUNT_COLUMNS = {"Votos"}


def staged_columns() -> list[tuple[str, str]]:
    """(header, output column) of the columns a staged results file may hold."""
    cols = [(c, c) for c in path_columns("regiones", "mesas")]
    return cols + [(h, h.replace(" ", "_")) for h in RESULT_LABELS]


def staged_records(files: DataFrame) -> DataFrame:
    """One row per data record: path, written_at, header, record position and fields."""
    return csv_rows(files.select("path", "written_at", "body"))


def by_header_name(records: DataFrame) -> DataFrame:
    """Each record's fields under the names of its own file's header.

    Columns are found by name, never by position, so files with reordered or missing columns
    line up; a column missing from a file is null there.
    """
    cols = [value_for_label(header, "header", "fields").alias(name) for header, name in staged_columns()]
    return records.select("path", "written_at", "record_pos", *cols)


def typed_records(files: DataFrame) -> DataFrame:
    """Every staged record with its codes and counts as numbers; totals are still among them."""
    rows = by_header_name(staged_records(files))
    typed = []
    for _, name in staged_columns():
        c = F.col(name)
        if name.endswith("_c") or name in COUNT_COLUMNS:
            c = parse_grouped_count(c)
        typed.append(c.alias(name))
    return rows.select(F.col("path").alias("source_path"), *typed)


def cleaned_records(records: DataFrame) -> DataFrame:
    """Totals dropped, then the table type and region number added."""
    rows = drop_label_rows(records, "Nombre_de_los_Candidatos", RESULT_TOTAL_LABELS)
    return rows.withColumn("tipo_mesa", table_type("mesas_d")).withColumn("reg_cod", region_number("regiones_c"))


def gathered(files: DataFrame) -> DataFrame:
    """All staged files as one cleaned results table."""
    return cleaned_records(typed_records(files))


def gather_staged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged per-precinct CSV file, aligned by column name and cleaned, as one table."""
    apply_job_settings(spark)
    return gathered(read_staged(spark, data_dir))


def header_groups(files: DataFrame) -> DataFrame:
    """Staged files grouped by their exact header, with files, data rows and blank columns."""
    return csv_layouts(files.select("path", "body")).groupBy("header").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_rows").cast("bigint").alias("data_rows"),
        F.min("path").alias("first_path")).withColumn(
        "blank_columns", F.size(F.filter("header", lambda h: h == "")).cast("int")).select(
        "header", "files", "data_rows", "blank_columns", "first_path")


def staged_header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged CSV files grouped by header line, so each group reads with one layout."""
    apply_job_settings(spark)
    return header_groups(read_staged(spark, data_dir))


def done_units(manifest: DataFrame, election: str | None = None) -> DataFrame:
    m = manifest.where(F.col("status") == "done")
    if election is not None:
        m = m.where(F.col("election") == election)
    return m.select("unit").where(F.col("unit").isNotNull()).dropDuplicates()


def files_without_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staged files whose precinct has no finished manifest entry (or whose precinct is unknown)."""
    first = by_header_name(staged_records(files).where(F.col("record_pos") == 0))
    units = first.select("path", parse_grouped_count("circ_electoral_c").alias("unit"))
    per_file = files.select("path", "written_at").join(units, "path", "left")
    unknown = per_file.where(F.col("unit").isNull())
    known = per_file.where(F.col("unit").isNotNull()).join(done_units(manifest), "unit", "left_anti")
    return unknown.unionByName(known).select("path", "unit", "written_at")


def staged_files_without_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files left by a crash between writing a precinct's data and recording it as done."""
    apply_job_settings(spark)
    return files_without_manifest(read_staged(spark, data_dir), read_manifest(spark, data_dir))


def manifest_fold(manifest: DataFrame) -> DataFrame:
    """One current status per (election, unit): the latest entry, entry count and done runs."""
    latest = F.max_by(F.struct("status", "run_id", "rows_written", "finished_at"), F.struct("started_at", "entry_id"))
    return manifest.groupBy("election", "unit").agg(
        latest.alias("l"), F.count(F.lit(1)).cast("int").alias("entries"),
        F.countDistinct(F.when(F.col("status") == "done", F.col("run_id"))).cast("int").alias("done_runs")).select(
        "election", "unit", "l.status", "l.run_id", "l.rows_written", "l.finished_at", "entries", "done_runs",
        (F.col("done_runs") > 0).alias("ever_done"))


def manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run manifest folded into one current status per election and precinct."""
    apply_job_settings(spark)
    return manifest_fold(read_manifest(spark, data_dir))


def pending_precincts(territory_rows: DataFrame, manifest: DataFrame, election: str) -> DataFrame:
    """Precincts of the territory without a finished manifest entry for ``election``."""
    precincts = territory_rows.groupBy("cod_circ").agg(F.min("circ").alias("circ"))
    pending = precincts.join(done_units(manifest, election).withColumnRenamed("unit", "cod_circ"), "cod_circ",
                             "left_anti")
    last = (manifest.where(F.col("election") == election)
            .groupBy(F.col("unit").alias("cod_circ"))
            .agg(F.max_by("status", F.struct("started_at", "entry_id")).alias("last_status")))
    return pending.join(last, "cod_circ", "left").select("cod_circ", "circ", "last_status")


def resume_pending_precincts(spark: SparkSession, data_dir: str, site: str = "pv",
                             listing_election: str = "elecciones_presidente",
                             run_election: str = "elecciones_gobernadores") -> DataFrame:
    """After a stopped run, the precincts that still needed processing.

    Their tallies are staged in the run's lasting folder, each recorded in its manifest once its
    data are written; finished precincts are left untouched.
    """
    apply_job_settings(spark)
    fetches = read_fetches(spark, data_dir)
    terr = territory(fetches, site, listing_election)
    pending = materialize(pending_precincts(terr, read_manifest(spark, data_dir), run_election))
    root = kept_path(spark, table_path(data_dir, "fetches"), f"staged/{site}/{run_election}")
    units = pending.select(F.col("cod_circ").alias("unit"))
    stage_pending(spark, fetches, units, root, run_election, site, listing_election)
    return pending


def finish_run(spark: SparkSession, files: DataFrame, fetches: DataFrame, out: str, site: str = "pv") -> DataFrame:
    """Results of a stopped presidential run: its staged rows, and those of the precincts it had not reached.

    A precinct with any staged record is finished, and its rows are kept as they are. Only the tallies of the
    other precincts are flattened; they are written to ``out/staged``, a folder for each precinct. ``origin``
    tells the two apart, and the whole is written to ``out/results``.
    """
    records = materialize(typed_records(files))
    edges = shared_edges(fetches, [PRESIDENTIAL.name], [site])
    precincts = walk(edges, "regiones", "circ_electoral").select(F.col("circ_electoral_c").alias("unit")).distinct()
    finished = records.select(F.col("circ_electoral_c").alias("unit")).distinct()
    pending = materialize(precincts.join(finished, "unit", "left_anti"))
    new = presidential_results(fetches, [site], edges, units=pending).select(*result_columns(PRESIDENTIAL))
    by_precinct = new.withColumn("unit", F.col("circ_electoral_c")).hint("rebalance", F.col("unit"))
    write_parquet(by_precinct, f"{out}/staged", partition_by=["unit"])
    new = spark.read.schema(new.schema).parquet(f"{out}/staged")
    old = cleaned_records(records).drop("source_path")
    return stored(spark, old.select(F.lit("staged").alias("origin"), "*").unionByName(
        new.select(F.lit("fetched").alias("origin"), *old.columns)), f"{out}/results")


def resume_staged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stopped first-round run brought to its end: staged precincts kept, the others processed."""
    apply_job_settings(spark)
    return finish_run(spark, read_table(spark, data_dir, "staged_results"), read_fetches(spark, data_dir),
                      new_run_dir(spark, "resume_staged_run"))


COMPARED_COLUMNS = ("mesas_d", "Partido", "Votos", "Porcentaje", "Electo")
OPTION_KEYS = ("circ_electoral_c", "locales_c", "mesas_c", "option")


def compare_sides(staged: DataFrame, fetched: DataFrame) -> DataFrame:
    """Staged and fetched results side by side, a row for each option of a polling table on either side.

    Equal rows are counted per side first. Each count is then filed once under the whole row and once
    under each compared column with its value, so that one aggregation finds unequal counts and
    another unequal sets of values, and neither gathers the rows of an option. Empty text equals null.
    """
    def side(rows: DataFrame, n_staged: int) -> DataFrame:
        values = [F.nullif(F.col(c), F.lit("")).alias(c) if c != "Votos" else F.col(c) for c in COMPARED_COLUMNS]
        return rows.select(*OPTION_KEYS[:3], F.col("Nombre_de_los_Candidatos").alias("option"), *values,
                           F.lit(n_staged).alias("staged"), F.lit(1 - n_staged).alias("fetched"))

    s, f = F.col("staged"), F.col("fetched")
    counted = side(staged, 1).unionByName(side(fetched, 0)).groupBy(*OPTION_KEYS, *COMPARED_COLUMNS).agg(
        F.sum("staged").alias("staged"), F.sum("fetched").alias("fetched"))
    filed = F.array(F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value")),
                    *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in COMPARED_COLUMNS])
    per_value = counted.select("*", F.inline(filed)).groupBy(*OPTION_KEYS, "column", "value").agg(
        F.sum("staged").alias("staged"), F.sum("fetched").alias("fetched"),
        F.sum(F.when(s > 0, s * F.col("Votos"))).alias("staged_votes"),
        F.sum(F.when(f > 0, f * F.col("Votos"))).alias("fetched_votes"), F.every(s == f).alias("same"))
    row = F.col("column").isNull()
    one_sided = (s > 0) != (f > 0)
    sums = [F.max(F.when(row, F.col(c))).alias(c) for c in ("staged", "fetched", "staged_votes", "fetched_votes", "same")]
    differs = [F.when(F.bool_or((F.col("column") == c) & one_sided), c) for c in COMPARED_COLUMNS]
    per_option = per_value.groupBy(*OPTION_KEYS).agg(*sums, F.array_compact(F.array(*differs)).alias("differing"))
    status = (F.when(f == 0, "only_staged").when(s == 0, "only_fetched").when(F.col("same"), "same").otherwise("different"))
    return per_option.select(
        *OPTION_KEYS, s.alias("staged_rows"), f.alias("fetched_rows"), "staged_votes", "fetched_votes", status.alias("status"),
        F.when(status == "different", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("differing"))


def staged_vs_fetched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a first-round run staged against the current tallies of the same precincts."""
    apply_job_settings(spark)
    staged = materialize(gathered(read_table(spark, data_dir, "staged_results")))
    units = staged.select(F.col("circ_electoral_c").alias("unit")).distinct()
    return compare_sides(staged, presidential_results(read_fetches(spark, data_dir), ["pv"], units=units))


# Reference SQL (DuckDB, tables registered as views under their names).

MANIFEST_STATUS_SQL = """
SELECT election, unit,
       arg_max(status, struct_pack(started_at, entry_id)) AS status,
       arg_max(run_id, struct_pack(started_at, entry_id)) AS run_id,
       arg_max(rows_written, struct_pack(started_at, entry_id)) AS rows_written,
       arg_max(finished_at, struct_pack(started_at, entry_id)) AS finished_at,
       CAST(count(*) AS INTEGER) AS entries,
       CAST(count(DISTINCT run_id) FILTER (WHERE status = 'done') AS INTEGER) AS done_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'done') > 0 AS ever_done
FROM run_manifest GROUP BY election, unit"""

RESUME_PENDING_PRECINCTS_SQL = "WITH " + ",\n".join(SQL_BASE_CTES + sql_walk_ctes("w", "elecciones_presidente", "circ_electoral")) + """,
prec AS (SELECT circ_electoral_c AS cod_circ, min(circ_electoral_d) AS circ FROM w_circ_electoral WHERE site = 'pv'
         GROUP BY ALL),
m AS (SELECT * FROM run_manifest WHERE election = 'elecciones_gobernadores')
SELECT p.cod_circ, p.circ, (SELECT arg_max(status, struct_pack(started_at, entry_id)) FROM m WHERE m.unit = p.cod_circ) AS last_status
FROM prec p WHERE p.cod_circ NOT IN (SELECT unit FROM m WHERE status = 'done' AND unit IS NOT NULL)"""

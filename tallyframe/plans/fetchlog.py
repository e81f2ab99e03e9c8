"""Jobs over the fetch log itself: decoding, crawl health, duplicates, retries and versions.

Validity and hashes are computed per row before any shuffle, so only narrow columns
(fetch_id, url, flags, hashes, times) cross the network; bodies are shuffled only where a job
returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.jsontext import json_canonical, json_top_type
from tallyframe.operators.fetching import exhausted, fetch_documents, retry_requests
from tallyframe.operators.storage import stored, write_parquet
from tallyframe.session import apply_job_settings, new_run_dir
from tallyframe.sources.tables import FETCH_COLUMNS, fetches as read_fetches, table_path
from tallyframe.streaming.jobs import kept_tally_documents

MAX_ATTEMPTS = 3


def classified(fetches: DataFrame) -> DataFrame:
    """Fetch rows with ``top_type`` and ``usable`` (status 'ok' and a valid JSON body)."""
    return (fetches.withColumn("top_type", json_top_type("body"))
            .withColumn("usable", (F.col("status") == "ok") & F.col("top_type").isNotNull()))


def decoded(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id: url, status, valid and the top-level JSON type."""
    rows = fetches.select("fetch_id", "url", "status", json_top_type("body").alias("top_type"))
    return (rows.groupBy("fetch_id")
            .agg(F.first("url").alias("url"), F.first("status").alias("status"), F.first("top_type").alias("top_type"))
            .select("fetch_id", "url", "status", F.col("top_type").isNotNull().alias("valid"), "top_type"))


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched body decoded and classified; undecodable responses are rows, not failures."""
    apply_job_settings(spark)
    return decoded(read_fetches(spark, data_dir))


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Requests, failures, retries and unusable responses per (site, election, kind, level)."""
    group = ["site", "election", "kind", "level"]
    rows = classified(fetches.select(*group, "fetch_id", "url", "status", "attempts", "body"))
    # duplicate rows are copies: one row per fetch_id (narrow columns only)
    once = rows.groupBy(*group, "fetch_id").agg(
        F.first("url").alias("url"), F.max("usable").alias("usable"),
        F.max((F.col("status") == "ok") & ~F.col("usable")).alias("invalid_ok"), F.max("attempts").alias("attempts"))
    per_url = once.groupBy(*group, "url").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("usable").alias("ok"),
        F.count(F.when(F.col("invalid_ok"), 1)).alias("invalid_ok"), F.max("attempts").alias("max_attempts"))
    return per_url.groupBy(*group).agg(
        F.sum("fetches").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("ok"), 1)).alias("ok_urls"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed_urls"),
        F.count(F.when(F.col("fetches") > 1, 1)).alias("retried_urls"),
        F.sum("invalid_ok").cast("bigint").alias("invalid_ok"),
        F.max("max_attempts").cast("int").alias("max_attempts"))


def fetch_health_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl health per site, election, kind and level."""
    apply_job_settings(spark)
    return fetch_health(read_fetches(spark, data_dir))


def duplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Fetch ids logged more than once, with whether all copies are identical in every column."""
    cols = [c for c in fetches.columns]
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
    rows = fetches.select("fetch_id", "url", fingerprint.alias("h"))
    per_id = rows.groupBy("fetch_id").agg(F.count(F.lit(1)).cast("int").alias("copies"), F.first("url").alias("url"),
                                          F.min("h").alias("h_min"), F.max("h").alias("h_max"))
    return per_id.where(F.col("copies") > 1).select("fetch_id", "url", "copies",
                                                    (F.col("h_min") == F.col("h_max")).alias("identical"))


def duplicate_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests written more than once, and whether the copies agree."""
    apply_job_settings(spark)
    return duplicate_fetches(read_fetches(spark, data_dir).select(*FETCH_COLUMNS))


def failed_urls(fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """URLs without a usable document yet, with attempts made and whether another is allowed."""
    rows = classified(fetches.select("url", "site", "election", "kind", "level", "code", "status", "attempts",
                                     "error", "body", "fetched_at", "fetch_id"))
    latest = F.max_by(F.struct("site", "election", "kind", "level", "code", "error"), F.struct("fetched_at", "fetch_id"))
    per_url = rows.groupBy("url").agg(F.max("usable").alias("succeeded"), F.max("attempts").alias("attempts_made"),
                                      latest.alias("last"))
    return per_url.where(~F.col("succeeded")).select(
        "url", "last.site", "last.election", "last.kind", "last.level", "last.code",
        F.col("attempts_made").cast("int").alias("attempts_made"), F.col("last.error").alias("last_error"),
        (F.col("attempts_made").isNull() | (F.col("attempts_made") < max_attempts)).alias("retry"))


def retry_failed_fetches(spark: SparkSession, data_dir: str, transport=None, out: str | None = None) -> DataFrame:
    """URLs still lacking a usable document, and whether they may be fetched again.

    With a ``transport``, URLs that may be tried again are fetched and their responses stored; without
    one, their requests are stored for the next fetch. URLs whose attempts have run out are stored
    as failures. All of it lies in the folder ``out`` (by default a new one for the run).
    """
    apply_job_settings(spark)
    out = out or new_run_dir(spark, "retry_failed_fetches")
    failed = stored(spark, failed_urls(read_fetches(spark, data_dir)), f"{out}/failed_urls")
    write_parquet(exhausted(failed), f"{out}/failures")
    requests = stored(spark, retry_requests(failed), f"{out}/requests")
    if transport is not None:
        write_parquet(fetch_documents(requests, transport), f"{out}/responses")
    return failed


def latest_tally_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current document per tally URL, from the kept table that new fetches are merged into.

    Only files of the fetch log that no earlier run has merged are read.
    """
    apply_job_settings(spark)
    return kept_tally_documents(spark, table_path(data_dir, "fetches")).select(
        "url", "site", "election", "level", "code", "unit", "fetched_at", "fetch_id", "body", "versions")


def corrections(fetches: DataFrame) -> DataFrame:
    """Tally URLs whose usable document changed value between fetches."""
    rows = (fetches.where((F.col("kind") == "computo") & (F.col("status") == "ok") & F.col("body").isNotNull())
            .select("url", "site", "election", "code", "fetched_at", "fetch_id",
                    F.sha2(json_canonical("body"), 256).alias("h"))
            .where(F.col("h").isNotNull()))
    per_value = rows.groupBy("url", "h").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
        F.max(F.struct("fetched_at", "fetch_id", "site", "election", "code")).alias("latest"))
    per_url = per_value.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("versions"), F.min("first_at").alias("first_fetched_at"),
        F.max("last_at").alias("last_fetched_at"),
        F.max_by(F.col("first_at"), F.col("latest")).alias("last_changed_at"),
        F.max("latest").alias("latest"))
    return per_url.where(F.col("versions") >= 2).select(
        "url", "latest.site", "latest.election", "latest.code", "versions", "first_fetched_at", "last_fetched_at",
        "last_changed_at")


def tally_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally URLs whose usable document changed between fetches, such as late corrections."""
    apply_job_settings(spark)
    return corrections(read_fetches(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

_SQL_TYPE = ("CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' "
             "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END")

DECODE_JSON_SQL = f"""
SELECT fetch_id, any_value(url) AS url, any_value(status) AS status,
       bool_or(coalesce(json_valid(body), false)) AS valid,
       any_value(CASE WHEN json_valid(body) THEN {_SQL_TYPE} END) AS top_type
FROM fetches GROUP BY fetch_id"""

FETCH_HEALTH_BY_LEVEL_SQL = """
WITH once AS (
  SELECT site, election, kind, level, fetch_id, any_value(url) AS url,
         bool_or(status = 'ok' AND coalesce(json_valid(body), false)) AS usable,
         bool_or(status = 'ok' AND NOT coalesce(json_valid(body), false)) AS invalid_ok,
         max(attempts) AS attempts
  FROM fetches GROUP BY site, election, kind, level, fetch_id),
per_url AS (
  SELECT site, election, kind, level, url, count(*) AS n, bool_or(usable) AS ok,
         count(*) FILTER (WHERE invalid_ok) AS invalid_ok, max(attempts) AS max_attempts
  FROM once GROUP BY site, election, kind, level, url)
SELECT site, election, kind, level, CAST(sum(n) AS BIGINT) AS requests, count(*) AS urls,
       count(*) FILTER (WHERE ok) AS ok_urls, count(*) FILTER (WHERE NOT ok) AS failed_urls,
       count(*) FILTER (WHERE n > 1) AS retried_urls, CAST(sum(invalid_ok) AS BIGINT) AS invalid_ok,
       CAST(max(max_attempts) AS INTEGER) AS max_attempts
FROM per_url GROUP BY site, election, kind, level"""

DUPLICATE_FETCH_REPORT_SQL = """
SELECT fetch_id, any_value(url) AS url, CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT struct_pack(fetch_id, site, election, kind, level, code, unit, url, status, attempts, error,
                                  body, fetched_at)) = 1 AS identical
FROM fetches GROUP BY fetch_id HAVING count(*) > 1"""

RETRY_FAILED_FETCHES_SQL = """
WITH per_url AS (
  SELECT url, bool_or(status = 'ok' AND coalesce(json_valid(body), false)) AS succeeded, max(attempts) AS attempts_made,
         arg_max(struct_pack(site, election, kind, level, code, error), struct_pack(fetched_at, fetch_id)) AS l
  FROM fetches GROUP BY url)
SELECT url, l.site, l.election, l.kind, l.level, l.code, CAST(attempts_made AS INTEGER) AS attempts_made,
       l.error AS last_error, attempts_made IS NULL OR attempts_made < 3 AS retry
FROM per_url WHERE NOT succeeded"""

LATEST_TALLY_DOCUMENTS_SQL = """
WITH usable AS (SELECT * FROM fetches WHERE kind = 'computo' AND status = 'ok' AND body IS NOT NULL AND json_valid(body)),
versions AS (SELECT url, CAST(count(DISTINCT body) AS INTEGER) AS versions FROM usable GROUP BY url)
SELECT u.url, site, election, level, code, unit, fetched_at, fetch_id, body, versions
FROM usable u JOIN versions v USING (url)
QUALIFY row_number() OVER (PARTITION BY u.url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

TALLY_CORRECTIONS_SQL = """
WITH usable AS (SELECT *, json(body) AS value FROM fetches
                WHERE kind = 'computo' AND status = 'ok' AND body IS NOT NULL AND json_valid(body)),
per_value AS (SELECT url, value, min(fetched_at) AS first_at,
                     max(struct_pack(fetched_at, fetch_id, site, election, code)) AS latest FROM usable GROUP BY ALL),
per_url AS (SELECT url, CAST(count(*) AS INTEGER) AS versions, min(first_at) AS first_fetched_at,
                   max(latest.fetched_at) AS last_fetched_at, arg_max(first_at, latest) AS last_changed_at,
                   max(latest) AS latest FROM per_value GROUP BY url)
SELECT url, latest.site AS site, latest.election AS election, latest.code AS code, versions, first_fetched_at,
       last_fetched_at, last_changed_at
FROM per_url WHERE versions >= 2"""

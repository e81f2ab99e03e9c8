"""Streaming jobs: each runs its stream over what has arrived since its last run, then returns the
final table folded from the stream's exactly-once change log.

A job's checkpoint and log lie in a lasting folder for its source, so a job stopped at any point
continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.storage import kept_path
from tallyframe.plans.assembly import committees_from
from tallyframe.session import apply_job_settings
from tallyframe.sources.tables import assembly_lists, table_path
from tallyframe.streaming.jobs import (EPOCH, candidate_standings_table, committee_vote_rows, continue_job, fetch_error_updates,
                                       fetch_errors_table, first_report_updates, hourly_tally_updates, kept_tally_documents,
                                       reporting_progress_table, table_stream)


def stream_current_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current document of every tally URL maintained from the stream of fetched responses."""
    apply_job_settings(spark)
    return kept_tally_documents(spark, table_path(data_dir, "fetches")).select(
        "url", "site", "election", "level", "code", "unit", "fetched_at", "fetch_id", "body")


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and unusable fetches per round, election, level and hour, from the stream."""
    apply_job_settings(spark)
    source = table_path(data_dir, "fetches")
    updates = fetch_error_updates(table_stream(spark, source))
    return fetch_errors_table(continue_job(spark, updates, kept_path(spark, source, "fetch_errors")))


def stream_reporting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling-table tallies first reported per ten minutes, with the running total."""
    apply_job_settings(spark)
    source = table_path(data_dir, "fetches")
    updates = first_report_updates(table_stream(spark, source))
    return reporting_progress_table(continue_job(spark, updates, kept_path(spark, source, "first_reports")))


def stream_candidate_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each presidential candidate's votes and share at the end of every hour of the count, corrections included."""
    apply_job_settings(spark)
    source = table_path(data_dir, "fetches")
    updates = hourly_tally_updates(table_stream(spark, source))
    return candidate_standings_table(continue_job(spark, updates, kept_path(spark, source, "hourly_tallies")))


def stream_committee_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee vote pages flattened as they arrive, appended exactly once per page."""
    apply_job_settings(spark)
    source = table_path(data_dir, "assembly_docs")
    rows = committee_vote_rows(table_stream(spark, source), committees_from(assembly_lists(spark, data_dir)))
    return continue_job(spark, rows, kept_path(spark, source, "committee_votes"), "append").drop(EPOCH)


# Reference SQL (DuckDB, tables registered as views under their names): the final tables the
# streams must reach once all input has arrived.

STREAM_CURRENT_TALLIES_SQL = """
SELECT url, site, election, level, code, unit, fetched_at, fetch_id, body
FROM fetches WHERE kind = 'computo' AND status = 'ok' AND body IS NOT NULL AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

STREAM_FETCH_ERRORS_SQL = """
WITH once AS (SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1)
SELECT site, election, level, date_trunc('hour', fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'ok' AND NOT coalesce(json_valid(body), false)) AS unusable
FROM once GROUP BY ALL"""

STREAM_REPORTING_PROGRESS_SQL = """
WITH first AS (SELECT site, election, url, min(fetched_at) AS first_at FROM fetches
               WHERE kind = 'computo' AND level = 'mesas' AND status = 'ok' AND body IS NOT NULL AND json_valid(body)
               GROUP BY ALL),
per AS (SELECT site, election, time_bucket(INTERVAL 10 MINUTE, first_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
               count(*) AS reported FROM first GROUP BY ALL)
SELECT site, election, window_start, reported,
       CAST(sum(reported) OVER (PARTITION BY site, election ORDER BY window_start) AS BIGINT) AS cumulative FROM per"""

STREAM_CANDIDATE_STANDINGS_SQL = """
WITH used AS (SELECT site, url, fetched_at, fetch_id, date_trunc('hour', fetched_at) AS hour_start, body FROM fetches
              WHERE kind = 'computo' AND level = 'mesas' AND election = 'elecciones_presidente' AND status = 'ok'
                AND body IS NOT NULL AND json_valid(body) QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
cells AS (SELECT fetch_id,
                 list_transform(json_keys(body -> '$.title'), lambda k: json_extract_string(body -> '$.title', '$."' || k || '"')) AS labels,
                 list_transform(json_keys(rw), lambda k: json_extract_string(rw, '$."' || k || '"')) AS vals
          FROM used, unnest(list_concat(coalesce(CAST(body -> '$.data' AS JSON[]), []), coalesce(CAST(body -> '$.resumen' AS JSON[]), []))) AS r(rw)),
named AS (SELECT fetch_id, vals[list_position(labels, 'Nombre de los Candidatos')] AS candidate,
                 CASE WHEN regexp_full_match(vals[list_position(labels, 'Votos')], '[0-9]+')
                      THEN TRY_CAST(vals[list_position(labels, 'Votos')] AS BIGINT) END AS votes FROM cells),
hours AS (SELECT DISTINCT site, hour_start FROM used),
standing AS (SELECT h.site, h.hour_start, u.url, u.fetch_id FROM hours h JOIN used u ON u.site = h.site AND u.hour_start <= h.hour_start
             QUALIFY row_number() OVER (PARTITION BY h.site, h.hour_start, u.url ORDER BY u.fetched_at DESC, u.fetch_id DESC) = 1),
counted AS (SELECT site, hour_start, count(*) AS tables FROM standing GROUP BY ALL),
per AS (SELECT site, hour_start, candidate, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes FROM standing JOIN named USING (fetch_id)
        WHERE candidate NOT IN ('Válidamente Emitidos', 'Total Votación', 'Votos Nulos', 'Votos Blancos') GROUP BY ALL)
SELECT site, hour_start, candidate, votes,
       votes / nullif(sum(votes) OVER (PARTITION BY site, hour_start), 0) AS share, tables FROM per JOIN counted USING (site, hour_start)"""

"""Fetched documents: validity and the current document of every URL.

The *current document* of a URL is the body of its latest successful fetch whose body is valid
JSON, ordered by ``fetched_at`` and then ``fetch_id``. Error pages, cut-short bodies and failed
requests never replace a usable document, and a late-arriving older response never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.jsontext import json_valid

DOC_COLUMNS = ["url", "site", "election", "kind", "level", "code", "unit", "fetched_at", "fetch_id", "body"]


def usable_fetches(fetches: DataFrame) -> DataFrame:
    """Rows with status 'ok' and a body that is valid JSON."""
    return fetches.where((F.col("status") == "ok") & F.col("body").isNotNull() & json_valid("body"))


def current_documents(fetches: DataFrame, kind: str | None = None, elections: list[str] | None = None,
                      levels: list[str] | None = None, sites: list[str] | None = None,
                      url_contains: str | None = None) -> DataFrame:
    """One row per URL with a usable fetch: the latest such fetch's columns and body.

    Filters on kind, election, level and site are applied before the validity check, so they
    reach the Parquet scan and the JSON check only sees the rows a job needs. The choice is a
    single aggregation keyed by URL (partial aggregation before the shuffle).
    """
    df = fetches
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    if elections is not None:
        df = df.where(F.col("election").isin(elections))
    if levels is not None:
        df = df.where(F.col("level").isin(levels))
    if sites is not None:
        df = df.where(F.col("site").isin(sites))
    if url_contains is not None:
        df = df.where(F.col("url").contains(url_contains))
    usable = usable_fetches(df.select(*[c for c in DOC_COLUMNS if c != "url"], "url", "status"))
    latest = F.max_by(F.struct(*[c for c in DOC_COLUMNS if c != "url"]), F.struct("fetched_at", "fetch_id"))
    return usable.groupBy("url").agg(latest.alias("d")).select("url", "d.*")


def documented_urls(fetches: DataFrame, sites: list[str] | None = None, url_contains: str | None = None) -> DataFrame:
    """URLs that have a current document: those with at least one usable fetch.

    Only existence matters here, so this is a distinct list of URLs (a hash aggregation over one
    narrow column) instead of choosing each URL's latest document.
    """
    df = fetches
    if sites is not None:
        df = df.where(F.col("site").isin(sites))
    if url_contains is not None:
        df = df.where(F.col("url").contains(url_contains))
    return usable_fetches(df.select("url", "site", "status", "body")).select("url").distinct()


def site_origins(fetches: DataFrame) -> DataFrame:
    """Scheme and host of each site (``origin``) and the host alone, from the site's logged URLs.

    One row per site, so the result is as small as the number of sites; the aggregation reads
    only the ``site`` and ``url`` columns.
    """
    origin = F.regexp_extract("url", "^([A-Za-z]+://[^/]+)", 1)
    # grouping by (site, origin) first is a hash aggregation that leaves a handful of rows per
    # task; the per-site minimum then runs over those few rows only
    distinct = (fetches.select("site", origin.alias("origin")).where(F.col("origin") != "")
                .groupBy("site", "origin").agg(F.count(F.lit(1)).alias("n")))
    return (distinct.groupBy("site").agg(F.min("origin").alias("origin"))
            .withColumn("host", F.regexp_extract("origin", "://(.*)$", 1)))


def site_url(host: F.Column, path: F.Column) -> F.Column:
    """``https://{host}{path}``, the form of every request URL of a results site."""
    return F.concat(F.lit("https://"), host, path)


def attach_documents(nodes: DataFrame, docs: DataFrame, origins: DataFrame, path: F.Column,
                     how: str = "inner", doc_columns: tuple[str, ...] = ("body",)) -> DataFrame:
    """Pairs each node with the current document at ``https://{host}{path}`` of its site.

    The join key is the full URL, the key the current documents are already partitioned by,
    so only the node side is shuffled for the join.
    """
    keyed = nodes.join(origins.select("site", "host"), "site", "inner").withColumn(
        "url", site_url(F.col("host"), path)).drop("host")
    return keyed.join(docs.select("url", *doc_columns), "url", how)

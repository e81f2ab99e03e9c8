"""Saved pages of the older results site: table rows, grouped results and menu options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import apply_job_settings
from tallyframe.sources.htmldoc import html_select_options, html_table_rows
from tallyframe.sources.tables import result_pages as read_pages

PLACEHOLDER_SUFFIX = "..."


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per table row holding a ``td``: page_id, row_pos, cells."""
    return html_table_rows(pages.select("page_id", "html"))


def html_table_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every HTML table on the saved pages, as arrays of trimmed cell texts."""
    apply_job_settings(spark)
    return page_rows(read_pages(spark, data_dir))


def grouped_rows(rows: DataFrame) -> DataFrame:
    """Candidate rows with the heading above them.

    A row whose first cell starts with a digit is a candidate; any other non-empty first cell is
    a heading for the page's following candidates. The heading is carried forward by a window
    per page, so it never leaks to another page.
    """
    first = F.get(F.col("cells"), 0)
    kept = rows.where(F.coalesce(first, F.lit("")) != "")
    kept = kept.withColumn("is_candidate", first.rlike("^[0-9]"))
    w = Window.partitionBy("page_id").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = kept.withColumn("heading", F.last(F.when(~F.col("is_candidate"), first), ignorenulls=True).over(w))
    return tagged.where(F.col("is_candidate")).select("page_id", "row_pos", "heading", "cells")


def grouped_html_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved grouped result tables as one row per candidate with its list or coalition heading."""
    apply_job_settings(spark)
    return grouped_rows(page_rows(read_pages(spark, data_dir)))


def menu_options(pages: DataFrame) -> DataFrame:
    """Options of each non-empty menu, minus placeholders, appended to the page's label path."""
    opts = html_select_options(pages.select("page_id", "path", "html")).where(~F.col("label").endswith(PLACEHOLDER_SUFFIX))
    return opts.select("page_id", "select_pos", "option_pos", "label",
                       F.concat(F.col("path"), F.array(F.col("label"))).alias("path"))


def html_select_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu options of each saved page, as the inputs of the next menu step."""
    apply_job_settings(spark)
    return menu_options(read_pages(spark, data_dir))

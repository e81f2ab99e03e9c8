"""The raw input tables, read from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the fetch log, one row per HTTP request to a results site.
FETCH_COLUMNS = ["fetch_id", "site", "election", "kind", "level", "code", "unit", "url",
                 "status", "attempts", "error", "body", "fetched_at"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetches")


def assembly_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assembly_lists")


def assembly_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assembly_docs")


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_pages")


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_files")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_manifest")

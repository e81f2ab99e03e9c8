"""Writing and re-reading stored tables.

A job that stores its result reads it back from storage, so what callers see is what was
written and the lineage above the write is cut (no recomputation of fetches or parsing).
Writes never replace an existing path: a table is written to a new folder, and a stored table
that is refreshed gets a new version folder beside the old ones.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tallyframe.operators.files import data_files, read_record, write_record
from tallyframe.session import checkpoint_root, new_run_dir


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the table read back."""
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path).select(*df.columns)


def stored_in_run(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to a fresh run folder of ``job`` under the shared checkpoint folder."""
    return stored(spark, df, new_run_dir(spark, job) + "/table", partition_by=partition_by)


def kept_path(spark: SparkSession, source: str, name: str) -> str:
    """The lasting folder of the table ``name`` derived from ``source``, under the shared checkpoint folder.

    Every run on the same source gets the same folder, so a job continues where the last run
    stopped. New files may join the source. Once a file that was there before is gone or changed, the
    source counts as a new one, and the folder is a fresh one.
    """
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    root = f"{checkpoint_root(spark).removeprefix('file:')}/tallyframe-tables/{name}/{key}"
    there = data_files(spark, source)
    known = read_record(spark, f"{root}/sources") or {"start": 0, "files": {}}
    if known["files"] != there:
        replaced = any(there.get(f) != state for f, state in known["files"].items())
        known = {"start": known["start"] + replaced, "files": there}
        write_record(spark, f"{root}/sources", known)
    return f"{root}/start={known['start']}"


def write_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as a new version folder under ``root`` and returns that version read back."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return stored(spark, df, f"{root}/version={version}").select(*df.columns)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest completed version written by :func:`write_version` under ``root``, or None.

    Versions are found by listing ``root`` (any Hadoop file system); only folders whose write
    finished (a ``_SUCCESS`` marker) count, so an interrupted write never becomes current.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = [st.getPath().getName() for st in fs.listStatus(path)
            if st.isDirectory() and st.getPath().getName().startswith("version=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not done:
        return None
    return spark.read.parquet(f"{root}/{max(done)}")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


# Stands for null in CSV files; empty texts are "".
CSV_NULL = r"\N"


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with one header line and no index column.

    Every field is quoted, with inner quotes doubled, so separators, line breaks and leading or
    trailing spaces are kept. Every part file starts with the header line.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8").option("quoteAll", True)
     .option("quote", '"').option("escape", '"').option("nullValue", CSV_NULL).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads CSV written by :func:`write_csv` back with every column as text ('' and null kept apart)."""
    return (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(", ".join(f"`{c}` string" for c in columns)).csv(path))

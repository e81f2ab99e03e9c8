"""Files of an operator's own format in the shared work folder, reached from every executor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import new_run_dir


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run, under the shared checkpoint folder."""
    return new_run_dir(spark, job)


def open_folder(folder: str):
    """The pyarrow file system of ``folder`` (a path or a URI such as hdfs:// or s3://) and the path in it."""
    from pyarrow import fs

    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def replacing(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns an operator is about to add; case is ignored, as in Spark SQL."""
    added = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added])

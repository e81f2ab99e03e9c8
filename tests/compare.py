"""Multiset comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["fetches", "assembly_lists", "assembly_docs", "result_pages", "staged_files", "run_manifest"]


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None):
    """The DataFrame and the SQL give the same multiset of rows over the given columns."""
    cols, rows = duckdb_result(data_dir, sql)
    columns = columns or list(df.columns)
    missing = [c for c in columns if c not in cols]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [cols.index(c) for c in columns]
    expected = Counter(tuple(norm(r[i]) for i in idx) for r in rows)
    actual = Counter(spark_rows(df, columns))
    if expected != actual:
        extra = list((actual - expected).elements())[:5]
        lost = list((expected - actual).elements())[:5]
        raise AssertionError(f"{sum(actual.values())} rows vs {sum(expected.values())} expected\n"
                             f"only in Spark: {extra}\nonly in reference: {lost}")

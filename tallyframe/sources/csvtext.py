"""CSV text held in a column (files staged by an earlier run), split into header and records.

The text is read with the standard CSV rules: comma separator, double-quote quoting with
doubled quotes inside, quoted line breaks kept inside a field, nothing trimmed. Empty lines
are not records.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from typing import TextIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tallyframe.sources.records import streamed_rows

# Fields may be as long as the text that holds them; the module's own limit is 131,072 characters.
csv.field_size_limit(2**31 - 1)

PARSED = StructType([StructField("header", ArrayType(StringType())),
                     StructField("rows", ArrayType(ArrayType(StringType())))])


def header_and_records(text: TextIO) -> tuple[list[str], Iterator[list[str]]]:
    """The header of an open CSV text and its records, read as they are asked for; an empty text has an empty header."""
    lines = csv.reader(text, delimiter=",", quotechar='"', doublequote=True)
    return next(lines, []), filter(None, lines)


def split_csv(text):
    """(header, records) of a CSV text; an empty text gives an empty header and no records."""
    if text is None:
        return None
    header, records = header_and_records(io.StringIO(text, newline=""))
    return header, list(records)


@pandas_udf(PARSED)
def _split_udf(texts: pd.Series) -> pd.DataFrame:
    headers, rows = [], []
    for t in texts:
        parsed = split_csv(t)
        headers.append(None if parsed is None else parsed[0])
        rows.append(None if parsed is None else parsed[1])
    return pd.DataFrame({"header": headers, "rows": rows})


def csv_split(col: Column | str) -> Column:
    """struct<header: array<string>, rows: array<array<string>>> of a CSV text.

    For a few short texts; ``csv_rows`` reads a table of them.
    """
    return _split_udf(F.col(col) if isinstance(col, str) else col)


_HEADER = StructField("header", ArrayType(StringType()))


def csv_rows(files: DataFrame, text: str = "body") -> DataFrame:
    """header, record_pos and fields of every record of every text, beside the other columns of ``files``."""
    def rows(body):
        header, records = header_and_records(body or io.StringIO())
        return ((header, pos, fields) for pos, fields in enumerate(records))

    return streamed_rows(files, text, rows, StructType([_HEADER, StructField("record_pos", IntegerType()), StructField("fields", ArrayType(StringType()))]))


def csv_layouts(files: DataFrame, text: str = "body") -> DataFrame:
    """header and data_rows (the number of records) of every text, beside the other columns; null for a null text."""
    def layout(body):
        if body is None:
            return [(None, None)]
        header, records = header_and_records(body)
        return [(header, sum(1 for _ in records))]

    return streamed_rows(files, text, layout, StructType([_HEADER, StructField("data_rows", LongType())]))

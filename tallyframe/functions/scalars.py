"""Scalar column functions shared by the cleaning and reporting jobs (all JVM-side)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """A count written as plain digits, as bigint; anything else (blank, '1.234', '12,5') is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def parse_grouped_count(c: Column | str) -> Column:
    """Digits, optionally grouped in thousands by '.', as bigint ('3.084' is 3084); else null."""
    c = _col(c)
    grouped = c.rlike(r"^[0-9]+\z") | c.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+\z")
    return F.when(grouped, F.regexp_replace(c, r"\.", "").try_cast("bigint"))


def strip_space(c: Column | str) -> Column:
    """Leading and trailing white space removed (Unicode white space, no-break space included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_code(c: Column | str) -> Column:
    """A territory code (JSON number or quoted digits) as bigint, null when not an integer."""
    return F.trim(_col(c)).try_cast("bigint")


def table_type(c: Column | str) -> Column:
    """Polling-table type: the label's final upper-case 'V' or 'M', else '' (also for null)."""
    return F.coalesce(F.regexp_extract(_col(c), r"([VM])\z", 1), F.lit(""))


def region_number(c: Column | str) -> Column:
    """Region number: the region code modulo 100, so 3015 gives 15."""
    return F.pmod(_col(c), F.lit(100)).cast("bigint")


def label_column(label: str) -> str:
    """Column name for a published label: spaces become '_' and accents are dropped."""
    plain = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode("ascii")
    return plain.replace(" ", "_")


def member_full_name(nombres: Column | str, paterno: Column | str, materno: Column | str) -> Column:
    """'Paterno Materno, Nombres' as vote records write it; null when any part is null."""
    return F.concat(_col(paterno), F.lit(" "), _col(materno), F.lit(", "), _col(nombres))


def elected_flag(mark: Column | str) -> Column:
    """Elected when the mark is not the empty string; a null mark counts as elected."""
    return ~_col(mark).eqNullSafe(F.lit(""))


def _slug(text):
    if text is None:
        return None
    plain = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    kept = "".join(ch for ch in plain if ch.isalnum() or ch in "_-" or ch.isspace())
    kept = kept.lower().strip()
    out, in_run = [], False
    for ch in kept:
        if ch == "-" or ch.isspace():
            if not in_run:
                out.append("-")
            in_run = True
        else:
            out.append(ch)
            in_run = False
    return "".join(out)


@pandas_udf(StringType())
def _slug_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_slug, na_action="ignore").astype(object).where(texts.notna(), None)


def slugify(c: Column | str) -> Column:
    """Plain-ASCII slug of a label: NFKD, ASCII only, letters/digits/_/-/space, lower, hyphen runs."""
    return _slug_udf(_col(c))

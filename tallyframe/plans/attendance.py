"""Names typed from paper attendance sheets, matched to assembly members.

A typed name is compared with the ways in which a member's name is written: surnames or given names first, with or
without the second surname, with all given names, the first one or its initial. Only members that share the
beginning or end of a word with it are compared. Each session is then solved as a whole, so that no
member is given to two lines and the names are as close as possible in sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.assembly import _strip_accents, members_from
from tallyframe.session import apply_job_settings, materialize
from tallyframe.sources.tables import assembly_lists as read_lists, read_table

SESSION = ["committee_id", "session_date"]
# Names less alike than this (1: equal) are never matched.
LEAST_ALIKE = 0.7
# What a form without the second surname, and one with only an initial, lose against the full name.
SHORTER = 0.02
EDGE = 4


def plain_words(name: Column) -> Column:
    """The words of a name in lower case, without accents and punctuation."""
    letters = F.regexp_replace(F.lower(_strip_accents(name)), r"[^\p{L}\p{N}]+", " ")
    return F.filter(F.split(letters, " "), lambda w: w != "")


def word_edges(words: Column) -> Column:
    """First and last letters of every word; a slip of the pen leaves one of the two as it was."""
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, EDGE))),
                                     F.transform(words, lambda w: F.concat(F.right(w, F.lit(EDGE)), F.lit("$")))))


def written_forms(members: DataFrame) -> DataFrame:
    """``member_id``, its ``edges`` and its ``forms``: texts without spaces, each with what it loses."""
    named = members.select(F.col("ConvencionalId").alias("member_id"), plain_words(F.col("Nombres")).alias("given"),
                           F.array_join(plain_words(F.col("ApellidoPaterno")), "").alias("first"),
                           F.array_join(plain_words(F.coalesce("ApellidoMaterno", F.lit(""))), "").alias("second"),
                           word_edges(plain_words(F.concat_ws(" ", "Nombres", "ApellidoPaterno", "ApellidoMaterno"))).alias("edges"))
    forms = []
    for surname, without in ((F.concat("first", "second"), 0), (F.col("first"), 1)):
        for given, shorter in ((F.array_join("given", ""), 0), (F.get("given", 0), 1), (F.substring(F.get("given", 0), 1, 1), 2)):
            for text in (F.concat(surname, given), F.concat(given, surname)):
                forms.append(F.struct(text.alias("text"), F.lit(SHORTER * (without + shorter)).alias("loss")))
    return named.where("member_id is not null").select("member_id", "edges", F.filter(F.array(*forms), lambda f: f["text"].isNotNull()).alias("forms"))


def likeness(names: DataFrame, members: DataFrame) -> DataFrame:
    """How alike each distinct text in ``words`` and each member that shares a word's edge with it are."""
    forms = written_forms(members)
    keyed = names.select("words", F.explode(word_edges(F.col("words"))).alias("edge"))
    pairs = keyed.join(forms.select("member_id", F.explode("edges").alias("edge")), "edge").select("words", "member_id").distinct()
    text = F.array_join("words", "")
    alike = F.transform("forms", lambda f: 1 - F.levenshtein(text, f["text"]) / F.greatest(F.length(text), F.length(f["text"])) - f["loss"])
    return pairs.join(forms, "member_id").select("words", "member_id", F.array_max(alike).alias("alike")).where(F.col("alike") >= LEAST_ALIKE)


def assign(gain: np.ndarray) -> np.ndarray:
    """The column given to each row (-1: none) so that the gains add up to the most; a gain of 0 is no match.

    Rows are taken in one after the other, each by the cheapest chain of changes to the rows before it.
    """
    rows, columns = gain.shape
    cost = np.hstack([-gain, np.zeros((rows, rows))])  # a free column of its own for every row left out
    row_price, column_price = np.zeros(rows), np.zeros(columns + rows)
    owner = np.full(columns + rows, -1)
    for new in range(rows):
        least, came = np.full(columns + rows, np.inf), np.full(columns + rows, -1)
        done, row, at = np.zeros(columns + rows, dtype=bool), new, -1
        while True:
            reach = cost[row] - row_price[row] - column_price
            nearer = ~done & (reach < least)
            least[nearer], came[nearer] = reach[nearer], at
            open_columns = np.where(done, np.inf, least)
            at = int(open_columns.argmin())
            step = open_columns[at]
            row_price[new] += step
            row_price[owner[done]] += step
            column_price[done] -= step
            least[~done] -= step
            done[at] = True
            if owner[at] < 0:
                break
            row = owner[at]
        while at >= 0:
            before = came[at]
            owner[at] = owner[before] if before >= 0 else new
            at = before
    given = np.full(rows, -1)
    for column in np.flatnonzero(owner[:columns] >= 0):
        if gain[owner[column], column] > 0:
            given[owner[column]] = column
    return given


def _solve_session(pairs: pd.DataFrame) -> pd.DataFrame:
    lines, members = np.unique(pairs.line_id), np.unique(pairs.member_id)
    gain = np.zeros((len(lines), len(members)))
    gain[np.searchsorted(lines, pairs.line_id), np.searchsorted(members, pairs.member_id)] = pairs.alike
    given = assign(gain)
    return pd.DataFrame({"line_id": lines[given >= 0], "member_id": members[given[given >= 0]]})


def sheet_members(sheets: DataFrame, members: DataFrame) -> DataFrame:
    """Every line of the sheets with the member whose name was typed, or null.

    The ids that clerks noted take no part in the matching. Of a session's lines, each member needs only as many as there
    are members, the most alike ones: whichever others are given away, one of them is left. So a
    session's task stays small however many lines it has, and nothing is lost.
    """
    lines = materialize(sheets.select("line_id", *SESSION, "name", F.col("member_id").alias("noted_id"), plain_words(F.col("name")).alias("words")))
    typed = lines.where(F.size("words") > 0)
    alike = likeness(typed.select("words").distinct(), members)
    best = Window.partitionBy(*SESSION, "member_id").orderBy(F.desc("alike"), "line_id")
    pairs = typed.select("line_id", *SESSION, "words").join(alike, "words").withColumn("place", F.row_number().over(best))
    pairs = pairs.where(F.col("place") <= members.count()).select(*SESSION, "line_id", "member_id", "alike")
    found = pairs.groupBy(*SESSION).applyInPandas(_solve_session, "line_id bigint, member_id bigint")
    return lines.join(found, "line_id", "left").select("line_id", *SESSION, "name", "noted_id", "member_id")


def attendance_sheet_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all paper attendance sheets with the members whose names were typed."""
    apply_job_settings(spark)
    return sheet_members(read_table(spark, data_dir, "attendance_sheets"), members_from(read_lists(spark, data_dir)))

"""Tally documents: long-form flattening, label-named columns, counting boards and ballot trees.

A tally holds ``title`` (column labels), ``data`` (one object per option) and ``resumen``
(summary rows). Cells are matched to labels by *position* in each object's own key order, as
the publisher intends, so a row missing a key shifts its later values. All of it is JVM-side:
``from_json`` into maps (which keep key order), ``posexplode`` and array indexing. What the rows of a
document share is computed before they are exploded, so that no row carries the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.jsontext import BOARD_SCHEMA, TALLY_SCHEMA, parsed_json
from tallyframe.functions.scalars import elected_flag, label_column, parse_count
from tallyframe.operators.cleaning import NON_CANDIDATE_LABELS

ROW_TYPE = "array<map<string,string>>"
BOARD_FIELDS = ("cm", "nm", "c", "cc", "d", "dv", "nev", "nr", "r")


def _rows_of(section: str, arr: Column) -> Column:
    return F.transform(F.coalesce(arr, F.array().cast(ROW_TYPE)),
                       lambda r: F.struct(F.lit(section).alias("section"), r.alias("cells")))


def tally_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data entry, then per resumen entry, of every document.

    Adds ``row_pos`` (0-based over data then resumen), ``section``, ``labels`` (title values in
    key order) and ``values`` (the row's values in its own key order) to the ``keep`` columns.
    """
    t = parsed_json("body", TALLY_SCHEMA)
    parsed = docs.select(*keep, t.alias("t"))
    rows = F.concat(_rows_of("data", F.col("t.data")), _rows_of("resumen", F.col("t.resumen")))
    exploded = parsed.select(*keep, F.map_values("t.title").alias("labels"), rows.alias("rows")).select(
        *keep, "labels", F.posexplode("rows").alias("row_pos", "row"))
    return exploded.select(*keep, F.col("row_pos").cast("int").alias("row_pos"),
                           F.col("row.section").alias("section"), "labels",
                           F.map_values("row.cells").alias("values"))


def value_for_label(label: str, labels: str = "labels", values: str = "values") -> Column:
    """The row's value at the position of ``label`` in the title (first match); null if absent."""
    pos = F.array_position(F.col(labels), F.lit(label)).cast("int")
    return F.when(pos > 0, F.get(F.col(values), pos - 1))


def named_columns(rows: DataFrame, spec: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Turns positional rows into columns named after labels.

    ``spec`` lists (label, kind) pairs, kind 'text' or 'count' (digit strings as bigint). Column
    names are the labels with spaces as '_' and accents dropped.
    """
    cols = [F.col(c) for c in keep]
    for label, kind in spec:
        v = value_for_label(label)
        cols.append((parse_count(v) if kind == "count" else v).alias(label_column(label)))
    return rows.select(*cols)


def candidate_votes(body: str) -> Column:
    """The candidates of a presidential tally with their votes, as an array of (candidate, votes)."""
    tally = parsed_json(body, TALLY_SCHEMA)

    def rows(t: Column) -> Column:
        labels = F.map_values(t["title"])
        value = lambda cells, label: F.get(F.map_values(cells), F.nullif(F.array_position(labels, F.lit(label)), F.lit(0)).cast("int") - 1)
        empty = F.array().cast(ROW_TYPE)
        named = F.transform(F.concat(F.coalesce(t["data"], empty), F.coalesce(t["resumen"], empty)), lambda cells: F.struct(
            value(cells, "Nombre de los Candidatos").alias("candidate"), parse_count(value(cells, "Votos")).alias("votes")))
        return F.filter(named, lambda r: r["candidate"].isNotNull() & ~r["candidate"].isin(*NON_CANDIDATE_LABELS))

    return F.flatten(F.transform(F.array(tally), rows))  # the tally is parsed once for all its rows


def long_form(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row_pos, labelled col_pos): label and value; blank labels are dropped."""
    cells = rows.select(*keep, "section", "row_pos", "values",
                        F.posexplode("labels").alias("col_pos", "label"))
    return (cells.where(F.col("label") != "")
            .select(*keep, "section", "row_pos", F.col("col_pos").cast("int").alias("col_pos"), "label",
                    F.get(F.col("values"), F.col("col_pos").cast("int")).alias("value")))


def counting_board(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The nine counting-board fields of each document, as text (null when absent)."""
    board = parsed_json("body", BOARD_SCHEMA)["colegioEscrutador"]
    return docs.select(*keep, *[board[f].alias(f) for f in BOARD_FIELDS])


# Schemas of the ballot trees, read by key name: coalition -> sub-coalition or candidate -> candidate.
_LEAF = "struct<a:string, b:string, c:string, f:string>"
_MID = f"struct<a:string, b:string, c:string, f:string, sd:array<{_LEAF}>>"
COALITION_SCHEMA = f"struct<data:array<struct<a:string, sd:array<{_MID}>>>, resumen:array<struct<c:string>>>"
CANDIDATE_SCHEMA = f"struct<data:array<{_LEAF}>, resumen:array<struct<c:string>>>"



def _null_blank_rows(resumen: Column, row) -> Column:
    """The two added rows: null votes from resumen entry 1, blank votes from entry 2 (0-based)."""
    return F.array(row("Votos Nulos", F.get(resumen, 1)["c"]), row("Votos en Blancos", F.get(resumen, 2)["c"]))


def coalition_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per candidate of the coalition tree, then the null and blank vote rows.

    A depth-two entry with a null ``sd`` is itself a candidate (no sub-coalition); a non-null
    ``sd`` lists the candidates of a sub-coalition, and an empty one gives none. ``electo`` is
    true when the mark is not '' (a null mark counts as elected); the added rows have null
    coalition fields and electo.
    """
    t = parsed_json("body", COALITION_SCHEMA)

    def candidates(v):
        def per_entry(s):
            leaf = F.array(F.struct(v["a"].alias("pacto"), F.lit(None).cast("string").alias("subpacto"),
                                    s["b"].alias("partido"), s["a"].alias("nombre"), s["c"].alias("votos"),
                                    s["f"].alias("mark"), F.lit(False).alias("extra")))
            nested = F.transform(s["sd"], lambda d: F.struct(
                v["a"].alias("pacto"), s["a"].alias("subpacto"), d["b"].alias("partido"), d["a"].alias("nombre"),
                d["c"].alias("votos"), d["f"].alias("mark"), F.lit(False).alias("extra")))
            return F.when(s["sd"].isNull(), leaf).otherwise(nested)
        return F.flatten(F.transform(F.coalesce(v["sd"], F.array().cast(f"array<{_MID}>")), per_entry))

    def added(name, votes):
        return F.struct(F.lit(None).cast("string").alias("pacto"), F.lit(None).cast("string").alias("subpacto"),
                        F.lit(None).cast("string").alias("partido"), F.lit(name).alias("nombre"),
                        votes.alias("votos"), F.lit(None).cast("string").alias("mark"), F.lit(True).alias("extra"))

    data = F.coalesce(t["data"], F.array().cast(f"array<struct<a:string, sd:array<{_MID}>>>"))
    tree = F.flatten(F.transform(data, candidates))
    rows = F.concat(tree, _null_blank_rows(t["resumen"], added))
    board = parsed_json("body", BOARD_SCHEMA)["colegioEscrutador"]
    out = docs.select(*keep, board.alias("board"), rows.alias("rows")).select(*keep, "board", F.explode("rows").alias("r"))
    return out.select(*keep, *[F.col("board")[f].alias(f) for f in BOARD_FIELDS],
                      "r.pacto", "r.subpacto", "r.partido", "r.nombre",
                      parse_count("r.votos").alias("votos"),
                      F.when(~F.col("r.extra"), elected_flag("r.mark")).alias("electo"))


def candidate_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Older presidential form: one row per data entry (a, b, c, f by key name) plus the null and
    blank vote rows, with the counting-board fields."""
    t = parsed_json("body", CANDIDATE_SCHEMA)

    def entry(s):
        return F.struct(s["a"].alias("candidato"), s["b"].alias("b"), s["c"].alias("votos"),
                        s["f"].alias("mark"), F.lit(False).alias("extra"))

    def added(name, votes):
        return F.struct(F.lit(name).alias("candidato"), F.lit(None).cast("string").alias("b"), votes.alias("votos"),
                        F.lit(None).cast("string").alias("mark"), F.lit(True).alias("extra"))

    data = F.coalesce(t["data"], F.array().cast(f"array<{_LEAF}>"))
    rows = F.concat(F.transform(data, entry), _null_blank_rows(t["resumen"], added))
    board = parsed_json("body", BOARD_SCHEMA)["colegioEscrutador"]
    out = docs.select(*keep, board.alias("board"), rows.alias("rows")).select(*keep, "board", F.explode("rows").alias("r"))
    return out.select(*keep, *[F.col("board")[f].alias(f) for f in BOARD_FIELDS],
                      "r.candidato", "r.b", parse_count("r.votos").alias("votos"),
                      F.when(~F.col("r.extra"), elected_flag("r.mark")).alias("electo"))

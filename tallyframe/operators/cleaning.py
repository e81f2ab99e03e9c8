"""Cleaning of flattened results and turnout, driven by an election profile."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.scalars import label_column, region_number, table_type

# Summary rows of a results tally that are not ballot options.
RESULT_TOTAL_LABELS = ("Válidamente Emitidos", "Total Votación")
# The summary row of a turnout tally.
TURNOUT_TOTAL_LABEL = "TOTAL"
# Summary labels excluded when only candidates are wanted.
NON_CANDIDATE_LABELS = ("Válidamente Emitidos", "Total Votación", "Votos Nulos", "Votos Blancos")


@dataclass(frozen=True)
class ElectionProfile:
    """What varies between election types: where tallies live and how their rows are cleaned."""

    name: str
    tally_level: str                    # level whose nodes carry the tally documents
    labels: tuple[tuple[str, str], ...]  # (label, 'text' | 'count') columns taken from the title
    row_label: str                      # label naming the row (option or polling table)
    total_labels: tuple[str, ...]       # row labels dropped as totals
    type_source: str                    # column whose final V/M gives the table type


PRESIDENTIAL = ElectionProfile(
    name="elecciones_presidente", tally_level="mesas",
    labels=(("Nombre de los Candidatos", "text"), ("Partido", "text"), ("Votos", "count"),
            ("Porcentaje", "text"), ("Electo", "text")),
    row_label="Nombre de los Candidatos", total_labels=RESULT_TOTAL_LABELS, type_source="mesas_d")

TURNOUT = ElectionProfile(
    name="participacion", tally_level="locales",
    labels=(("Mesa", "text"), ("Total Electores", "count"), ("Votantes", "count"), ("Participación", "text")),
    row_label="Mesa", total_labels=(TURNOUT_TOTAL_LABEL,), type_source="Mesa")


def drop_label_rows(df: DataFrame, column: str, labels: tuple[str, ...]) -> DataFrame:
    """Drops rows whose ``column`` is exactly one of ``labels``; null labels are kept."""
    return df.where(~F.coalesce(F.col(column).isin(*labels), F.lit(False)))


def clean_rows(df: DataFrame, profile: ElectionProfile) -> DataFrame:
    """Totals dropped, then ``tipo_mesa`` and ``reg_cod`` added."""
    out = drop_label_rows(df, label_column(profile.row_label), profile.total_labels)
    return (out.withColumn("tipo_mesa", table_type(profile.type_source))
            .withColumn("reg_cod", region_number("regiones_c")))


def candidates_only(df: DataFrame, column: str = "Nombre_de_los_Candidatos") -> DataFrame:
    """Rows naming a candidate: not null and not one of the summary labels."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*NON_CANDIDATE_LABELS))

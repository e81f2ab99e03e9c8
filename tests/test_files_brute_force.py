"""Staged CSV and saved-page jobs against brute-force versions written here over the real rows."""

from __future__ import annotations

import csv
import io
import os
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from tallyframe.plans import markup, staging

PATH = [f"{lvl}_{s}" for lvl in ("regiones", "circ_senatorial", "distritos", "comunas", "circ_electoral", "locales",
                                 "mesas") for s in ("c", "d")]


def count(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]+", text) or re.fullmatch(r"[0-9]{1,3}(\.[0-9]{3})+", text):
        return int(text.replace(".", ""))
    return None


def test_gather_staged_results_brute_force(spark, folder):
    files = pd.read_parquet(os.path.join(folder, "staged_files.parquet"))
    expected = []
    for f in files.itertuples(index=False):
        records = list(csv.reader(io.StringIO(f.body, newline="")))
        if not records:
            continue
        header = records[0]
        for rec in records[1:]:
            if not rec:
                continue
            by_name = {}
            for h, v in zip(header, rec):
                if h.strip() and h not in by_name:
                    by_name[h] = v
            name = by_name.get("Nombre de los Candidatos")
            if name in ("Válidamente Emitidos", "Total Votación"):
                continue
            row = [f.path]
            for c in PATH:
                v = by_name.get(c)
                row.append(count(v) if c.endswith("_c") else v)
            mesa = by_name.get("mesas_d")
            regiones = count(by_name.get("regiones_c"))
            row += [name, by_name.get("Partido"), count(by_name.get("Votos")), by_name.get("Porcentaje"),
                    by_name.get("Electo"), (mesa[-1] if mesa and mesa[-1] in "VM" else ""),
                    None if regiones is None else regiones % 100]
            expected.append(tuple(row))
    got = [tuple(r) for r in staging.gather_staged_results(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


class Rows(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell = [], None, None

    def end_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def end_row(self):
        self.end_cell()
        if self.row:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.end_row()
            self.row = []
        elif tag in ("td", "th"):
            self.end_cell()
            self.cell = [] if tag == "td" and self.row is not None else None
        elif tag == "br" and self.cell is not None:
            self.cell.append(" ")
        elif tag == "table":
            self.end_row()

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.end_cell()
        elif tag in ("tr", "table"):
            self.end_row()

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def test_grouped_results_brute_force(spark, folder):
    pages = pd.read_parquet(os.path.join(folder, "result_pages.parquet"))
    expected = []
    for p in pages.itertuples(index=False):
        parser = Rows()
        parser.feed(p.html)
        parser.close()
        parser.end_row()
        heading = None
        for pos, cells in enumerate(parser.rows):
            if cells[0] == "":
                continue
            if cells[0][0] in "0123456789":
                expected.append((p.page_id, pos, heading, tuple(cells)))
            else:
                heading = cells[0]
    got = [(r.page_id, r.row_pos, r.heading, tuple(r.cells)) for r in markup.grouped_html_results(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)

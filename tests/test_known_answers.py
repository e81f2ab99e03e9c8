"""Assembly lists, attendance pages, staged files and projections with results written by hand.

All documents, names and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.functions.jsontext import json_canonical, numbers_as_text, unmarked_numbers
from tallyframe.plans.analysis import projected_shares
from tallyframe.plans.assembly import (ATTENDANCE_COLUMNS, committee_records, committees_from, list_changes, sessions_from)
from tallyframe.plans.staging import files_without_manifest

T = dt.datetime(2026, 3, 1)


def _lists(spark, rows):
    schema = "list_id bigint, list_name string, url string, fetched_at timestamp, body string"
    return spark.createDataFrame([(i, name, "u", T + dt.timedelta(days=day), body) for i, name, day, body in rows], schema)


def test_current_committees_and_sessions(spark):
    committee = "<c><ComisionID>{}</ComisionID><Nombre>{}</Nombre></c>"
    lists = _lists(spark, [
        (1, "committees", 0, "<r>" + committee.format(1, "Old") + "</r>"),
        (2, "committees", 2, "<r xmlns='urn:x'>" + committee.format(1, "Rules &amp; Ethics") + committee.format(" 2 ", "") + "</r>"),
        (3, "committees", 3, "<r/>"), (4, "committees", 4, "<r><c>"),
        (5, "sessions", 1, "<r><s><SesionID>9</SesionID><Fecha>2026-02-03</Fecha><Tipo>Pleno</Tipo></s>"
                           "<s><SesionID>x</SesionID><Fecha>2026-02-30</Fecha><Nombre>N</Nombre></s></r>")])
    assert sorted(tuple(r) for r in committees_from(lists).collect()) == [(1, "Rules & Ethics"), (2, "")]
    assert sorted((tuple(r) for r in sessions_from(lists).collect()), key=str) == sorted(
        [(9, dt.date(2026, 2, 3), "Pleno", None), (None, None, None, "N")], key=str)


def test_member_changes_between_lists(spark):
    def members(*rows):
        return "<r>" + "".join(f"<m><ConvencionalId>{i}</ConvencionalId><Nombres>{n}</Nombres><ApellidoPaterno>{p}</ApellidoPaterno>"
                               + (f"<ApellidoMaterno>{m}</ApellidoMaterno>" if m else "") + "</m>" for i, n, p, m in rows) + "</r>"

    lists = _lists(spark, [(7, "members", 0, members((1, "Ana", "Paz", "Soto"), (2, "Leo", "Rey", "Gil"), (3, "Eva", "Sol", None))),
                           (5, "members", 1, "<r/>"), (6, "members", 2, members((1, "Ana", "Paz", "Soto"), (3, "Eva", "Sol", "Luz"), (4, "Ian", "Mar", "Cid")))])
    assert sorted(tuple(r) for r in list_changes(lists).select("from_list_id", "to_list_id", "member_id", "change", "old_name", "new_name").collect()) == [
        (7, 6, 2, "removed", "Rey Gil, Leo", None), (7, 6, 3, "changed", None, "Sol Luz, Eva"), (7, 6, 4, "added", None, "Mar Cid, Ian")]


def test_attendance_of_listed_committees(spark):
    person = "<Asistente><ConvencionalId>{}</ConvencionalId><Nombre>{}</Nombre><Estado>{}</Estado></Asistente>"
    page = ("<Asistencias xmlns='urn:y'><Sesion><Id>5</Id><Fecha>2026-01-02</Fecha><Tipo>Ordinaria</Tipo><Asistentes>"
            + person.format(1, "PAZ  SOTO, Ana", "Presente") + "<Asistente><ConvencionalId>x</ConvencionalId><Estado/></Asistente></Asistentes></Sesion>"
            "<Sesion><Id>6</Id><Asistentes/></Sesion></Asistencias>")
    rows = [(1, "attendance", 10, "ok", page), (2, "attendance", 11, "ok", page), (3, "votes", 10, "ok", page), (4, "attendance", 10, "error", page),
            (5, "attendance", 10, "ok", "<Asistencias/>"), (6, "attendance", 10, "ok", "<Asistencias>"), (7, "attendance", 10, "ok", None)]
    docs = spark.createDataFrame([(i, f, c, "u", s, T, b) for i, f, c, s, b in rows],
                                 "doc_id bigint, feed string, committee_id bigint, url string, status string, fetched_at timestamp, body string")
    committees = spark.createDataFrame([(10, "A"), (10, "A again"), (12, "B")], "ComisionID bigint, Nombre string")
    found = [tuple(r) for r in committee_records(docs, committees, "attendance", ATTENDANCE_COLUMNS).collect()]
    assert sorted(found, key=str) == sorted([(10, 5, "2026-01-02", "Ordinaria", 1, "PAZ  SOTO, Ana", "Presente"),
                                             (10, 5, "2026-01-02", "Ordinaria", None, None, ""), (10, 6, None, None, None, None, None)], key=str)


def test_staged_files_nobody_recorded(spark):
    header = "circ_electoral_c,Votos\n"
    files = spark.createDataFrame([("a", T, header + "1,5\n1,6\n"), ("b", T, header + "2,5\n"), ("c", T, header), ("d", T, header + "3,1\n")],
                                  "path string, written_at timestamp, body string")
    manifest = spark.createDataFrame([(1, "done"), (2, "running"), (2, "failed"), (None, "done")], "unit bigint, status string")
    assert sorted((tuple(r) for r in files_without_manifest(files, manifest).select("path", "unit").collect())) == [("b", 2), ("c", None), ("d", 3)]


def test_projection_weighs_regions_by_their_tables(spark):
    # region 1 has four listed tables and region 2 one; by the middle of the count, one table of each is in
    listed = spark.createDataFrame([("pv", 1, m) for m in (1, 2, 3, 4)] + [("pv", 2, 5)], "site string, regiones_c bigint, mesas_c bigint")
    first = spark.createDataFrame([("pv", m, T + dt.timedelta(minutes=i)) for i, m in enumerate([1, 5, 2, 3])], "site string, mesas_c bigint, first_at timestamp")
    results = spark.createDataFrame([("pv", 1, 1, "A", 30), ("pv", 1, 1, "B", 10), ("pv", 2, 5, "A", 10), ("pv", 2, 5, "B", 30), ("pv", 1, 1, "Votos Nulos", 9),
                                     ("pv", 1, 2, "B", 99)], "site string, regiones_c bigint, mesas_c bigint, Nombre_de_los_Candidatos string, Votos bigint")
    found = {r.candidate: r for r in projected_shares(results, first, listed).collect()}
    assert {c: r.share_reported for c, r in found.items()} == {"A": 0.5, "B": 0.5}
    assert found["A"].share_projected == pytest.approx((4 * 0.75 + 0.25) / 5)
    assert (found["A"].reported_tables, found["A"].listed_tables) == (2, 5)


def test_numbers_keep_their_digits(spark):
    texts = ['{"a":1.10,"b":"1.10","c":[12345678901234567890]}', '{"a":"x"}', "7.0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(unmarked_numbers(numbers_as_text("t")), json_canonical("t")).collect()
    assert [r[0] for r in rows] == texts
    assert rows[0][1] != rows[1][1] and rows[2][1] == spark.range(1).selectExpr("'7' t").select(json_canonical("t")).first()[0]

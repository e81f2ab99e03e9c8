"""JSON validity, current documents and positional tally flattening on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tallyframe.functions.jsontext import json_canonical, json_top_type, json_valid
from tallyframe.operators.cleaning import PRESIDENTIAL, clean_rows
from tallyframe.operators.documents import current_documents
from tallyframe.operators.tallies import coalition_rows, long_form, named_columns, tally_rows
from tallyframe.sources.tables import FETCH_COLUMNS

FETCH_SCHEMA = ("fetch_id bigint, site string, election string, kind string, level string, code string, unit bigint, "
                "url string, status string, attempts int, error string, body string, fetched_at timestamp")


def fetch_rows(spark, rows):
    base = dict(site="pv", election="elecciones_presidente", kind="computo", level="mesas", code="1", unit=7001,
                status="ok", attempts=1, error=None)
    full = []
    for r in rows:
        d = dict(base, **r)
        full.append(tuple(d[c] for c in FETCH_COLUMNS))
    return spark.createDataFrame(full, FETCH_SCHEMA)


def strict_type(text):
    """Reference decoder: the standard library's strict JSON parser (NaN and Infinity refused)."""
    if text is None:
        return None

    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    return {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number",
            type(None): "null"}[type(value)]


CASES = ['{"a":1}', ' [1, 2] ', '"x\\u00e9"', "null", "1e5", "-0", "true", "false", '{"a":1,"a":2}', "[]",
         '\t[\r\n1\n]\r', '"t"', '"n"', "[1e400]", '"\\ud800"',
         '{"a":1} x', '{"a":1}] x', '{"a":1} ]', '[1] [2]', '[1],[2]', '1, 2', '{"a":1', "NaN", "Infinity", "01", "[1,]",
         "[1,,2]", "<html>Error</html>", "", " ", "{'a':1}", "{a:1}", "/*c*/1", '"abc', '"\\x"', "1.", ".5", "+1",
         "tru", '{"a":"x\ty"}', "\ufeff{}", '"x"]', '[1]\n,0]', '{"a":[1,{"b":null}]} ,0]', None]


def test_validity_and_type_match_strict_decoder(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "i int, v string")
    got = {r.i: (r.valid, r.t) for r in df.select("i", json_valid("v").alias("valid"), json_top_type("v").alias("t")).collect()}
    for i, text in enumerate(CASES):
        expected = strict_type(text)
        assert got[i] == (expected is not None, expected), text


def test_canonical_form_ignores_spacing_and_escapes_but_not_order(spark):
    pairs = [('{"a": "\\u00e9", "b":[1, 2]}', '{"a":"é","b":[1,2]}', True),
             ('{"a":"\\/x"}', '{"a":"/x"}', True),
             ('{"a":1,"b":2}', '{"b":2,"a":1}', False),
             ("[1,2]", "[2,1]", False),
             ('"true"', "true", False),
             ('{"a":1,"a":2}', '{"a":2}', False)]
    df = spark.createDataFrame(pairs, "x string, y string, same boolean")
    for r in df.select((json_canonical("x") == json_canonical("y")).alias("eq"), "same", "x").collect():
        assert r.eq == r.same, r.x
    assert df.select(json_canonical(F.lit("{oops")).alias("c")).first().c is None


def test_current_document_is_latest_usable_fetch(spark):
    # fetch rows made up for the test, with error pages and a cut-short body among them
    t0 = dt.datetime(2026, 4, 19, 18, 0, 0)
    rows = [
        dict(fetch_id=1, url="u1", body='{"v":1}', fetched_at=t0),
        dict(fetch_id=2, url="u1", body='{"v":2}', fetched_at=t0 + dt.timedelta(minutes=5)),
        # later but unusable: an error page and a cut-short body never replace a document
        dict(fetch_id=3, url="u1", body="<html>busy</html>", fetched_at=t0 + dt.timedelta(minutes=9)),
        dict(fetch_id=4, url="u1", body='{"v":', fetched_at=t0 + dt.timedelta(minutes=9)),
        dict(fetch_id=5, url="u1", status="error", body=None, error="timeout", fetched_at=t0 + dt.timedelta(hours=1)),
        # same time: the larger fetch_id wins
        dict(fetch_id=7, url="u2", body='{"v":"b"}', fetched_at=t0),
        dict(fetch_id=6, url="u2", body='{"v":"a"}', fetched_at=t0),
        dict(fetch_id=8, url="u3", status="error", body=None, fetched_at=t0),
    ]
    got = {r.url: r.fetch_id for r in current_documents(fetch_rows(spark, rows)).collect()}
    assert got == {"u1": 2, "u2": 7}


def _tally(title, data, resumen):
    return json.dumps({"title": title, "data": data, "resumen": resumen}, ensure_ascii=False)


def test_values_follow_title_by_position(spark):
    # a tally document made up for the test
    # keys out of alphabetical order, a blank label, and a row with a missing key (shifts values)
    title = {"z": "Nombre de los Candidatos", "b": "", "a": "Votos"}
    body = _tally(title, [{"z": "CANDIDATO A", "b": None, "a": "12"}, {"x": "CANDIDATO B", "y": "8"}],
                  [{"z": "Válidamente Emitidos", "b": "", "a": "20"}, {"z": "Votos Nulos", "b": "", "a": "2"},
                   {"z": "Total Votación", "b": "", "a": "23"}])
    docs = spark.createDataFrame([("u", body)], "url string, body string")
    rows = tally_rows(docs, ["url"])
    long = {(r.row_pos, r.col_pos): (r.label, r.value) for r in long_form(rows, ["url"]).collect()}
    assert long[(0, 0)] == ("Nombre de los Candidatos", "CANDIDATO A")
    assert long[(0, 2)] == ("Votos", "12")
    assert (0, 1) not in long
    assert long[(1, 2)] == ("Votos", None)
    assert long[(1, 0)] == ("Nombre de los Candidatos", "CANDIDATO B")
    named = named_columns(rows, list(PRESIDENTIAL.labels), ["url"])
    assert sorted((r.Nombre_de_los_Candidatos, r.Votos) for r in named.collect()) == [
        ("CANDIDATO A", 12), ("CANDIDATO B", None), ("Total Votación", 23), ("Votos Nulos", 2),
        ("Válidamente Emitidos", 20)]


def test_cleaning_keeps_null_labels_and_unaccented_totals(spark):
    # result rows made up for the test
    rows = spark.createDataFrame(
        [("Válidamente Emitidos", "12V", 3015), ("Total Votación", "3M-4V", 3015), ("Total Votacion", "7", 3001),
         (None, "5v", 3002), ("CANDIDATO", None, 3100)],
        "Nombre_de_los_Candidatos string, mesas_d string, regiones_c bigint")
    out = clean_rows(rows, PRESIDENTIAL).collect()
    assert sorted((r.Nombre_de_los_Candidatos or "", r.tipo_mesa, r.reg_cod) for r in out) == [
        ("", "", 2), ("CANDIDATO", "", 0), ("Total Votacion", "", 1)]
    types = clean_rows(spark.createDataFrame([("x", m, 1) for m in ["12V", "3M-4V", "7", "5v", "4M"]],
                                             "Nombre_de_los_Candidatos string, mesas_d string, regiones_c bigint"),
                       PRESIDENTIAL)
    assert sorted(r.tipo_mesa for r in types.collect()) == ["", "", "M", "V", "V"]


def test_coalition_tree_null_and_empty_sub_lists(spark):
    # a coalition tally made up for the test
    body = json.dumps({
        "data": [{"a": "PACTO A", "sd": [
            {"a": "SUB 1", "b": "", "c": "9", "f": "", "sd": [{"a": "ANA", "b": "P1", "c": "5", "f": "*"},
                                                              {"a": "LUZ", "b": "P2", "c": "4", "f": ""}]},
            {"a": "SOLO", "b": "IND", "c": "3", "f": None, "sd": None},
            {"a": "SUB 2", "b": "", "c": "0", "f": "", "sd": []}]}],
        "resumen": [{"c": "12"}, {"c": "1"}],
        "colegioEscrutador": {"cm": "1", "nm": "Mesa 1", "nev": 0}})
    docs = spark.createDataFrame([(1, body)], "mesas_c bigint, body string")
    out = [(r.pacto, r.subpacto, r.nombre, r.votos, r.electo, r.nev) for r in coalition_rows(docs, ["mesas_c"]).collect()]
    assert out == [("PACTO A", "SUB 1", "ANA", 5, True, "0"), ("PACTO A", "SUB 1", "LUZ", 4, False, "0"),
                   ("PACTO A", None, "SOLO", 3, True, "0"), (None, None, "Votos Nulos", 1, None, "0"),
                   (None, None, "Votos en Blancos", None, None, "0")]

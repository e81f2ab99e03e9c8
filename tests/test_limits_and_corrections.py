"""Very long and deeply nested inputs, and hand-made cases of the analysis jobs. All rows are made up."""

import datetime as dt

import pytest

from tallyframe.functions.jsontext import json_canonical
from tallyframe.functions.jsontext import json_valid
from tallyframe.operators.storage import read_if_exists
from tallyframe.plans import analysis, assembly, fetchlog, storage
from tallyframe.sources.csvtext import csv_split
from tallyframe.sources.xmldoc import xml_leaf_records


def test_json_text_of_21_million_characters(spark):
    body = spark.range(1).selectExpr("concat('[\"', repeat('a', 21000000), '\"]') AS body")
    assert body.select(json_valid("body")).first()[0]


def test_xml_nested_1500_levels(spark):
    text = "<r>" + "<a><n>1</n>" * 1500 + "<b>x</b>" + "</a>" * 1500 + "</r>"
    rows = spark.createDataFrame([(text,)], "body string").select(xml_leaf_records("body").alias("r")).first().r
    assert [(r.pos, r.tag, r.fields) for r in rows] == [(0, "a", {"n": "1", "b": "x"})]


def test_csv_field_of_200000_characters(spark):
    parsed = spark.createDataFrame([("a,b\n" + "x" * 200_000 + ",1\n",)], "body string").select(csv_split("body").alias("c")).first().c
    assert parsed.header == ["a", "b"] and [len(v) for v in parsed.rows[0]] == [200_000, 1]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_exists(spark, str(tmp_path / "broken"))


@pytest.mark.parametrize("labelled", [True, False])
def test_every_name_gets_a_row_in_the_fuzzy_match(spark, labelled):
    members = spark.createDataFrame([(1, "Soto Rey, Ana"), (2, "Vera Paz, Luis"), (3, "Ли, О")], "ConvencionalId bigint, Nombre string")
    names = ["Soto Rey, Ana", "SOTO REY ANA", "Vera Paz Luis", "Vera, Luis", "Nobody Else", "Ли О", "王"]
    known = [1, 1, 2, 2, None, None, None] if labelled else [None] * 7
    records = spark.createDataFrame(list(zip(names, known)), "Nombre string, ConvencionalId bigint")
    matches, _ = assembly.fuzzy_matches(records, members, holdout_fraction=0.0)
    rows = {r.voter_name: r.member_id for r in matches.collect()}
    assert set(rows) == set(names) and rows["Nobody Else"] is None and rows["王"] is None
    assert rows["Ли О"] == (3 if labelled else None)


RESULT = ("site string, regiones_c bigint, circ_senatorial_c bigint, distritos_c bigint, comunas_c bigint, circ_electoral_c bigint,"
          " locales_c bigint, mesas_c bigint, mesas_d string, Nombre_de_los_Candidatos string, Votos bigint")


def test_a_missing_candidate_counts_in_the_distance(spark):
    row = lambda mesa, name, votes: ("pv", 1, 1, 1, 1, 10, 100, mesa, str(mesa), name, votes)
    results = spark.createDataFrame([row(1, "A", 10), row(1, "B", None), row(2, "A", 5), row(2, "B", 5)], RESULT)
    found = {r.mesas_c: r.precinct_distance for r in analysis.anomalies(results).collect()}
    assert found == {1: pytest.approx(0.25), 2: pytest.approx(0.25)}


def test_a_table_under_two_precincts_keeps_its_total(spark):
    row = lambda precinct, name: ("pv", 1, 1, 1, 1, precinct, 100, 1, "1", name, 10)
    results = spark.createDataFrame([row(p, n) for p in (10, 11) for n in "AB"], RESULT)
    assert [(r.votes, r.precinct_distance) for r in analysis.anomalies(results).collect()] == [(20, 0.0), (20, 0.0)]


def test_a_place_on_two_paths_counts_once(spark):
    results = spark.createDataFrame([("pv", 1, 1, 1, commune, 10, 100, 1, "1", name, 50) for commune in (5, 6) for name in "AB"], RESULT)
    turnout = spark.createDataFrame([("pv", 10, 100, "1", 100)] * 2, "site string, circ_electoral_c bigint, locales_c bigint, Mesa string, Votantes bigint")
    row = analysis.place_reconciliation(results, turnout).first()
    assert (row.votes_counted, row.voters_recorded, row.difference) == (100, 100, 0)


def test_copies_that_differ_in_microseconds_are_not_identical(spark):
    at = dt.datetime(2021, 1, 1, 0, 0, 0, 1)
    rows = [(1, "u", at), (1, "u", at.replace(microsecond=2)), (2, "u", at), (2, "u", at)]
    found = fetchlog.duplicate_fetches(spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp")).collect()
    assert {r.fetch_id: r.identical for r in found} == {1: False, 2: True}


def test_manifest_entries_start_before_they_finish(spark, tmp_path):
    rows = spark.createDataFrame([("e", 1, "u", 5)], "election string, unit bigint, url string, v bigint")
    storage.write_partitions(spark, rows, str(tmp_path))
    entry = storage.read_manifest(spark, str(tmp_path)).first()
    assert entry.started_at < entry.finished_at


def test_missing_committee_pages(spark):
    committees = spark.createDataFrame([(1,), (2,), (None,)], "ComisionID bigint")
    docs = spark.createDataFrame([
        (1, "votes", "v1", "error", None), (1, "votes", "v1", "ok", "<a/>"), (1, "votes", "v2", "ok", "<cut"), (1, "votes", "v2", "error", None),
        (1, "attendance", "a1", "ok", "<a/>"), (3, "votes", "v3", "error", None), (2, "votes", "v4", "error", "<a/>")],
        "committee_id bigint, feed string, url string, status string, body string")
    found = {(r.committee_id, r.feed, r.url.rsplit("/", 1)[-1], r.reason) for r in assembly.missing_pages(docs, committees).collect()}
    assert found == {(1, "votes", "v2", "failed"), (2, "votes", "v4", "failed"), (2, "attendance", "getAttendanceByCommittee?prmComisionID=2", "new")}


def test_json_values_differ_when_any_digit_differs(spark):
    long_text = '["' + 'x\\"1' * 1_000_000 + '", 1]'
    texts = ["[0.12345678901234567891]", "[0.12345678901234567892]", "[1.50]", "[ 1.5 ]", "[1.0]", "[1]", "[105]", '["1"]',
             long_text]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    c = [r.c for r in frame.select("i", json_canonical("t").alias("c")).orderBy("i").collect()]
    assert c[0] != c[1] and c[2] == c[3] and c[4] == c[5] and len(set(c)) == 7 and c[8] is not None

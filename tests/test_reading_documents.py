"""Documents are read one at a time into small batches of rows. All rows are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import analysis, assembly, markup, parties, positions, staging
from tallyframe.sources import csvtext, records

DOCS = "doc_id bigint, feed string, committee_id bigint, url string, status string, body string, fetched_at timestamp"
COMMITTEES = "ComisionID bigint, Nombre string"
MEMBERS = "ConvencionalId bigint, Nombre string"
FILES = "path string, body string, written_at timestamp"
FETCHES = "fetch_id bigint, site string, body string, fetched_at timestamp"
PAGES = "page_id bigint, url string, path array<string>, html string, fetched_at timestamp"

JOBS = {
    "committee_votes": lambda t: assembly.committee_records(t(DOCS), t(COMMITTEES), "votes", assembly.VOTE_COLUMNS),
    "member_positions": lambda t: assembly.options_cast(t(DOCS)),
    "flatten_xml": lambda t: assembly.flattened_pages(t(DOCS)),
    "member_vote_summary": lambda t: assembly.member_votes(t(DOCS), t(MEMBERS)),
    "resume_staged_run": lambda t: staging.typed_records(t(FILES)),
    "fuzzy_member_match": lambda t: assembly.committee_records(t(DOCS), t(COMMITTEES), "votes", assembly.VOTE_COLUMNS).select("Nombre").union(
        assembly.committee_records(t(DOCS), t(COMMITTEES), "attendance", assembly.ATTENDANCE_COLUMNS).select("Nombre")),
    "staged_vs_fetched_results": lambda t: staging.gathered(t(FILES)),
    "member_vote_agreement": lambda t: assembly.options_cast(t(DOCS)).groupBy("committee_id", "vote_id").count(),
    "committee_attendance": lambda t: assembly.committee_records(t(DOCS), t(COMMITTEES), "attendance", assembly.ATTENDANCE_COLUMNS),
    "html_select_options": lambda t: markup.menu_options(t(PAGES)),
    "attendance_rate_by_member": lambda t: assembly.attendance_rates(t(DOCS)),
    "party_votes_across_elections": lambda t: parties.page_party_votes(t(PAGES)),
}


@pytest.mark.parametrize("job", JOBS)
def test_no_task_gathers_the_records_of_many_documents(spark, capsys, job):
    JOBS[job](lambda schema: spark.createDataFrame([{}], schema)).explain("extended")
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_names_are_compared_after_the_pages_are_read_once(spark, monkeypatch, capsys):
    body = "<r><Votacion><Id>1</Id><Votos><Voto><ConvencionalId>1</ConvencionalId><Nombre>Uno, Ána</Nombre></Voto></Votos></Votacion></r>"
    docs = spark.createDataFrame([{"doc_id": 1, "feed": "votes", "committee_id": 1, "status": "ok", "body": body}], DOCS)
    votes = assembly.committee_records(docs, spark.createDataFrame([(1, "A")], COMMITTEES), "votes", assembly.VOTE_COLUMNS)
    kept = assembly.materialize
    monkeypatch.setattr(assembly, "materialize", lambda rows: rows.explain() or kept(rows))
    matches, _ = assembly.fuzzy_matches(votes, spark.createDataFrame([(1, "Uno, Ana")], MEMBERS))
    matches.explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert ["MapInArrow" in plan for plan in plans] == [True, False, False]
    assert "ArrowEvalPython" not in plans[0] and "ArrowEvalPython" in plans[1]
    assert [(r.voter_name, r.ConvencionalId) for r in matches.collect()] == [("Uno, Ána", 1)]


def test_rows_leave_before_the_next_documents_are_read(monkeypatch):
    monkeypatch.setattr(records, "BATCH_ROWS", 4)
    monkeypatch.setattr(records, "BATCH_CHARACTERS", 100)
    read = []

    def words(text):
        read.append(text)
        return ((word,) for word in (text or "").split())

    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text": ["a b c", None, "d e f g h", "x" * 100 + " y"]})
    found = records.row_batches(batch, "text", words, [pa.string()], ["word"])
    assert next(found).to_pydict() == {"id": [1, 1, 1, 3], "word": ["a", "b", "c", "d"]}
    assert len(read) == 3
    assert [b.to_pydict() for b in found] == [{"id": [3, 3, 3, 3], "word": ["e", "f", "g", "h"]},
                                              {"id": [4], "word": ["x" * 100]}, {"id": [4], "word": ["y"]}]


def test_long_files_are_read_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(records, "PIECE_BYTES", 5)
    bodies = ['a,"b, ñ"\r\n1,"x ""ñandú""\r\nzß"\r\n\r\n2,y\n', None, "", "only,header", 'a\n"' + "€" * 50 + '"\n3']
    files = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "id int, body string").coalesce(1)
    sizes = files.select(F.explode(records.text_pieces("body")).alias("piece")).select(F.length("piece").alias("n"))
    assert sizes.agg(F.max("n"), F.sum("n")).first() == (5, sum(len((body or "").encode()) for body in bodies))
    whole = {i: csvtext.split_csv(body) for i, body in enumerate(bodies)}
    found = csvtext.csv_rows(files).collect()
    assert [(r.id, r.header, r.record_pos, r.fields) for r in found] == [
        (i, parsed[0], pos, fields) for i, parsed in whole.items() if parsed for pos, fields in enumerate(parsed[1])]
    assert [tuple(r) for r in csvtext.csv_layouts(files).collect()] == [
        (i, *((parsed[0], len(parsed[1])) if parsed else (None, None))) for i, parsed in whole.items()]


def test_positions_do_not_depend_on_how_many_votes_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(positions, "CELLS", 1)
    votes = [{1: 1, 2: -1, 3: 1}, {1: 1, 2: 1, 3: -1, 4: -1}, {2: 1, 4: -1}]
    cast = lambda vote: "".join(f"<Voto><ConvencionalId>{m}</ConvencionalId><Opcion>{'A favor' if v > 0 else 'En contra'}</Opcion></Voto>" for m, v in vote.items())
    body = "<r>" + "".join(f"<Votacion><Id>{i}</Id><Votos>{cast(vote)}</Votos></Votacion>" for i, vote in enumerate(votes)) + "</r>"
    docs = spark.createDataFrame([{"doc_id": 1, "feed": "votes", "committee_id": 1, "status": "ok", "body": body}], DOCS)
    found = positions.positions(docs, spark.createDataFrame([(1, "Uno")], MEMBERS)).orderBy("member_id").collect()
    cells = np.array([[vote[m] - np.mean(list(vote.values())) if m in vote else 0 for m in (1, 2, 3, 4)] for vote in votes])
    assert [(r.member_id, r.Nombre, r.votes) for r in found] == [(1, "Uno", 2), (2, None, 3), (3, None, 2), (4, None, 2)]
    assert np.allclose([r.position for r in found], positions.main_direction(cells.T @ cells))


def test_documents_are_not_gathered_by_site(spark, capsys):
    times = spark.createDataFrame([("pv", 5)], "site string, as_of_us bigint")
    fetches = spark.createDataFrame([{"fetch_id": 1, "site": "pv"}], FETCHES)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        analysis.known_by(fetches, times).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

"""Stored partitions and refresh, CSV round trip, stream restarts, and retried fetching."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tallyframe.operators.fetching import FolderTransport, fetch_documents, retry_round
from tallyframe.operators.hierarchy import LEVELS, PARENT_SEGMENT
from tallyframe.operators.storage import read_csv_text, write_csv
from tallyframe.plans import storage as storage_plans
from tallyframe.plans.crawl import crawl_election, crawl_territory, territory
from tallyframe.plans.fetchlog import failed_urls, latest_tally_documents, retry_failed_fetches
from tallyframe.plans.storage import current_versions, partition_report, read_current, refresh, stage_outputs, stage_pending
from tallyframe.plans.streams import stream_current_tallies, stream_fetch_errors
from tallyframe.sources.tables import fetches as read_fetches
from tallyframe.streaming.jobs import (EPOCH, candidate_standings_table, continue_job, fetch_error_updates, fetch_errors_table,
                                       hourly_tally_updates, table_stream)


def _scratch():
    return tempfile.mkdtemp(prefix="tallyframe-test-")


def test_refresh_rewrites_only_chosen_partitions_and_is_idempotent(spark, sf0001):
    fetches = read_fetches(spark, sf0001)
    root = _scratch()
    before = {(r.election, r.unit): (r.rows, r.documents) for r in stage_outputs(spark, fetches, root).collect()}
    assert before
    unit = sorted(u for e, u in before if e == "participacion")[0]
    first = {(r.election, r.unit): (r.rows, r.refreshed) for r in refresh(spark, fetches, root, "participacion", [unit]).collect()}
    second = {(r.election, r.unit): (r.rows, r.refreshed) for r in refresh(spark, fetches, root, "participacion", [unit]).collect()}
    assert first == second
    assert first[("participacion", unit)] == (before[("participacion", unit)][0], True)
    assert all(not refreshed for key, (_, refreshed) in first.items() if key != ("participacion", unit))
    # a chosen precinct with nothing reached ends with no visible rows
    gone = refresh(spark, fetches, root, "participacion", [unit, 999999])
    assert ("participacion", 999999) not in {(r.election, r.unit) for r in gone.collect()}
    current = read_current(spark, root)
    assert current.where((F.col("election") == "participacion") & (F.col("unit") == unit)).count() == before[
        ("participacion", unit)][0]
    assert {(r.election, r.unit) for r in partition_report(spark, root).collect()} == set(before)


def test_only_pending_precincts_are_staged_and_recorded(spark, sf0001):
    fetches = read_fetches(spark, sf0001)
    whole = {r.unit: r.rows for r in stage_outputs(spark, fetches, _scratch()).collect()
             if r.election == "elecciones_presidente"}
    first, *others = sorted(whole)
    root = _scratch()

    def stage(units):
        pending = spark.createDataFrame([(u,) for u in units], "unit bigint")
        return {r.unit: r.rows for r in stage_pending(spark, fetches, pending, root, "elecciones_presidente").collect()}

    def runs():
        return {r.unit: r.run_id for r in current_versions(spark, root).collect()}

    assert stage([first]) == {first: whole[first]}
    before = runs()
    # the finished precinct is named again, and one that has no tallies
    assert stage([first, *others, 999999]) == whole
    assert runs()[first] == before[first] and set(runs()) == set(whole)


def test_staging_stopped_after_three_groups_continues_with_the_fourth(spark, sf0001, monkeypatch):
    fetches = read_fetches(spark, sf0001)
    whole_root, root, written = _scratch(), _scratch(), []
    write = storage_plans.write_partitions

    def stops_after_three(*args, **kwargs):
        if len(written) == 3:
            raise RuntimeError("stopped for the test")
        written.append(write(*args, **kwargs))
        return written[-1]

    election = "elecciones_presidente"
    units = [(r.unit,) for r in stage_outputs(spark, fetches, whole_root).where(F.col("election") == election).collect()]
    pending = spark.createDataFrame(units, "unit bigint")
    monkeypatch.setattr(storage_plans, "write_partitions", stops_after_three)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        stage_pending(spark, fetches, pending, root, election, group_tallies=3)
    kept = {r.unit: r.run_id for r in current_versions(spark, root).collect()}
    assert 0 < len(kept) < len(units) and set(kept.values()) <= set(written)
    monkeypatch.setattr(storage_plans, "write_partitions", write)
    found = stage_pending(spark, fetches, pending, root, election, group_tallies=3)
    assert sorted(found.collect()) == sorted(partition_report(spark, whole_root).where(F.col("election") == election).collect())
    after = {r.unit: r.run_id for r in current_versions(spark, root).collect()}
    assert {u: after[u] for u in kept} == kept and len(set(after.values())) > 4


def test_csv_round_trip_keeps_text_nulls_and_empties(spark):
    # made-up values for the test: padding, separators, quotes, line breaks, accents
    df = spark.createDataFrame([(1, " lead", "a,b", 'q"x', "l1\nl2", "", None, "ñandú ")],
                               "id bigint, a string, b string, c string, d string, e string, f string, g string")
    path = os.path.join(_scratch(), "csv")
    write_csv(df, path)
    back = read_csv_text(spark, path, df.columns).collect()
    assert [tuple(r) for r in back] == [("1", " lead", "a,b", 'q"x', "l1\nl2", "", None, "ñandú ")]


def _by_url(documents):
    return {r.url: (r.fetch_id, r.body, r.versions) for r in documents.collect()}


def _expected_by_url(fetches):
    """Current tally documents by brute force."""
    usable = {}
    for r in fetches.where("kind = 'computo' and status = 'ok' and body is not null").collect():
        try:
            json.loads(r.body)
        except ValueError:
            continue
        usable.setdefault(r.url, []).append(r)
    latest = {url: max(rows, key=lambda r: (r.fetched_at, r.fetch_id)) for url, rows in usable.items()}
    return {url: (r.fetch_id, r.body, len({x.body for x in usable[url]})) for url, r in latest.items()}


def test_replaced_source_starts_anew(spark, sf0001):
    data_dir = _scratch()
    source = os.path.join(data_dir, "fetches.parquet")
    halves = read_fetches(spark, sf0001).randomSplit([1.0, 1.0], seed=6)
    for half in halves:  # the second one overwrites the first
        half = spark.createDataFrame(half.collect(), half.schema)
        half.repartition(2).write.mode("overwrite").parquet(source)
        assert _by_url(latest_tally_documents(spark, data_dir)) == _expected_by_url(half)
        listed = half.where("site = 'pv'")
        assert sorted(crawl_territory(spark, data_dir).collect()) == sorted(territory(listed, "pv", "elecciones_presidente").collect())
        errors = {(r.site, r.election, r.level, r.window_start): r.requests for r in stream_fetch_errors(spark, data_dir).collect()}
        assert sum(errors.values()) == half.select("fetch_id").distinct().count()


def test_stream_stopped_by_a_failure_continues_where_it_stopped(spark, sf0001):
    fetches = read_fetches(spark, sf0001)
    source, root = os.path.join(_scratch(), "src"), _scratch()
    fetches.repartition(3).write.parquet(source)
    seen = []

    def fails_at_second_batch(batch):
        seen.append(1)
        if len(seen) == 2:
            raise RuntimeError("stopped for the test")
        return batch

    updates = fetch_error_updates(table_stream(spark, source, batch_bytes=1))  # a file at a time
    with pytest.raises(StreamingQueryException):
        continue_job(spark, updates, root, prepare=fails_at_second_batch)
    resumed = fetch_errors_table(continue_job(spark, updates, root, prepare=fails_at_second_batch))
    assert len(seen) == 4  # batches: one done, one failed and repeated, one new
    whole = fetch_errors_table(fetch_error_updates(fetches).withColumn(EPOCH, F.lit(0)))
    assert sorted(resumed.collect(), key=str) == sorted(whole.collect(), key=str)


def test_standings_do_not_depend_on_batches_or_arrival_order(spark, sf0001):
    fetches = read_fetches(spark, sf0001)
    source = os.path.join(_scratch(), "src")
    fetches.repartition(4, F.xxhash64("fetch_id")).write.parquet(source)
    split = continue_job(spark, hourly_tally_updates(table_stream(spark, source, batch_bytes=1)), _scratch())  # a file at a time
    whole = hourly_tally_updates(fetches).withColumn(EPOCH, F.lit(0))
    rows = sorted(candidate_standings_table(split).collect(), key=str)
    assert rows and rows == sorted(candidate_standings_table(whole).collect(), key=str)


class FlakyTransport:
    """Fails the first ``fails`` requests of every URL, then answers from a folder."""

    def __init__(self, root, fails, counter_dir):
        self.inner, self.fails, self.counter_dir = FolderTransport(root), fails, counter_dir

    def __call__(self, url, attempt):
        mark = os.path.join(self.counter_dir, url.replace("/", "_").replace(":", "_"))
        n = int(open(mark).read()) if os.path.exists(mark) else 0
        with open(mark, "w") as f:
            f.write(str(n + 1))
        if n < self.fails:
            return "error", None, "HTTP 503"
        return self.inner(url)


def test_retry_rounds_end_in_documents_or_failures(spark):
    root, counters = _scratch(), _scratch()
    good = "https://site.test/data/e/computomesas/1.json"
    never = "https://site.test/data/e/computomesas/2.json"
    os.makedirs(os.path.join(root, "site.test/data/e/computomesas"))
    with open(os.path.join(root, "site.test/data/e/computomesas/1.json"), "w") as f:
        f.write('{"title":{}}')
    requests = spark.createDataFrame([(good,), (never,)], "url string").withColumn("site", F.lit("s")).withColumn(
        "kind", F.lit("computo"))
    transport = FlakyTransport(root, fails=2, counter_dir=counters)
    rows = fetch_documents(requests, transport, parallelism=2).collect()
    schema = ("fetch_id bigint, site string, election string, kind string, level string, code string, unit bigint, "
              "url string, status string, attempts int, error string, body string, fetched_at timestamp")
    failures = []
    for _ in range(4):
        log = spark.createDataFrame(rows, schema)
        new_rows, failures = retry_round(log, transport, failed_urls, parallelism=2)
        new = new_rows.collect()
        failures = failures.collect()
        if not new:
            break
        rows = rows + new
    assert [r.url for r in failures] == [never]
    assert failures[0].attempts_made == 3 and failures[0].retry is False
    assert len([r for r in rows if r.url == never]) == 3
    assert any(r.url == good and r.status == "ok" and r.attempts == 3 for r in rows)


class StoppingTransport:
    """Answers from a folder and notes every request; stops the crawl at any tally while ``stop_file`` is missing."""

    def __init__(self, root, notes, stop_file):
        self.inner, self.notes, self.stop_file = FolderTransport(root), notes, stop_file

    def __call__(self, url, attempt):
        if "/computomesas/" in url and not os.path.exists(self.stop_file):
            raise RuntimeError("stopped for the test")
        open(os.path.join(self.notes, f"{uuid.uuid4().hex}"), "w").write(url)
        return self.inner(url)


def test_stopped_crawl_continues_and_fetches_no_document_twice(spark):
    # a made-up site: one node a level, two tables, one of them without a tally
    host, election, site_dir = "site.test", "e", _scratch()
    site = FolderTransport(site_dir)
    base = f"https://{host}/data/{election}"
    site.save(f"{base}/filters/regiones/all.json", '[{"c": 1, "d": "R"}]')
    for parent, child in zip(LEVELS, LEVELS[1:]):
        body = '[{"c": 1, "d": "M1"}, {"c": 2, "d": "M2"}]' if child == "mesas" else '[{"c": 1, "d": "X"}]'
        site.save(f"{base}/filters/{child}/{PARENT_SEGMENT[parent]}/1.json", body)
    site.save(f"{base}/computomesas/1.json", '{"title": {}}')
    notes, stop_file, log_path = _scratch(), os.path.join(_scratch(), "go"), os.path.join(_scratch(), "log")
    transport = StoppingTransport(site_dir, notes, stop_file)
    with pytest.raises(Exception, match="stopped for the test"):
        crawl_election(spark, transport, log_path, "s", host, election, parallelism=1)
    assert spark.read.parquet(log_path).count() == 7  # the root listing and one listing a level below it
    open(stop_file, "w").close()
    log = crawl_election(spark, transport, log_path, "s", host, election, parallelism=1).collect()
    assert sorted((r.kind, r.level, r.code, r.attempts, r.status) for r in log) == sorted(
        [("filtro", "regiones", "all", 1, "ok")] + [("filtro", level, "1", 1, "ok") for level in LEVELS[1:]]
        + [("computo", "mesas", "1", 1, "ok")] + [("computo", "mesas", "2", n, "error") for n in (1, 2, 3)])
    asked = [open(os.path.join(notes, f)).read() for f in os.listdir(notes)]
    assert len(asked) == len(log) == 11


def test_failed_fetches_are_fetched_again_or_recorded(spark):
    data_dir, out, site_dir = _scratch(), _scratch(), _scratch()
    site = FolderTransport(site_dir)
    site.save("https://site.test/a.json", "[]")
    rows = [(1, "https://site.test/a.json", 1), (2, "https://site.test/b.json", 3)]
    log = spark.createDataFrame(rows, "fetch_id bigint, url string, attempts int").select(
        "*", F.lit("error").alias("status"), F.lit("HTTP 503").alias("error"), F.current_timestamp().alias("fetched_at"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("site", "string"), ("election", "string"), ("kind", "string"),
                                                    ("level", "string"), ("code", "string"), ("unit", "bigint"),
                                                    ("body", "string"))])
    log.write.parquet(os.path.join(data_dir, "fetches.parquet"))
    assert retry_failed_fetches(spark, data_dir, site, out).count() == 2
    responses = spark.read.parquet(out + "/responses").collect()
    assert [(r.url, r.status, r.attempts, r.body) for r in responses] == [(rows[0][1], "ok", 2, "[]")]
    assert [r.url for r in spark.read.parquet(out + "/failures").collect()] == [rows[1][1]]


def test_command_line_lists_and_runs_a_job(spark, sf0001, capsys):
    from tallyframe.__main__ import jobs, main

    names = jobs()
    assert "presidential_results_with_turnout" in names and "html_table_rows" in names
    assert main(["--list"]) == 0
    assert "grouped_html_results" in capsys.readouterr().out
    out = os.path.join(_scratch(), "out")
    assert main(["manifest_status", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_territory_is_reused_unless_refreshed(spark, sf0001):
    from tallyframe.plans.crawl import cached_territory

    fetches = read_fetches(spark, sf0001)
    store = os.path.join(_scratch(), "territory")
    first = sorted(cached_territory(spark, fetches, "pv", "elecciones_presidente", store).collect())
    # a second call reads the stored version instead of walking (same rows, no new version)
    again = sorted(cached_territory(spark, fetches.limit(0), "pv", "elecciones_presidente", store).collect())
    assert first == again and len(os.listdir(store)) == 1
    refreshed = cached_territory(spark, fetches.limit(0), "pv", "elecciones_presidente", store, refresh=True)
    assert refreshed.count() == 0
    assert len([d for d in os.listdir(store) if d.startswith("version=")]) == 2
    assert cached_territory(spark, fetches, "pv", "elecciones_presidente", store).count() == 0

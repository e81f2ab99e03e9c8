"""Queries without an exact answer, checked by their stated error bounds, held-out accuracy, or
equality with another job that computes the same rows."""

from __future__ import annotations

import bisect
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.scalars import slugify
from tallyframe.plans import analysis, assembly, results, storage, streams
from tallyframe.plans.assembly import fuzzy_matches
from tallyframe.plans.results import presidential_results, turnout
from tallyframe.sources.tables import fetches as read_fetches
from tests.compare import norm


def test_turnout_quantiles_within_rank_error(spark, folder):
    rows = turnout(read_fetches(spark, folder), ["pv", "sv"]).collect()
    rates = defaultdict(list)
    for r in rows:
        if r.Total_Electores is not None and r.Total_Electores > 0 and r.Votantes is not None:
            rates[(r.site, r.regiones_c)].append(r.Votantes / r.Total_Electores)
    out = analysis.approx_turnout_quantiles(spark, folder).collect()
    assert {(r.site, r.regiones_c) for r in out} == set(rates)
    for r in out:
        values = sorted(rates[(r.site, r.regiones_c)])
        n = len(values)
        assert r.tables == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            assert got in values
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_quick_count_within_error_bounds(spark, sf001):
    fetches = read_fetches(spark, sf001)
    res = presidential_results(fetches, ["pv", "sv"])
    exact = {(r.site, r.candidate): r.share for r in analysis.candidate_totals(res).collect()}
    units = {r.site: r.n for r in res.groupBy("site").agg(F.countDistinct("mesas_c").alias("n")).collect()}
    for seed in (1, 2, 3):
        est = analysis.quick_count(res, seed=seed).collect()
        for r in est:
            n = units[r.site]
            assert abs(r.sampled_tables - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
            assert abs(r.share_est - exact[(r.site, r.candidate)]) <= 0.02 + 3 / math.sqrt(r.sampled_tables)


def test_audit_sample_takes_exactly_k_per_region(spark, folder):
    res = presidential_results(read_fetches(spark, folder), ["pv"])
    population = defaultdict(set)
    for r in res.select("regiones_c", "mesas_c").distinct().collect():
        population[r.regiones_c].add(r.mesas_c)
    draws = []
    for seed in (10, 11):
        got = analysis.audit_sample(res, seed=seed).collect()
        per = defaultdict(list)
        for r in got:
            per[r.regiones_c].append(r.mesas_c)
        assert set(per) == set(population)
        for region, tables in per.items():
            assert len(tables) == len(set(tables)) == math.ceil(0.05 * len(population[region]))
            assert set(tables) <= population[region]
        draws.append({(r.regiones_c, r.mesas_c) for r in got})
    assert draws[0] != draws[1]


def test_fuzzy_match_held_out_accuracy(spark, sf001):
    from tallyframe.sources.tables import assembly_docs, assembly_lists

    docs, lists = assembly_docs(spark, sf001), assembly_lists(spark, sf001)
    committees = assembly.committees_from(lists)
    votes = assembly.committee_records(docs, committees, "votes", assembly.VOTE_COLUMNS)
    _, accuracy = fuzzy_matches(votes.select("Nombre", "ConvencionalId"), assembly.members_from(lists))
    row = accuracy.first()
    assert row.names > 10
    assert row.top1_accuracy >= 0.9


def test_streamed_votes_equal_batch_votes(spark, sf001):
    streamed = streams.stream_committee_votes(spark, sf001)
    batch = assembly.committee_votes(spark, sf001)
    cols = batch.columns
    assert sorted(tuple(norm(x) for x in r) for r in streamed.select(*cols).collect()) == sorted(
        tuple(norm(x) for x in r) for r in batch.collect())


def test_export_reads_back_the_same_rows_as_text(spark, sf001):
    exported = storage.export_results_csv(spark, sf001)
    source = results.presidential_results_with_turnout(spark, sf001)
    as_text = source.select(*[F.col(c).cast("string").alias(c) for c in storage.EXPORT_COLUMNS])
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, as_text.collect()))


def test_slug_of_documented_example(spark):
    # territory labels made up for the test
    df = spark.createDataFrame([("Región del Ñandal N° 3",), ("  Villa--Alegre  de  Abajo ",), ("Ñuñoa_2",)], "label string")
    assert [r.s for r in df.select(slugify("label").alias("s")).collect()] == [
        "region-del-nandal-n-3", "villa-alegre-de-abajo", "nunoa_2"]


def test_place_reconciliation_brute_force(spark, folder):
    fetches = read_fetches(spark, folder)
    res, tur = results.results_and_turnout(fetches, ["pv", "sv"])
    votes, seen_votes, recorded = defaultdict(int), set(), defaultdict(list)
    for r in res.collect():
        key = (r.site, r.circ_electoral_c, r.locales_c, r.mesas_d)
        seen_votes.add(key)
        votes[key] += r.Votos or 0
    for t in tur.collect():
        if t.Mesa is not None:
            recorded[(t.site, t.circ_electoral_c, t.locales_c, t.Mesa)].append(t.Votantes)
    voters = {k: max([v for v in vs if v is not None], default=None) for k, vs in recorded.items()}
    places = defaultdict(lambda: [0, 0, 0, 0, 0])
    for key in seen_votes | set(voters):
        p = places[key[:3]]
        p[0] += key in seen_votes
        p[1] += key in voters
        if key in seen_votes and key in voters:
            p[2] += 1
            p[3] += votes[key]
            p[4] += voters[key] or 0
    got = {(r.site, r.circ_electoral_c, r.locales_c): (r.result_tables, r.turnout_tables, r.matched_tables,
                                                       r.votes_counted or 0, r.voters_recorded or 0)
           for r in analysis.place_reconciliation(res, tur).collect()}
    assert got == {k: tuple(v) for k, v in places.items()}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)

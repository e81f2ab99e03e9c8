"""Crawls, staged runs, member agreement and voter transfer against plain Python and hand-made cases."""

from __future__ import annotations

import itertools
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.operators.hierarchy import LEVELS, PARENT_SEGMENT
from tallyframe.plans.assembly import ballots, member_agreement
from tallyframe.plans.crawl import crawl_and_report
from tallyframe.plans.results import presidential_results_by_table, result_columns
from tallyframe.plans.staging import COMPARED_COLUMNS, compare_sides, gathered, finish_run, staged_vs_fetched_results
from tallyframe.plans.transfers import NO_CANDIDATE, transfer_rates, voter_transfer
from tallyframe.operators.cleaning import PRESIDENTIAL
from tallyframe.sources.tables import assembly_docs, fetches as read_fetches, read_table


class Answers:
    """Gives the n-th answer of a url to its n-th request, and 404 for urls it does not know."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, url, attempt):
        known = self.answers.get(url, [(404, None)])
        status, body = known[min(attempt, len(known)) - 1]
        return ("ok" if status == 200 else "error"), body, None if status == 200 else f"HTTP {status}"


def _usable(status, body):
    try:
        json.loads(body)
        return status == 200
    except (TypeError, ValueError):
        return False


def _crawled(answers, host, election):
    """Every url a crawl reaches: kind, level, requests made, last answer and whether it is usable."""
    base = f"https://{host}/data/{election}"
    waiting, seen = [(f"{base}/filters/regiones/all.json", "filtro", "regiones")], {}
    while waiting:
        url, kind, level = waiting.pop()
        if url in seen:
            continue
        known = answers.get(url, [(404, None)])
        for attempt in (1, 2, 3):
            status, body = known[min(attempt, len(known)) - 1]
            if _usable(status, body):
                break
        usable = _usable(status, body)
        seen[url] = (url, kind, level, attempt, status, usable, body)
        if usable and kind == "filtro":
            for code in {int(entry["c"]) for entry in json.loads(body)}:
                if level == "mesas":
                    waiting.append((f"{base}/computomesas/{code}.json", "computo", "mesas"))
                else:
                    child = LEVELS[LEVELS.index(level) + 1]
                    waiting.append((f"{base}/filters/{child}/{PARENT_SEGMENT[level]}/{code}.json", "filtro", child))
    return seen


def test_crawl_gives_the_final_response_of_every_reached_url(spark, sf0001, tmp_path):
    answers = defaultdict(list)
    for r in read_table(spark, sf0001, "site_answers").orderBy("attempt", "answer_id").collect():
        answers[r.url].append((r.http_status, r.body))
    host, election = "gob.tally.example", "elecciones_gobernadores"
    got = crawl_and_report(spark, Answers(dict(answers)), str(tmp_path), "gob", host, election, parallelism=4)
    expected = _crawled(answers, host, election)
    assert sorted(map(tuple, got.collect())) == sorted((u, k, l, n, s, ok, b) for u, k, l, n, s, ok, b in expected.values())
    (failures,) = os.listdir(tmp_path / "failures")
    assert {r.url for r in spark.read.parquet(str(tmp_path / "failures" / failures)).collect()} == {
        r[0] for r in expected.values() if not r[5]}


def _expected_comparison(staged, fetched):
    sides = defaultdict(lambda: ([], []))
    for i, rows in enumerate((staged, fetched)):
        for r in rows:
            key = (r.circ_electoral_c, r.locales_c, r.mesas_c, r.Nombre_de_los_Candidatos)
            sides[key][i].append(tuple(None if r[c] == "" else r[c] for c in COMPARED_COLUMNS))
    out = []
    for key, (old, new) in sides.items():
        votes = [sum(v) if (v := [r[2] for r in rows if r[2] is not None]) else None for rows in (old, new)]
        status = ("only_staged" if not new else "only_fetched" if not old else
                  "same" if Counter(old) == Counter(new) else "different")
        differing = [c for i, c in enumerate(COMPARED_COLUMNS) if {r[i] for r in old} != {r[i] for r in new}]
        out.append((*key, len(old), len(new), *votes, status, tuple(differing if status == "different" else [])))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staged_results_compared_with_fetched_ones(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    staged = gathered(read_table(spark, data_dir, "staged_results")).collect()
    units = {r.circ_electoral_c for r in staged}
    fetched = [r for r in presidential_results_by_table(spark, data_dir).where("site = 'pv'").collect()
               if r.circ_electoral_c in units]
    got = Counter((*r[:9], tuple(r.differing)) for r in staged_vs_fetched_results(spark, data_dir).collect())
    assert got == _expected_comparison(staged, fetched)
    assert {r[8] for r in got} >= {"same", "different"}


def test_repeated_and_empty_staged_rows_are_told_apart(spark):
    schema = ("circ_electoral_c long, locales_c long, mesas_c long, Nombre_de_los_Candidatos string, mesas_d string, "
              "Partido string, Votos long, Porcentaje string, Electo string")
    a, b = (1, 1, 1, "A", "1", "", 5, "5%", None), (1, 1, None, None, "1", "P", None, "", "")
    staged = spark.createDataFrame([a, a, b], schema)
    fetched = spark.createDataFrame([(1, 1, 1, "A", "1", None, 5, "5%", ""), b], schema)
    got = {r.option: tuple(r[4:]) for r in compare_sides(staged, fetched).collect()}
    assert got == {"A": (2, 1, 10, 5, "different", []), None: (1, 1, None, None, "same", [])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stopped_run_keeps_staged_rows_and_adds_the_other_precincts(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    files = read_table(spark, data_dir, "staged_results")
    columns = result_columns(PRESIDENTIAL)
    staged = gathered(files).select(*columns).collect()
    units = {r.circ_electoral_c for r in staged}
    results = presidential_results_by_table(spark, data_dir).where("site = 'pv'").select(*columns).collect()
    fetched = [r for r in results if r.circ_electoral_c not in units]
    got = finish_run(spark, files, read_fetches(spark, data_dir), str(tmp_path / "run"))
    assert Counter(map(tuple, got.select("origin", *columns).collect())) == Counter(
        [("staged", *r) for r in staged] + [("fetched", *r) for r in fetched])
    written = {f for f in os.listdir(tmp_path / "run" / "staged") if f.startswith("unit=")}
    assert written == {f"unit={r.circ_electoral_c}" for r in fetched} and written


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_agreement_counts_common_votes(spark, data_root, folder):
    docs = assembly_docs(spark, os.path.join(data_root, folder))
    options = defaultdict(lambda: defaultdict(set))
    for r in ballots(docs, keep=("Id",)).collect():
        member, option = (r.inner or {}).get("ConvencionalId"), (r.inner or {}).get("Opcion")
        if r.Id and r.Id.isdigit() and member and member.isdigit() and option is not None:
            options[r.committee_id, int(r.Id)][int(member)].add(option.strip())
    common, same = Counter(), Counter()
    for votes in options.values():
        clear = sorted((m, *o) for m, o in votes.items() if len(o) == 1)
        for (a, x), (b, y) in itertools.combinations(clear, 2):
            common[a, b] += 1
            same[a, b] += x == y
    got = {(r.member_a, r.member_b): tuple(r[2:]) for r in member_agreement(docs).collect()}
    assert got == {pair: (n, same[pair], same[pair] / n) for pair, n in common.items()}


def test_transfer_rates_are_recovered(spark):
    # made-up tables: A's voters all go to X, half of B's to Y and half to nobody
    rows = []
    for table, (a, b) in enumerate([(10, 90), (40, 60), (70, 30), (100, 0)]):
        rows += [("pv", table, "A", a), ("pv", table, "B", b), ("sv", table, "X", a), ("sv", table, "Y", b // 2),
                 ("sv", table, "Votos Nulos", b - b // 2)]
    rows += [("pv", 9, "C", 5), ("sv", 9, "X", 0)]  # nobody voted there in the run-off
    results = spark.createDataFrame(rows, "site string, mesas_c long, Nombre_de_los_Candidatos string, Votos long").selectExpr(
        "*", "1L as circ_electoral_c", "1L as locales_c", "'1' as mesas_d")
    got = voter_transfer(results).collect()
    rates = {(r.pv_option, r.sv_option): r.rate for r in got}
    assert {r.tables for r in got} == {4} and len(got) == 4 * 3
    for pair, rate in {("A", "X"): 1, ("A", "Y"): 0, ("B", "Y"): 0.5, ("B", NO_CANDIDATE): 0.5}.items():
        assert rates[pair] == pytest.approx(rate, abs=1e-3)
    for option in ("A", "B", "C", NO_CANDIDATE):
        assert sum(v for (a, _), v in rates.items() if a == option) == pytest.approx(1, abs=1e-9)


def test_transfer_rates_have_the_least_sum_of_squares():
    random = np.random.default_rng(5)
    for _ in range(5):
        x, y = random.dirichlet(np.ones(5), 60), random.dirichlet(np.ones(3), 60)
        rates = transfer_rates(x.T @ x, x.T @ y, np.sum(y * y))
        least = np.sum((y - x @ rates) ** 2)
        assert rates.min() >= 0 and np.allclose(rates.sum(axis=1), 1)
        for other in random.dirichlet(np.full(3, 0.3), (2000, 5)):
            for step in (1, 0.1, 0.001):
                assert np.sum((y - x @ (rates + step * (other - rates))) ** 2) >= least * (1 - 1e-4)

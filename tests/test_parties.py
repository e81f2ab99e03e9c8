"""Seats and party votes against plain Python, on made-up candidates and on the test tables."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

from tallyframe.plans.parties import district_seats, page_party_votes, party_votes


def _divide(seats, groups):
    """Seats one after the other; ``groups`` maps a sortable name to (votes, candidates)."""
    held = dict.fromkeys(groups, 0)
    for _ in range(seats):
        free = [g for g in groups if held[g] < groups[g][1]]
        if free:
            held[min(free, key=lambda g: (-Fraction(groups[g][0], held[g] + 1), -groups[g][0], g))] += 1
    return held


def test_seats_are_divided_one_after_the_other(spark):
    rng = random.Random(4)
    rows = []
    for district in range(12):
        for n in range(rng.randrange(2, 14)):
            pact, sub = rng.choice("ABC"), rng.choice(["x", "y", None])
            person = (district, pact, sub, rng.choice(["p", "q", None]), f"n{n}")
            for _ in range(rng.randrange(1, 4)):
                rows.append((*person, rng.choice([0, 5, 10, 20, None]), rng.random() < 0.5))
    frame = spark.createDataFrame(rows, "cod_dis bigint, pacto string, subpacto string, partido string, nombre string, votos bigint, electo boolean")
    people = defaultdict(list)
    for *person, votes, elected in rows:
        people[tuple(person)].append((votes or 0, elected))
    totals = {p: (sum(v for v, _ in own), 2 * sum(e for _, e in own) > len(own)) for p, own in people.items()}
    expected = {}
    for district in {p[0] for p in totals}:
        local = {p: v for p, (v, _) in totals.items() if p[0] == district}
        groups = defaultdict(lambda: defaultdict(list))
        for p in local:
            groups[p[1]][(p[2], "") if p[2] else (p[4], p[3] or "")].append(p)
        size = lambda own: (sum(local[p] for p in own), len(own))
        won = _divide(sum(totals[p][1] for p in local), {g: size([p for own in lists.values() for p in own]) for g, lists in groups.items()})
        for pact, lists in groups.items():
            for name, seats in _divide(won[pact], {name: size(own) for name, own in lists.items()}).items():
                best = sorted(lists[name], key=lambda p: (-local[p], p[4], p[3] or ""))
                expected |= {p: (*totals[p], i < seats) for i, p in enumerate(best)}
    assert {tuple(r)[:5]: tuple(r)[5:] for r in district_seats(frame).collect()} == expected


def test_party_votes_of_saved_pages(spark):
    table = "<table><tr><td>1 A</td><td> PX&nbsp;</td><td>1.234</td></tr><tr><td>LIST</td></tr><tr><td>2 B</td><td>PX</td><td>6</td></tr><tr><td>3 C</td><td></td><td>x</td></tr></table>"
    old = "<table><tr><td>1 A</td><td>PX</td><td>9</td></tr></table>"
    pages = spark.createDataFrame([(1, "2026-01-01", ["E", "R", " M "], old), (2, "2026-01-02", ["E", "R", " M "], table), (3, "2026-01-03", ["E", "R"], table),
                                   (4, "2026-01-03", ["E", None, "M"], table)], "page_id bigint, day string, path array<string>, html string")
    found = party_votes(page_party_votes(pages.selectExpr("*", "'u' url", "timestamp(day) fetched_at"))).collect()
    assert sorted(tuple(r) for r in found) == [("E", "M", "", 0, 0.0), ("E", "M", "PX", 1240, 1.0)]

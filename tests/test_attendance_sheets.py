"""Typed attendance names: the assignment against all permutations, and known answers on made-up sheets."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata

import numpy as np

from tallyframe.plans.attendance import assign, attendance_sheet_members, sheet_members
from tallyframe.plans.assembly import members_from
from tallyframe.sources.tables import assembly_lists, read_table


def test_assignment_has_the_greatest_sum():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows, columns = rng.integers(1, 6, 2)
        gain = np.round(rng.random((rows, columns)), 1) * (rng.random((rows, columns)) < 0.7)
        given = assign(gain)
        taken = given[given >= 0].tolist()
        assert len(taken) == len(set(taken))
        best = max(sum(gain[r, c] for r, c in zip(order, range(columns)) if r < rows)
                   for order in itertools.permutations(range(max(rows, columns)), int(columns)))
        assert np.isclose(sum(gain[r, c] for r, c in enumerate(given) if c >= 0), best)


# made-up members and typed lines
MEMBERS = [(1, "María José", "Núñez", "Soto"), (2, "Mario", "Núñez", "Soto"), (3, "Pedro", "Lagos", None), (4, "Ana", "Rivas", "Paz")]
DAY = dt.date(2026, 1, 5)


def _matched(spark, lines):
    members = spark.createDataFrame(MEMBERS, "ConvencionalId bigint, Nombres string, ApellidoPaterno string, ApellidoMaterno string")
    sheets = spark.createDataFrame(lines, "line_id bigint, committee_id bigint, session_date date, name string, member_id bigint")
    return {r.line_id: r.member_id for r in sheet_members(sheets, members).collect()}


def test_typed_names_find_their_members(spark):
    names = ["NUNEZ SOTO, MARIA JOSE", unicodedata.normalize("NFD", "mario  núñez"), " Lagso Pedro", "A. Rivas Paz", None, "  ", "Zzz Qqq", "Núñez Soto, M."]
    lines = [(i, 7, DAY, name, None) for i, name in enumerate(names)]
    found = _matched(spark, lines)
    assert found == {0: 1, 1: 2, 2: 3, 3: 4, 4: None, 5: None, 6: None, 7: None}  # both M. Núñez are taken
    # a noted id decides nothing, and another session starts with all members free
    again = _matched(spark, [(i, 7, DAY, name, 3) for i, name in enumerate(names)] + [(20, 8, DAY, "Núñez Soto, M. J.", 4), (21, 8, DAY, "Ana Rivas", None), (22, 8, DAY, "Ana Rivas", None)])
    assert {i: again[i] for i in found} == found
    assert again[20] in (1, 2) and sorted([again[21], again[22]], key=str) == [4, None]


def test_noted_ids_are_found_without_them(spark, sf001):
    rows = attendance_sheet_members(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "attendance_sheets").count()
    listed = {r.ConvencionalId for r in members_from(assembly_lists(spark, sf001)).collect()}
    noted = {}
    for r in rows:
        if r.noted_id in listed and (r.name or "").strip():
            noted.setdefault((r.committee_id, r.session_date, r.noted_id), []).append(r)
    once = [own[0] for own in noted.values() if len(own) == 1]
    assert sum(r.member_id == r.noted_id for r in once) >= 0.95 * len(once)
    given = [(r.committee_id, r.session_date, r.member_id) for r in rows if r.member_id is not None]
    assert len(given) == len(set(given))

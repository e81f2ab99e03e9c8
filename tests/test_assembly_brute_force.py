"""Assembly jobs against brute-force versions written here with ElementTree over the real pages."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest

from tallyframe.plans import assembly


def local(tag):
    return tag.rsplit("}", 1)[-1]


def own_fields(elem):
    out = {}
    for c in elem:
        if len(c) == 0:
            out.setdefault(local(c.tag), "".join(c.itertext()))
    return out


def pages(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "assembly_docs.parquet"))
    for r in df.itertuples(index=False):
        if r.status != "ok" or r.body is None:
            continue
        try:
            root = ET.fromstring(r.body)
        except ET.ParseError:
            continue
        yield r, root


def digits(text):
    return int(text) if text is not None and text.isascii() and text.isdigit() else None


def test_vote_outcomes_brute_force(spark, folder):
    expected = {}
    first = {}
    for r, root in pages(folder):
        if r.feed != "votes":
            continue
        for pos, v in enumerate(e for e in root.iter() if local(e.tag) == "Votacion"):
            vid = digits(own_fields(v).get("Id"))
            if vid is None:
                continue
            key = (r.committee_id, vid)
            counts = expected.setdefault(key, [0, 0, 0, 0, 0])
            for voto in (e for e in v.iter() if e is not v and local(e.tag) == "Voto"):
                opcion = own_fields(voto).get("Opcion")
                i = {"A favor": 0, "En contra": 1, "Abstención": 2}.get(opcion, 3)
                counts[i] += 1
                counts[4] += 1
            rank = (r.doc_id, pos)
            if key not in first or rank < first[key][0]:
                first[key] = (rank, own_fields(v).get("Resultado"))
    got = {(x.committee_id, x.vote_id): ([x.a_favor, x.en_contra, x.abstencion, x.other, x.voters], x.Resultado)
           for x in assembly.committee_vote_outcomes(spark, folder).collect()}
    assert got == {k: (v, first[k][1]) for k, v in expected.items()}


def test_attendance_rates_brute_force(spark, folder):
    sessions, present = defaultdict(set), defaultdict(set)
    for r, root in pages(folder):
        if r.feed != "attendance":
            continue
        for s in (e for e in root.iter() if local(e.tag) == "Sesion"):
            sid = own_fields(s).get("Id")
            for a in (e for e in s.iter() if e is not s and local(e.tag) == "Asistente"):
                f = own_fields(a)
                member = digits(f.get("ConvencionalId"))
                if member is None:
                    continue
                sessions[member].add((r.committee_id, sid))
                if (f.get("Estado") or "").strip() in ("Presente", "Remoto"):
                    present[member].add((r.committee_id, sid))
    got = {x.member_id: (x.sessions, x.present, round(x.rate, 12))
           for x in assembly.attendance_rate_by_member(spark, folder).collect()}
    assert got == {m: (len(s), len(present[m]), round(len(present[m]) / len(s), 12)) for m, s in sessions.items()}


def test_committee_votes_brute_force(spark, folder):
    lists = pd.read_parquet(os.path.join(folder, "assembly_lists.parquet"))
    best = None
    for r in lists.itertuples(index=False):
        if r.list_name != "committees":
            continue
        try:
            recs = list(ET.fromstring(r.body))
        except ET.ParseError:
            continue
        if recs and (best is None or (r.fetched_at, r.list_id) > best[0]):
            best = ((r.fetched_at, r.list_id), recs)
    listed = {int(own_fields(c)["ComisionID"].strip()) for c in best[1]}
    expected = []

    def visit(elem, inherited, committee):
        fields = dict(inherited)
        fields.update(own_fields(elem))
        kids = [c for c in elem if len(c) > 0]
        if not kids:
            expected.append((committee, digits(fields.get("Id")), fields.get("Fecha"), fields.get("Materia"),
                             fields.get("Resultado"), digits(fields.get("ConvencionalId")), fields.get("Nombre"),
                             fields.get("Opcion")))
            return
        for c in kids:
            visit(c, fields, committee)

    for r, root in pages(folder):
        if r.feed == "votes" and r.committee_id in listed and len(root):
            visit(root, {}, r.committee_id)
    got = [tuple(x) for x in assembly.committee_votes(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_member_names_match_vote_records_after_normalising(spark, folder):
    def key(name):
        s = " ".join(unicodedata.normalize("NFC", name).casefold().split())
        return s.replace(" ,", ",").replace(",", ", ").replace(",  ", ", ").strip()

    rows = assembly.votes_with_member_ids(spark, folder).collect()
    members = {key(m.Nombre): m.ConvencionalId for m in assembly.convention_members_table(spark, folder).collect()
               if m.Nombre is not None}
    for r in rows:
        assert r.member_id == members.get(key(r.Nombre))


def latest_list(data_dir, name):
    lists = pd.read_parquet(os.path.join(data_dir, "assembly_lists.parquet"))
    best = None
    for r in lists.itertuples(index=False):
        if r.list_name != name:
            continue
        try:
            recs = list(ET.fromstring(r.body))
        except ET.ParseError:
            continue
        if recs and (best is None or (r.fetched_at, r.list_id) > best[0]):
            best = ((r.fetched_at, r.list_id), recs)
    return [own_fields(rec) for rec in best[1]]


def test_members_table_brute_force(spark, folder):
    expected = []
    for f in latest_list(folder, "members"):
        parts = (f.get("ApellidoPaterno"), f.get("ApellidoMaterno"), f.get("Nombres"))
        name = None if None in parts else f"{parts[0]} {parts[1]}, {parts[2]}"
        expected.append((int(f["ConvencionalId"].strip()), f.get("Nombres"), f.get("ApellidoPaterno"),
                         f.get("ApellidoMaterno"), name))
    got = [tuple(r) for r in assembly.convention_members_table(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_member_vote_summary_brute_force(spark, folder):
    names = {}
    for f in latest_list(folder, "members"):
        parts = (f.get("ApellidoPaterno"), f.get("ApellidoMaterno"), f.get("Nombres"))
        names.setdefault(int(f["ConvencionalId"].strip()), None if None in parts else f"{parts[0]} {parts[1]}, {parts[2]}")
    counts = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for r, root in pages(folder):
        if r.feed != "votes":
            continue
        for v in (e for e in root.iter() if local(e.tag) == "Votacion"):
            for voto in (e for e in v.iter() if e is not v and local(e.tag) == "Voto"):
                f = own_fields(voto)
                member = digits(f.get("ConvencionalId"))
                if member is None:
                    continue
                c = counts[member]
                c[{"A favor": 0, "En contra": 1, "Abstención": 2}.get(f.get("Opcion"), 3)] += 1
                c[4] += 1
                c[5].add(r.committee_id)
    expected = {m: (names.get(m), c[0], c[1], c[2], c[3], c[4], len(c[5])) for m, c in counts.items()}
    got = {r.member_id: (r.Nombre, r.a_favor, r.en_contra, r.abstencion, r.other, r.total, r.committees)
           for r in assembly.member_vote_summary(spark, folder).collect()}
    assert got == expected


def test_membership_observed_brute_force(spark, folder):
    def day(text):
        head = (text or "")[:10]
        try:
            return dt.date.fromisoformat(head) if len(head) == 10 and head[4] == "-" and head[7] == "-" else None
        except ValueError:
            return None

    seen = defaultdict(lambda: [0, 0, []])
    for r, root in pages(folder):
        for outer, inner, slot in (("Votacion", "Voto", 0), ("Sesion", "Asistente", 1)):
            for o in (e for e in root.iter() if local(e.tag) == outer):
                d = day(own_fields(o).get("Fecha"))
                for i in (e for e in o.iter() if e is not o and local(e.tag) == inner):
                    member = digits(own_fields(i).get("ConvencionalId"))
                    if member is None:
                        continue
                    s = seen[(r.committee_id, member)]
                    s[slot] += 1
                    if d is not None:
                        s[2].append(d)
    expected = {k: (v[0], v[1], min(v[2]) if v[2] else None, max(v[2]) if v[2] else None) for k, v in seen.items()}
    got = {(r.committee_id, r.member_id): (r.votes, r.attendances, r.first_seen, r.last_seen)
           for r in assembly.committee_membership_observed(spark, folder).collect()}
    assert got == expected


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)

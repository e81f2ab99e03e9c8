"""The territory walk on hand-built listings: stop levels, missing children, two parents."""

from __future__ import annotations

import json

from tallyframe.operators.hierarchy import expand_level, listing_edges, reached_nodes, walk


def listings(spark, docs):
    rows = [("pv", "e", level, code, json.dumps(body)) for level, code, body in docs]
    return spark.createDataFrame(rows, "site string, election string, level string, code string, body string")


# listing documents made up for the test
DOCS = [
    ("regiones", "all", [{"c": 3001, "d": "R1"}, {"c": "3002", "d": "R2"}, {"c": 3003, "d": "R3"}]),
    ("circ_senatorial", "3001", [{"c": 5001, "d": "S1"}]),
    ("circ_senatorial", "3002", [{"c": 5001, "d": "S1"}, {"c": 5002, "d": "S2", "e": "1"}]),
    # R3 has an empty listing; S2 has no listing at all
    ("circ_senatorial", "3003", []),
    ("distritos", "5001", [{"c": 6001, "d": "D1"}, {"c": 6001, "d": "D1"}]),
]


def test_paths_stop_inclusive_and_dead_ends(spark):
    edges = listing_edges(listings(spark, DOCS))
    paths = walk(edges, "regiones", "distritos").collect()
    # S1 is listed under two regions: one path under each; the repeated entry gives one path
    assert sorted((r.regiones_c, r.circ_senatorial_c, r.distritos_c) for r in paths) == [
        (3001, 5001, 6001), (3002, 5001, 6001)]
    upper = walk(edges, "regiones", "circ_senatorial").collect()
    assert sorted((r.regiones_c, r.circ_senatorial_c) for r in upper) == [(3001, 5001), (3002, 5001), (3002, 5002)]


def test_walk_twice_gives_same_rows(spark):
    edges = listing_edges(listings(spark, DOCS))
    first = sorted(walk(edges, "regiones", "distritos").collect())
    second = sorted(walk(edges, "regiones", "distritos").collect())
    assert first == second


def test_reached_nodes_include_nodes_without_children(spark):
    nodes = reached_nodes(listing_edges(listings(spark, DOCS)), "regiones", "distritos").collect()
    assert sorted((r.level, r.code) for r in nodes) == [
        ("circ_senatorial", 5001), ("circ_senatorial", 5002), ("distritos", 6001),
        ("regiones", 3001), ("regiones", 3002), ("regiones", 3003)]


def test_expand_level_positions_and_extra_keys(spark):
    edges = listing_edges(listings(spark, DOCS))
    out = expand_level(edges, "regiones").collect()
    got = sorted((r.parent_code, r.pos, r.code, r.label, tuple(sorted(r.extra.items()))) for r in out)
    assert got == [(3001, 0, 5001, "S1", ()), (3002, 0, 5001, "S1", ()), (3002, 1, 5002, "S2", (("e", "1"),))]

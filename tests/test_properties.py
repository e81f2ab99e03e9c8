"""Property tests on random trees: the walk gives one row per full path whatever the partitioning,
and XML flattening gives one record per leaf element."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators.hierarchy import LEVELS, listing_edges, walk
from tallyframe.sources.xmldoc import leaf_records

# random territories made up for the test: children per node at each of the first four levels
trees = st.lists(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=4), min_size=1, max_size=4)


def build(shape):
    """Listing documents for a tree where node i of level k has shape[k][i % len] children."""
    docs, paths = [], []
    codes = iter(range(10, 10_000))
    roots = [next(codes) for _ in range(len(shape[0]))]
    docs.append(("regiones", "all", [{"c": c, "d": f"n{c}"} for c in roots]))
    frontier = [(c, (c,)) for c in roots]
    for depth, level in enumerate(LEVELS[1:4], start=1):
        counts = shape[depth % len(shape)]
        nxt = []
        for i, (code, path) in enumerate(frontier):
            kids = [next(codes) for _ in range(counts[i % len(counts)])]
            if kids or i % 2:
                docs.append((level, str(code), [{"c": k, "d": f"n{k}"} for k in kids]))
            else:
                continue
            nxt += [(k, path + (k,)) for k in kids]
        frontier = nxt
    paths = [p for _, p in frontier]
    return docs, sorted(paths)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trees, st.integers(min_value=1, max_value=5))
def test_walk_is_one_row_per_full_path(spark, shape, partitions):
    docs, expected = build(shape)
    rows = [("pv", "e", level, code, json.dumps(body)) for level, code, body in docs]
    listings = spark.createDataFrame(rows, "site string, election string, level string, code string, body string")
    edges = listing_edges(listings.repartition(partitions))
    got = sorted(tuple(r[f"{lvl}_c"] for lvl in LEVELS[:4]) for r in walk(edges, "regiones", LEVELS[3]).collect())
    assert got == expected


def random_xml(draw_shape):
    """An XML document made up for the test, from nested lists: a list is an element with children,
    an int is a scalar element."""
    def node(shape, name):
        e = ET.Element(name)
        for i, child in enumerate(shape):
            if isinstance(child, list):
                e.append(node(child, f"R{i % 3}"))
            else:
                s = ET.SubElement(e, f"f{child}")
                s.text = str(child)
        return e
    return node(draw_shape, "Root")


xml_shapes = st.recursive(st.integers(min_value=0, max_value=4), lambda c: st.lists(c, max_size=4), max_leaves=25)


@settings(max_examples=60, deadline=None)
@given(st.lists(xml_shapes, min_size=1, max_size=4))
def test_one_record_per_leaf_element(shape):
    root = random_xml(shape)

    def leaves(e):
        complex_kids = [c for c in e if len(c) > 0]
        if not complex_kids:
            return 1
        return sum(leaves(c) for c in complex_kids)

    expected = 0 if len(root) == 0 else leaves(root)
    assert len(leaf_records(ET.tostring(root, encoding="unicode"))) == expected

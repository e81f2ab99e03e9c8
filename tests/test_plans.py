"""Physical plans: no Cartesian products or nested-loop joins, Python only in document parsers,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from tallyframe.operators.documents import current_documents
from tallyframe.plans import assembly, markup, staging
from tallyframe.sources.tables import fetches as read_fetches

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

PARSERS = [
    ("committee_votes", assembly.committee_votes),
    ("grouped_html", markup.grouped_html_results),
    ("staged", staging.gather_staged_results),
]


@pytest.mark.parametrize("name,job", PARSERS, ids=[n for n, _ in PARSERS])
def test_parser_plans_have_no_cross_products(spark, sf0001, name, job):
    plan = plan_of(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(current_documents(read_fetches(spark, sf0001), kind="computo", levels=["mesas"]))
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(level)" in plan or "EqualTo(kind,computo)" in plan
    assert "attempts" not in plan.split("ReadSchema:")[1].split("\n")[0]

"""Physical plans: no cartesian products or per-row Python, pruned and filtered scans."""

from __future__ import annotations

import pytest

from goalline.plans import etl, features, modeling, monitoring
from tests.conftest import sf_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        features.v1_table,
        features.v2_table,
        monitoring.settled,
        monitoring.sweep,
        monitoring.auc,
        monitoring.distribution,
        modeling.over_under,
        modeling.explanations,
    ],
    ids=lambda f: f.__name__,
)
def test_no_cartesian_or_python(spark, fn):
    plan = _plan(fn(spark, sf_dir("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(features.v1_table(spark, sf_dir("sf0.001")))
    assert "Referee" not in plan and "AvgO25" not in plan


def test_league_filter_reaches_the_scan(spark):
    df = etl.selected_matches(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Div), In(Div, [RGN])" in text or "EqualTo(Div,RGN)" in text


@pytest.mark.parametrize("fn", [monitoring.errors, monitoring.specificity_alerts, monitoring.picks, monitoring.error_teams], ids=lambda f: f.__name__)
def test_top_k_per_group_is_limited_before_the_shuffle(spark, fn):
    plan = _plan(fn(spark, sf_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2

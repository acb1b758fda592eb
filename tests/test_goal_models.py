"""Goal models: every kind is fitted, validated, exported and loaded alike."""

from __future__ import annotations

import pytest
from goalline.plans import modeling
from goalline.session import checkpointed
from tests.conftest import sf_dir, spark

NAMES = {"poisson", "poisson_opt", "poisson_balanced", "xgb", "ensemble"}


@pytest.fixture(scope="module")
def table(spark):
    return checkpointed(modeling.v2_table(spark, sf_dir("sf0.001")))


def test_feature_sets_are_compared_by_list_and_metric(spark, table):
    old, new = ["home_goals_scored_L5", "away_goals_scored_L5"], ["home_goals_scored_L5", "home_goals_conceded_L5"]
    first, second = sorted(modeling.compared_sets(table, table, old, new).collect())
    assert (second.added, second.removed, second.common) == (["home_goals_conceded_L5"], ["away_goals_scored_L5"], ["home_goals_scored_L5"])
    assert second.brier_change == pytest.approx(second.brier - first.brier) and first.verdict is None
    assert second.verdict in ("switch", "keep")
    assert modeling.feature_set_verdict(0.02, (0.1, 0.3)) == "switch" and modeling.feature_set_verdict(-0.02, (0.3, 0.1)) == "keep"
    assert modeling.feature_set_verdict(0.001, (0.3, 0.1)) == "switch" and modeling.feature_set_verdict(None, (0.1, 0.1)) == "keep"

"""Settled predictions and monitoring tables against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goalline.operators import evaluation as ev
from goalline.operators import monitoring as mon
from goalline.plans import monitoring as mp
from goalline.plans import monitoring_sql as ms
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    (mp.settled, ms.SETTLED_SQL),
    (mp.classification, ms.CLASSIFICATION_SQL),
    (mp.confusion, ms.CONFUSION_SQL),
    (mp.auc, ms.AUC_SQL),
    (mp.curve, ms.CURVE_SQL),
    (mp.youden, ms.YOUDEN_SQL),
    (mp.calibration, ms.CALIBRATION_SQL),
    (mp.ece, ms.ECE_SQL),
    (mp.brier_parts, ms.BRIER_SQL),
    (mp.sweep, ms.SWEEP_SQL),
    (mp.chosen_cutoffs, ms.CHOSEN_CUTOFFS_SQL),
    (mp.distribution, ms.DISTRIBUTION_SQL),
    (mp.histogram, ms.HISTOGRAM_SQL),
    (mp.compare, ms.COMPARE_SQL),
    (mp.monthly_confusion, ms.MONTHLY_SQL),
    (mp.specificity_alerts, ms.ALERTS_SQL),
    (mp.errors, ms.ERRORS_SQL),
    (mp.error_teams, ms.ERROR_TEAMS_SQL),
    (mp.agreement, ms.AGREEMENT_SQL),
    (mp.confidences, ms.CONFIDENCES_SQL),
    (mp.recommendations, ms.RECOMMENDATIONS_SQL),
    (mp.decisions, ms.DECISIONS_SQL),
    (mp.picks, ms.PICKS_SQL),
    (mp.weekly, ms.WEEKLY_SQL),
    (mp.upcoming_calendar, ms.CALENDAR_SQL),
    (mp.bias, ms.BIAS_SQL),
    (mp.blended, ms.BLENDED_SQL),
    (mp.calibrated, ms.CALIBRATED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), duck(d), sql)


def test_ks_statistic(spark):
    d = sf_dir("sf0.01")
    assert_same(mp.ks(spark, d).drop("p_value"), duck(d), ms.KS_SQL)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_id bigint, p double, y int")


def test_auc_and_youden_examples(spark):
    s = _scored(spark, [(1, 0.2, 0), (1, 0.4, 0), (1, 0.4, 1), (1, 0.8, 1)])
    assert ev.roc_auc(s).first()["roc_auc"] == pytest.approx(0.875)
    assert ev.youden_cutoff(s).first()["cutoff"] == pytest.approx(0.8)


def test_one_class_groups(spark):
    s = _scored(spark, [(1, 0.2, 1), (1, 0.7, 1)])
    assert ev.roc_auc(s).first()["roc_auc"] is None
    assert ev.youden_cutoff(s).first()["cutoff"] == 0.5
    c = ev.confusion_at(s, (F.col("p") >= 0.5).cast("int")).first()
    assert c["specificity"] is None and c["balanced_accuracy"] == c["sensitivity"] == 0.5


def test_confusion_example(spark):
    rows = [(1, 0.1, 0)] * 24 + [(1, 0.9, 0)] * 360 + [(1, 0.1, 1)] * 24 + [(1, 0.9, 1)] * 541
    c = ev.confusion_at(_scored(spark, rows), (F.col("p") >= 0.5).cast("int")).first()
    assert c["sensitivity"] == pytest.approx(0.957522, abs=1e-6)
    assert c["specificity"] == pytest.approx(0.0625)


def test_sweep_grid_is_exact_decimals():
    g = mp.SWEEP_GRID
    assert len(g) == 90 and g[0] == 0.05 and g[-1] == 0.94 and g[25] == 0.3


def test_matches_and_predictions_are_joined_without_the_driver(spark):
    """Small estimates must not make the planner send a table of matches or predictions through the driver."""
    log = spark.createDataFrame(
        [(1, "20240101_A_B", "A", "B"), (2, None, " a", "B "), (3, "unknown", "A", "b"), (4, None, "C", "D")],
        "prediction_id bigint, fixture_id string, home_team string, away_team string",
    ).withColumn("match_date", F.lit("2024-01-01").cast("date"))
    matches = spark.createDataFrame(
        [("X", "20240101_A_B", "A", "B", 1, 2)],
        "league string, fixture_id string, home_team string, away_team string, home_goals int, away_goals int",
    ).withColumn("date", F.lit("2024-01-01").cast("date"))
    paired = mon.match_predictions(log, matches)
    assert sorted(r.prediction_id for r in paired.collect()) == [1, 2, 3]
    plan = paired._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_agreement_keeps_settled_rows_out_of_the_driver(spark):
    rows = [("L", "f1", 1, 1), ("L", "f1", 2, 0), ("L", "f2", 1, 1), ("L", "f2", 2, 1)]
    got = mon.model_agreement(spark.createDataFrame(rows, "league string, fixture_id string, model_id long, predicted int"))
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    assert [tuple(r) for r in got.collect()] == [(1, 2, 2, 0.5)]

"""What jobs publish: replays without later results, versions, cards and odd API bodies."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from goalline.operators import clean
from goalline.operators import monitoring as mon
from goalline.operators.models import PublishedModel
from goalline.plans import jobs
from goalline.plans.features import all_matches
from goalline.session import checkpointed


def _matches(spark, rows):
    named = [(f"{d}_{h}_{a}", "L", date.fromisoformat(d), h, a, x, y) for d, h, a, x, y in rows]
    schema = "fixture_id string, league string, date date, home_team string, away_team string, home_goals int, away_goals int"
    return spark.createDataFrame(named, schema)


def test_matches_of_two_sources_are_merged(spark):
    landed = _matches(spark, [("2025-01-01", "A", "B", 3, 1), ("2025-01-02", "C", "D", None, 1), ("2025-01-03", "E", "F", 0, 0)])
    fetched = _matches(spark, [("2025-01-01", " a", "B ", 3, 2), ("2025-01-02", "C", "D", 2, 1), ("2025-01-04", "G", "H", None, None)])
    rows = {r.date.day: r for r in clean.merge_sources(landed, fetched).collect()}
    assert {d: (r.source, r.home_team, r.home_goals, r.away_goals, r.score_conflict) for d, r in rows.items()} == {
        1: ("both", "A", 3, 1, True),
        2: ("both", "C", 2, 1, False),
        3: ("csv", "E", 0, 0, False),
        4: ("api", "G", None, None, False),
    }


def test_bets_are_settled_at_the_market_odds(spark):
    settled = spark.createDataFrame(
        [(1, 7, "A", "x", 0.8, 1), (2, 7, "A", "y", 0.6, 0), (3, 7, "A", "z", 0.3, 0), (4, 8, "A", "x", 0.5, 1)],
        "prediction_id long, model_id long, league string, fixture_id string, p double, y int",
    )
    odds = spark.createDataFrame(
        [("A", "x", 2.0, 2.0), ("A", "y", 1.5, 3.0), ("A", "z", 1.0, 9.0)],
        "league string, fixture_id string, over_odds double, under_odds double",
    )
    told = spark.createDataFrame([(1, "BET: Over 2.5"), (2, "BET: Over 2.5"), (4, "SKIP")], "prediction_id long, recommendation string")
    rows = {r.model_id: r for r in mon.market_benchmark(settled, odds, told).collect()}
    assert (rows[7].rows, rows[7].bets, rows[7].profit, rows[7].yield_rate) == (2, 2, 0.0, 0.0)
    assert rows[7].brier == pytest.approx(0.2) and rows[7].market_brier == pytest.approx((0.25 + (2 / 3) ** 2) / 2)
    assert (rows[8].bets, rows[8].profit, rows[8].yield_rate) == (0, 0.0, None)

"""Feature tables against their reference SQL, plus the worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goalline.operators import features as fx
from goalline.plans import features, features_sql
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    (features.appearances, features_sql.APPEARANCES_SQL),
    (features.form, features_sql.FORM_SQL),
    (features.rates, features_sql.RATES_SQL),
    (features.strength, features_sql.STRENGTH_SQL),
    (features.rest, features_sql.REST_SQL),
    (features.meetings, features_sql.MEETINGS_SQL),
    (features.weeks, features_sql.WEEKS_SQL),
    (features.baselines, features_sql.BASELINES_SQL),
    (features.ratios, features_sql.RATIOS_SQL),
    (features.momentum, features_sql.MOMENTUM_SQL),
    (features.volatility, features_sql.VOLATILITY_SQL),
    (features.derbies, features_sql.DERBIES_SQL),
    (features.positions, features_sql.POSITIONS_SQL),
    (features.context, features_sql.CONTEXT_SQL),
    (features.venue_rest, features_sql.VENUE_REST_SQL),
    (features.v1_table, features_sql.V1_SQL),
    (features.form_snapshot, features_sql.SNAPSHOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), duck(d), sql)


def _matches(spark, rows):
    return spark.createDataFrame(
        rows,
        "fixture_id string, league string, season string, date date, home_team string, away_team string, "
        "home_goals int, away_goals int",
    )


def test_rolling_example_and_volatility(spark):
    # Team A scores 1..5 against five different opponents, one week apart.
    d0 = dt.date(2024, 1, 1)
    rows = [(f"f{i}", "L", "2324", d0 + dt.timedelta(days=7 * i), "A", f"O{i}", i + 1, 0) for i in range(5)]
    app = fx.add_volatility(fx.add_rolling_means(fx.team_appearances(_matches(spark, rows))))
    got = app.where("team = 'A'").orderBy("date").select("goals_scored_L3", "goals_scored_volatility_L5").collect()
    assert [r[0] for r in got] == [None, 1.0, 1.5, 2.0, 3.0]
    assert [round(r[1], 6) for r in got] == [0.0, 0.0, 0.707107, 1.0, 1.290994]


def test_week_index_example(spark):
    rows = [
        ("a", "L", "2324", dt.date(2024, 1, 7), "A", "B", 1, 0),
        ("b", "L", "2324", dt.date(2024, 1, 8), "C", "D", 1, 0),
        ("c", "L", "2324", dt.date(2024, 1, 29), "A", "C", 1, 0),
    ]
    got = fx.week_index(_matches(spark, rows)).orderBy("date").select("gameweek").collect()
    assert [r[0] for r in got] == [0, 1, 2]


def test_positions_example(spark):
    df = spark.createDataFrame(
        [("L", 0, 9, 1), ("L", 0, 9, 2), ("L", 0, 4, 3), ("L", 0, None, 4)],
        "league string, gameweek int, home_points_L10 bigint, away_points_L10 bigint",
    )
    got = fx.form_positions(df).orderBy(F.col("away_points_L10")).select("home_position_L10").collect()
    assert [r[0] for r in got] == [1, 1, 3, 10]


def test_no_leakage_from_later_results(spark):
    d = sf_dir("sf0.001")
    base = features.all_matches(spark, d)
    cut = base.agg(F.max("date")).first()[0] - dt.timedelta(days=60)
    changed = base.withColumn(
        "home_goals", F.when(F.col("date") > F.lit(cut), F.col("home_goals") + 3).otherwise(F.col("home_goals"))
    )
    cols = ["league", "fixture_id"] + list(fx.V1_ROLLING)
    a = fx.features_v1(base).where(F.col("date") <= F.lit(cut)).select(cols)
    b = fx.features_v1(changed).where(F.col("date") <= F.lit(cut)).select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_v2_has_78_features(spark):
    assert len(fx.V2_FEATURES) == 78
    assert len(fx.V1_FEATURES) == 38
    out = features.v2_table(spark, sf_dir("sf0.001"))
    assert out.count() > 0
    assert out.where(F.col("home_goals_scored_volatility_L5") < 0).count() == 0


def test_tables_built_on_form_do_not_compute_it_again(spark):
    """The rolling means are stored once; what is built on them only reads them."""
    matches = spark.createDataFrame(
        [("X", f"m{i}", "2024", dt.date(2024, 1, 1 + i), "AB"[i % 2], "BA"[i % 2], i % 3, 1) for i in range(6)],
        "league string, fixture_id string, season string, date date, home_team string, away_team string, home_goals int, away_goals int",
    )
    table = fx.features_v1(matches)
    assert table.count() == 5
    assert "Window" not in table._jdf.queryExecution().executedPlan().toString()


def test_positions_move_the_matches_once(spark):
    df = spark.createDataFrame([("L", 0, 9, 1)], "league string, gameweek int, home_points_L10 bigint, away_points_L10 bigint")
    assert "Join" not in fx.form_positions(df)._jdf.queryExecution().sparkPlan().toString()


def test_v1_table_moves_the_matches_twice(spark, monkeypatch):
    """Once to the teams, whose history holds the meetings too, and once back; also for a match of a team with itself."""
    day = dt.date(2024, 1, 1)
    games = [("A", "B", 3), ("B", "A", 0), ("A", "A", 5), ("A", "A", 1), ("A", "B", 1), ("A", "A", 0)]
    rows = [(f"m{i}", "L", "2324", day + dt.timedelta(days=i), h, a, g, 1) for i, (h, a, g) in enumerate(games)]
    stored = []
    monkeypatch.setattr(fx, "checkpointed", lambda df: stored.append(df) or df)
    got = {r.fixture_id: r.h2h_avg_goals for r in fx.features_v1(_matches(spark, rows)).collect()}
    assert got == {"m1": 4.0, "m2": pytest.approx(16 / 6), "m3": 6.0, "m4": 2.5, "m5": 4.0}
    assert len(stored) == 1
    assert stored[0]._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 2


def test_v2_table_stores_only_the_matches(spark, monkeypatch):
    """Weeks, positions and rest come from rows that are together already; a scheduled match counts as rest, not as a week."""
    start = dt.date(2024, 1, 1)
    rows = [(f"m{i}", "L", "2324", start + dt.timedelta(days=10 * i), "A", "B", g, g) for i, g in enumerate([2, None, 1])]
    cities = spark.createDataFrame([("A", "X"), ("B", "X")], "team string, city string")
    stored = []
    monkeypatch.setattr(fx, "checkpointed", lambda df: stored.append(df) or df)
    got = fx.features_v2(_matches(spark, rows), cities).collect()
    assert [(r.fixture_id, r.gameweek, r.home_days_rest, r.league_avg_goals_L5, r.is_derby) for r in got] == [("m2", 1, 10, 2.0, 1)]
    assert len(stored) == 1


def test_weekly_positions_store_no_points(spark, monkeypatch):
    """Matches are stored before their teams' points are known, and travel only to their teams and to their week."""
    stored = []
    monkeypatch.setattr(features, "checkpointed", lambda df: stored.append(df) or df)
    monkeypatch.setattr(fx, "checkpointed", lambda df: stored.append(df) or df)
    features.positions(spark, sf_dir("sf0.001"))
    assert [df.columns for df in stored] == [[*features.MATCH_HEAD, "home_goals", "away_goals"]]

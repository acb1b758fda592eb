"""Feature tables of a data folder, built from its clean match table.

Each function takes ``(spark, data_dir)`` and returns one feature table for the
landed data in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalline.operators import clean
from goalline.operators import features as fx
from goalline.plans.etl import clean_matches
from goalline.session import checkpointed
from goalline.sources.tables import Tables

MATCH_HEAD = ("league", "fixture_id", "date", "home_team", "away_team")

# Day the landed history is complete up to; later fixtures are upcoming.
AS_OF_DATE = "2025-04-20"


def all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return clean_matches(t.result_rows, t.team_aliases)


def played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.played(all_matches(spark, data_dir))


def canonical_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team cities with team names passed through the alias map."""
    t = Tables(spark, data_dir)
    return clean.standardize_teams(t.team_cities, t.team_aliases, columns=("team",)).drop("replaced")


def appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.team_appearances(played_matches(spark, data_dir))


def form(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fx.rolling_form(played_matches(spark, data_dir))
    return f.select(*MATCH_HEAD, *fx.side_columns(fx.form_columns()))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fx.rolling_form(played_matches(spark, data_dir), metrics=fx.RATE_METRICS)
    return f.select(*MATCH_HEAD, *fx.side_columns(fx.form_columns(fx.RATE_METRICS)))


def strength(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fx.match_strength(fx.rolling_form(played_matches(spark, data_dir), windows=(10,)))
    return f.select(*MATCH_HEAD, *fx.STRENGTH_COLUMNS)


def rest(spark: SparkSession, data_dir: str) -> DataFrame:
    app = fx.add_rest_days(fx.team_appearances(played_matches(spark, data_dir)))
    m = fx.rest_advantage(fx.to_match_rows(app, ["days_rest"]))
    return m.select(
        *MATCH_HEAD,
        F.col("home_days_rest").cast("int"),
        F.col("away_days_rest").cast("int"),
        "rest_advantage",
    )


def meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.head_to_head(checkpointed(played_matches(spark, data_dir))).select(*MATCH_HEAD, "h2h_avg_goals", "h2h_over_rate")


def weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.week_index(all_matches(spark, data_dir)).select(*MATCH_HEAD, "week_start", "gameweek")


def _form_weeks(spark: SparkSession, data_dir: str, windows=(5, 10)) -> DataFrame:
    return fx.week_index(fx.rolling_form(played_matches(spark, data_dir), windows=windows))


def baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.league_baselines(_form_weeks(spark, data_dir))


def ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    fw = _form_weeks(spark, data_dir)
    out = fx.strength_ratios(fw.join(fx.league_baselines(fw), ["league", "gameweek"], "left"))
    return out.select(
        *MATCH_HEAD,
        "home_attack_ratio_L5",
        "home_attack_ratio_L10",
        "home_defense_ratio_L5",
        "home_defense_ratio_L10",
        "away_attack_ratio_L5",
        "away_attack_ratio_L10",
        "away_defense_ratio_L5",
        "away_defense_ratio_L10",
        "attack_defense_ratio_L5",
        "defense_attack_ratio_L5",
        "form_diff_L5",
        "form_diff_L10",
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fx.momentum(fx.rolling_form(played_matches(spark, data_dir)))
    return f.select(*MATCH_HEAD, *fx.MOMENTUM_COLUMNS)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    app = fx.add_volatility(fx.team_appearances(played_matches(spark, data_dir)))
    cols = ["goals_scored_volatility_L5", "goals_conceded_volatility_L5", "total_goals_volatility_L5"]
    m = fx.to_match_rows(app, cols)
    m = m.withColumn(
        "combined_volatility", (F.col("home_total_goals_volatility_L5") + F.col("away_total_goals_volatility_L5")) / 2.0
    )
    return m.select(*MATCH_HEAD, *fx.VOLATILITY_COLUMNS)


def derbies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = all_matches(spark, data_dir)
    return fx.derby_flag(m, canonical_cities(spark, data_dir)).select(*MATCH_HEAD, "is_derby")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = checkpointed(played_matches(spark, data_dir).select(*MATCH_HEAD, "home_goals", "away_goals"))
    app = fx.add_points(fx.team_appearances(matches, by_team=True)).withColumn("week_start", fx.week_start())
    # both sides of a match meet where the other matches of their week are
    m = fx.to_match_rows(app, ["points_L10"], together=("league", "week_start"))
    m = m.join(fx.week_numbers(matches).hint("merge"), ["league", "week_start"], "left")
    return fx.form_positions(m, week="week_start").select(
        *MATCH_HEAD, "gameweek", "home_points_L10", "away_points_L10", "home_position_L10", "away_position_L10"
    )


def context(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.context_flags(positions(spark, data_dir)).select(
        *MATCH_HEAD, "is_top6_clash", "is_relegation_battle", "is_mismatch", "position_diff"
    )


def venue_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.venue_rest(all_matches(spark, data_dir)).select(*MATCH_HEAD, *fx.VENUE_REST_COLUMNS)


def v1_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.features_v1(all_matches(spark, data_dir))


def v2_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.features_v2(all_matches(spark, data_dir), canonical_cities(spark, data_dir))


def team_snapshot(matches: DataFrame, as_of: str) -> DataFrame:
    """Each team's form state as of ``as_of``: its latest 5 and 10 appearances, the last included."""
    app = fx.team_appearances(fx.played(matches).where(F.col("date") <= F.lit(as_of).cast("date")))
    latest = Window.partitionBy("league", "team").orderBy(F.desc("date"), F.desc("fixture_id"), "side")
    app = app.withColumn("__rn", F.row_number().over(latest))

    def mean_last(c, n):
        return F.avg(F.when(F.col("__rn") <= n, F.col(c).cast("double")))

    return app.groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max("date").alias("last_date"),
        mean_last("goals_scored", 5).alias("goals_scored_L5"),
        mean_last("goals_conceded", 5).alias("goals_conceded_L5"),
        mean_last("over_2_5", 5).alias("over_rate_L5"),
        mean_last("goals_scored", 10).alias("goals_scored_L10"),
        mean_last("over_2_5", 10).alias("over_rate_L10"),
    )


def form_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_snapshot(all_matches(spark, data_dir), AS_OF_DATE)

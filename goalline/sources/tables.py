"""Readers for the landed tables, each with an explicit schema.

Schemas are declared, never inferred, so a drifted file fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One line of a landed results CSV; every CSV cell stays a string as read.
RESULT_ROWS_SCHEMA = (
    "source_file string, line_no int, loaded_at timestamp, Div string, Date string, "
    "HomeTeam string, AwayTeam string, FTHG string, FTAG string, FTR string, HTHG string, HTAG string, "
    "Referee string, HS string, `AS` string, HC string, AC string, HF string, AF string, HY string, AY string, "
    "HR string, AR string, AvgH string, AvgD string, AvgA string, AvgO25 string, AvgU25 string"
)

API_RESPONSES_SCHEMA = (
    "response_id bigint, endpoint string, league_id bigint, season int, requested_at timestamp, "
    "http_status int, body string"
)

FIXTURE_SHEETS_SCHEMA = "sheet_file string, line_no int, date string, home_team string, away_team string, gameweek string"

TEAM_ALIASES_SCHEMA = "alias string, canonical string"

TEAM_CITIES_SCHEMA = "team string, city string"

MODEL_REGISTRY_SCHEMA = (
    "model_id bigint, model_name string, version string, created_at timestamp, line double, cutoff double, "
    "alpha double, intercept_home double, intercept_away double, "
    "terms array<struct<feature:string,center:double,scale:double,coef_home:double,coef_away:double>>, "
    "calibration array<struct<raw:double,calibrated:double>>, "
    "cv struct<over_pct:double,balanced_accuracy:double,specificity:double,sensitivity:double>"
)

PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, model_id bigint, created_at timestamp, fixture_id string, match_date date, "
    "home_team string, away_team string, gameweek int, prob_over double, prob_raw double, "
    "expected_home_goals double, expected_away_goals double, "
    "context struct<combined_volatility:double,home_goals_volatility:double,away_goals_volatility:double,"
    "is_derby:int,is_top6_clash:int,drift_mean:double>"
)

SCHEMAS = {
    "result_rows": RESULT_ROWS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "fixture_sheets": FIXTURE_SHEETS_SCHEMA,
    "team_aliases": TEAM_ALIASES_SCHEMA,
    "team_cities": TEAM_CITIES_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for one table.

    A landing folder of files is watched as it is; a table stored as a single
    file is matched by a glob (a file stream needs a directory or a pattern).
    """
    import os

    path = table_path(data_dir, name)
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).result_rows``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

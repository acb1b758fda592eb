"""Results ETL: land CSV rows, type, canonicalise, label, validate, publish.

``clean_matches`` is the lazy plan every downstream job starts from;
``run_etl`` is the publishing job (clean table, quarantine, manifest and
validation counts).  Functions named after a table take ``(spark, data_dir)``
and return that table for the landed data in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.functions.columns import GOAL_LINES, label_name
from goalline.operators import clean
from goalline.session import run_folder
from goalline.sources import sinks
from goalline.sources.results_csv import scan_results
from goalline.sources.tables import Tables

CLEAN_MATCH_SCHEMA = (
    "fixture_id string, league string, season string, date date, home_team string, away_team string, "
    "home_goals int, away_goals int, total_goals int, "
    + ", ".join(f"{label_name(t)} int" for t in GOAL_LINES)
)

CLEAN_MATCH_COLUMNS = list(clean.MATCH_COLUMNS) + [label_name(t) for t in GOAL_LINES]


def validated_rows(result_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every landed row, typed and canonicalised, with its ``reject_reason``."""
    return clean.validate_matches(clean.typed_results(scan_results(result_rows), aliases))


def clean_matches(result_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """The clean match table: one row per kept (league, fixture_id)."""
    return clean.clean_from_validated(validated_rows(result_rows, aliases))


def run_etl(spark: SparkSession, result_rows: DataFrame, aliases: DataFrame, out_root: str) -> dict:
    """Publish the clean match table, its quarantine, manifest and validation counts.

    The validated rows are written once (a reliable cut of the lineage); the
    clean table, the quarantine and the report are all read from that copy, so
    the landed rows are parsed and ranked only once.
    """
    staged = f"{out_root}/validated"
    validated_rows(result_rows, aliases).write.mode("overwrite").parquet(staged)
    v = spark.read.parquet(staged)
    clean_df = clean.clean_from_validated(v)
    clean_path = f"{out_root}/matches"
    manifest = sinks.write_with_manifest(
        clean_df, clean_path, source="landed results csv", partition_by=("league", "season")
    )
    quarantine_path = f"{out_root}/quarantine"
    sinks.write_table(v.where(F.col("reject_reason").isNotNull()), quarantine_path, partition_by=("reject_reason",))
    report_path = f"{out_root}/validation_report"
    sinks.write_table(clean.validation_report(v).coalesce(1), report_path)
    return {
        "matches": clean_path,
        "quarantine": quarantine_path,
        "validation_report": report_path,
        "manifest": manifest,
    }


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published clean match table with its declared schema."""
    return spark.read.schema(CLEAN_MATCH_SCHEMA).parquet(path).select(*CLEAN_MATCH_COLUMNS)


# ---------------------------------------------------------------- tables by name


def scanned_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_results(Tables(spark, data_dir).result_rows)


def parsed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_results(scanned_results(spark, data_dir))


def seasons_of_results(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_results(spark, data_dir)
    return p.select(
        "source_file",
        "line_no",
        "loaded_at",
        "date",
        F.col("season").alias("file_season"),
        clean.derive_season("date").alias("derived_season"),
    )


def standardized_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    s = clean.standardize_teams(parsed_results(spark, data_dir), t.team_aliases)
    return s.select("source_file", "line_no", "loaded_at", "fixture_id", "home_team", "away_team", "replaced")


def labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = clean.over_under_targets(parsed_results(spark, data_dir))
    return labelled.select("source_file", "line_no", "loaded_at", "total_goals", *[label_name(t) for t in GOAL_LINES])


def first_landed_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_fixtures(parsed_results(spark, data_dir))


def validated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validated_rows(t.result_rows, t.team_aliases).select(
        "source_file", "line_no", "loaded_at", "league", "fixture_id", "reject_reason"
    )


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return clean.validation_report(validated_rows(t.result_rows, t.team_aliases))


def clean_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lazy clean match table of a data folder (no files written)."""
    t = Tables(spark, data_dir)
    return clean_matches(t.result_rows, t.team_aliases)


def published_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job into a fresh run folder and return the published clean table."""
    t = Tables(spark, data_dir)
    out = run_folder(spark, "etl_clean_matches")
    paths = run_etl(spark, t.result_rows, t.team_aliases, out)
    return read_clean_table(spark, paths["matches"])


def selected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches of the RGN pool from 2023-08-01 to 2024-05-31."""
    m = clean_match_table(spark, data_dir)
    return clean.filter_matches(m, start_date="2023-08-01", end_date="2024-05-31", leagues=["RGN"]).select(
        *clean.MATCH_COLUMNS
    )


def last_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.head_to_head_lookup(clean_match_table(spark, data_dir))

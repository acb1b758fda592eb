"""Structured Streaming jobs over landed files.

Upserts use merge-on-read: every micro-batch writes its accepted rows, reduced
to the latest per key, as the partition ``batch=<id>`` of a delta folder, and
its rejects to the same partition of a quarantine folder.  Both writes replace
that one partition, so replaying a batch after a failure writes the same rows
again instead of adding copies; the checkpoint makes a restart resume from the
first uncommitted batch.  The table is the latest row per key over all batch
partitions; ``compact`` folds them into one snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators import clean
from goalline.operators.monitoring import confidence, recommend, with_cutoff
from goalline.sources import api
from goalline.sources.results_csv import scan_results
from goalline.sources.tables import API_RESPONSES_SCHEMA, PREDICTION_LOG_SCHEMA, RESULT_ROWS_SCHEMA

UPSERT_COLUMNS = (
    "fixture_id",
    "league",
    "season",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "total_goals",
    "loaded_at",
)


def _write_batch_partition(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ------------------------------------------------------------------ results upsert


def row_rejects() -> F.Column:
    """The row-local validation rules (no duplicate rule: a later load replaces)."""
    missing = F.col("date").isNull() | F.col("home_team").isNull() | F.col("away_team").isNull()
    negative = F.coalesce(F.col("home_goals") < 0, F.lit(False)) | F.coalesce(F.col("away_goals") < 0, F.lit(False))
    out_of_range = (F.col("date") < F.lit(clean.MIN_MATCH_DATE).cast("date")) | (
        F.col("date") > F.lit(clean.MAX_MATCH_DATE).cast("date")
    )
    blank = (F.regexp_replace("home_team", r"^\s+|\s+$", "") == "") | (F.regexp_replace("away_team", r"^\s+|\s+$", "") == "")
    return (
        F.when(missing, "missing_field")
        .when(negative, "negative_goals")
        .when(out_of_range, "out_of_range")
        .when(blank, "blank_name")
    )


def latest_per_match(rows: DataFrame) -> DataFrame:
    """The row with the greatest loaded_at per (league, fixture_id), as a grouped max."""
    payload = [c for c in UPSERT_COLUMNS if c not in ("league", "fixture_id", "loaded_at")]
    best = rows.groupBy("league", "fixture_id").agg(F.max(F.struct("loaded_at", *payload)).alias("r"))
    return best.select("league", "fixture_id", "r.*").select(*UPSERT_COLUMNS)


def upsert_results_stream(
    spark: SparkSession,
    source_path: str,
    aliases: DataFrame,
    out_root: str,
    max_files_per_trigger: int = 1000,
    after_batch: Callable[[int], None] | None = None,
) -> dict:
    """Stream landed result rows into the clean match table; later loads win.

    ``after_batch`` gets the number of every merged batch before it counts as done, so
    it may run again for the same batch.
    """
    rows = (
        spark.readStream.schema(RESULT_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_path)
    )
    deltas, quarantine = f"{out_root}/deltas", f"{out_root}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        typed = clean.typed_results(scan_results(batch), aliases).withColumn("reject_reason", row_rejects())
        typed = typed.withColumn("total_goals", F.col("home_goals") + F.col("away_goals"))
        _write_batch_partition(typed.where(F.col("reject_reason").isNotNull()), quarantine, batch_id)
        _write_batch_partition(latest_per_match(typed.where(F.col("reject_reason").isNull())), deltas, batch_id)
        if after_batch:
            after_batch(batch_id)

    _run(rows.writeStream.foreachBatch(merge), f"{out_root}/checkpoint")
    return {"deltas": deltas, "quarantine": quarantine}


def upserted_matches(spark: SparkSession, deltas: str) -> DataFrame:
    """The match table: latest row per key over every committed batch partition."""
    return latest_per_match(spark.read.parquet(deltas).drop("batch"))


def compact(spark: SparkSession, deltas: str, target: str) -> str:
    upserted_matches(spark, deltas).write.mode("overwrite").partitionBy("league").parquet(target)
    return target


# ------------------------------------------------------------------ API ingest

API_MATCH_COLUMNS = (
    "fixture_id",
    "league",
    "season",
    "kickoff",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "total_goals",
    "status",
)


def ingest_api_stream(spark: SparkSession, source_path: str, out_root: str, max_files_per_trigger: int = 1000) -> dict:
    """Stream landed API responses into the API match table; the latest response wins."""
    responses = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_path)
    )
    deltas, quarantine = f"{out_root}/deltas", f"{out_root}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        c = api.classify_responses(batch)
        _write_batch_partition(c.where(F.col("status") != "accepted"), quarantine, batch_id)
        acc = c.where((F.col("status") == "accepted") & (F.col("endpoint") == api.FIXTURES_ENDPOINT))
        items = api.fixture_items(acc)
        best = items.groupBy(F.col("item.fixture.id").alias("__id")).agg(
            F.max(F.struct("requested_at", "response_id", "item")).alias("r")
        )
        _write_batch_partition(best.select("r.requested_at", "r.response_id", "r.item"), deltas, batch_id)

    _run(responses.writeStream.foreachBatch(merge), f"{out_root}/checkpoint")
    return {"deltas": deltas, "quarantine": quarantine}


def ingested_api_matches(spark: SparkSession, deltas: str) -> DataFrame:
    items = spark.read.parquet(deltas).drop("batch")
    latest = api.latest_item_per_fixture(items)
    ko = api.kickoff(F.col("item.fixture.date"))
    from goalline.functions.columns import utc_day

    hg, ag = F.col("item.goals.home"), F.col("item.goals.away")
    return latest.select(
        F.col("item.fixture.id").cast("string").alias("fixture_id"),
        F.col("item.league.id").cast("string").alias("league"),
        F.col("item.league.season").cast("string").alias("season"),
        ko.alias("kickoff"),
        utc_day(ko).alias("date"),
        F.col("item.teams.home.name").alias("home_team"),
        F.col("item.teams.away.name").alias("away_team"),
        hg.alias("home_goals"),
        ag.alias("away_goals"),
        (hg + ag).alias("total_goals"),
        F.col("item.fixture.status.short").alias("status"),
    )


# ------------------------------------------------------------------ prediction confidence

CONFIDENCE_COLUMNS = ("prediction_id", "confidence", "confidence_tier", "prediction_label", "recommendation")


def score_predictions_stream(
    spark: SparkSession, source_path: str, registry: DataFrame, out_root: str, max_files_per_trigger: int = 1000
) -> str:
    """Append confidence, tier, label and recommendation to predictions as they land.

    A stateless projection with a stream-static join to the (small) registry;
    the Parquet file sink commits each batch in its metadata log, so a restart
    never duplicates rows.
    """
    log = spark.readStream.schema(PREDICTION_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_path
    )
    scored = recommend(confidence(with_cutoff(log, registry))).select(*CONFIDENCE_COLUMNS)
    table = f"{out_root}/predictions"
    _run(scored.writeStream.format("parquet").option("path", table).outputMode("append"), f"{out_root}/checkpoint")
    return table

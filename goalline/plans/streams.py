"""Streaming jobs of a data folder, each run to completion (available-now trigger).

Each function takes ``(spark, data_dir)``, streams one landed table into a
fresh run folder and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalline.operators import monitoring as mon
from goalline.plans.monitoring import settled
from goalline.session import run_folder
from goalline.sources import sinks
from goalline.sources.tables import Tables, stream_path
from goalline.streaming import ingest as st
from goalline.streaming.training import training_features, training_features_stream


def upserted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_results_upsert")
    paths = st.upsert_results_stream(spark, stream_path(data_dir, "result_rows"), Tables(spark, data_dir).team_aliases, out)
    return st.upserted_matches(spark, paths["deltas"])


def current_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The V1 table by the latest scores, updated league by league while results land."""
    out = run_folder(spark, "stream_training_features")
    training_features_stream(spark, stream_path(data_dir, "result_rows"), Tables(spark, data_dir).team_aliases, out)
    return training_features(spark, out)


def resettled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions whose outcome differs between the first landed and the latest scores, written as an audit table."""
    t = Tables(spark, data_dir)
    latest = mon.settle(t.prediction_log, upserted_results(spark, data_dir), t.model_registry)
    path = run_folder(spark, "resettle_predictions") + "/changed"
    sinks.write_with_manifest(mon.changed_settlements(settled(spark, data_dir), latest), path, source="latest scores", date_col=None)
    return spark.read.parquet(path)


def ingested_api(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_api_ingest")
    paths = st.ingest_api_stream(spark, stream_path(data_dir, "api_responses"), out)
    return st.ingested_api_matches(spark, paths["deltas"])


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_prediction_confidence")
    table = st.score_predictions_stream(
        spark, stream_path(data_dir, "prediction_log"), Tables(spark, data_dir).model_registry, out
    )
    return spark.read.parquet(table).select(*st.CONFIDENCE_COLUMNS)

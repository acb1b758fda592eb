"""Streaming jobs: the final state equals the batch definition, also across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from goalline.plans import ingest_sql, streams, streams_sql
from goalline.sources.tables import RESULT_ROWS_SCHEMA, Tables
from goalline.streaming import ingest as st
from goalline.streaming.training import training_features, training_features_stream
from tests.conftest import assert_same, duck, sf_dir


def test_results_upsert_matches_batch(spark):
    d = sf_dir("sf0.001")
    assert_same(streams.upserted_results(spark, d), duck(d), streams_sql.UPSERTED_SQL)


def test_api_ingest_matches_batch(spark):
    d = sf_dir("sf0.001")
    assert_same(streams.ingested_api(spark, d), duck(d), ingest_sql.API_MATCHES_SQL)


def test_prediction_confidence_matches_batch(spark):
    d = sf_dir("sf0.001")
    assert_same(streams.scored_predictions(spark, d), duck(d), streams_sql.SCORED_PREDICTIONS_SQL)


def test_resettled_predictions_match_sql(spark):
    d = sf_dir("sf0.001")
    found = streams.resettled_predictions(spark, d)
    assert_same(found, duck(d), streams_sql.RESETTLED_SQL)
    assert not found.isEmpty()


def test_training_table_is_current_however_rows_arrive(spark):
    d = sf_dir("sf0.001")
    rows, aliases = Tables(spark, d).result_rows, Tables(spark, d).team_aliases
    landing, out = tempfile.mkdtemp(prefix="goalline-landing-"), tempfile.mkdtemp(prefix="goalline-training-")
    first = rows.agg(F.min("loaded_at")).first()[0]
    rows.where(F.col("loaded_at") == first).write.parquet(os.path.join(landing, "part1"))
    src = os.path.join(landing, "*")
    training_features_stream(spark, src, aliases, out)
    rows.where(F.col("loaded_at") != first).write.parquet(os.path.join(landing, "part2"))
    training_features_stream(spark, src, aliases, out)
    # rows of a batch that was stopped before it listed its leagues don't count
    half = spark.read.parquet(os.path.join(out, "features", "batch=0")).limit(5)
    half.write.parquet(os.path.join(out, "features", "batch=99"))
    assert_same(training_features(spark, out), duck(d), streams_sql.CURRENT_TRAINING_SQL)


def test_upsert_survives_restart_and_replay(spark):
    d = sf_dir("sf0.001")
    rows = Tables(spark, d).result_rows
    landing = tempfile.mkdtemp(prefix="goalline-landing-")
    out = tempfile.mkdtemp(prefix="goalline-upsert-")
    cuts = rows.approxQuantile("line_no", [0.5], 0.0)[0]
    rows.where(F.col("line_no") <= cuts).write.parquet(os.path.join(landing, "part1"))
    aliases = Tables(spark, d).team_aliases
    src = os.path.join(landing, "*")
    st.upsert_results_stream(spark, src, aliases, out)
    rows.where(F.col("line_no") > cuts).write.parquet(os.path.join(landing, "part2"))
    # a restart on the same checkpoint picks up only the new files
    st.upsert_results_stream(spark, src, aliases, out)
    # replaying a committed batch rewrites the same partition: no duplicates
    first = spark.read.parquet(os.path.join(out, "deltas", "batch=0"))
    first.write.mode("overwrite").parquet(os.path.join(out, "replay"))
    spark.read.parquet(os.path.join(out, "replay")).write.mode("overwrite").parquet(os.path.join(out, "deltas", "batch=0"))
    got = st.upserted_matches(spark, os.path.join(out, "deltas"))
    assert_same(got, duck(d), streams_sql.UPSERTED_SQL)
    assert spark.read.schema(RESULT_ROWS_SCHEMA).parquet(os.path.join(landing, "*")).count() == rows.count()

"""The V1 training table, kept current while results land.

All features of a match depend on matches of its own league.  So after every batch of
results, the leagues that it touched are built again from the latest scores, and late
matches, filled scores and corrections reach every feature they affect.  A batch writes
its rows to a folder of its own and then lists its leagues as published; readers take
every league from the last batch that lists it.  So a failed batch leaves the table as
it was, and one that runs again writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.operators.features import features_v1
from goalline.streaming.ingest import upsert_results_stream, upserted_matches


def training_features_stream(
    spark: SparkSession, source_path: str, aliases: DataFrame, out_root: str, max_files_per_trigger: int = 1000
) -> None:
    """Stream landed result rows into the match table and the training table under ``out_root``."""
    deltas = f"{out_root}/deltas"

    def rebuild(batch_id: int) -> None:
        leagues = spark.read.parquet(f"{deltas}/batch={batch_id}").select("league").distinct()
        # the few leagues go to the matches: a league's matches never meet in one task
        matches = upserted_matches(spark, deltas).join(F.broadcast(leagues), "league", "left_semi")
        features_v1(matches).write.mode("overwrite").parquet(f"{out_root}/features/batch={batch_id}")
        leagues.write.mode("overwrite").parquet(f"{out_root}/published/batch={batch_id}")

    upsert_results_stream(spark, source_path, aliases, out_root, max_files_per_trigger, after_batch=rebuild)


def training_features(spark: SparkSession, out_root: str) -> DataFrame:
    """The training table as last published."""
    published = spark.read.parquet(f"{out_root}/published")
    current = published.groupBy("league").agg(F.max("batch").alias("batch"))
    features = spark.read.parquet(f"{out_root}/features")
    columns = [c for c in features.columns if c != "batch"]
    return features.join(F.broadcast(current), ["league", "batch"], "left_semi").select(columns)

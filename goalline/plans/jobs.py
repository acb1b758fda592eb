"""Publishing jobs: training tables, model training and cards, cutoff tuning, monitoring.

Each job reads the landed tables of ``data_dir``, writes its outputs under a
fresh run folder of the session's checkpoint folder, and returns its main
table read back from what it wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.functions.parallel import concurrently
from goalline.operators import evaluation as ev
from goalline.operators import features as fx
from goalline.operators import goal_models as gm
from goalline.operators import monitoring as mon
from goalline.operators import selection as sel
from goalline.plans import ingest, modeling, monitoring, upcoming
from goalline.plans.etl import read_clean_table, run_etl
from goalline.session import checkpointed, run_folder
from goalline.sources import sinks
from goalline.sources.tables import MODEL_REGISTRY_SCHEMA, Tables

V1_COLUMNS = list(fx.V1_MATCH_COLUMNS) + list(fx.V1_FEATURES)


def _clean_published(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    t = Tables(spark, data_dir)
    paths = run_etl(spark, t.result_rows, t.team_aliases, f"{out}/etl")
    return read_clean_table(spark, paths["matches"])


def training_table(spark: SparkSession, data_dir: str, version: str = "1", root: str | None = None) -> DataFrame:
    """Clean matches to the V1 table, published as a version with a latest copy, CSV and manifest.

    Runs that are given the same ``root`` publish their versions side by side in its
    dataset ``features_v1``; without it, the run has a root of its own.
    """
    out = run_folder(spark, "build_training_table")
    root = root or f"{out}/datasets"
    v1 = fx.features_v1(_clean_published(spark, data_dir, out))
    sinks.write_version(v1, f"{root}/features_v1", version)
    latest = sinks.read_version(spark, f"{root}/features_v1")
    latest_path = f"{out}/features_v1_latest"
    sinks.write_with_manifest(latest, latest_path, source=f"features_v1 version {sinks.latest_version(spark, f'{root}/features_v1')}")
    sinks.write_table(spark.read.parquet(latest_path), f"{out}/exports/features_v1_csv", fmt="csv")
    sinks.write_table(ingest.league_summary(spark, data_dir).coalesce(1), f"{out}/logs/dataset_summary")
    sinks.write_table(ingest.missing_columns(spark, data_dir), f"{out}/logs/missing_report")
    return spark.read.parquet(latest_path).select(*V1_COLUMNS)


def features_v2_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches to the 78-feature V2 table, written by league with a manifest."""
    out = run_folder(spark, "build_features_v2_table")
    matches = _clean_published(spark, data_dir, out)
    t = Tables(spark, data_dir)
    from goalline.operators.clean import standardize_teams

    cities = standardize_teams(t.team_cities, t.team_aliases, columns=("team",)).drop("replaced")
    v2 = fx.features_v2(matches, cities)
    path = f"{out}/datasets/features_v2"
    sinks.write_with_manifest(v2, path, source="features_v2", partition_by=("league",))
    cols = v2.columns
    return spark.read.parquet(path).select(*cols)


# ------------------------------------------------------------------ model training


def trained_model(spark: SparkSession, data_dir: str, model_id: int = 201, k: int = 5) -> DataFrame:
    """Fit the plain Poisson model on the V1 table, evaluate, cross-validate by time, publish its card."""
    out = run_folder(spark, "train_poisson_model")
    v1 = modeling.v1_table(spark, data_dir)
    v1.write.mode("overwrite").parquet(f"{out}/training_rows")
    rows = spark.read.parquet(f"{out}/training_rows")
    model = gm.PlainPoisson().fit(rows)
    modeling.validated_on_folds(rows, gm.PlainPoisson(), k).write.parquet(f"{out}/cross_validation")
    # the card holds the means over the held-out folds
    figures = ("accuracy", "over_rate", "balanced_accuracy", "specificity", "recall")
    cvm = spark.read.parquet(f"{out}/cross_validation").agg(*[F.avg(c).alias(c) for c in figures]).first()
    cv = (100.0 * (cvm["over_rate"] or 0.0), *(float(cvm[c] or 0.0) for c in figures[2:]))
    version = f"1.{int(datetime.now(timezone.utc).timestamp())}"
    model = model.with_card(model_id=model_id, version=version, cv=cv)
    ev.classification_metrics(gm.judged(model, rows)).write.parquet(f"{out}/training_metrics")
    model.export(f"{out}/model")
    sinks.write_manifest(spark, out, {"model_id": model_id, "version": version, "cv_mean_accuracy": cvm["accuracy"]})
    return spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(f"{out}/model/card")


# ------------------------------------------------------------------ cutoff tuning

PRODUCTION_GRID = ev.linspace_grid(0.3, 0.8, 100)


def tuned_cutoffs(spark: SparkSession, data_dir: str, target_sensitivity: float = 0.55, target_specificity: float = 0.60) -> DataFrame:
    """Sweep 100 cutoffs on settled predictions, pick by the sensitivity-specificity rule, store a new card."""
    out = run_folder(spark, "tune_production_cutoff")
    s = monitoring.settled_full(spark, data_dir)
    sweep = ev.cutoff_sweep(s, PRODUCTION_GRID)
    sweep_path = f"{out}/sweep"
    sweep.write.mode("overwrite").parquet(sweep_path)
    sw = spark.read.parquet(sweep_path)
    ok = (F.col("recall") >= target_sensitivity) & (F.col("specificity") >= target_specificity)
    pick = sw.groupBy("model_id").agg(
        F.min(F.when(ok, F.struct(F.abs(F.col("over_rate") - 0.5).alias("k"), "cutoff", "recall", "specificity", "balanced_accuracy", "over_rate"))).alias("c"),
        F.min(F.struct((-F.col("balanced_accuracy")).alias("k"), "cutoff", "recall", "specificity", "balanced_accuracy", "over_rate")).alias("b"),
    )
    chosen = F.coalesce(F.col("c"), F.col("b"))
    reg = Tables(spark, data_dir).model_registry.select("model_id", F.coalesce("line", F.lit(2.5)).alias("line"))
    res = pick.join(reg, "model_id", "left").select(
        "model_id",
        chosen["cutoff"].alias("cutoff"),
        chosen["recall"].alias("sensitivity"),
        chosen["specificity"].alias("specificity"),
        chosen["balanced_accuracy"].alias("balanced_accuracy"),
        chosen["over_rate"].alias("over_rate"),
        F.col("c").isNotNull().alias("met_targets"),
        F.coalesce(F.col("line"), F.lit(2.5)).alias("line"),
    )
    res_path = f"{out}/chosen"
    res.write.mode("overwrite").parquet(res_path)
    chosen_df = spark.read.parquet(res_path)
    registry = Tables(spark, data_dir).model_registry
    cards = registry.join(chosen_df.select("model_id", F.col("cutoff").alias("__c")), "model_id", "inner").withColumns(
        {"cutoff": F.col("__c"), "version": F.concat(F.col("version"), F.lit("+cutoff")), "created_at": F.current_timestamp()}
    ).drop("__c")
    cards.write.mode("overwrite").parquet(f"{out}/model_cards")
    return chosen_df


# ------------------------------------------------------------------ monitoring publication


def monitoring_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile predictions with results once, then publish every dashboard table from that copy."""
    out = run_folder(spark, "publish_monitoring_tables")
    settled = monitoring.settled_full(spark, data_dir)
    settled.write.mode("overwrite").parquet(f"{out}/settled")
    s = spark.read.parquet(f"{out}/settled")
    t = Tables(spark, data_dir)
    c = ev.confusion_at(s, F.col("predicted"))
    kpi = c.join(t.model_registry.select("model_id", "cv"), "model_id").select(
        "model_id",
        (100.0 * F.col("predicted_over_rate")).alias("over_pct"),
        "balanced_accuracy",
        "specificity",
        "sensitivity",
        (100.0 * F.col("predicted_over_rate") - F.col("cv.over_pct")).alias("delta_over_pct"),
        (F.col("balanced_accuracy") - F.col("cv.balanced_accuracy")).alias("delta_balanced_accuracy"),
        (F.col("specificity") - F.col("cv.specificity")).alias("delta_specificity"),
        (F.col("sensitivity") - F.col("cv.sensitivity")).alias("delta_sensitivity"),
    )
    trend = mon.confusion_by(s.withColumn("month", F.trunc("date", "month")), ["model_id", "month"]).withColumn(
        "in_trend", F.col("rows") >= 10
    )
    tables = {
        "bias": mon.prediction_bias(t.prediction_log),
        "kpi": kpi,
        "trend": trend,
        "alerts": mon.specificity_alert(s),
        "errors": mon.error_analysis(s),
        "errors_by_team": mon.errors_by_team(s),
        "agreement": mon.model_agreement(s),
        "drift": modeling.drift(spark, data_dir),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, int(spark.read.parquet(path).count())))
    sinks.write_manifest(spark, out, {"tables": {n: {"path": p, "rows": r} for n, p, r in rows}})
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


# ------------------------------------------------------------------ retraining tournament

TOURNAMENT_SCHEMA = (
    "model_name string, fold int, cutoff double, sensitivity double, specificity double, balanced_accuracy double, "
    "over_rate double, selected boolean"
)


def tournament(spark: SparkSession, data_dir: str, k: int = 5, quick: bool = False, trees: int = gm.TREES) -> DataFrame:
    """Five candidates compared on expanding time folds; the winner is refit on all rows and exported.

    Every choice that fitting makes, such as the ridge strength and the cutoffs, is made
    on the training rows of each fold.  Models whose mean specificity reaches 0.5 are
    preferred; then the best balanced accuracy, then specificity.  ``quick`` evaluates
    the last fold only.
    """
    out = run_folder(spark, "retrain_model_tournament")
    sel.assign_folds(modeling.v2_table(spark, data_dir), k=k).write.parquet(f"{out}/folds")
    table = spark.read.parquet(f"{out}/folds")
    starts = table.where("test_fold is not null").groupBy("test_fold").agg(F.min("position").alias("start")).collect()

    def results(number: int, start: int) -> list[tuple]:
        test, found = table.where(F.col("test_fold") == number), []
        for name, model in gm.fitted_candidates(table.where(F.col("position") < start), trees).items():
            cut = model.card.cutoff
            c = ev.confusion_at(gm.judged(model, test), (F.col("p") >= cut).cast("int")).first()
            figures = (c["sensitivity"], c["specificity"], c["balanced_accuracy"], c["predicted_over_rate"])
            found.append((name, number, float(cut), *figures))
        return found

    folds = sorted(starts)[-1:] if quick else sorted(starts)
    rows = sum(concurrently([lambda fold=fold: results(*fold) for fold in folds]), [])
    per_fold = spark.createDataFrame([r + (False,) for r in rows], TOURNAMENT_SCHEMA)
    figures = ("balanced_accuracy", "specificity", "sensitivity", "over_rate", "cutoff")
    means = per_fold.groupBy("model_name").agg(*[F.avg(c).alias(c) for c in figures]).collect()
    pool = [m for m in means if (m["specificity"] or 0) >= 0.5] or means
    winner = sorted(pool, key=lambda m: (-(m["balanced_accuracy"] or 0), -(m["specificity"] or 0), m["model_name"]))[0]
    summary = [
        (m["model_name"], None, m["cutoff"], m["sensitivity"], m["specificity"], m["balanced_accuracy"], m["over_rate"],
         m["model_name"] == winner["model_name"])
        for m in means
    ]
    per_fold.unionByName(spark.createDataFrame(summary, TOURNAMENT_SCHEMA)).write.parquet(f"{out}/results")
    cv = (100.0 * (winner["over_rate"] or 0.0), *(winner[c] or 0.0 for c in ("balanced_accuracy", "specificity", "sensitivity")))
    model = gm.fitted_candidates(table, trees)[winner["model_name"]]
    model.with_card(model_id=301, version="production", cutoff=float(winner["cutoff"]), cv=cv).export(f"{out}/production")
    return spark.read.parquet(f"{out}/results")


# ------------------------------------------------------------------ exported models


def exported_model_scores(table: DataFrame, fixtures: DataFrame, out: str, trees: int = gm.TREES) -> DataFrame:
    """Fit the five candidates on ``table``, export and load each, and score ``fixtures`` with both copies."""
    spark, key = table.sparkSession, ["league", "date", "home_team", "away_team"]
    scores = []
    for name, fitted in gm.fitted_candidates(table, trees).items():
        fitted.export(f"{out}/{name}")
        loaded = gm.load_goal_model(spark, f"{out}/{name}")
        # the fitted model's probability stays in the table that the loaded one scores
        before = fitted.transform(fixtures).withColumnRenamed("prob_over", "prob_fitted")
        after = loaded.transform(before).withColumns({"model": F.lit(name), "cutoff": F.lit(loaded.card.cutoff)})
        goals = ("expected_home_goals", "expected_away_goals")
        scores.append(after.select("model", *key, "prob_fitted", "prob_over", "cutoff", "prediction", *goals))
    return reduce(DataFrame.unionByName, scores)


def exported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upcoming fixtures, scored by every candidate as fitted and as loaded from its export."""
    table = checkpointed(modeling.v2_table(spark, data_dir))
    fixtures = upcoming.upcoming_features(spark, data_dir).dropDuplicates(["league", "date", "home_team", "away_team"])
    return exported_model_scores(table, checkpointed(fixtures), run_folder(spark, "exported_models"))

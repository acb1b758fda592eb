"""Monitoring tables of a data folder: settled predictions and everything built on them.

Each function takes ``(spark, data_dir)`` and returns one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalline.functions.columns import finite_or_null
from goalline.operators import evaluation as ev
from goalline.operators import monitoring as mon
from goalline.plans.etl import clean_matches
from goalline.session import checkpointed
from goalline.sources.tables import Tables

# First day after the landed history: predictions for it and later are upcoming.
UPCOMING_FROM = "2025-04-21"
CALENDAR_TO = "2025-05-04"

# Registry ids of the published models used by fixed reports.
PLAIN_MODEL = 101
BALANCED_MODEL = 102
TREE_MODEL = 104


def settled_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled predictions, computed once for all the steps that read them."""
    t = Tables(spark, data_dir)
    matches = checkpointed(clean_matches(t.result_rows, t.team_aliases))
    return checkpointed(mon.settle(t.prediction_log, matches, t.model_registry))


def settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_full(spark, data_dir).select(*mon.SETTLED_COLUMNS)


def classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(settled_full(spark, data_dir))


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = settled_full(spark, data_dir)
    cut = s.groupBy("model_id").agg(F.first("cutoff").alias("cutoff"))
    c = ev.confusion_at(s, F.col("predicted"))
    return c.join(cut, "model_id").select(
        "model_id",
        "cutoff",
        *[F.col(x).cast("bigint") for x in ("tn", "fp", "fn", "tp")],
        "sensitivity",
        "specificity",
        "balanced_accuracy",
        "predicted_over_rate",
    )


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(settled_full(spark, data_dir))


def curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(settled_full(spark, data_dir))


def youden(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.youden_cutoff(settled_full(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_error(settled_full(spark, data_dir))


def ece(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.expected_calibration_error(settled_full(spark, data_dir))


def reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    from goalline.functions.stats import binomial_quantile

    b = ev.calibration_bins(settled_full(spark, data_dir))
    return b.select(
        "model_id",
        F.col("bin").cast("int"),
        F.col("n").cast("bigint"),
        "p_mean",
        "y_mean",
        (binomial_quantile(F.col("n"), F.col("y_mean"), F.lit(0.025)) / F.col("n")).alias("ci_low"),
        (binomial_quantile(F.col("n"), F.col("y_mean"), F.lit(0.975)) / F.col("n")).alias("ci_high"),
    )


def brier_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.brier_decomposition(settled_full(spark, data_dir))


SWEEP_GRID = ev.sweep_grid(0.05, 0.94, 0.01)


def sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cutoff_sweep(settled_full(spark, data_dir), SWEEP_GRID)


def chosen_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.select_cutoff(sweep(spark, data_dir))


def distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_distribution(settled_full(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_histogram(settled_full(spark, data_dir))


def compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models at their own cutoffs with a strict ``p > cutoff``; best flags and AUC gain."""
    s = settled_full(spark, data_dir)
    strict = (F.col("p") > F.col("cutoff")).cast("int")
    c = ev.confusion_at(s, strict)
    c = c.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows").cast("double")))
    a = ev.roc_auc(s).select("model_id", "roc_auc")
    out = c.join(a, "model_id", "left").select("model_id", "accuracy", "balanced_accuracy", "roc_auc")
    # one row per model: the flags are windows over that small table
    everyone = Window.partitionBy()
    best_bal = F.min(F.struct((-F.col("balanced_accuracy")).alias("k"), "model_id")).over(everyone)["model_id"]
    # a model with one class has no area and is never the best
    best_auc = F.min(F.when(F.col("roc_auc").isNotNull(), F.struct((-F.col("roc_auc")).alias("k"), "model_id"))).over(everyone)["model_id"]
    first_auc = F.min(F.struct("model_id", "roc_auc")).over(everyone)["roc_auc"]
    return out.select(
        "model_id",
        "accuracy",
        "balanced_accuracy",
        "roc_auc",
        (F.col("model_id") == best_bal).alias("best_balanced"),
        F.coalesce(F.col("model_id") == best_auc, F.lit(False)).alias("best_auc"),
        (F.col("roc_auc") - first_auc).alias("gain_auc"),
    )


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    s = settled_full(spark, data_dir)
    c = ev.confusion_at(s, F.col("predicted"))
    cv = t.model_registry.select("model_id", "cv")
    j = c.join(cv, "model_id", "inner")
    over = 100.0 * F.col("predicted_over_rate")
    return j.select(
        "model_id",
        over.alias("over_pct"),
        "balanced_accuracy",
        "specificity",
        "sensitivity",
        (over - F.col("cv.over_pct")).alias("delta_over_pct"),
        (F.col("balanced_accuracy") - F.col("cv.balanced_accuracy")).alias("delta_balanced_accuracy"),
        (F.col("specificity") - F.col("cv.specificity")).alias("delta_specificity"),
        (F.col("sensitivity") - F.col("cv.sensitivity")).alias("delta_sensitivity"),
    )


def monthly_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = settled_full(spark, data_dir).withColumn("month", F.trunc("date", "month"))
    c = mon.confusion_by(s, ["model_id", "month"])
    return c.select(
        "model_id",
        "month",
        F.col("rows").cast("bigint"),
        *[F.col(x).cast("bigint") for x in ("tn", "fp", "fn", "tp")],
        "specificity",
        "sensitivity",
        (F.col("rows") >= 10).alias("in_trend"),
    )


def specificity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.specificity_alert(settled_full(spark, data_dir))


def ks(spark: SparkSession, data_dir: str) -> DataFrame:
    from goalline.functions.ranking import unit_bucket

    s = settled_full(spark, data_dir)
    return ev.two_sample_ks(s, ["model_id"], "p", "y", unit_bucket(F.col("p")))


def errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.error_analysis(settled_full(spark, data_dir))


def error_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.errors_by_team(settled_full(spark, data_dir))


def agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.model_agreement(settled_full(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Accuracy, Brier and log loss per time fold of each model's settled rows, summarised."""
    from goalline.operators.selection import assign_folds, summarise_folds

    s = settled_full(spark, data_dir)
    folded = assign_folds(s, ["model_id"], k=k).where(F.col("test_fold").isNotNull())
    per_fold = folded.groupBy("model_id", "test_fold").agg(
        F.avg(((F.col("p") >= 0.5).cast("int") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg(ev.log_loss_term()).alias("log_loss"),
    )
    return summarise_folds(per_fold, ["model_id"], ["accuracy", "brier", "log_loss"])


# ------------------------------------------------------------------ prediction log only


def scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log with model cutoff, confidence, tier, label and recommendation."""
    t = Tables(spark, data_dir)
    s = mon.with_cutoff(t.prediction_log, t.model_registry)
    return mon.recommend(mon.confidence(s))


def confidences(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.confidence(Tables(spark, data_dir).prediction_log).select("prediction_id", "confidence", "confidence_tier")


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_log(spark, data_dir).select("prediction_id", "prediction_label", "recommendation")


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mon.decide(t.prediction_log, t.model_registry).select("prediction_id", "model_id", "cutoff", "decision", "margin")


def picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.top_picks(scored_log(spark, data_dir), UPCOMING_FROM)


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = settled_full(spark, data_dir).select("prediction_id", "model_id", "gameweek", "p", "y")
    r = scored_log(spark, data_dir).select("prediction_id", "confidence", "recommendation")
    return mon.weekly_bets(s.join(r, "prediction_id", "left"))


def upcoming_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    log = scored_log(spark, data_dir).where(
        (F.col("model_id") == BALANCED_MODEL)
        & F.col("match_date").between(F.lit(UPCOMING_FROM).cast("date"), F.lit(CALENDAR_TO).cast("date"))
    )
    return mon.calendar(mon.latest_per_fixture(log, keys=()))


def bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.prediction_bias(Tables(spark, data_dir).prediction_log)


def blended(spark: SparkSession, data_dir: str) -> DataFrame:
    b = mon.blend(Tables(spark, data_dir).prediction_log, BALANCED_MODEL, TREE_MODEL)
    return b.select(
        "fixture_id",
        F.col("p_first").alias("p_balanced"),
        F.col("p_second").alias("p_trees"),
        F.col("p_blend").alias("p_ensemble"),
    )


def calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    log = t.prediction_log.where(F.col("model_id") == BALANCED_MODEL)
    knots = t.model_registry.where(F.col("model_id") == BALANCED_MODEL).select(
        "model_id", F.array_sort("calibration", lambda a, b: F.when(a["raw"] < b["raw"], -1).when(a["raw"] > b["raw"], 1).otherwise(0)).alias("knots")
    )
    j = log.join(F.broadcast(knots), "model_id", "left")
    x = finite_or_null("prob_raw")
    return j.select("prediction_id", "prob_raw", mon.interpolate_knots(x, F.col("knots")).alias("calibrated"))


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each model's logged probabilities (rank error under 1e-4 n)."""
    log = Tables(spark, data_dir).prediction_log
    x = log.select("model_id", finite_or_null("prob_over").alias("p")).where(F.col("p").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = x.groupBy("model_id").agg(F.percentile_approx("p", qs, 10000).alias("v"))
    return agg.select(
        "model_id",
        F.posexplode("v").alias("i", "value"),
    ).select("model_id", ((F.col("i") + 1) / 10.0).alias("q"), "value")


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a model beat the market?  Odds come from the landed row that each clean match was taken from."""
    from goalline.plans.etl import validated_rows

    t = Tables(spark, data_dir)
    line = ["source_file", "line_no", "loaded_at"]
    kept = validated_rows(t.result_rows, t.team_aliases).where("reject_reason is null").select("league", "fixture_id", *line)
    landed = spark.read.parquet(f"{data_dir}/result_rows.parquet")
    number = r"^\s*[0-9]+(\.[0-9]+)?\s*$"
    odds = landed.select(
        *line,
        *[F.when(F.col(c).rlike(number), F.trim(c).cast("double")).alias(n) for c, n in (("AvgO25", "over_odds"), ("AvgU25", "under_odds"))],
    ).dropDuplicates(line)
    return mon.market_benchmark(settled_full(spark, data_dir), kept.join(odds, line), recommendations(spark, data_dir))

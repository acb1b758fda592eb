"""Model tables of a data folder: scoring with the registry, fits, diagnostics, selection.

Each function takes ``(spark, data_dir)`` and returns one table.  Fits run on
MLlib over the whole feature table; only coefficients and small aggregated
matrices come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalline.functions.columns import finite_or_null
from goalline.functions.linear import gram_matrix
from goalline.functions.parallel import concurrently
from goalline.functions.ranking import exact_quantiles, real_bucket
from goalline.functions.sizing import small_side
from goalline.operators import diagnostics as dg
from goalline.operators import evaluation as ev
from goalline.operators import features as fx
from goalline.operators import goal_models as gm
from goalline.operators import models as md
from goalline.operators import selection as sel
from goalline.plans.features import played_matches, v1_table, v2_table
from goalline.plans.monitoring import BALANCED_MODEL, PLAIN_MODEL, settled_full
from goalline.session import checkpointed
from goalline.sources.tables import Tables

KEYS = ("league", "fixture_id")
V1_FEATURES = list(fx.V1_FEATURES)
V2_FEATURES = list(fx.V2_FEATURES)


def _v1(spark, data_dir):
    return v1_table(spark, data_dir)


def plain_model(spark: SparkSession, data_dir: str) -> md.PublishedModel:
    return md.PublishedModel.load(Tables(spark, data_dir).model_registry, PLAIN_MODEL)


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = plain_model(spark, data_dir)
    return m.expected_goals(_v1(spark, data_dir)).select(*KEYS, "lambda_home", "lambda_away")


def over_under(spark: SparkSession, data_dir: str) -> DataFrame:
    m = plain_model(spark, data_dir)
    out = md.over_under(m.expected_goals(_v1(spark, data_dir)), line=m.line)
    return out.select(*KEYS, "prob_over", "prob_under", "prediction", "expected_total_goals")


def explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.explain(_v1(spark, data_dir), plain_model(spark, data_dir), KEYS)


def importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.term_importance(Tables(spark, data_dir).model_registry, PLAIN_MODEL)


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.class_weights(_v1(spark, data_dir))


def loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    v1 = _v1(spark, data_dir)
    scored = plain_model(spark, data_dir).expected_goals(v1)
    w = md.class_weights(v1).select("over_2_5", "weight")
    j = scored.join(small_side(w), "over_2_5", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    parts = [
        j.select(F.lit(s).alias("side"), md.poisson_loglik_term(F.col(f"{s}_goals"), F.col(f"lambda_{s}"), F.col("weight")).alias("t"))
        for s in md.SIDES
    ]
    return parts[0].unionByName(parts[1]).groupBy("side").agg(F.avg("t").alias("loglik"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the plain model's goal rates at lines 1.5, 2.5 and 3.5."""
    scored = plain_model(spark, data_dir).expected_goals(_v1(spark, data_dir))
    parts = []
    for line in (1.5, 2.5, 3.5):
        p = md.over_under(scored, line=line).select(
            F.lit(line).alias("line"), F.col("prob_over").alias("p"), (F.col("total_goals") > line).cast("int").alias("y")
        )
        parts.append(p)
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    m = ev.classification_metrics(long, by=["line"])
    return m.select("line", "rows", "accuracy", "roc_auc", "brier", "log_loss")


# ------------------------------------------------------------------ model inputs


def _v1_long(spark, data_dir):
    return dg.long_features(_v1(spark, data_dir), KEYS, V1_FEATURES)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.prepare(_v1_long(spark, data_dir)).select(*KEYS, "feature", "value")


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.standardize_long(dg.prepare(_v1_long(spark, data_dir))).select(*KEYS, "feature", "z")


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    form = checkpointed(fx.rolling_form(played_matches(spark, data_dir)))
    long = dg.long_features(form, KEYS, fx.V1_ROLLING)
    med = exact_quantiles(long, ["feature"], "value", [0.5], bucket=real_bucket(F.col("value")))
    j = long.join(F.broadcast(med.select("feature", F.col("value").alias("__med"))), "feature", "left")
    return j.select(
        *KEYS, "feature", F.coalesce(F.col("value"), F.col("__med")).alias("value"), F.col("value").isNull().alias("imputed")
    )


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.temporal_split(_v1(spark, data_dir).select(*KEYS, "date")).select(*KEYS, "position", "split")


def folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.assign_folds(_v1(spark, data_dir).select(*KEYS, "date")).select(*KEYS, "position", "test_fold")


# ------------------------------------------------------------------ fits


def poisson_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = md.fit_two_sides(_v1(spark, data_dir), md.PLAIN_FEATURES)
    rows = md.coefficient_rows(models, md.PLAIN_FEATURES)
    return spark.createDataFrame(rows, "side string, term string, coefficient double")


def poisson_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v1 = _v1(spark, data_dir)
    models, _ = md.fit_two_sides(v1, md.PLAIN_FEATURES)
    z, _ = md.standardize(v1, md.PLAIN_FEATURES)
    chi2 = md.pearson_chi2(models, z, md.PLAIN_FEATURES)
    rows = md.summary_rows(models, md.PLAIN_FEATURES)
    df = spark.createDataFrame(rows, md.SUMMARY_SCHEMA)
    chi = spark.createDataFrame([(k, float(v)) for k, v in chi2.items()], "side string, pearson_chi2 double")
    return df.join(F.broadcast(chi), "side")


FOLD_SCHEMA = (
    "fold int, train_rows bigint, test_rows bigint, accuracy double, precision double, recall double, f1 double, "
    "log_loss double, brier double, roc_auc double, calibration_error double, over_rate double, specificity double, balanced_accuracy double"
)


def validated_on_folds(table: DataFrame, estimator: Estimator, k: int = 5) -> DataFrame:
    """Fit ``estimator`` on each expanding time fold of a feature table; metrics and sizes per fold.

    The rows are written once, when they are put in order, so every fit reads the same ones.
    """
    table = sel.assign_folds(table, k=k)
    starts = table.where("test_fold is not null").groupBy("test_fold").agg(F.min("position").alias("start")).collect()

    def fold(number: int, start: int) -> tuple:
        train = table.where(F.col("position") < start)
        model = estimator.fit(train)
        scored = checkpointed(gm.judged(model, table.where(F.col("test_fold") == number)))
        m = ev.classification_metrics(scored, by=["model_id"]).first()
        c = ev.confusion_at(scored, (F.col("p") >= model.card.cutoff).cast("int")).first()
        names = ("accuracy", "precision", "recall", "f1", "log_loss", "brier", "roc_auc", "calibration_error")
        figures = [None if m[n] is None else float(m[n]) for n in names]
        return (number, start, int(m["rows"]), *figures, c["predicted_over_rate"], c["specificity"], c["balanced_accuracy"])

    rows = concurrently([lambda s=s: fold(s.test_fold, s.start) for s in sorted(starts)])
    return table.sparkSession.createDataFrame(rows, FOLD_SCHEMA)


def cross_validated(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Refit the plain model on each expanding time fold of the V1 table."""
    return validated_on_folds(_v1(spark, data_dir), gm.PlainPoisson(), k)


def ridge_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated weighted Poisson log-likelihood of each ridge strength (best marked)."""
    rows = gm.alpha_scores(checkpointed(v2_table(spark, data_dir)), gm.BALANCED_FEATURES)
    best = gm.best_alpha(rows)
    return spark.createDataFrame([(a, s, a == best) for a, s in rows], "alpha double, cv_loglik double, selected boolean")


def balanced_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted ridge Poisson fit on V2 features, with isotonic calibration and a Youden cutoff.

    Returns the coefficients on standardized features with the model's alpha,
    cutoff and calibration knots on every row.
    """
    card = gm.BalancedPoisson().fit(checkpointed(v2_table(spark, data_dir))).card
    rows = []
    for side in md.SIDES:
        terms = [("intercept", getattr(card, f"intercept_{side}"))] + [(t["feature"], t[f"coef_{side}"]) for t in card.terms]
        rows += [(side, term, value, card.alpha, card.cutoff, card.calibration) for term, value in terms]
    return spark.createDataFrame(
        rows,
        "side string, term string, coefficient double, alpha double, cutoff double, "
        "calibration array<struct<raw double, calibrated double>>",
    )


def isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone fit of model 102's raw probabilities to outcomes on all settled predictions."""
    s = settled_full(spark, data_dir).where(F.col("model_id") == BALANCED_MODEL)
    s = s.select(F.round(finite_or_null("prob_raw"), 6).alias("raw"), F.col("y").cast("double").alias("y")).where(
        F.col("raw").isNotNull()
    )
    data = VectorAssembler(inputCols=["raw"], outputCol="__x").transform(s)
    model = IsotonicRegression(featuresCol="__x", labelCol="y", isotonic=True).fit(data)
    xs = VectorAssembler(inputCols=["raw"], outputCol="__x").transform(s.select("raw").distinct())
    out = model.transform(xs).select("raw", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("fitted"))
    return out


def boosted(spark: SparkSession, data_dir: str, trees: int = gm.TREES) -> DataFrame:
    """Boosted trees on V2 features: trained on the first 80% in time, scored on the rest."""
    v2 = sel.earlier_rows(checkpointed(v2_table(spark, data_dir)), 0.8, "train")
    model = gm.BoostedTrees(trees=trees).fit(v2.where("train = 1"))
    return gm.judged(model, v2.where("train = 0")).select(*KEYS, "date", "y", F.col("p").alias("prob_over"))


# Metrics of a feature set, and whether more of them is better.
SET_METRICS = {"accuracy": True, "roc_auc": True, "brier": False, "log_loss": False}
SETS_SCHEMA = (
    "feature_set string, features int, test_rows bigint, over_rate double, added array<string>, removed array<string>, "
    "common array<string>, verdict string, "
    + ", ".join(f"{m} double" for m in SET_METRICS) + ", " + ", ".join(f"{m}_change double" for m in SET_METRICS)
)


def feature_set_verdict(auc_change: float | None, base_rate_gaps: tuple[float, float], least: float = 0.005) -> str:
    """Whether to switch to the new features.

    They are better if they rank matches better by ``least``; if they rank them as
    well, those that predict overs at a rate closer to the real one win.
    """
    if auc_change is not None and abs(auc_change) >= least:
        return "switch" if auc_change > 0 else "keep"
    old, new = base_rate_gaps
    return "switch" if new < old else "keep"


def compared_sets(old: DataFrame, new: DataFrame, old_features, new_features, names=("v1", "v2")) -> DataFrame:
    """The plain model on two feature tables over their common dates, 80/20 in time.

    One row per feature set; the second row has the features that it adds, drops and
    shares, the change of every metric and the verdict.
    """
    common = old.select("date").intersect(new.select("date"))

    def measured(table: DataFrame, features: list[str]) -> tuple[dict, float]:
        d = checkpointed(sel.temporal_split(table.join(small_side(common), "date", "left_semi")))
        train = d.where(F.col("split") == "train")
        model = gm.PlainPoisson(md.independent_features(train, features)).fit(train)
        scored = checkpointed(gm.judged(model, d.where(F.col("split") == "test")))
        m = ev.classification_metrics(scored).first().asDict()
        c = ev.confusion_at(scored, (F.col("p") >= 0.5).cast("int")).first()
        real = scored.agg(F.avg("y")).first()[0]
        return m | {"over_rate": c["predicted_over_rate"]}, abs(c["predicted_over_rate"] - real)

    (a, gap_a), (b, gap_b) = concurrently([lambda: measured(old, list(old_features)), lambda: measured(new, list(new_features))])
    first, second = set(old_features), set(new_features)
    change = {m: None if None in (a[m], b[m]) else float(b[m] - a[m]) for m in SET_METRICS}
    lists = (sorted(second - first), sorted(first - second), sorted(first & second))
    verdict = feature_set_verdict(change["roc_auc"], (gap_a, gap_b))
    rows = [
        (names[0], len(first), a["rows"], a["over_rate"], None, None, None, None, *[a[m] for m in SET_METRICS], *[None] * len(change)),
        (names[1], len(second), b["rows"], b["over_rate"], *lists, verdict, *[b[m] for m in SET_METRICS], *change.values()),
    ]
    return old.sparkSession.createDataFrame(rows, SETS_SCHEMA)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain model on V1 and on V2 features."""
    v1, v2 = checkpointed(_v1(spark, data_dir)), checkpointed(v2_table(spark, data_dir))
    return compared_sets(v1, v2, V1_FEATURES, V2_FEATURES)


# ------------------------------------------------------------------ diagnostics


def diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.diagnose(_v1_long(spark, data_dir)).select("feature", "missing", "infinite", "huge", "std", "constant")


def label_correlations(spark: SparkSession, data_dir: str, v1: DataFrame | None = None) -> DataFrame:
    from goalline.functions.stats import t_test_p_value

    v1 = _v1(spark, data_dir) if v1 is None else v1
    long = dg.long_features(v1.withColumn("y", F.col("over_2_5")), [*KEYS, "y"], V1_FEATURES)
    rho = dg.spearman(long, "y")
    t = F.col("rho") * F.sqrt((F.col("n") - 2) / (1 - F.col("rho") * F.col("rho")))
    p = F.when(F.col("rho").isNull(), F.lit(None).cast("double")).when(F.abs(F.col("rho")) >= 1, F.lit(0.0)).otherwise(
        t_test_p_value(t, (F.col("n") - 2).cast("double"))
    )
    out = rho.withColumn("p_value", p)
    stars = F.when(F.col("p_value") < 0.001, "***").when(F.col("p_value") < 0.01, "**").when(F.col("p_value") < 0.05, "*").otherwise("")
    w = Window.orderBy(F.abs(F.col("rho")).desc_nulls_last(), "feature")
    return out.select("feature", "rho", "p_value", stars.alias("stars"), F.row_number().over(w).cast("int").alias("order"))


def inflation(spark: SparkSession, data_dir: str, v1: DataFrame | None = None) -> DataFrame:
    g = gram_matrix((_v1(spark, data_dir) if v1 is None else v1).select(*V1_FEATURES))
    return spark.createDataFrame(dg.vif_from_gram(g, V1_FEATURES), "feature string, vif double")


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    v1 = checkpointed(_v1(spark, data_dir))
    vif = inflation(spark, data_dir, v1)
    rho = label_correlations(spark, data_dir, v1).select("feature", "rho")
    j = vif.join(rho, "feature", "full")
    issue = F.when(F.abs(F.col("rho")) > 0.7, "high_correlation").when(F.col("vif") > 10, "high_vif")
    return j.select("feature", "vif", "rho", issue.alias("issue"))


def problem_features(spark: SparkSession, data_dir: str) -> DataFrame:
    v1 = checkpointed(_v1(spark, data_dir))
    vif = inflation(spark, data_dir, v1)
    rho = label_correlations(spark, data_dir, v1).select("feature", "rho")
    terms = Tables(spark, data_dir).model_registry.where(F.col("model_id") == PLAIN_MODEL).select(F.inline("terms"))
    j = vif.join(rho, "feature", "full").join(terms.select("feature", "coef_home", "coef_away"), "feature", "full")
    reasons = F.array_compact(
        F.array(
            F.when(F.abs(F.col("coef_home")) > 0.2, F.when(F.abs(F.col("coef_away")) > 0.2, F.lit("coefficients"))),
            F.when(F.abs(F.col("rho")) > 0.3, F.lit("correlation")),
            F.when(F.col("vif") > 10, F.lit("vif")),
        )
    )
    out = j.select("feature", F.array_sort(reasons).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def drift(spark: SparkSession, data_dir: str, before_share: float = 0.6, min_rows: int = 30) -> DataFrame:
    p = sel.earlier_rows(_v1(spark, data_dir), before_share, "before")
    long = dg.long_features(p, [*KEYS, "before"], V1_FEATURES).where(F.col("value").isNotNull() & ~F.isnan("value"))
    ks = ev.two_sample_ks(long, ["feature"], "value", "before", real_bucket(F.col("value")), min_rows=min_rows)
    # features with no value at all still get a row
    names = spark.createDataFrame([(f,) for f in V1_FEATURES], "feature string")
    ks = names.join(ks, "feature", "left")
    ks = ks.select("feature", "ks", "p_value", (F.col("p_value") < 0.05).alias("drifted"))
    return dg.drift_rank(ks)

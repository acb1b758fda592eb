"""Evaluation of probability scores against 0/1 outcomes.

Inputs carry a probability ``p``, an outcome ``y`` and grouping keys (``by``,
the model by default).  Every metric is one aggregate, or a running sum over
distinct scores done with the bucketed helpers in
:mod:`goalline.functions.ranking`, so no group is ever sorted in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import ratio, ratio_or_zero
from goalline.functions.ranking import exact_quantiles, running_sums, unit_bucket
from goalline.functions.sizing import small_side

BY = ("model_id",)

# Inner bin edges of the ten calibration bins (as decimal literals).
CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

LOG_EPS = 1e-15


def _by(by):
    return list(by)


def confusion_aggs(pred: Column, y: Column | None = None) -> list[Column]:
    y = F.col("y") if y is None else y
    return [
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
    ]


def balanced_columns(df: DataFrame) -> DataFrame:
    """Sensitivity and specificity (NULL on a zero divisor) and their non-NULL mean."""
    sens = ratio("tp", F.col("tp") + F.col("fn"))
    spec = ratio("tn", F.col("tn") + F.col("fp"))
    out = df.withColumns({"sensitivity": sens, "specificity": spec})
    bal = F.when(F.col("sensitivity").isNull(), F.col("specificity")).when(
        F.col("specificity").isNull(), F.col("sensitivity")
    ).otherwise((F.col("sensitivity") + F.col("specificity")) / 2.0)
    return out.withColumn("balanced_accuracy", bal)


def log_loss_term(p="p", y="y") -> Column:
    q = F.least(F.greatest(F.col(p), F.lit(LOG_EPS)), F.lit(1.0 - LOG_EPS))
    return -(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))


def score_counts(scored: DataFrame, by=BY) -> DataFrame:
    """Positives and negatives per (group, distinct p)."""
    return scored.groupBy(*_by(by), "p").agg(
        F.count_if(F.col("y") == 1).cast("bigint").alias("pos"),
        F.count_if(F.col("y") == 0).cast("bigint").alias("neg"),
    )


def _cumulative(scored: DataFrame, by=BY) -> DataFrame:
    counts = score_counts(scored, by)
    return running_sums(counts, _by(by), "p", ["pos", "neg"], unit_bucket(F.col("p")))


def roc_auc(scored: DataFrame, by=BY) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked right, ties half."""
    c = _cumulative(scored, by)
    below = F.col("neg_cum") - F.col("neg")
    agg = c.groupBy(*_by(by)).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("__num"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__num") / (F.col("positives") * F.col("negatives")))
    return agg.select(
        *_by(by),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        auc.cast("double").alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, by=BY) -> DataFrame:
    """TPR and FPR at every distinct score used as a ``p >= threshold`` cutoff."""
    c = _cumulative(scored, by)
    tot = c.groupBy(*_by(by)).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    c = c.join(small_side(tot), _by(by))
    tp = F.col("__P") - (F.col("pos_cum") - F.col("pos"))
    fp = F.col("__N") - (F.col("neg_cum") - F.col("neg"))
    return c.select(
        *_by(by),
        F.col("p").alias("threshold"),
        F.when(F.col("__N") > 0, fp / F.col("__N")).alias("fpr"),
        F.when(F.col("__P") > 0, tp / F.col("__P")).alias("tpr"),
    )


def youden_cutoff(scored: DataFrame, by=BY) -> DataFrame:
    """Cutoff maximising TPR - FPR (highest on ties); 1.0 if none beats 0; 0.5 with one class."""
    curve = roc_curve(scored, by).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = curve.groupBy(*_by(by)).agg(
        F.max(F.struct("j", "threshold")).alias("b"),
        F.max(F.col("tpr").isNull() | F.col("fpr").isNull()).alias("one_class"),
    )
    cutoff = (
        F.when(F.col("one_class"), F.lit(0.5)).when(F.col("b.j") > 0, F.col("b.threshold")).otherwise(F.lit(1.0))
    )
    j = F.when(F.col("one_class"), F.lit(None).cast("double")).when(F.col("b.j") > 0, F.col("b.j")).otherwise(F.lit(0.0))
    return best.select(*_by(by), cutoff.alias("cutoff"), j.alias("youden_j"))


def right_closed_bin(p="p") -> Column:
    """Number of inner edges strictly below p (0.1 is in bin 0, 1.0 in bin 9)."""
    return sum((F.col(p) > F.lit(e)).cast("int") for e in CALIBRATION_EDGES)


def left_closed_bin(p="p") -> Column:
    """Number of inner edges at or below p (0.1 is in bin 1, 1.0 in bin 9)."""
    return sum((F.col(p) >= F.lit(e)).cast("int") for e in CALIBRATION_EDGES)


def calibration_error(scored: DataFrame, by=BY) -> DataFrame:
    """Unweighted mean of |mean y - mean p| over non-empty right-closed bins."""
    bins = scored.groupBy(*_by(by), right_closed_bin().alias("bin")).agg(
        F.abs(F.avg("y") - F.avg("p")).alias("gap")
    )
    return bins.groupBy(*_by(by)).agg(
        F.count(F.lit(1)).cast("int").alias("bins_used"), F.avg("gap").alias("calibration_error")
    )


def calibration_bins(scored: DataFrame, by=BY) -> DataFrame:
    """Per left-closed bin: n, mean p and mean y."""
    return scored.groupBy(*_by(by), left_closed_bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("p_mean"), F.avg(F.col("y").cast("double")).alias("y_mean")
    )


def expected_calibration_error(scored: DataFrame, by=BY) -> DataFrame:
    bins = calibration_bins(scored, by)
    w = Window.partitionBy(*_by(by))
    return (
        bins.withColumn("__n", F.sum("n").over(w))
        .groupBy(*_by(by))
        .agg(F.sum(F.col("n") / F.col("__n") * F.abs(F.col("y_mean") - F.col("p_mean"))).alias("ece"))
    )


def brier_decomposition(scored: DataFrame, by=BY) -> DataFrame:
    bins = calibration_bins(scored, by)
    tot = scored.groupBy(*_by(by)).agg(
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg(F.col("y").cast("double")).alias("__ybar"),
        F.count(F.lit(1)).alias("__n"),
    )
    j = bins.join(small_side(tot), _by(by))
    w = F.col("n") / F.col("__n")
    agg = j.groupBy(*_by(by)).agg(
        F.first("brier").alias("brier"),
        F.sum(w * (F.col("p_mean") - F.col("y_mean")) ** 2).alias("reliability"),
        F.sum(w * (F.col("y_mean") - F.col("__ybar")) ** 2).alias("resolution"),
        F.first("__ybar").alias("__ybar"),
    )
    return agg.select(
        *_by(by), "brier", "reliability", "resolution", (F.col("__ybar") * (1 - F.col("__ybar"))).alias("uncertainty")
    )


def classification_metrics(scored: DataFrame, by=BY, cutoff: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 at ``p >= cutoff``; log loss, Brier, AUC, calibration."""
    pred = (F.col("p") >= cutoff).cast("int")
    base = scored.groupBy(*_by(by)).agg(
        F.count(F.lit(1)).alias("rows"),
        *confusion_aggs(pred),
        F.avg(log_loss_term()).alias("log_loss"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
    )
    prec = ratio_or_zero("tp", F.col("tp") + F.col("fp"))
    rec = ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    base = base.withColumns(
        {"accuracy": ratio_or_zero(F.col("tp") + F.col("tn"), "rows"), "precision": prec, "recall": rec}
    )
    base = base.withColumn(
        "f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    out = base.join(roc_auc(scored, by).select(*_by(by), "roc_auc"), _by(by), "left").join(
        calibration_error(scored, by).select(*_by(by), "calibration_error"), _by(by), "left"
    )
    return out.select(
        *_by(by), F.col("rows").cast("bigint"), "accuracy", "precision", "recall", "f1", "log_loss", "brier", "roc_auc", "calibration_error"
    )


def confusion_at(scored: DataFrame, pred: Column, by=BY) -> DataFrame:
    """Confusion counts, sensitivity, specificity, balanced accuracy and over rate."""
    agg = scored.groupBy(*_by(by)).agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs(pred))
    out = balanced_columns(agg)
    return out.withColumn("predicted_over_rate", ratio(F.col("tp") + F.col("fp"), "rows"))


# ------------------------------------------------------------------ cutoff grids


def sweep_grid(start: float, stop: float, step: float) -> list[float]:
    """Cutoffs start, start + step, ... up to stop, each the double nearest its decimal."""
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 10) for i in range(n)]


def linspace_grid(start: float, stop: float, num: int) -> list[float]:
    return [float(x) for x in np.linspace(start, stop, num)]


def grid_index(p: Column, grid: list[float]) -> Column:
    """Number of grid cutoffs ``<= p`` (exact: an estimate corrected on both sides)."""
    g = F.array(*[F.lit(float(c)) for c in grid])
    n = len(grid)
    lo, hi = grid[0], grid[-1]
    step = (hi - lo) / (n - 1)
    est = F.least(F.greatest(F.floor((p - F.lit(lo)) / F.lit(step)) + 1, F.lit(0)), F.lit(n)).cast("int")
    k = est
    for _ in range(2):
        k = F.when((k < n) & (F.element_at(g, k + 1) <= p), k + 1).otherwise(k)
    for _ in range(2):
        k = F.when((k > 0) & (F.element_at(g, F.greatest(k, F.lit(1))) > p), k - 1).otherwise(k)
    return k


def cutoff_sweep(scored: DataFrame, grid: list[float], by=BY, strict: bool = False) -> DataFrame:
    """Confusion counts and metrics per (group, cutoff), ``p >= cutoff`` (``>`` if strict).

    Each score is counted once at the number of grid cutoffs it reaches; the
    per-cutoff counts are running sums over that small (group x grid) table.
    """
    k = grid_index(F.col("p"), grid)
    if strict:
        # p > c  <=>  p reaches every cutoff below it, i.e. exclude cutoffs equal to p
        g = F.array(*[F.lit(float(c)) for c in grid])
        k = F.when((k > 0) & (F.element_at(g, F.greatest(k, F.lit(1))) == F.col("p")), k - 1).otherwise(k)
    counts = scored.groupBy(*_by(by), k.alias("k")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    totals = counts.groupBy(*_by(by)).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    garr = F.array(*[F.lit(float(c)) for c in grid])
    cells = totals.select(*_by(by), "P", "N", F.posexplode(garr).alias("i", "cutoff"))
    # a score with k = i + 1 or more reaches cutoff i
    at = counts.select(*_by(by), (F.col("k") - 1).alias("i"), "pos", "neg")
    cells = cells.join(at, [*_by(by), "i"], "left").fillna(0, subset=["pos", "neg"])
    w = Window.partitionBy(*_by(by)).orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumns({"tp": F.sum("pos").over(w), "fp": F.sum("neg").over(w)})
    cells = cells.withColumns({"fn": F.col("P") - F.col("tp"), "tn": F.col("N") - F.col("fp")})
    rows = F.col("P") + F.col("N")
    out = cells.withColumns(
        {
            "accuracy": ratio_or_zero(F.col("tp") + F.col("tn"), rows),
            "precision": ratio_or_zero("tp", F.col("tp") + F.col("fp")),
            "recall": ratio_or_zero("tp", F.col("tp") + F.col("fn")),
            "specificity": ratio_or_zero("tn", F.col("tn") + F.col("fp")),
            "over_rate": ratio_or_zero(F.col("tp") + F.col("fp"), rows),
        }
    )
    out = out.withColumns(
        {
            "f1": ratio_or_zero(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            "balanced_accuracy": (F.col("recall") + F.col("specificity")) / 2.0,
            "youden_j": F.col("recall") + F.col("specificity") - 1.0,
        }
    )
    return out.select(
        *_by(by),
        "cutoff",
        *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "accuracy",
        "precision",
        "recall",
        "specificity",
        "f1",
        "balanced_accuracy",
        "youden_j",
        "over_rate",
    )


SELECTION_METRICS = ("f1", "accuracy", "balanced_accuracy", "youden_j")


def select_cutoff(sweep: DataFrame, by=BY, target_sensitivity: float = 0.55, target_specificity: float = 0.60) -> DataFrame:
    """Best cutoff per metric (lowest on ties) and the custom sensitivity-specificity rule."""
    parts = []
    for m in SELECTION_METRICS:
        best = sweep.groupBy(*_by(by)).agg(F.min(F.struct((-F.col(m)).alias("k"), F.col("cutoff"), F.col(m).alias("v"))).alias("b"))
        parts.append(best.select(*_by(by), F.lit(m).alias("metric"), F.col("b.cutoff").alias("cutoff"), F.col("b.v").alias("value")))
    ok = (F.col("recall") >= target_sensitivity) & (F.col("specificity") >= target_specificity)
    custom = sweep.groupBy(*_by(by)).agg(
        F.min(F.when(ok, F.struct(F.abs(F.col("over_rate") - 0.5).alias("k"), "cutoff", F.col("balanced_accuracy").alias("v")))).alias("c"),
        F.min(F.struct((-F.col("balanced_accuracy")).alias("k"), "cutoff", F.col("balanced_accuracy").alias("v"))).alias("b"),
    )
    parts.append(
        custom.select(
            *_by(by),
            F.lit("custom").alias("metric"),
            F.coalesce(F.col("c.cutoff"), F.col("b.cutoff")).alias("cutoff"),
            F.coalesce(F.col("c.v"), F.col("b.v")).alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_distribution(scored: DataFrame, by=BY) -> DataFrame:
    """Count, mean, exact median, population std, min and max of p, overall and per class."""
    s = scored.withColumn("class", F.col("y").cast("string"))
    both = s.unionByName(s.withColumn("class", F.lit("all")))
    keys = [*_by(by), "class"]
    stats = both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p").alias("mean"),
        F.stddev_pop("p").alias("std"),
        F.min("p").alias("min"),
        F.max("p").alias("max"),
    )
    med = exact_quantiles(both, keys, "p", [0.5], bucket=unit_bucket(F.col("p"))).select(*keys, F.col("value").alias("median"))
    per_model = scored.groupBy(*_by(by)).agg(
        (F.avg(F.when(F.col("y") == 1, F.col("p"))) - F.avg(F.when(F.col("y") == 0, F.col("p")))).alias("mean_gap"),
        F.avg((((F.col("y") == 0) & (F.col("p") > 0.5)) | ((F.col("y") == 1) & (F.col("p") < 0.5))).cast("double")).alias(
            "overlap"
        ),
    )
    out = stats.join(med, keys, "left").join(small_side(per_model), _by(by), "left")
    return out.select(*keys, F.col("rows").cast("bigint"), "mean", "median", "std", "min", "max", "mean_gap", "overlap")


def score_histogram(scored: DataFrame, by=BY, bins: int = 40) -> DataFrame:
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(*_by(by), b.alias("bin"), F.col("y").cast("int").alias("y")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def kolmogorov_p_value(z: Column, terms: int = 1000) -> Column:
    """2 * sum_k (-1)^(k-1) exp(-2 k^2 z^2), capped to [0, 1] (1 for tiny z, where the series is 1)."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * z * z),
    )
    return F.when(z < 0.1, F.lit(1.0)).otherwise(F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0)))


def two_sample_ks(values: DataFrame, by, value_col: str, flag_col: str, bucket: Column, min_rows: int = 2) -> DataFrame:
    """KS statistic and asymptotic p-value between the values with flag 1 and flag 0.

    The empirical CDFs are running sums over distinct values (bucketed), and
    the statistic is the largest gap at any distinct value.
    """
    counts = values.groupBy(*_by(by), value_col).agg(
        F.count_if(F.col(flag_col) == 1).alias("a"), F.count_if(F.col(flag_col) == 0).alias("b")
    )
    c = running_sums(counts, _by(by), value_col, ["a", "b"], bucket)
    tot = counts.groupBy(*_by(by)).agg(F.sum("a").alias("n1"), F.sum("b").alias("n0"))
    c = c.join(small_side(tot), _by(by))
    gap = F.abs(ratio("a_cum", "n1") - ratio("b_cum", "n0"))
    stat = c.groupBy(*_by(by)).agg(F.first("n1").alias("n1"), F.first("n0").alias("n0"), F.max(gap).alias("ks"))
    enough = (F.col("n1") >= min_rows) & (F.col("n0") >= min_rows)
    z = F.col("ks") * F.sqrt(F.col("n1") * F.col("n0") / (F.col("n1") + F.col("n0")))
    return stat.select(
        *_by(by),
        F.col("n1").cast("bigint"),
        F.col("n0").cast("bigint"),
        F.when(enough, F.col("ks")).alias("ks"),
        F.when(enough, kolmogorov_p_value(z)).alias("p_value"),
    )

"""Poisson goal models: scoring with published coefficients, fitting with MLlib.

A published model is two log-link Poisson regressions (home and away goals)
over standardised features, stored as registry terms.  Scoring turns those
terms into one column expression per side, so it runs inside whole-stage code
generation.  Fitting uses ``GeneralizedLinearRegression`` (IRLS: each iteration
is one distributed aggregate and a small solve on the driver).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.functions.columns import clip01, finite_or, over_probability

SIDES = ("home", "away")
LAMBDA_FLOOR = 0.01
# Ridge strength for features that depend on each other.
DEPENDENT_RIDGE = 1e-6
# A term of published models that no feature table has; it counts as 0.
UNKNOWN_TERMS = ("goals_momentum",)

# Six form features of the plain model.
PLAIN_FEATURES = (
    "home_goals_scored_L5",
    "away_goals_scored_L5",
    "home_goals_conceded_L5",
    "away_goals_conceded_L5",
    "home_over_rate_L10",
    "away_over_rate_L10",
)


class PublishedModel:
    """A registry row's coefficients, read once (the registry holds a handful of rows)."""

    def __init__(self, row):
        self.model_id = row["model_id"]
        self.name = row["model_name"]
        self.cutoff = row["cutoff"] if row["cutoff"] is not None else 0.5
        self.line = row["line"] if row["line"] is not None else 2.5
        self.intercepts = {"home": row["intercept_home"], "away": row["intercept_away"]}
        self.terms = [t.asDict() for t in (row["terms"] or [])]
        self.calibration = [(k["raw"], k["calibrated"]) for k in (row["calibration"] or [])]

    @classmethod
    def load(cls, registry: DataFrame, model_id: int) -> "PublishedModel":
        rows = registry.where(F.col("model_id") == model_id).limit(1).collect()
        if not rows:
            raise ValueError(f"model {model_id} is not in the registry")
        return cls(rows[0])

    def feature_value(self, df: DataFrame, feature: str) -> Column:
        """The term's input: NULL, NaN and infinite values count as 0; an absent feature is an error."""
        if feature in df.columns:
            return finite_or(F.col(f"`{feature}`"), 0.0)
        if feature not in UNKNOWN_TERMS:
            raise ValueError(f"model {self.model_id} needs the feature {feature}")
        return F.lit(0.0)

    def contributions(self, df: DataFrame, side: str) -> list[tuple[str, Column]]:
        coef = f"coef_{side}"
        out = []
        for t in self.terms:
            x = self.feature_value(df, t["feature"])
            out.append((t["feature"], F.lit(t[coef]) * (x - F.lit(t["center"])) / F.lit(t["scale"])))
        return out

    def linear_predictor(self, df: DataFrame, side: str) -> Column:
        eta = F.lit(self.intercepts[side])
        for _, c in self.contributions(df, side):
            eta = eta + c
        return eta

    def expected_goals(self, df: DataFrame) -> DataFrame:
        """``lambda_home``, ``lambda_away``: exp of the linear predictors, floored, non-finite as 1."""
        if not self.terms:
            raise ValueError(f"model {self.model_id} has no terms to score goals with")
        cols = {}
        for s in SIDES:
            lam = F.exp(self.linear_predictor(df, s))
            lam = F.when(F.isnan(lam) | (lam == float("inf")), F.lit(1.0)).otherwise(lam)
            cols[f"lambda_{s}"] = F.greatest(lam, F.lit(LAMBDA_FLOOR))
        return df.withColumns(cols)


def over_under(df: DataFrame, line: float = 2.5, max_goals: int | None = 10, lam_home="lambda_home", lam_away="lambda_away") -> DataFrame:
    """``prob_over``, ``prob_under``, ``prediction`` and ``expected_total_goals`` from two rates."""
    raw = over_probability(F.col(lam_home), F.col(lam_away), line, max_goals)
    p = F.when(F.isnan(raw) | raw.isNull() | (F.abs(raw) == float("inf")), F.lit(0.5)).otherwise(clip01(raw))
    out = df.withColumn("prob_over", p).withColumn("prob_under", clip01(F.lit(1.0) - F.col("prob_over")))
    return out.withColumns(
        {
            "prediction": (F.col("prob_over") > F.col("prob_under")).cast("int"),
            "expected_total_goals": F.col(lam_home) + F.col(lam_away),
        }
    )


def explain(df: DataFrame, model: PublishedModel, keys, top: int = 10) -> DataFrame:
    """The ``top`` largest absolute contributions per (row, side), intercept included."""
    parts = []
    for s in SIDES:
        terms = [F.struct(F.lit("intercept").alias("term"), F.lit(float(model.intercepts[s])).alias("contribution"))]
        terms += [F.struct(F.lit(n).alias("term"), c.cast("double").alias("contribution")) for n, c in model.contributions(df, s)]
        arr = F.array(*terms)
        ranked = F.array_sort(
            arr,
            lambda a, b: F.when(F.abs(a["contribution"]) > F.abs(b["contribution"]), -1)
            .when(F.abs(a["contribution"]) < F.abs(b["contribution"]), 1)
            .when(a["term"] < b["term"], -1)
            .when(a["term"] > b["term"], 1)
            .otherwise(0),
        )
        eta = F.aggregate(arr, F.lit(0.0), lambda acc, t: acc + t["contribution"])
        parts.append(
            df.select(*keys, F.lit(s).alias("side"), eta.alias("eta"), F.posexplode(F.slice(ranked, 1, top)).alias("pos", "t"))
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        *keys, "side", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.term").alias("term"),
        F.col("t.contribution").alias("contribution"), "eta",
    )


def term_importance(registry: DataFrame, model_id: int) -> DataFrame:
    """Mean absolute coefficient over both sides per term, ranked (ties by name)."""
    from pyspark.sql import Window

    terms = registry.where(F.col("model_id") == model_id).select(F.inline("terms"))
    imp = terms.select("feature", ((F.abs("coef_home") + F.abs("coef_away")) / 2.0).alias("importance"))
    w = Window.orderBy(F.desc("importance"), "feature")
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("importance_rank"))


def class_weights(df: DataFrame, label: str = "over_2_5") -> DataFrame:
    """Balanced weights n / (2 n_c); the only present class gets 1."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    every = Window.partitionBy()
    n = F.sum("rows").over(every)
    k = F.count(F.lit(1)).over(every)
    w = F.when(k < 2, F.lit(1.0)).otherwise(n / (2.0 * F.col("rows")))
    return counts.select(F.col(label).cast("int").alias(label), F.col("rows").cast("bigint"), w.alias("weight"))


def log_factorial(y: Column) -> Column:
    """ln(y!) as a sum of logs (valid for any count; no gamma function needed)."""
    return F.when(y <= 1, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(2), y.cast("int")), F.lit(0.0), lambda acc, k: acc + F.log(k.cast("double")))
    )


def poisson_loglik_term(y: Column, mu: Column, w: Column) -> Column:
    m = F.least(F.greatest(mu, F.lit(1e-10)), F.lit(1e10))
    return w * (y * F.log(m) - m - log_factorial(y))


# ------------------------------------------------------------------ fitting


def standardize(df: DataFrame, features, suffix: str = "__z") -> tuple[DataFrame, dict]:
    """z-scores with the population std (one aggregate); returns the centers and scales."""
    aggs = []
    for f in features:
        x = finite_or(F.col(f), 0.0)
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    stats = df.agg(*aggs).first()
    scales = {}
    cols = {}
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        s = s if s and s > 0 else 1.0
        scales[f] = (m, s)
        cols[f + suffix] = (finite_or(F.col(f), 0.0) - F.lit(m)) / F.lit(s)
    return df.withColumns(cols), scales


def fit_poisson(
    df: DataFrame,
    features,
    target: str,
    reg_param: float = 0.0,
    weight_col: str | None = None,
    max_iter: int = 200,
    tol: float = 1e-8,
):
    """One log-link Poisson GLM on already-standardised columns ``features``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="__x", handleInvalid="keep")
    data = assembler.transform(df.where(F.col(target).isNotNull() & (F.col(target) >= 0)))
    return fit_poisson_vector(data, target, reg_param, weight_col, max_iter, tol)


def fit_poisson_vector(
    data: DataFrame,
    target: str,
    reg_param: float = 0.0,
    weight_col: str | None = None,
    max_iter: int = 200,
    tol: float = 1e-8,
):
    """Poisson GLM on an assembled ``__x`` vector column (IRLS, one aggregate per iteration)."""
    data = data.withColumn("__y", F.col(target).cast("double"))
    glr = GeneralizedLinearRegression(
        family="poisson", link="log", featuresCol="__x", labelCol="__y", maxIter=max_iter, tol=tol, regParam=reg_param
    )
    if weight_col:
        glr = glr.setWeightCol(weight_col)
    return glr.fit(data)


def independent_features(df: DataFrame, features, tol: float = 1e-9) -> list[str]:
    """Drop features that are exact linear combinations of the intercept and earlier kept ones.

    One distributed aggregate builds the Gram matrix of [1, x]; the greedy
    residual test runs on that small matrix.
    """
    import numpy as np

    from goalline.functions.linear import gram_matrix

    g = gram_matrix(df.select(F.lit(1.0).alias("__one"), *[F.col(f"`{f}`") for f in features]))
    k = len(g)
    kept = [0]
    for i in range(1, k):
        gkk = g[np.ix_(kept, kept)]
        gik = g[i, kept]
        resid = g[i, i] - gik @ np.linalg.pinv(gkk, rcond=1e-13, hermitian=True) @ gik
        if g[i, i] > 0 and resid / g[i, i] > tol:
            kept.append(i)
    return [features[i - 1] for i in kept[1:]]


def coefficient_rows(models: dict, features) -> list[tuple]:
    rows = []
    for side, m in models.items():
        rows.append((side, "intercept", float(m.intercept)))
        for f, c in zip(features, m.coefficients.toArray()):
            rows.append((side, f, float(c)))
    return rows


def fit_two_sides(df: DataFrame, features, reg_param: float = 0.0, weight_col: str | None = None) -> tuple[dict, dict]:
    """Standardise ``features`` and fit home and away goal models on the same rows.

    Without a ridge, dependent features have no unique fit; then a tiny ridge
    is used, which the rank of the features decides beforehand.
    Only the assembled feature vector, the two targets and the weight are
    cached, once, for both fits; every IRLS iteration reads that compact copy.
    """
    from pyspark import StorageLevel

    keep = df.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    keep = keep.where((F.col("home_goals") >= 0) & (F.col("away_goals") >= 0))
    extra = [weight_col] if weight_col else []
    keep = keep.select(*[F.col(f"`{f}`") for f in features], "home_goals", "away_goals", *extra)
    z, scales = standardize(keep, features)
    zcols = [f + "__z" for f in features]
    if not reg_param and len(independent_features(z, zcols)) < len(zcols):
        reg_param = DEPENDENT_RIDGE
    assembled = VectorAssembler(inputCols=zcols, outputCol="__x", handleInvalid="keep").transform(z)
    assembled = assembled.select("__x", "home_goals", "away_goals", *extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = {s: fit_poisson_vector(assembled, f"{s}_goals", reg_param, weight_col) for s in SIDES}
    finally:
        assembled.unpersist()
    return models, scales


def summary_rows(models: dict, features) -> list[tuple]:
    """Per (side, term): estimate, standard error, z, p, significance and per-side fit statistics."""
    out = []
    for side, m in models.items():
        s = m.summary
        names = list(features) + ["intercept"]
        try:
            se, zv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
        except Exception:
            se = zv = pv = [None] * len(names)
        coefs = list(m.coefficients.toArray()) + [m.intercept]
        n = s.numInstances
        dev = s.deviance
        bic = dev - s.residualDegreeOfFreedom * math.log(n) if n else None
        for name, c, e, z, p in zip(names, coefs, se, zv, pv):
            out.append(
                (
                    side,
                    name,
                    float(c),
                    None if e is None else float(e),
                    None if z is None else float(z),
                    None if p is None else float(p),
                    None if p is None else bool(p < 0.05),
                    float(s.aic),
                    None if bic is None else float(bic),
                    float(dev),
                    int(s.numIterations),
                    bool(s.numIterations < 200),
                )
            )
    return out


SUMMARY_SCHEMA = (
    "side string, term string, coefficient double, std_error double, z double, p_value double, significant boolean, "
    "aic double, bic double, deviance double, iterations int, converged boolean"
)


def pearson_chi2(models: dict, df: DataFrame, features) -> dict:
    """Pearson chi-square of each side's fit: sum (y - mu)^2 / mu (one aggregate per side)."""
    out = {}
    for side, m in models.items():
        assembler = VectorAssembler(inputCols=[f + "__z" for f in features], outputCol="__x", handleInvalid="keep")
        pred = m.transform(assembler.transform(df)).select(F.col(f"{side}_goals").alias("y"), F.col(m.getPredictionCol()).alias("mu"))
        out[side] = pred.agg(F.sum((F.col("y") - F.col("mu")) ** 2 / F.col("mu"))).first()[0]
    return out

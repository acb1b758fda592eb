"""Model scoring, fits and diagnostics: reference SQL, worked examples and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from goalline.functions.columns import over_probability
from goalline.functions.stats import _binom_quantile, t_two_sided
from goalline.operators import evaluation as ev
from goalline.operators import models as md
from goalline.plans import modeling, modeling_sql
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    (modeling.expected_goals, modeling_sql.LAMBDAS_SQL),
    (modeling.over_under, modeling_sql.OVER_UNDER_SQL),
    (modeling.importance, modeling_sql.IMPORTANCE_SQL),
    (modeling.weights, modeling_sql.WEIGHTS_SQL),
    (modeling.split, modeling_sql.SPLIT_SQL),
    (modeling.folds, modeling_sql.FOLDS_SQL),
    (modeling.diagnostics, modeling_sql.DIAGNOSTICS_SQL),
    (modeling.prepared, modeling_sql.PREPARED_SQL),
    (modeling.standardized, modeling_sql.STANDARDIZED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql):
    d = sf_dir("sf0.01")
    assert_same(fn(spark, d), duck(d), sql)


@pytest.mark.parametrize(
    "lh,la,grid,closed",
    [(0.8, 0.8, 0.216642, 0.216642), (2.0, 1.0, 0.576802, 0.576810), (2.5, 2.5, 0.875225, 0.875348)],
)
def test_over_probability_examples(spark, lh, la, grid, closed):
    df = spark.createDataFrame([(lh, la)], "h double, a double")
    row = df.select(
        over_probability(F.col("h"), F.col("a"), 2.5, 10).alias("g"), over_probability(F.col("h"), F.col("a"), 2.5, None).alias("c")
    ).first()
    assert row["g"] == pytest.approx(grid, abs=1e-6)
    assert row["c"] == pytest.approx(closed, abs=1e-6)


def test_class_weights_example(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "over_2_5 int")
    got = {r["over_2_5"]: r["weight"] for r in md.class_weights(df).collect()}
    assert got[1] == pytest.approx(2 / 3) and got[0] == pytest.approx(2.0)
    one = spark.createDataFrame([(1,), (1,)], "over_2_5 int")
    assert [r["weight"] for r in md.class_weights(one).collect()] == [1.0]


def _irls(x, y, iters=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = np.exp(x @ beta)
        z = x @ beta + (y - mu) / mu
        w = mu
        beta = np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (w * z))
    return beta


def test_poisson_fit_matches_irls(spark):
    rng = np.random.default_rng(123)
    n = 200
    f = rng.standard_normal((n, 3))
    lh = np.clip(np.exp(0.2 + 0.3 * f[:, 0] - 0.2 * f[:, 1]), 0.1, 5)
    la = np.clip(np.exp(0.1 - 0.2 * f[:, 0] + 0.3 * f[:, 1]), 0.1, 5)
    hg, ag = rng.poisson(lh), rng.poisson(la)
    pdf = pd.DataFrame({"f1": f[:, 0], "f2": f[:, 1], "f3": f[:, 2], "home_goals": hg, "away_goals": ag})
    df = spark.createDataFrame(pdf)
    models, scales = md.fit_two_sides(df, ["f1", "f2", "f3"])
    z = np.column_stack([(f[:, i] - f[:, i].mean()) / f[:, i].std() for i in range(3)])
    x = np.column_stack([np.ones(n), z])
    for side, y in (("home", hg), ("away", ag)):
        b = _irls(x, y.astype(float))
        got = np.concatenate([[models[side].intercept], models[side].coefficients.toArray()])
        assert np.allclose(got, b, atol=1e-5)


def test_ks_against_brute_force(spark):
    rng = np.random.default_rng(5)
    p = np.round(rng.random(300), 2)
    y = (rng.random(300) < p).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"model_id": 1, "p": p, "y": y}))
    from goalline.functions.ranking import unit_bucket

    got = ev.two_sample_ks(df, ["model_id"], "p", "y", unit_bucket(F.col("p"))).first()
    a, b = np.sort(p[y == 1]), np.sort(p[y == 0])
    grid = np.unique(p)
    ks = max(abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)) for v in grid)
    assert got["ks"] == pytest.approx(ks)
    zz = ks * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * zz * zz) for k in range(1, 200))
    assert got["p_value"] == pytest.approx(min(max(series, 0), 1), abs=1e-9)


def test_binomial_quantile_brute_force():
    for n, p in [(10, 0.3), (57, 0.51), (1, 0.5), (200, 0.05)]:
        for q in (0.025, 0.975):
            cdf, k = 0.0, 0
            while True:
                cdf += math.comb(n, k) * p**k * (1 - p) ** (n - k)
                if cdf >= q - 1e-12:
                    break
                k += 1
            assert _binom_quantile(n, p, q) == k


def test_t_tail_known_values():
    assert t_two_sided(2.0, 8.0) == pytest.approx(0.0805162, abs=1e-6)
    assert t_two_sided(0.0, 10.0) == pytest.approx(1.0)


def test_explanations_rank_and_sum(spark):
    d = sf_dir("sf0.001")
    ex = modeling.explanations(spark, d)
    assert ex.where("rank > 10").count() == 0
    eg = modeling.expected_goals(spark, d).select("league", "fixture_id", "lambda_home")
    j = ex.where("side = 'home' AND rank = 1").join(eg, ["league", "fixture_id"])
    bad = j.where(F.abs(F.greatest(F.exp("eta"), F.lit(0.01)) - F.col("lambda_home")) > 1e-9 * F.col("lambda_home") + 1e-12)
    assert bad.count() == 0

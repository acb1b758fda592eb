"""Brute-force and round-trip checks for tables that have no reference SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from goalline.functions.ranking import exact_quantiles, ordered_positions, real_bucket
from goalline.operators import models as md
from goalline.operators import scoring as sc
from goalline.plans import jobs, modeling, monitoring
from goalline.plans.features import all_matches
from tests.conftest import sf_dir


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.normal(size=500), 1)  # many ties
    vals[::9] = np.nan
    groups = rng.integers(0, 3, 500)
    pdf = pd.DataFrame({"g": groups, "v": vals})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    qs = [0.1, 0.5, 0.9]
    got = {(r["g"], round(r["q"], 2)): r["value"] for r in exact_quantiles(df, ["g"], "v", qs, real_bucket(F.col("v"))).collect()}
    for g in range(3):
        x = vals[(groups == g) & ~np.isnan(vals)]
        for q in qs:
            assert got[(g, q)] == pytest.approx(np.percentile(x, q * 100), abs=1e-12)


def test_positions_with_a_hot_day(spark):
    # 80% of the rows fall on one day
    rows = [(dt.date(2024, 1, 1), "L", f"f{i:05d}") for i in range(800)]
    rows += [(dt.date(2024, 1, 1) + dt.timedelta(days=1 + i % 50), "M", f"g{i:05d}") for i in range(200)]
    df = spark.createDataFrame(rows, "date date, league string, fixture_id string")
    got = ordered_positions(df, [], "date", ["league", "fixture_id"], partitions=7).toPandas()
    want = got.sort_values(["date", "league", "fixture_id"]).reset_index(drop=True)
    assert list(want["position"]) == list(range(1000))


def _pava(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = np.asarray(x)[order], np.asarray(y, dtype=float)[order]
    ux = np.unique(xs)
    means = [ys[xs == u].mean() for u in ux]
    weights = [float((xs == u).sum()) for u in ux]
    blocks = [[m, w, [u]] for m, w, u in zip(means, weights, ux)]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            m = (blocks[i][0] * blocks[i][1] + blocks[i + 1][0] * blocks[i + 1][1]) / (blocks[i][1] + blocks[i + 1][1])
            blocks[i] = [m, blocks[i][1] + blocks[i + 1][1], blocks[i][2] + blocks[i + 1][2]]
            del blocks[i + 1]
            i = max(i - 1, 0)
        else:
            i += 1
    return {u: b[0] for b in blocks for u in b[2]}


def test_isotonic_fit_equals_pava(spark):
    d = sf_dir("sf0.01")
    got = {r["raw"]: r["fitted"] for r in modeling.isotonic(spark, d).collect()}
    s = monitoring.settled_full(spark, d).where("model_id = 102").select(F.round("prob_raw", 6).alias("x"), "y").toPandas()
    want = _pava(s["x"].to_numpy(), s["y"].to_numpy())
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    xs = sorted(got)
    assert all(got[a] <= got[b] + 1e-12 for a, b in zip(xs, xs[1:]))


def test_standard_errors_match_numpy(spark):
    rng = np.random.default_rng(5)
    n = 300
    f = rng.standard_normal((n, 2))
    y = rng.poisson(np.exp(0.3 + 0.2 * f[:, 0]))
    pdf = pd.DataFrame({"a": f[:, 0], "b": f[:, 1], "home_goals": y, "away_goals": y})
    models, _ = md.fit_two_sides(spark.createDataFrame(pdf), ["a", "b"])
    rows = {r[1]: r for r in md.summary_rows(models, ["a", "b"]) if r[0] == "home"}
    z = np.column_stack([np.ones(n)] + [(f[:, i] - f[:, i].mean()) / f[:, i].std() for i in range(2)])
    beta = np.concatenate([[models["home"].intercept], models["home"].coefficients.toArray()])
    mu = np.exp(z @ beta)
    se = np.sqrt(np.diag(np.linalg.inv(z.T @ (mu[:, None] * z))))
    assert rows["intercept"][3] == pytest.approx(se[0], rel=1e-4)
    assert rows["a"][3] == pytest.approx(se[1], rel=1e-4)


def test_backtest_state_ignores_its_own_week(spark):
    d = sf_dir("sf0.001")
    base = all_matches(spark, d)
    frozen_a = sc.frozen_week_states(base)
    weeks = frozen_a.select("league", "fixture_id", "gameweek")
    last_week = weeks.agg(F.max("gameweek")).first()[0]
    target = weeks.where(F.col("gameweek") == last_week).select("league", "fixture_id")
    changed = base.join(target.withColumn("__t", F.lit(1)), ["league", "fixture_id"], "left").withColumn(
        "home_goals", F.when(F.col("__t") == 1, F.col("home_goals") + 5).otherwise(F.col("home_goals"))
    ).drop("__t")
    cols = ["league", "fixture_id", "home_goals_scored_L5", "away_goals_scored_L5", "home_points_L10"]
    a = frozen_a.join(target, ["league", "fixture_id"]).select(cols[:2] + cols[3:])
    b = sc.frozen_week_states(changed).join(target, ["league", "fixture_id"]).select(cols[:2] + cols[3:])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loglik_brute_force(spark):
    from math import lgamma, log

    rows = [(0, 0.5, 1.0), (2, 1.5, 2.0), (5, 0.01, 1.0), (1, 1e12, 0.5)]
    df = spark.createDataFrame(rows, "y int, mu double, w double")
    got = df.select(F.avg(md.poisson_loglik_term(F.col("y"), F.col("mu"), F.col("w")))).first()[0]
    want = np.mean([w * (y * log(min(max(m, 1e-10), 1e10)) - min(max(m, 1e-10), 1e10) - lgamma(y + 1)) for y, m, w in rows])
    assert got == pytest.approx(want, rel=1e-12)


def test_approx_quantiles_rank_condition(spark):
    d = sf_dir("sf0.01")
    got = monitoring.quantiles(spark, d).toPandas()
    log = spark.read.parquet(f"{d}/prediction_log.parquet").toPandas()
    for (mid, q), v in got.set_index(["model_id", "q"])["value"].items():
        x = log.loc[(log.model_id == mid) & log.prob_over.notna(), "prob_over"].to_numpy()
        n = len(x)
        lo, hi = (x < v).sum(), (x <= v).sum()
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_published_v2_table_round_trips(spark):
    d = sf_dir("sf0.001")
    published = jobs.features_v2_table(spark, d)
    from goalline.plans.features import v2_table

    lazy = v2_table(spark, d).select(*published.columns)
    assert published.exceptAll(lazy).count() == 0 and lazy.exceptAll(published).count() == 0

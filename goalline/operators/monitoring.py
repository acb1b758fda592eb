"""Published predictions: settle them against results, score confidence, monitor.

``settle`` is the base of every monitoring table: it joins the prediction log
to clean played matches (by fixture id, else by day and normalised names) and
keeps the latest prediction per model and match.  The rest are per-row
projections or grouped aggregates over the settled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import clip01, finite_or_null, strip_ws, tier
from goalline.functions.ranking import exact_quantiles, unit_bucket
from goalline.functions.sizing import small_side
from goalline.operators.evaluation import balanced_columns, confusion_aggs

DEFAULT_CUTOFF = 0.5
DEFAULT_LINE = 2.5

SETTLED_COLUMNS = (
    "prediction_id",
    "model_id",
    "league",
    "fixture_id",
    "date",
    "home_team",
    "away_team",
    "p",
    "y",
    "predicted",
    "hit",
)


def registry_cutoffs(registry: DataFrame) -> DataFrame:
    """(model_id, cutoff, line) with the defaults filled in."""
    return registry.select(
        "model_id",
        F.coalesce(F.col("cutoff"), F.lit(DEFAULT_CUTOFF)).alias("cutoff"),
        F.coalesce(F.col("line"), F.lit(DEFAULT_LINE)).alias("line"),
    )


def with_cutoff(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each row's model cutoff and line (0.5 and 2.5 for an unknown model)."""
    out = df.join(small_side(registry_cutoffs(registry)), "model_id", "left")
    return out.withColumns(
        {
            "cutoff": F.coalesce(F.col("cutoff"), F.lit(DEFAULT_CUTOFF)),
            "line": F.coalesce(F.col("line"), F.lit(DEFAULT_LINE)),
        }
    )


def name_key(c) -> Column:
    return F.lower(strip_ws(c))


def match_predictions(predictions: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair predictions with clean played matches.

    By fixture id first; predictions whose id matches no match are paired by
    (day, trimmed lower-case home and away names).  Both are equi-joins of two
    large tables, so neither is sent whole through the driver.
    """
    m = matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).select(
        "league",
        F.col("fixture_id").alias("m_fixture_id"),
        "date",
        F.col("home_team").alias("m_home"),
        F.col("away_team").alias("m_away"),
        "home_goals",
        "away_goals",
    ).hint("merge")
    p = predictions.withColumnsRenamed({"home_team": "p_home", "away_team": "p_away"})
    by_id = p.join(m, p["fixture_id"] == m["m_fixture_id"], "inner")
    ids = m.select(F.col("m_fixture_id").alias("fixture_id")).distinct().hint("merge")
    unknown = p.where(F.col("fixture_id").isNotNull()).join(ids, "fixture_id", "left_anti")
    rest = unknown.unionByName(p.where(F.col("fixture_id").isNull()))
    # the names are normalised once per row, not each time that a sort compares two rows
    names = [f"__{s}" for s in ("home", "away")]
    rest = rest.withColumns({n: name_key(c) for n, c in zip(names, ("p_home", "p_away"))})
    listed = m.withColumns({n: name_key(c) for n, c in zip(names, ("m_home", "m_away"))}).hint("merge")
    by_name = rest.withColumn("date", F.col("match_date")).join(listed, ["date", *names]).drop(*names)
    return by_id.unionByName(by_name)


def settle(predictions: DataFrame, matches: DataFrame, registry: DataFrame) -> DataFrame:
    """Settled predictions: the latest per (model, league, match) with p, y, class and hit.

    The latest row is chosen by a grouped max of (created_at, prediction_id),
    which pre-aggregates map-side.
    """
    paired = match_predictions(predictions, matches)
    keep = [
        "created_at",
        "prediction_id",
        "date",
        "m_home",
        "m_away",
        "home_goals",
        "away_goals",
        "prob_over",
        "prob_raw",
        "gameweek",
        "match_date",
        "expected_home_goals",
        "expected_away_goals",
        "context",
    ]
    latest = paired.groupBy("model_id", "league", F.col("m_fixture_id").alias("fixture_id")).agg(
        F.max(F.struct(*[F.col(c) for c in keep])).alias("r")
    )
    s = latest.select("model_id", "league", "fixture_id", *[F.col(f"r.{c}").alias(c) for c in keep])
    s = s.withColumnsRenamed({"m_home": "home_team", "m_away": "away_team"})
    s = with_cutoff(s, registry)
    p = F.coalesce(finite_or_null("prob_over"), F.lit(0.5))
    total = F.col("home_goals") + F.col("away_goals")
    s = s.withColumns({"p": p, "y": (total > F.col("line")).cast("int")})
    s = s.withColumn("predicted", (F.col("p") >= F.col("cutoff")).cast("int"))
    return s.withColumn("hit", (F.col("predicted") == F.col("y")).cast("int"))


def changed_settlements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Settled predictions that only one of two settlements has, or that have another outcome in the second.

    ``change`` is 'settled' (only after), 'withdrawn' (only before) or 'reversed'.
    """
    key = ["prediction_id", "league", "fixture_id"]
    a = before.select(*key, F.struct("model_id", "y", "hit").alias("a"))
    b = after.select(*key, F.struct("model_id", "y", "hit").alias("b"))
    change = F.when(F.col("a").isNull(), "settled").when(F.col("b").isNull(), "withdrawn").when(F.col("a.y") != F.col("b.y"), "reversed")
    both = a.join(b, key, "full_outer").withColumn("change", change).where("change is not null")
    return both.select(
        "prediction_id", F.coalesce("a.model_id", "b.model_id").alias("model_id"), "league", "fixture_id", "change",
        F.col("a.y").alias("y_before"), F.col("b.y").alias("y_after"), F.col("a.hit").alias("hit_before"), F.col("b.hit").alias("hit_after"),
    )


# ------------------------------------------------------------------ per prediction


def confidence(predictions: DataFrame, line: float = DEFAULT_LINE) -> DataFrame:
    """Confidence score (0..100) and tier from probability, expected goals and context."""
    p = finite_or_null("prob_over")
    e = finite_or_null("expected_home_goals") + finite_or_null("expected_away_goals")
    drift = finite_or_null("context.drift_mean")
    vol = finite_or_null("context.combined_volatility")
    v = (finite_or_null("context.home_goals_volatility") + finite_or_null("context.away_goals_volatility")) / 2.0
    one = F.lit(1.0)
    factors = [
        F.when(F.abs(e - line) < 0.3, 0.7).when(F.abs(e - line) > 1.0, 1.1).otherwise(one),
        F.when(drift > 0.2, 0.6).when(drift > 0.15, 0.8).otherwise(one),
        F.when(F.col("context.is_derby") == 1, 1.05).otherwise(one),
        F.when(vol > 1.0, 0.85).otherwise(one),
        F.when(F.col("context.is_top6_clash") == 1, 0.95).otherwise(one),
        F.when(v < 0.5, 1.1).when(v > 1.5, 0.85).otherwise(one),
    ]
    score = F.lit(50.0) + 100.0 * F.abs(p - 0.5)
    for f in factors:
        score = score * f
    conf = F.when(p.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)))
    return predictions.withColumn("confidence", conf).withColumn("confidence_tier", tier("confidence"))


def recommend(scored: DataFrame, min_confidence: float = 65.0) -> DataFrame:
    """Label at the model cutoff and a BET/SKIP recommendation (needs ``cutoff``, ``line``)."""
    line_txt = F.regexp_replace(F.col("line").cast("string"), r"\.0$", "")
    label = F.when(
        F.col("confidence").isNotNull(),
        F.when(finite_or_null("prob_over") >= F.col("cutoff"), F.concat(F.lit("Over "), line_txt)).otherwise(
            F.concat(F.lit("Under "), line_txt)
        ),
    )
    out = scored.withColumn("prediction_label", label)
    rec = F.when(F.col("confidence").isNull(), F.lit(None).cast("string")).when(
        F.col("confidence") >= min_confidence,
        F.concat(F.lit("BET: "), F.col("prediction_label"), F.lit(" ("), F.col("confidence_tier"), F.lit(" Confidence)")),
    ).otherwise(F.lit("SKIP: Low Confidence"))
    return out.withColumn("recommendation", rec)


def decide(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Decision at the model's own cutoff and a confidence margin."""
    s = with_cutoff(predictions, registry)
    p = finite_or_null("prob_over")
    return s.withColumns(
        {"decision": F.when(p.isNotNull(), (p >= F.col("cutoff")).cast("int")), "margin": 2.0 * F.abs(p - 0.5)}
    )


def latest_per_fixture(predictions: DataFrame, keys=("model_id",)) -> DataFrame:
    """Latest created_at per (keys, fixture or, without one, prediction); ties to the larger id."""
    fx = F.coalesce(F.col("fixture_id"), F.concat(F.lit("#"), F.col("prediction_id").cast("string")))
    w = Window.partitionBy(*keys, fx.alias("__f")).orderBy(F.desc("created_at"), F.desc("prediction_id"))
    return predictions.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_picks(scored: DataFrame, as_of: str, k: int = 5) -> DataFrame:
    """The ``k`` most confident upcoming predictions per model (needs ``confidence``)."""
    up = latest_per_fixture(scored.where(F.col("match_date") >= F.lit(as_of).cast("date")))
    up = up.where(F.col("confidence").isNotNull())
    w = Window.partitionBy("model_id").orderBy(F.desc("confidence"), "prediction_id")
    ranked = up.withColumn("pick_rank", F.row_number().over(w).cast("int")).where(F.col("pick_rank") <= k)
    band = F.when(F.col("confidence") >= 75, "strong").when(F.col("confidence") >= 65, "bet").otherwise("watch")
    return ranked.select("model_id", "pick_rank", "prediction_id", "fixture_id", "match_date", "confidence", band.alias("band"))


def weekly_bets(settled_recs: DataFrame, keys=("model_id", "gameweek")) -> DataFrame:
    """Per (model, gameweek): fixtures, over bets, hits, accuracy, unit return, confidence, gap."""
    bet = F.coalesce(F.col("recommendation").startswith("BET: Over"), F.lit(False))
    agg = settled_recs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(bet).alias("bets"),
        F.count_if(bet & (F.col("y") == 1)).alias("correct"),
        F.avg(F.when(bet, F.col("confidence"))).alias("__conf"),
        F.avg(F.when(bet, F.col("p"))).alias("__p"),
        F.avg(F.when(bet, F.col("y").cast("double"))).alias("__y"),
    )
    return agg.select(
        *keys,
        F.col("fixtures").cast("bigint"),
        F.col("bets").cast("bigint"),
        F.col("correct").cast("bigint"),
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("bets").cast("double")), F.lit(0.0)).alias("accuracy"),
        (2 * F.col("correct") - F.col("bets")).cast("bigint").alias("roi"),
        F.coalesce(F.col("__conf"), F.lit(0.0)).alias("avg_confidence"),
        F.abs(F.col("__p") - F.col("__y")).alias("calibration_error"),
    )


def calendar(scored: DataFrame) -> DataFrame:
    """Per match day and overall (match_date NULL): fixtures, bets, mean confidence, p and over share."""
    p = finite_or_null("prob_over")
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("fixtures"),
        F.count_if(F.coalesce(F.col("recommendation").startswith("BET"), F.lit(False))).cast("bigint").alias("bets"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(p).alias("mean_p"),
        F.try_divide(
            F.count_if(F.col("prediction_label").startswith("Over")).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("over_share"),
    ]
    per_day = scored.groupBy("match_date").agg(*aggs)
    overall = scored.agg(*aggs).select(F.lit(None).cast("date").alias("match_date"), "*")
    return per_day.unionByName(overall)


def prediction_bias(predictions: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Mean and 10/50/90th percentiles of p per model, with a one-class dominance flag."""
    x = predictions.select("model_id", finite_or_null("prob_over").alias("p")).where(F.col("p").isNotNull())
    base = x.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("p").alias("mean"),
        F.avg((F.col("p") >= 0.5).cast("double")).alias("over_share"),
    )
    q = exact_quantiles(x, ["model_id"], "p", [0.1, 0.5, 0.9], bucket=unit_bucket(F.col("p")))
    qs = q.groupBy("model_id").pivot("q", [0.1, 0.5, 0.9]).agg(F.first("value"))
    qs = qs.toDF("model_id", "p10", "p50", "p90")
    out = base.join(qs, "model_id", "left")
    biased = (F.col("over_share") > high) | (F.col("over_share") < low)
    return out.select("model_id", "rows", "mean", "p10", "p50", "p90", "over_share", biased.alias("biased"))


def confusion_by(settled: DataFrame, keys, pred_col: str = "predicted") -> DataFrame:
    agg = settled.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs(F.col(pred_col)))
    return balanced_columns(agg)


def specificity_alert(settled: DataFrame, last: int = 10, floor: float = 0.45) -> DataFrame:
    """Specificity over each (model, league)'s latest ``last`` settled rows, alert below ``floor``."""
    w = Window.partitionBy("model_id", "league").orderBy(F.desc("date"), F.desc("fixture_id"))
    recent = settled.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= last)
    agg = recent.groupBy("model_id", "league").agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs(F.col("predicted")))
    spec = F.coalesce(F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double")), F.lit(0.0))
    return agg.select(
        "model_id",
        "league",
        F.col("rows").cast("bigint"),
        spec.alias("specificity"),
        F.when(F.col("rows") >= last, spec < floor).alias("alert"),
    )


def outcome(settled: DataFrame) -> DataFrame:
    o = F.when((F.col("predicted") == 1) & (F.col("y") == 0), "FP").when(
        (F.col("predicted") == 0) & (F.col("y") == 1), "FN"
    ).otherwise("OK")
    return settled.withColumn("outcome", o)


def error_analysis(settled: DataFrame, k: int = 50) -> DataFrame:
    errs = outcome(settled).where(F.col("outcome") != "OK")
    w = Window.partitionBy("model_id").orderBy(F.desc("date"), F.desc("fixture_id"), F.desc("league"))
    ranked = errs.withColumn("error_rank", F.row_number().over(w).cast("int")).where(F.col("error_rank") <= k)
    return ranked.select("model_id", "error_rank", "league", "fixture_id", "date", "p", "y", "outcome")


def errors_by_team(settled: DataFrame, k: int = 15) -> DataFrame:
    errs = outcome(settled).where(F.col("outcome") != "OK")
    teams = errs.select("model_id", F.explode(F.array("home_team", "away_team")).alias("team"))
    counts = teams.groupBy("model_id", "team").agg(F.count(F.lit(1)).cast("bigint").alias("errors"))
    w = Window.partitionBy("model_id").orderBy(F.desc("errors"), "team")
    ranked = counts.withColumn("team_rank", F.row_number().over(w).cast("int")).where(F.col("team_rank") <= k)
    return ranked.select("model_id", "team_rank", "team", "errors")


def model_agreement(settled: DataFrame) -> DataFrame:
    """Share of equal decisions for each pair of models on the same matches.

    A self-join on (league, fixture_id): one match holds at most one settled
    row per model, so the join emits at most a pair per two models per match.
    Both sides are all settled rows, so neither is sent whole through the driver.
    """
    a = settled.select("league", "fixture_id", F.col("model_id").alias("model_a"), F.col("predicted").alias("__pa"))
    b = settled.select("league", "fixture_id", F.col("model_id").alias("model_b"), F.col("predicted").alias("__pb"))
    pairs = a.join(b.hint("merge"), ["league", "fixture_id"]).where(F.col("model_a") < F.col("model_b"))
    return pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("fixtures"),
        F.avg((F.col("__pa") == F.col("__pb")).cast("double")).alias("agreement"),
    )


def blend(predictions: DataFrame, first: int, second: int, w_first: float = 0.6, w_second: float = 0.4) -> DataFrame:
    """Weighted blend of two models' latest probabilities per fixture."""
    logged = predictions.where(F.col("fixture_id").isNotNull() & F.col("model_id").isin(first, second))
    latest = logged.groupBy("fixture_id", "model_id").agg(
        F.max(F.struct("created_at", "prediction_id", "prob_over")).alias("r")
    )
    latest = latest.select("fixture_id", "model_id", finite_or_null("r.prob_over").alias("p"))
    wide = latest.groupBy("fixture_id").agg(
        F.max(F.when(F.col("model_id") == first, F.col("p"))).alias("p_first"),
        F.max(F.when(F.col("model_id") == second, F.col("p"))).alias("p_second"),
    )
    total = w_first + w_second
    if total <= 0:
        w_first = w_second = 0.5
        total = 1.0
    p = clip01((F.lit(w_first) * F.col("p_first") + F.lit(w_second) * F.col("p_second")) / F.lit(total))
    both = F.col("p_first").isNotNull() & F.col("p_second").isNotNull()
    return wide.where(both).select("fixture_id", "p_first", "p_second", p.alias("p_blend"))


def interpolate_knots(x: Column, knots: Column) -> Column:
    """Piecewise-linear map through increasing (raw, calibrated) knots, flat outside them."""
    n = F.size(knots)
    i = F.size(F.filter(knots, lambda k: k["raw"] <= x))
    first = F.element_at(knots, 1)
    last = F.element_at(knots, -1)
    lo = F.element_at(knots, F.greatest(i, F.lit(1)))
    hi = F.element_at(knots, F.least(i + 1, n))
    span = hi["raw"] - lo["raw"]
    inner = F.when(span > 0, lo["calibrated"] + (x - lo["raw"]) * (hi["calibrated"] - lo["calibrated"]) / span).otherwise(
        lo["calibrated"]
    )
    return (
        F.when(x.isNull() | knots.isNull() | (n == 0), F.lit(None).cast("double"))
        .when(x <= first["raw"], first["calibrated"])
        .when(x >= last["raw"], last["calibrated"])
        .otherwise(inner)
    )


def market_benchmark(settled: DataFrame, odds: DataFrame, recommended: DataFrame) -> DataFrame:
    """Each model against the closing odds of the same matches, and its bets settled at those odds.

    ``odds`` has ``over_odds`` and ``under_odds`` per (league, fixture_id);
    matches without both above 1 don't count.  The market's probability is
    the over side's share of the inverse odds.
    """
    from goalline.operators.evaluation import log_loss_term

    rows = settled.join(odds.where("over_odds > 1 and under_odds > 1"), ["league", "fixture_id"])
    rows = rows.join(recommended.select("prediction_id", "recommendation"), "prediction_id", "left")
    over, under = 1 / F.col("over_odds"), 1 / F.col("under_odds")
    side = F.when(F.col("recommendation").startswith("BET: Over"), 1).when(F.col("recommendation").startswith("BET"), 0)
    stake = F.when(side == 1, F.col("over_odds")).otherwise(F.col("under_odds"))
    rows = rows.withColumns({"market_p": over / (over + under), "gain": F.when(side == F.col("y"), stake - 1).when(side.isNotNull(), -1.0)})
    out = rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg((F.col("market_p") - F.col("y")) ** 2).alias("market_brier"),
        F.avg(log_loss_term()).alias("log_loss"),
        F.avg(log_loss_term("market_p")).alias("market_log_loss"),
        F.count("gain").alias("bets"),
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("profit"),
    )
    return out.withColumn("yield_rate", F.try_divide("profit", "bets"))

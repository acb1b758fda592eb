"""Scoring upcoming fixtures and replaying past weeks with frozen team state.

Both are as-of joins written as windows: a team's state after each played
match is unioned with the rows that need it (fixtures, or matches of a later
week), and each of those takes the last state before it in the team's order.
No join on time ranges and no per-fixture loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import strip_ws
from goalline.functions.sizing import small_side
from goalline.operators import features as fx
from goalline.operators.models import PublishedModel, over_under

STATE_COLUMNS = tuple(fx.form_columns(fx.RATE_METRICS)) + (
    "goals_scored_volatility_L5",
    "goals_conceded_volatility_L5",
    "total_goals_volatility_L5",
    "points_L10",
)


def name_key(c) -> Column:
    return F.lower(strip_ws(c))


def state_after_each_match(matches: DataFrame) -> DataFrame:
    """Per played appearance: the team's rolling state including that match."""
    app = fx.team_appearances(fx.played(matches))
    w = fx.team_order()

    def last(n):
        return w.rowsBetween(-(n - 1), 0)

    cols = {}
    for n in fx.FORM_WINDOWS:
        for name, src in fx.RATE_METRICS:
            cols[f"{name}_L{n}"] = F.avg(F.col(src).cast("double")).over(last(n))
    for c in ("goals_scored", "goals_conceded", "total_goals"):
        cols[f"{c}_volatility_L5"] = F.coalesce(F.stddev_samp(c).over(last(5)), F.lit(0.0))
    pts = F.when(F.col("goals_scored") > F.col("goals_conceded"), 3).when(F.col("goals_scored") == F.col("goals_conceded"), 1).otherwise(0)
    out = app.withColumn("points", pts).withColumns(cols).withColumn("points_L10", F.sum("points").over(last(10)).cast("bigint"))
    return out.withColumn("team_key", name_key("team"))


def as_of_states(requests: DataFrame, states: DataFrame, order_col: str = "date") -> DataFrame:
    """Attach to each request row (league, team_key, ``order_col``) the last state strictly before it.

    Requests sort before states of the same ``order_col`` value, so a state of
    the same day (or week) is never used.
    """
    st = states.select(
        "league",
        "team_key",
        F.col(order_col).alias("__t"),
        F.lit(1).alias("__kind"),
        F.struct("date", "fixture_id", "side").alias("__o"),
        F.struct(F.col("date").alias("last_date"), *[F.col(c) for c in STATE_COLUMNS]).alias("__state"),
        F.lit(None).cast("string").alias("__req"),
    )
    rq = requests.select(
        "league",
        "team_key",
        F.col(order_col).alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast(st.schema["__o"].dataType).alias("__o"),
        F.lit(None).cast(st.schema["__state"].dataType).alias("__state"),
        F.col("__req"),
    )
    w = Window.partitionBy("league", "team_key").orderBy("__t", "__kind", "__o").rowsBetween(Window.unboundedPreceding, -1)
    both = st.unionByName(rq).withColumn("__prev", F.last("__state", ignorenulls=True).over(w))
    return both.where(F.col("__kind") == 0).select("league", "__req", "__prev")


def attach_states(fixtures: DataFrame, states: DataFrame) -> DataFrame:
    """Home and away team state as of each fixture (``upcoming_key`` identifies a fixture)."""
    reqs = []
    for s in ("home", "away"):
        reqs.append(
            fixtures.select(
                "league",
                name_key(f"{s}_team").alias("team_key"),
                "date",
                F.concat_ws("|", F.lit(s), F.col("upcoming_key")).alias("__req"),
            )
        )
    got = as_of_states(reqs[0].unionByName(reqs[1]), states)
    got = got.select(F.split("__req", r"\|", 2)[0].alias("side"), F.split("__req", r"\|", 2)[1].alias("upcoming_key"), "__prev")
    wide = got.groupBy("upcoming_key").agg(
        *[F.max(F.when(F.col("side") == s, F.col("__prev"))).alias(f"__{s}") for s in ("home", "away")]
    )
    out = fixtures.join(wide, "upcoming_key", "left")
    cols = {}
    for s in ("home", "away"):
        for c in STATE_COLUMNS:
            cols[f"{s}_{c}"] = F.col(f"__{s}.{c}")
        cols[f"{s}_days_rest"] = F.datediff("date", F.col(f"__{s}.last_date"))
    return out.withColumns(cols).drop("__home", "__away")


def history_spelling(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Spell both teams as the league's matches do; names are compared trimmed and in lower case."""
    teams = matches.select("league", F.explode(F.array("home_team", "away_team")).alias("__name"))
    known = small_side(teams.groupBy("league", name_key("__name").alias("__key")).agg(F.min("__name").alias("__name")))
    out = fixtures
    for side in ("home_team", "away_team"):
        out = out.withColumn("__key", name_key(side)).join(known, ["league", "__key"], "left")
        out = out.withColumn(side, F.coalesce("__name", side)).drop("__key", "__name")
    return out


def pair_history(matches: DataFrame, last: int = 5) -> DataFrame:
    """Mean goals and over share of each pair's last meetings, with the league mean as default."""
    p = fx.played(matches)
    a, b = F.least(name_key("home_team"), name_key("away_team")), F.greatest(name_key("home_team"), name_key("away_team"))
    w = Window.partitionBy("league", "__a", "__b").orderBy(F.desc("date"), F.desc("fixture_id"))
    recent = p.withColumns({"__a": a, "__b": b}).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= last)
    return recent.groupBy("league", "__a", "__b").agg(
        F.avg((F.col("home_goals") + F.col("away_goals")).cast("double")).alias("h2h_avg_goals"),
        F.avg(((F.col("home_goals") + F.col("away_goals")) > 2.5).cast("double")).alias("h2h_over_rate"),
    )


def match_inputs(df: DataFrame, pairs: DataFrame | None, league_means: DataFrame) -> DataFrame:
    """Match-level inputs of the published models from the two team states.

    ``pairs`` holds each pair's head-to-head figures; without it ``df``
    already carries ``h2h_avg_goals`` and ``h2h_over_rate``.
    """
    a, b = F.least(name_key("home_team"), name_key("away_team")), F.greatest(name_key("home_team"), name_key("away_team"))
    out = df.withColumns({"__a": a, "__b": b})
    if pairs is not None:
        out = out.join(pairs, ["league", "__a", "__b"], "left")
    # means of a whole league, or as of each of its weeks
    out = out.join(league_means, [c for c in ("league", "gameweek") if c in league_means.columns], "left")
    return out.withColumns(
        {
            "expected_total_goals": F.coalesce("home_goals_scored_L10", F.lit(0.0)) + F.coalesce("away_goals_scored_L10", F.lit(0.0)),
            "form_difference": F.coalesce("home_goal_diff_L10", F.lit(0.0)) - F.coalesce("away_goal_diff_L10", F.lit(0.0)),
            "rest_advantage": F.coalesce("home_days_rest", F.lit(7)) - F.coalesce("away_days_rest", F.lit(7)),
            "h2h_avg_goals": F.coalesce("h2h_avg_goals", "__league_mean"),
            "h2h_over_rate": F.coalesce("h2h_over_rate", F.lit(0.5)),
            "combined_volatility": (F.col("home_total_goals_volatility_L5") + F.col("away_total_goals_volatility_L5")) / 2.0,
            "home_goals_momentum": F.col("home_goals_scored_L3") - F.col("home_goals_scored_L10"),
            "away_goals_momentum": F.col("away_goals_scored_L3") - F.col("away_goals_scored_L10"),
        }
    ).drop("__a", "__b", "__league_mean")


def score(df: DataFrame, model: PublishedModel, line: float | None = None) -> DataFrame:
    """Probabilities, class at the model cutoff, label and expected goals.

    The class is taken from the reported (calibrated, when the model has knots)
    probability and the model's own cutoff.
    """
    line = model.line if line is None else line
    out = over_under(model.expected_goals(df), line=line)
    if model.calibration:
        from goalline.operators.monitoring import interpolate_knots

        knots = F.array(*[F.struct(F.lit(float(r)).alias("raw"), F.lit(float(c)).alias("calibrated")) for r, c in sorted(model.calibration)])
        out = out.withColumn("prob_raw", F.col("prob_over")).withColumn("prob_over", interpolate_knots(F.col("prob_over"), knots))
        out = out.withColumn("prob_under", F.lit(1.0) - F.col("prob_over"))
    else:
        out = out.withColumn("prob_raw", F.col("prob_over"))
    line_txt = F.regexp_replace(F.lit(str(line)), r"\.0$", "")
    return out.withColumns(
        {
            "prediction": (F.col("prob_over") >= F.lit(model.cutoff)).cast("int"),
            "prediction_label": F.when(
                F.col("prob_over") >= F.lit(model.cutoff), F.concat(F.lit("Over "), line_txt)
            ).otherwise(F.concat(F.lit("Under "), line_txt)),
            "expected_home_goals": F.col("lambda_home"),
            "expected_away_goals": F.col("lambda_away"),
        }
    )


def context_struct(df: DataFrame) -> Column:
    """The confidence inputs in the layout of the prediction log's ``context``."""
    def get(c):
        return F.col(c) if c in df.columns else F.lit(None)

    return F.struct(
        get("combined_volatility").cast("double").alias("combined_volatility"),
        get("home_goals_scored_volatility_L5").cast("double").alias("home_goals_volatility"),
        get("away_goals_scored_volatility_L5").cast("double").alias("away_goals_volatility"),
        get("is_derby").cast("int").alias("is_derby"),
        get("is_top6_clash").cast("int").alias("is_top6_clash"),
        get("drift_mean").cast("double").alias("drift_mean"),
    )


def frozen_week_states(matches: DataFrame) -> DataFrame:
    """Every played match with both teams' state frozen at the start of its week."""
    return frozen_states(fx.week_index(fx.played(matches)))


def frozen_states(weeks: DataFrame) -> DataFrame:
    """Add both teams' state at the start of the week to played matches that have their week.

    States come from matches of earlier weeks only, so a replayed week never
    sees a result of that week or later.
    """
    states = state_after_each_match(weeks).withColumn("week_start", fx.week_start())
    reqs = []
    for s in ("home", "away"):
        reqs.append(
            weeks.select(
                "league",
                name_key(f"{s}_team").alias("team_key"),
                "week_start",
                F.concat_ws("|", F.lit(s), F.col("fixture_id")).alias("__req"),
            )
        )
    both = reqs[0].unionByName(reqs[1])
    got = as_of_states(both, states, order_col="week_start")
    got = got.select("league", F.split("__req", r"\|", 2)[0].alias("side"), F.split("__req", r"\|", 2)[1].alias("fixture_id"), "__prev")
    wide = got.groupBy("league", "fixture_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col("__prev"))).alias(f"__{s}") for s in ("home", "away")]
    )
    out = weeks.join(wide, ["league", "fixture_id"], "left")
    cols = {}
    for s in ("home", "away"):
        for c in STATE_COLUMNS:
            cols[f"{s}_{c}"] = F.col(f"__{s}.{c}")
        cols[f"{s}_days_rest"] = F.datediff("date", F.col(f"__{s}.last_date"))
    return out.withColumns(cols).drop("__home", "__away")


def frozen_meetings(weeks: DataFrame, last: int = 5) -> DataFrame:
    """Each match's head-to-head figures from meetings in earlier weeks; NULL without any."""
    a, b = F.least(name_key("home_team"), name_key("away_team")), F.greatest(name_key("home_team"), name_key("away_team"))
    total = (F.col("home_goals") + F.col("away_goals")).cast("double")
    rows = weeks.select("league", "fixture_id", "gameweek", "date", a.alias("__a"), b.alias("__b"), total.alias("__t"))
    before = Window.partitionBy("league", "__a", "__b").orderBy("gameweek", "date", "fixture_id").rowsBetween(-last, -1)
    # all meetings of a week take what was known at its first one
    week = Window.partitionBy("league", "__a", "__b", "gameweek").orderBy("date", "fixture_id")
    rows = rows.withColumns({"__g": F.avg("__t").over(before), "__o": F.avg((F.col("__t") > 2.5).cast("double")).over(before)})
    return rows.select(
        "league", "fixture_id", F.first("__g").over(week).alias("h2h_avg_goals"), F.first("__o").over(week).alias("h2h_over_rate")
    )


def league_means_by_week(weeks: DataFrame) -> DataFrame:
    """Mean goals of a league's earlier weeks, per week; 2.5 before its first results."""
    total = (F.col("home_goals") + F.col("away_goals")).cast("double")
    sums = weeks.groupBy("league", "gameweek").agg(F.sum(total).alias("__s"), F.count(total).alias("__n"))
    before = Window.partitionBy("league").orderBy("gameweek").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(F.sum("__s").over(before), F.sum("__n").over(before))
    return sums.select("league", "gameweek", F.coalesce(mean, F.lit(2.5)).alias("__league_mean"))

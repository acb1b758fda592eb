"""Point-in-time team features.

Every match becomes two team appearances; each team's history is a window
partitioned by ``(league, team)`` and ordered by ``(date, fixture_id)``, and
"previous N" is the frame ``rowsBetween(-N, -1)``, so a match never sees its own
result or any later one.  All rolling columns of one family share one window
specification, which Spark plans as a single exchange and sort.

Team features come back onto the match row with ``home_`` and ``away_``
prefixes through one ``groupBy(league, fixture_id)``; league-level statistics
are small aggregates joined back by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import ratio
from goalline.functions.sizing import small_side
from goalline.session import checkpointed

SIDES = ("home", "away")
FORM_WINDOWS = (3, 5, 10)

# Rolling means of the V1 table: output name -> appearance column averaged.
FORM_METRICS = (
    ("goals_scored", "goals_scored"),
    ("goals_conceded", "goals_conceded"),
    ("over_rate", "over_2_5"),
    ("goal_diff", "goal_diff"),
)

# The V2 table adds clean-sheet and failed-to-score rates.
RATE_METRICS = FORM_METRICS + (
    ("clean_sheet_rate", "clean_sheet"),
    ("failed_to_score_rate", "failed_to_score"),
)

MATCH_KEY = ("league", "fixture_id")


def team_order():
    """A team's appearances in one league, oldest first (side breaks the tie of a self-match)."""
    return Window.partitionBy("league", "team").orderBy("date", "fixture_id", "side")


def same_match_first(app: DataFrame, cols) -> DataFrame:
    """Give both appearances of a team in one match the values of the first.

    Only a match listing the same team on both sides has two such rows; without
    this its second row's frame would hold the first row, i.e. its own result.
    The window is a sub-partition of the team window, so it adds no exchange.
    """
    w = Window.partitionBy("league", "team", "fixture_id").orderBy("side")
    return app.withColumns({c: F.first(F.col(c)).over(w) for c in cols})


def previous(n: int):
    """The team's previous ``n`` appearances, the current one excluded."""
    return team_order().rowsBetween(-n, -1)


def played(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def team_appearances(matches: DataFrame, extra=(), by_team: bool = False) -> DataFrame:
    """Two rows per match (home and away side), from one scan of the match table.

    ``extra`` match columns are carried on the home row only.  ``by_team`` brings the rows of
    a team together, for windows over its history, before columns are derived from
    them: so only the goals travel.
    """
    def side(s, team, opp, scored, conceded):
        return F.struct(
            F.lit(s).alias("side"),
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.col(scored).alias("goals_scored"),
            F.col(conceded).alias("goals_conceded"),
        )

    sides = F.array(
        side("home", "home_team", "away_team", "home_goals", "away_goals"),
        side("away", "away_team", "home_team", "away_goals", "home_goals"),
    )
    base = matches.select("league", "fixture_id", "date", *extra, F.inline(sides))
    base = base.withColumns({c: F.when(F.col("side") == "home", F.col(c)) for c in extra})
    if by_team:
        base = base.repartition("league", "team")
    total = F.col("goals_scored") + F.col("goals_conceded")
    return base.select(
        "league",
        "fixture_id",
        "side",
        "date",
        "team",
        "opponent",
        "goals_scored",
        "goals_conceded",
        (F.col("goals_scored") - F.col("goals_conceded")).alias("goal_diff"),
        total.alias("total_goals"),
        (total > 2.5).cast("int").alias("over_2_5"),
        (F.col("goals_conceded") == 0).cast("int").alias("clean_sheet"),
        (F.col("goals_scored") == 0).cast("int").alias("failed_to_score"),
        *extra,
    )


def form_columns(metrics=FORM_METRICS, windows=FORM_WINDOWS) -> list[str]:
    return [f"{name}_L{n}" for n in windows for name, _ in metrics]


def add_rolling_means(app: DataFrame, metrics=FORM_METRICS, windows=FORM_WINDOWS) -> DataFrame:
    """Means over the previous N appearances; NULL with no history."""
    cols = {}
    for n in windows:
        for name, src in metrics:
            cols[f"{name}_L{n}"] = F.avg(F.col(src).cast("double")).over(previous(n))
    return same_match_first(app.withColumns(cols), list(cols))


def summed_columns(metrics=FORM_METRICS, windows=FORM_WINDOWS) -> list[str]:
    """What :func:`mean_form` needs of each side; goal differences follow from the goals."""
    sources = dict.fromkeys(["goals_scored", "goals_conceded", *[src for _, src in metrics if src != "goal_diff"]])
    return [f"sum_{src}_L{n}" for n in windows for src in sources] + ["history"]


def add_rolling_sums(app: DataFrame, metrics=FORM_METRICS, windows=FORM_WINDOWS) -> DataFrame:
    """Sums over the previous N appearances, and the number of earlier ones in ``history``.

    The means of :func:`add_rolling_means` follow from them after the sides of a match have
    met: small whole numbers take much less room on the way than fractions.
    """
    cols = {c: F.sum(c[4:].rpartition("_L")[0]).over(previous(int(c.rpartition("_L")[2]))) for c in summed_columns(metrics, windows)[:-1]}
    cols["history"] = F.count(F.lit(1)).over(team_order().rowsBetween(Window.unboundedPreceding, -1))
    return same_match_first(app.withColumns(cols), list(cols))


def mean_form(matches: DataFrame, metrics=FORM_METRICS, windows=FORM_WINDOWS) -> DataFrame:
    """Replace both sides' rolling sums by means; NULL with no history."""
    cols = {}
    for s in SIDES:
        for n in windows:
            for name, src in metrics:
                total = F.col(f"{s}_sum_{src}_L{n}") if src != "goal_diff" else F.col(f"{s}_sum_goals_scored_L{n}") - F.col(f"{s}_sum_goals_conceded_L{n}")
                cols[f"{s}_{name}_L{n}"] = ratio(total, F.least(F.col(f"{s}_history"), F.lit(n)))
    sums = [c for c in side_columns(summed_columns(metrics, windows)) if "_sum_" in c]
    return matches.withColumns(cols).drop(*sums)


def add_volatility(app: DataFrame, n: int = 5) -> DataFrame:
    """Sample standard deviation over the previous ``n`` appearances, 0 below two values."""
    w = previous(n)
    cols = {
        f"goals_scored_volatility_L{n}": F.coalesce(F.stddev_samp("goals_scored").over(w), F.lit(0.0)),
        f"goals_conceded_volatility_L{n}": F.coalesce(F.stddev_samp("goals_conceded").over(w), F.lit(0.0)),
        f"total_goals_volatility_L{n}": F.coalesce(F.stddev_samp("total_goals").over(w), F.lit(0.0)),
    }
    return same_match_first(app.withColumns(cols), list(cols))


def add_points(app: DataFrame, n: int = 10) -> DataFrame:
    """Points 3/1/0 per appearance and their sum over the previous ``n``."""
    pts = F.when(F.col("goals_scored") > F.col("goals_conceded"), 3).when(
        F.col("goals_scored") == F.col("goals_conceded"), 1
    ).otherwise(0)
    out = app.withColumn("points", pts.cast("bigint")).withColumn(f"points_L{n}", F.sum("points").over(previous(n)))
    return same_match_first(out, [f"points_L{n}"])


def add_rest_days(app: DataFrame) -> DataFrame:
    """Days since the team's previous appearance at any venue; NULL for its first."""
    out = app.withColumn("days_rest", F.datediff("date", F.lag("date").over(team_order())))
    return same_match_first(out, ["days_rest"])


def to_match_rows(app: DataFrame, features, carry=(), together=MATCH_KEY) -> DataFrame:
    """Pivot appearance features to one row per match with side prefixes.

    ``carry`` columns are taken from the home row (match-level payload).  The rows travel
    once, by the ``together`` columns, which are equal on both sides of a match.
    """
    is_home = F.col("side") == "home"
    once = {"date": "date", "home_team": "team", "away_team": "opponent", **{c: c for c in carry}}
    # the away row only brings its features
    app = app.withColumns({f"__{name}": F.when(is_home, F.col(c)) for name, c in once.items()})
    keys = list(dict.fromkeys([*MATCH_KEY, *together]))
    app = app.select(*keys, "side", *features, *[f"__{name}" for name in once])
    aggs = [F.max(f"__{name}").alias(name) for name in once]
    for s in SIDES:
        cond = F.col("side") == s
        aggs += [F.max(F.when(cond, F.col(f))).alias(f"{s}_{f}") for f in features]
    # two rows per match: summing them up before they meet would only widen them
    return app.repartition(*together).groupBy(*keys).agg(*aggs)


def side_columns(features) -> list[str]:
    return [f"{s}_{f}" for s in SIDES for f in features]


# ------------------------------------------------------------------ V1 families


def match_strength(form: DataFrame, league_means=()) -> DataFrame:
    """Strength features from the L10 form, relative to the league's home means.

    The league means come from one small ``groupBy(league)`` joined back by key, so the
    form is read twice and computed once.  The league's means of the columns in
    ``league_means`` are added as ``league_<column>``.
    """
    form = checkpointed(form)
    means = form.groupBy("league").agg(
        F.avg("home_goals_scored_L10").alias("__att"),
        F.avg("home_goals_conceded_L10").alias("__def"),
        *[F.avg(c).alias(f"league_{c}") for c in league_means],
    )
    m = form.join(F.broadcast(means), "league", "left")

    def strength(x, mean):
        return F.when(F.col(mean).isNull() | (F.col(mean) <= 0), F.lit(1.0)).otherwise(F.col(x) / F.col(mean))

    out = m.withColumns(
        {
            "expected_total_goals": F.coalesce(F.col("home_goals_scored_L10"), F.lit(0.0))
            + F.coalesce(F.col("away_goals_scored_L10"), F.lit(0.0)),
            "form_difference": F.coalesce(F.col("home_goal_diff_L10"), F.lit(0.0))
            - F.coalesce(F.col("away_goal_diff_L10"), F.lit(0.0)),
            "home_attack_strength": strength("home_goals_scored_L10", "__att"),
            "away_attack_strength": strength("away_goals_scored_L10", "__att"),
            "home_defense_strength": strength("home_goals_conceded_L10", "__def"),
            "away_defense_strength": strength("away_goals_conceded_L10", "__def"),
        }
    )
    out = out.withColumns(
        {
            "attack_strength_diff": F.col("home_attack_strength") - F.col("away_attack_strength"),
            "defense_strength_diff": F.col("away_defense_strength") - F.col("home_defense_strength"),
            "combined_over_rate": (
                F.coalesce(F.col("home_over_rate_L10"), F.lit(0.5)) + F.coalesce(F.col("away_over_rate_L10"), F.lit(0.5))
            )
            / 2.0,
        }
    )
    return out.drop("__att", "__def")


STRENGTH_COLUMNS = (
    "expected_total_goals",
    "form_difference",
    "home_attack_strength",
    "away_attack_strength",
    "home_defense_strength",
    "away_defense_strength",
    "attack_strength_diff",
    "defense_strength_diff",
    "combined_over_rate",
)


def rest_advantage(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rest_advantage",
        (F.coalesce(F.col("home_days_rest"), F.lit(7)) - F.coalesce(F.col("away_days_rest"), F.lit(7))).cast("int"),
    )


def add_meetings(df: DataFrame, pair, total, window: int = 5) -> DataFrame:
    """Mean goals and over share of the last ``window`` strictly earlier rows of a ``pair``; NULL without any.

    A row's frame ``-window..-1`` may hold a same-day meeting, so every row of a day
    takes the value computed for that day's first meeting.
    """
    frame = Window.partitionBy(*pair).orderBy("date", "fixture_id").rowsBetween(-window, -1)
    day = Window.partitionBy(*pair, "date").orderBy("fixture_id")
    means = {"h2h_avg_goals": F.avg(total.cast("double")).over(frame), "h2h_over_rate": F.avg((total > 2.5).cast("double")).over(frame)}
    return df.withColumns(means).withColumns({c: F.first(c).over(day) for c in means})


def head_to_head(matches: DataFrame, window: int = 5) -> DataFrame:
    """Add mean goals and over share of the last ``window`` strictly earlier meetings.

    The pair window is partitioned by ``(league, least, greatest)``.  With no earlier
    meeting the league's mean total and 0.5 are used.
    """
    total = F.col("home_goals") + F.col("away_goals")
    m = matches.withColumns({"__a": F.least("home_team", "away_team"), "__b": F.greatest("home_team", "away_team")})
    m = add_meetings(m.repartition("league", "__a", "__b"), ("league", "__a", "__b"), total, window)
    league_mean = matches.groupBy("league").agg(F.avg(total.cast("double")).alias("__lm"))
    m = m.join(F.broadcast(league_mean), "league", "left")
    return m.select(
        *matches.columns,
        F.coalesce("h2h_avg_goals", "__lm").alias("h2h_avg_goals"),
        F.coalesce("h2h_over_rate", F.lit(0.5)).alias("h2h_over_rate"),
    )


V1_ROLLING = side_columns(form_columns())

V1_FEATURES = (
    tuple(V1_ROLLING)
    + STRENGTH_COLUMNS
    + ("home_days_rest", "away_days_rest", "rest_advantage", "h2h_avg_goals", "h2h_over_rate")
)

V1_MATCH_COLUMNS = (
    "fixture_id",
    "league",
    "season",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "total_goals",
    "over_2_5",
)


def rolling_form(matches: DataFrame, windows=FORM_WINDOWS, metrics=FORM_METRICS, carry=()) -> DataFrame:
    """Both sides' rolling means over their previous appearances, one row per played match."""
    app = add_rolling_sums(team_appearances(played(matches), extra=carry, by_team=True), metrics, windows)
    form = mean_form(to_match_rows(app, summed_columns(metrics, windows), carry=carry), metrics, windows)
    return form.drop(*side_columns(["history"]))


def features_v1(matches: DataFrame, windows=FORM_WINDOWS, h2h_window: int = 5, min_matches_required: int = 1) -> DataFrame:
    """The V1 table: rolling form, match strength, rest days and head-to-head.

    Keeps matches where both sides have at least ``min_matches_required``
    earlier appearances (by the count behind the shortest window's mean).
    """
    app = team_appearances(played(matches), extra=("season",), by_team=True)
    # a team's meetings with an opponent are part of its history; a match of a team with itself is there twice
    app = app.withColumn("__again", (F.col("team") == F.col("opponent")) & (F.col("side") == "away"))
    app = add_meetings(app, ("league", "team", "opponent", "__again"), F.col("total_goals"), h2h_window)
    app = add_rest_days(add_rolling_sums(app, FORM_METRICS, windows))
    feats = summed_columns(FORM_METRICS, windows) + ["days_rest"]
    form = to_match_rows(app, feats, carry=("season", "h2h_avg_goals", "h2h_over_rate", "goals_scored", "goals_conceded"))
    form = mean_form(form, FORM_METRICS, windows).withColumnsRenamed({"goals_scored": "home_goals", "goals_conceded": "away_goals"})
    form = form.withColumns(
        {
            "total_goals": F.col("home_goals") + F.col("away_goals"),
            "over_2_5": ((F.col("home_goals") + F.col("away_goals")) > 2.5).cast("int"),
        }
    )
    out = rest_advantage(match_strength(form, league_means=("total_goals",)))
    out = out.withColumns(
        {
            "h2h_avg_goals": F.coalesce("h2h_avg_goals", "league_total_goals"),
            "h2h_over_rate": F.coalesce("h2h_over_rate", F.lit(0.5)),
        }
    )
    first = form_columns(FORM_METRICS, windows[:1])[0]
    keep = (
        F.col(f"home_{first}").isNotNull()
        & F.col(f"away_{first}").isNotNull()
        & (F.col("home_history") >= min_matches_required)
        & (F.col("away_history") >= min_matches_required)
    )
    rolling = side_columns(form_columns(FORM_METRICS, windows))
    return out.where(keep).select(
        *V1_MATCH_COLUMNS,
        *rolling,
        *STRENGTH_COLUMNS,
        F.col("home_days_rest").cast("int"),
        F.col("away_days_rest").cast("int"),
        "rest_advantage",
        "h2h_avg_goals",
        "h2h_over_rate",
    )


# ------------------------------------------------------------------ weeks


def week_start() -> Column:
    """Monday of the week of ``date``."""
    return F.to_date(F.date_trunc("week", F.col("date")))


def week_numbers(matches: DataFrame) -> DataFrame:
    """(league, week_start, gameweek): a 0-based dense index of each league's weeks, one row per week."""
    weeks = matches.select("league", week_start().alias("week_start")).distinct()
    return weeks.withColumn(
        "gameweek", (F.dense_rank().over(Window.partitionBy("league").orderBy("week_start")) - 1).cast("int")
    )


def week_index(matches: DataFrame) -> DataFrame:
    """Add ``week_start`` (Monday) and ``gameweek``, a 0-based dense index per league.

    The index is computed on the small table of distinct (league, week) pairs
    and joined back, so no window ever spans a whole league's matches.  The matches are
    read for both and computed once.
    """
    matches = checkpointed(matches)
    return matches.withColumn("week_start", week_start()).join(small_side(week_numbers(matches)), ["league", "week_start"], "left")


def league_baselines(form_weeks: DataFrame) -> DataFrame:
    """Exact weekly medians of the home sides' L5 and L10 scoring and conceding means.

    ``median`` is an exact percentile aggregate with partial aggregation, so a
    big week is combined map-side rather than sorted in one task.
    """
    return form_weeks.groupBy("league", "gameweek").agg(
        F.median("home_goals_scored_L5").alias("league_avg_goals_L5"),
        F.median("home_goals_conceded_L5").alias("league_avg_conceded_L5"),
        F.median("home_goals_scored_L10").alias("league_avg_goals_L10"),
        F.median("home_goals_conceded_L10").alias("league_avg_conceded_L10"),
    )


BASELINE_COLUMNS = ("league_avg_goals_L5", "league_avg_conceded_L5", "league_avg_goals_L10", "league_avg_conceded_L10")


def strength_ratios(df: DataFrame) -> DataFrame:
    cols = {}
    for s in SIDES:
        for n in (5, 10):
            cols[f"{s}_attack_ratio_L{n}"] = F.col(f"{s}_goals_scored_L{n}") / (F.col(f"league_avg_goals_L{n}") + 0.01)
            cols[f"{s}_defense_ratio_L{n}"] = F.col(f"{s}_goals_conceded_L{n}") / (
                F.col(f"league_avg_conceded_L{n}") + 0.01
            )
    cols["attack_defense_ratio_L5"] = F.col("home_goals_scored_L5") / (F.col("away_goals_conceded_L5") + 0.1)
    cols["defense_attack_ratio_L5"] = F.col("away_goals_scored_L5") / (F.col("home_goals_conceded_L5") + 0.1)
    for n in (5, 10):
        cols[f"form_diff_L{n}"] = F.col(f"home_goal_diff_L{n}") - F.col(f"away_goal_diff_L{n}")
    return df.withColumns(cols)


RATIO_COLUMNS = tuple(
    [f"{s}_{k}_ratio_L{n}" for s in SIDES for k in ("attack",) for n in (5, 10)]
    + [f"{s}_{k}_ratio_L{n}" for s in SIDES for k in ("defense",) for n in (5, 10)]
)


def momentum(df: DataFrame) -> DataFrame:
    cols = {}
    for s in SIDES:
        cols[f"{s}_goals_momentum"] = F.col(f"{s}_goals_scored_L3") - F.col(f"{s}_goals_scored_L10")
        cols[f"{s}_defense_momentum"] = F.col(f"{s}_goals_conceded_L10") - F.col(f"{s}_goals_conceded_L3")
        cols[f"{s}_form_momentum"] = F.col(f"{s}_goal_diff_L3") - F.col(f"{s}_goal_diff_L10")
    return df.withColumns(cols)


MOMENTUM_COLUMNS = tuple(f"{s}_{k}_momentum" for s in SIDES for k in ("goals", "defense", "form"))

VOLATILITY_COLUMNS = tuple(
    f"{s}_{k}_volatility_L5" for s in SIDES for k in ("goals_scored", "goals_conceded", "total_goals")
) + ("combined_volatility",)


def form_positions(df: DataFrame, n: int = 10, week: str = "gameweek") -> DataFrame:
    """Weekly rank of home sides among home sides (and away among away) by points.

    Ties share the lowest rank; NULL points give position 10.  Both ranks need the
    matches of a league's week together, so the rows travel once.
    """
    known = F.col("league").isNotNull() & F.col(week).isNotNull()
    ranks = {}
    for s in SIDES:
        points = F.col(f"{s}_points_L{n}")
        rank = F.rank().over(Window.partitionBy("league", week).orderBy(points.desc_nulls_last()))
        ranks[f"{s}_position_L{n}"] = F.when(points.isNull(), F.lit(10)).when(known, rank).cast("int")
    return df.withColumns(ranks)


def context_flags(df: DataFrame, n: int = 10) -> DataFrame:
    h, a = F.col(f"home_position_L{n}"), F.col(f"away_position_L{n}")
    return df.withColumns(
        {
            "is_top6_clash": ((h <= 6) & (a <= 6)).cast("int"),
            "is_relegation_battle": ((h >= 16) & (a >= 16)).cast("int"),
            "is_mismatch": (F.abs(h - a) > 10).cast("int"),
            "position_diff": (h - a).cast("int"),
        }
    )


def team_city_lists(cities: DataFrame) -> DataFrame:
    """Distinct non-NULL cities per team as a sorted array (a small lookup)."""
    return (
        cities.where(F.col("city").isNotNull())
        .groupBy("team")
        .agg(F.array_sort(F.collect_set("city")).alias("cities"))
    )


def derby_flag(matches: DataFrame, cities: DataFrame) -> DataFrame:
    """``is_derby`` = 1 when some listed city of the home team equals one of the away team's."""
    lists = small_side(team_city_lists(cities))
    h = lists.select(F.col("team").alias("__ht"), F.col("cities").alias("__hc"))
    a = lists.select(F.col("team").alias("__at"), F.col("cities").alias("__ac"))
    out = matches.join(h, matches["home_team"] == h["__ht"], "left").join(a, F.col("away_team") == a["__at"], "left")
    flag = F.coalesce(F.arrays_overlap("__hc", "__ac"), F.lit(False)).cast("int")
    return out.withColumn("is_derby", flag).drop("__ht", "__hc", "__at", "__ac")


def venue_rest(matches: DataFrame, default: int = 7, short: int = 4) -> DataFrame:
    """Rest since each team's previous match on the same side, scheduled dates included."""
    out = matches
    for s in SIDES:
        w = Window.partitionBy("league", f"{s}_team").orderBy("date", "fixture_id")
        out = out.withColumn(
            f"{s}_days_rest", F.coalesce(F.datediff("date", F.lag("date").over(w)), F.lit(default)).cast("int")
        )
    return compare_rest(out, short)


def compare_rest(matches: DataFrame, short: int = 4) -> DataFrame:
    """Differences and short rests from both sides' days of rest."""
    out = matches.withColumn("rest_advantage", (F.col("home_days_rest") - F.col("away_days_rest")).cast("int"))
    return out.withColumns(
        {
            "days_since_last_match_diff": F.abs(F.col("rest_advantage")).cast("int"),
            "home_short_rest": (F.col("home_days_rest") < short).cast("int"),
            "away_short_rest": (F.col("away_days_rest") < short).cast("int"),
        }
    )


VENUE_REST_COLUMNS = (
    "home_days_rest",
    "away_days_rest",
    "rest_advantage",
    "days_since_last_match_diff",
    "home_short_rest",
    "away_short_rest",
)

CONTEXT_COLUMNS = (
    "is_derby",
    "is_top6_clash",
    "is_relegation_battle",
    "is_mismatch",
    "position_diff",
    "home_position_L10",
    "away_position_L10",
)

V2_ROLLING = tuple(side_columns(form_columns(RATE_METRICS)))

V2_FEATURES = (
    V2_ROLLING
    + BASELINE_COLUMNS
    + RATIO_COLUMNS
    + ("attack_defense_ratio_L5", "defense_attack_ratio_L5", "form_diff_L5", "form_diff_L10")
    + MOMENTUM_COLUMNS
    + VOLATILITY_COLUMNS
    + CONTEXT_COLUMNS
    + VENUE_REST_COLUMNS
)


def v2_team_state(matches: DataFrame, carry=()) -> DataFrame:
    """Appearances of played matches with what every V2 team column follows from.

    Rest counts from the last match on the same side, scheduled ones included.
    """
    app = team_appearances(matches, extra=carry, by_team=True)
    same_side = Window.partitionBy("league", "team", "side").orderBy("date", "fixture_id")
    app = app.withColumn("days_rest", F.coalesce(F.datediff("date", F.lag("date").over(same_side)), F.lit(7)))
    app = app.where(F.col("goals_scored").isNotNull() & F.col("goals_conceded").isNotNull())
    return add_points(add_volatility(add_rolling_sums(app, RATE_METRICS), 5), 10)


V2_TEAM_COLUMNS = tuple(summed_columns(RATE_METRICS)) + (
    "days_rest",
    "goals_scored_volatility_L5",
    "goals_conceded_volatility_L5",
    "total_goals_volatility_L5",
    "points_L10",
)


def assemble_v2(form: DataFrame, weeks: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the week, league, ratio, momentum, volatility, context and rest families.

    ``form`` has one row per match with its ``week_start`` and both sides' state and days
    of rest; ``weeks`` numbers the weeks.  All that compares the matches of a league's
    week reads them side by side, so they are brought together by league and week only once.
    """
    out = form.join(weeks.hint("merge"), ["league", "week_start"], "left")
    week = Window.partitionBy("league", "week_start")
    medians = {"goals": "home_goals_scored", "conceded": "home_goals_conceded"}
    # an unknown league has no baseline
    out = out.withColumns(
        {
            f"league_avg_{name}_L{n}": F.when(F.col("league").isNotNull(), F.median(f"{c}_L{n}").over(week))
            for n in (5, 10)
            for name, c in medians.items()
        }
    )
    out = momentum(strength_ratios(compare_rest(form_positions(out, week="week_start"))))
    out = out.withColumn(
        "combined_volatility", (F.col("home_total_goals_volatility_L5") + F.col("away_total_goals_volatility_L5")) / 2.0
    )
    return derby_flag(context_flags(out), cities)


def features_v2(matches: DataFrame, cities: DataFrame) -> DataFrame:
    """The V2 table: 78 features plus ``gameweek`` and both sides' ten-match points.

    Keeps rows where both sides have an L5 scoring mean and an L5 attack ratio.
    """
    matches = checkpointed(matches.select(*MATCH_KEY, "season", "date", "home_team", "away_team", "home_goals", "away_goals"))
    carry = ("season", "home_goals", "away_goals")
    app = v2_team_state(matches, carry).withColumn("week_start", week_start())
    form = mean_form(to_match_rows(app, V2_TEAM_COLUMNS, carry=carry, together=("league", "week_start")), RATE_METRICS)
    form = form.withColumns(
        {
            "total_goals": F.col("home_goals") + F.col("away_goals"),
            "over_2_5": ((F.col("home_goals") + F.col("away_goals")) > 2.5).cast("int"),
        }
    )
    out = assemble_v2(form, week_numbers(played(matches)), cities)
    keep = (
        F.col("home_goals_scored_L5").isNotNull()
        & F.col("away_goals_scored_L5").isNotNull()
        & F.col("home_attack_ratio_L5").isNotNull()
        & F.col("away_attack_ratio_L5").isNotNull()
    )
    return out.where(keep).select(
        *V1_MATCH_COLUMNS, "gameweek", "home_points_L10", "away_points_L10", *V2_FEATURES
    )

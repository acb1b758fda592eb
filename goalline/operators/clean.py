"""Cleaning: type raw result rows, canonicalise names, label, validate, dedupe.

Input order of landed rows is ``(loaded_at, source_file, line_no)``; every
"first" below means first in that order, so results never depend on how Spark
partitions or reorders the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.functions.columns import GOAL_LINES, day_first_date, label_name, strict_int, strip_ws
from goalline.functions.sizing import small_side

INGEST_ORDER = ("loaded_at", "source_file", "line_no")

# Validation rules, in the order they are checked; a row gets the first that fails.
VALIDATION_RULES = ("missing_field", "negative_goals", "duplicate", "out_of_range", "blank_name")

# Inclusive range of plausible match dates.
MIN_MATCH_DATE = "1990-01-01"
MAX_MATCH_DATE = "2030-12-31"

MATCH_COLUMNS = (
    "fixture_id",
    "league",
    "season",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "total_goals",
)


def csv_fixture_id(date_col, home_col, away_col) -> F.Column:
    """``yyyyMMdd_Home_Away`` with spaces removed from the names; NULL if any part is."""
    return F.concat(
        F.date_format(date_col, "yyyyMMdd"),
        F.lit("_"),
        F.replace(home_col, F.lit(" "), F.lit("")),
        F.lit("_"),
        F.replace(away_col, F.lit(" "), F.lit("")),
    )


def parse_results(scanned: DataFrame) -> DataFrame:
    """Type scanned result rows: day-first date, integer goals, total and fixture id."""
    date = day_first_date(F.col("Date"))
    hg = strict_int(F.col("FTHG"))
    ag = strict_int(F.col("FTAG"))
    return scanned.select(
        "source_file",
        "line_no",
        "loaded_at",
        "league",
        "season",
        csv_fixture_id(date, F.col("HomeTeam"), F.col("AwayTeam")).alias("fixture_id"),
        date.alias("date"),
        F.col("HomeTeam").alias("home_team"),
        F.col("AwayTeam").alias("away_team"),
        hg.alias("home_goals"),
        ag.alias("away_goals"),
        (hg + ag).alias("total_goals"),
    )


def derive_season(date_col) -> F.Column:
    """Season start year as a string: the year from August on, else the year before."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1).cast("string")


def alias_map(aliases: DataFrame) -> DataFrame:
    """Distinct unambiguous ``alias -> canonical`` pairs.

    Repeated rows count once; an alias listed with two different canonical
    names is ambiguous and maps nothing.
    """
    return (
        aliases.where(F.col("alias").isNotNull() & F.col("canonical").isNotNull())
        .groupBy("alias")
        .agg(F.min("canonical").alias("canonical"), F.max("canonical").alias("__other"))
        .where(F.col("canonical") == F.col("__other"))
        .select("alias", "canonical")
    )


def standardize_teams(df: DataFrame, aliases: DataFrame, columns=("home_team", "away_team")) -> DataFrame:
    """Replace exact alias spellings with canonical names; ``replaced`` counts changed sides.

    One alias map serves every column (the same broadcast is reused).
    """
    amap = small_side(alias_map(aliases))
    out = df
    changed = []
    for i, c in enumerate(columns):
        m = amap.alias(f"m{i}")
        out = out.join(m, out[c] == F.col(f"m{i}.alias"), "left")
        canon = F.col(f"m{i}.canonical")
        flag = F.when(canon.isNotNull() & (canon != F.col(c)), 1).otherwise(0)
        out = out.withColumn(f"__n{i}", flag).withColumn(c, F.coalesce(canon, F.col(c))).drop(F.col(f"m{i}.alias")).drop(
            F.col(f"m{i}.canonical")
        )
        changed.append(f"__n{i}")
    total = sum((F.col(n) for n in changed), F.lit(0))
    return out.withColumn("replaced", total.cast("int")).drop(*changed)


def over_under_targets(df: DataFrame, lines=GOAL_LINES, total_col: str = "total_goals", only_missing: bool = False) -> DataFrame:
    """Add ``over_T`` = 1 when total > T, 0 when not, NULL for a NULL total."""
    cols = {}
    for t in lines:
        name = label_name(t)
        if only_missing and name in df.columns:
            continue
        cols[name] = (F.col(total_col) > F.lit(float(t))).cast("int")
    return df.withColumns(cols)


def dedupe_fixtures(parsed: DataFrame) -> DataFrame:
    """First landed row of each (league, fixture_id); NULL ids form one group per league.

    Done as a grouped ``min`` of a struct ordered by ingest order, so a hot key
    is pre-aggregated map-side instead of sorted in one task.
    """
    payload = ["date", "home_team", "away_team", "home_goals", "away_goals"]
    first = F.min(F.struct(*[F.col(c) for c in INGEST_ORDER], *[F.col(c) for c in payload])).alias("r")
    return parsed.groupBy("league", "fixture_id").agg(first).select(
        "league",
        "fixture_id",
        "r.source_file",
        "r.line_no",
        "r.loaded_at",
        *[F.col(f"r.{c}") for c in payload],
    )


def validate_matches(typed: DataFrame) -> DataFrame:
    """Give every typed row ``reject_reason``: the first failing rule, NULL when kept.

    Rules look at the row itself, except ``duplicate``: among rows passing the
    first two rules, every row but the first of its (league, fixture_id) in
    ingest order.  Copies of one fixture are few, so that window stays small.
    """
    missing = F.col("date").isNull() | F.col("home_team").isNull() | F.col("away_team").isNull()
    negative = F.coalesce(F.col("home_goals") < 0, F.lit(False)) | F.coalesce(F.col("away_goals") < 0, F.lit(False))
    stage1 = typed.withColumn(
        "__early", F.when(missing, F.lit("missing_field")).when(negative, F.lit("negative_goals"))
    )
    # Rows already rejected are spread over many window partitions so that a
    # large group of them (say every row with a missing date) never lands in one task.
    spread = F.when(F.col("__early").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*INGEST_ORDER), F.lit(1024))
    )
    w = Window.partitionBy("league", "fixture_id", "__early", "__part").orderBy(*INGEST_ORDER)
    ranked = stage1.withColumn("__part", spread).withColumn("__rn", F.row_number().over(w)).drop("__part")
    out_of_range = (F.col("date") < F.lit(MIN_MATCH_DATE).cast("date")) | (F.col("date") > F.lit(MAX_MATCH_DATE).cast("date"))
    blank = (F.regexp_replace(F.col("home_team"), r"^\s+|\s+$", "") == "") | (
        F.regexp_replace(F.col("away_team"), r"^\s+|\s+$", "") == ""
    )
    reason = (
        F.when(F.col("__early").isNotNull(), F.col("__early"))
        .when(F.col("__rn") > 1, F.lit("duplicate"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(blank, F.lit("blank_name"))
    )
    return ranked.withColumn("reject_reason", reason).drop("__early", "__rn")


def validation_report(validated: DataFrame) -> DataFrame:
    """Rows per rule (each among survivors of earlier rules) and rows kept."""
    counts = validated.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    spark = validated.sparkSession
    rules = spark.createDataFrame(
        [(r, i) for i, r in enumerate(VALIDATION_RULES + ("kept",))], "rule string, ord int"
    )
    counts = counts.select(F.coalesce(F.col("reject_reason"), F.lit("kept")).alias("rule"), "rows")
    return (
        rules.join(F.broadcast(counts), "rule", "left")
        .select("rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def clean_from_validated(validated: DataFrame) -> DataFrame:
    """Kept rows as the canonical match table, totals recomputed and labels added."""
    kept = validated.where(F.col("reject_reason").isNull())
    kept = kept.withColumn("total_goals", F.col("home_goals") + F.col("away_goals"))
    return over_under_targets(kept.select(*MATCH_COLUMNS))


def typed_results(scanned: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse, then canonicalise team names (the fixture id keeps the landed names)."""
    return standardize_teams(parse_results(scanned), aliases)


def filter_matches(
    matches: DataFrame,
    start_date=None,
    end_date=None,
    seasons=(),
    leagues=(),
    teams=(),
    fixture_ids=(),
    gameweeks=(),
) -> DataFrame:
    """Inclusive date range and IN lists; an empty list means no filter on that field.

    A team matches on either side.  Every condition is a plain predicate, so
    Catalyst pushes them to the Parquet scan.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("date") >= F.lit(str(start_date)).cast("date"))
    if end_date is not None:
        cond = cond & (F.col("date") <= F.lit(str(end_date)).cast("date"))
    if seasons:
        cond = cond & F.col("season").isin(list(seasons))
    if leagues:
        cond = cond & F.col("league").isin(list(leagues))
    if teams:
        cond = cond & (F.col("home_team").isin(list(teams)) | F.col("away_team").isin(list(teams)))
    if fixture_ids:
        cond = cond & F.col("fixture_id").isin(list(fixture_ids))
    if gameweeks:
        cond = cond & F.col("gameweek").isin(list(gameweeks))
    return matches.where(cond)


def played(matches: DataFrame) -> DataFrame:
    """Matches with both goal counts known."""
    return matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def head_to_head_lookup(matches: DataFrame, last: int = 5) -> DataFrame:
    """The ``last`` latest meetings of every unordered pair of teams in a league."""
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    w = Window.partitionBy("league", "team_a", "team_b").orderBy(F.desc("date"), F.desc("fixture_id"))
    return (
        played(matches)
        .withColumns({"team_a": a, "team_b": b})
        .withColumn("meeting_rank", F.row_number().over(w))
        .where(F.col("meeting_rank") <= last)
        .select(
            "league",
            "team_a",
            "team_b",
            F.col("meeting_rank").cast("int"),
            "fixture_id",
            "date",
            "home_team",
            "away_team",
            "home_goals",
            "away_goals",
        )
    )


def merge_sources(csv_matches: DataFrame, api_matches: DataFrame) -> DataFrame:
    """One row per match of either source, with both sources' scores in ``csv`` and ``api``.

    Matches agree in league, date and both names, trimmed and in lower case.
    Where a source lists a match several times, its smallest fixture id stands
    for it.  Both sources are grouped together, so nothing is joined.
    """
    row = F.struct("fixture_id", "home_team", "away_team", "home_goals", "away_goals")
    names = [F.lower(strip_ws("home_team")).alias("__h"), F.lower(strip_ws("away_team")).alias("__a")]
    rows = [df.select("league", "date", *names, row.alias(side)) for df, side in ((csv_matches, "csv"), (api_matches, "api"))]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True).groupBy("league", "date", "__h", "__a").agg(F.min("csv").alias("csv"), F.min("api").alias("api"))
    known = {s: F.col(f"{s}.home_goals").isNotNull() & F.col(f"{s}.away_goals").isNotNull() for s in ("csv", "api")}
    differ = (F.col("csv.home_goals") != F.col("api.home_goals")) | (F.col("csv.away_goals") != F.col("api.away_goals"))
    return both.select(
        "league",
        "date",
        *[F.coalesce(f"csv.{c}", f"api.{c}").alias(c) for c in ("home_team", "away_team")],
        F.when(F.col("api").isNull(), "csv").when(F.col("csv").isNull(), "api").otherwise("both").alias("source"),
        *[F.col(f"{s}.fixture_id").alias(f"{s}_fixture_id") for s in ("csv", "api")],
        *[F.when(known["csv"], F.col(f"csv.{c}")).when(known["api"], F.col(f"api.{c}")).alias(c) for c in ("home_goals", "away_goals")],
        F.coalesce(known["csv"] & known["api"] & differ, F.lit(False)).alias("score_conflict"),
        "csv",
        "api",
    )

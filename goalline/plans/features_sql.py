"""Reference SQL (DuckDB dialect) for the feature tables.

Written independently of the Spark operators: appearances are a UNION ALL of
the two sides, team windows are plain ``ROWS BETWEEN n PRECEDING AND 1
PRECEDING`` frames, and sides are put back with self-joins.
"""

from goalline.plans.etl_sql import CLEAN_MATCHES_SQL

PLAYED_SQL = f"SELECT * FROM ({CLEAN_MATCHES_SQL}) WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL"

APPEARANCES_BODY = """
  SELECT league, fixture_id, 'home' AS side, date, home_team AS team, away_team AS opponent,
         home_goals AS goals_scored, away_goals AS goals_conceded FROM m
  UNION ALL
  SELECT league, fixture_id, 'away' AS side, date, away_team AS team, home_team AS opponent,
         away_goals AS goals_scored, home_goals AS goals_conceded FROM m
"""

APPEARANCES_SQL = f"""
WITH m AS ({PLAYED_SQL}), a AS ({APPEARANCES_BODY})
SELECT league, fixture_id, side, date, team, opponent, goals_scored, goals_conceded,
       goals_scored - goals_conceded AS goal_diff, goals_scored + goals_conceded AS total_goals,
       CAST(goals_scored + goals_conceded > 2.5 AS INTEGER) AS over_2_5,
       CAST(goals_conceded = 0 AS INTEGER) AS clean_sheet, CAST(goals_scored = 0 AS INTEGER) AS failed_to_score
FROM a
"""

FORM_METRICS = [
    ("goals_scored", "goals_scored"),
    ("goals_conceded", "goals_conceded"),
    ("over_rate", "over_2_5"),
    ("goal_diff", "goal_diff"),
]
RATE_METRICS = FORM_METRICS + [("clean_sheet_rate", "clean_sheet"), ("failed_to_score_rate", "failed_to_score")]


def _team_window_sql(exprs, source=PLAYED_SQL):
    """Match rows with home_/away_ copies of appearance-level window expressions."""
    names = [n for n, _ in exprs]
    sel = ",\n    ".join(f"{e} AS {n}" for n, e in exprs)
    first = ",\n    ".join(f"first_value({n}) OVER sm AS {n}" for n in names)
    side_cols = ", ".join(f"h.{n} AS home_{n}" for n in names) + ", " + ", ".join(f"w.{n} AS away_{n}" for n in names)
    return f"""
WITH m AS ({source}), a0 AS ({APPEARANCES_BODY}),
a AS (SELECT *, goals_scored - goals_conceded AS goal_diff, goals_scored + goals_conceded AS total_goals,
             CAST(goals_scored + goals_conceded > 2.5 AS INTEGER) AS over_2_5,
             CAST(goals_conceded = 0 AS INTEGER) AS clean_sheet, CAST(goals_scored = 0 AS INTEGER) AS failed_to_score
      FROM a0),
f0 AS (
  SELECT league, fixture_id, side, date, team,
    {sel}
  FROM a WINDOW tw AS (PARTITION BY league, team ORDER BY date, fixture_id, side)
),
f AS (
  SELECT league, fixture_id, side, date, team,
    {first}
  FROM f0 WINDOW sm AS (PARTITION BY league, team, fixture_id ORDER BY side)
)
SELECT m.league, m.fixture_id, m.date, m.home_team, m.away_team, {side_cols}
FROM m JOIN f h ON h.league = m.league AND h.fixture_id = m.fixture_id AND h.side = 'home'
       JOIN f w ON w.league = m.league AND w.fixture_id = m.fixture_id AND w.side = 'away'
"""


def _rolling(metrics, windows=(3, 5, 10)):
    return [
        (f"{n}_L{k}", f"avg(CAST({src} AS DOUBLE)) OVER (tw ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)")
        for k in windows
        for n, src in metrics
    ]


def _side_order(metrics, windows=(3, 5, 10)):
    return [f"{s}_{n}_L{k}" for s in ("home", "away") for k in windows for n, _ in metrics]


FORM_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team, {", ".join(_side_order(FORM_METRICS))}
FROM ({_team_window_sql(_rolling(FORM_METRICS))})
"""

RATES_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team, {", ".join(_side_order(RATE_METRICS))}
FROM ({_team_window_sql(_rolling(RATE_METRICS))})
"""

STRENGTH_SQL = f"""
WITH r AS ({_team_window_sql(_rolling(FORM_METRICS, (10,)))}),
lm AS (SELECT league, avg(home_goals_scored_L10) AS att, avg(home_goals_conceded_L10) AS def FROM r GROUP BY league),
s AS (
  SELECT r.*,
    coalesce(home_goals_scored_L10, 0) + coalesce(away_goals_scored_L10, 0) AS expected_total_goals,
    coalesce(home_goal_diff_L10, 0) - coalesce(away_goal_diff_L10, 0) AS form_difference,
    CASE WHEN att IS NULL OR att <= 0 THEN 1.0 ELSE home_goals_scored_L10 / att END AS home_attack_strength,
    CASE WHEN att IS NULL OR att <= 0 THEN 1.0 ELSE away_goals_scored_L10 / att END AS away_attack_strength,
    CASE WHEN def IS NULL OR def <= 0 THEN 1.0 ELSE home_goals_conceded_L10 / def END AS home_defense_strength,
    CASE WHEN def IS NULL OR def <= 0 THEN 1.0 ELSE away_goals_conceded_L10 / def END AS away_defense_strength,
    (coalesce(home_over_rate_L10, 0.5) + coalesce(away_over_rate_L10, 0.5)) / 2 AS combined_over_rate
  FROM r JOIN lm USING (league)
)
SELECT league, fixture_id, date, home_team, away_team, expected_total_goals, form_difference,
       home_attack_strength, away_attack_strength, home_defense_strength, away_defense_strength,
       home_attack_strength - away_attack_strength AS attack_strength_diff,
       away_defense_strength - home_defense_strength AS defense_strength_diff, combined_over_rate
FROM s
"""

REST_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team,
       CAST(home_days_rest AS INTEGER) AS home_days_rest, CAST(away_days_rest AS INTEGER) AS away_days_rest,
       CAST(coalesce(home_days_rest, 7) - coalesce(away_days_rest, 7) AS INTEGER) AS rest_advantage
FROM ({_team_window_sql([("days_rest", "date_diff('day', lag(date) OVER tw, date)")])})
"""

MEETINGS_SQL = f"""
WITH m AS ({PLAYED_SQL}),
lm AS (SELECT league, avg(total_goals) AS mean_total FROM m GROUP BY league),
h AS (
  SELECT m.league, m.fixture_id, count(p.fixture_id) AS n, avg(p.total_goals) AS g, avg(CAST(p.total_goals > 2.5 AS DOUBLE)) AS o
  FROM m LEFT JOIN LATERAL (
    SELECT q.fixture_id, q.total_goals FROM m q
    WHERE q.league = m.league AND least(q.home_team, q.away_team) = least(m.home_team, m.away_team)
      AND greatest(q.home_team, q.away_team) = greatest(m.home_team, m.away_team) AND q.date < m.date
    ORDER BY q.date DESC, q.fixture_id DESC LIMIT 5
  ) p ON true
  GROUP BY m.league, m.fixture_id
)
SELECT m.league, m.fixture_id, m.date, m.home_team, m.away_team,
       CASE WHEN h.n > 0 THEN h.g ELSE lm.mean_total END AS h2h_avg_goals,
       CASE WHEN h.n > 0 THEN h.o ELSE 0.5 END AS h2h_over_rate
FROM m JOIN h USING (league, fixture_id) JOIN lm USING (league)
"""

WEEKS_SQL = f"""
WITH m AS ({CLEAN_MATCHES_SQL}),
w AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM m)
SELECT league, fixture_id, date, home_team, away_team, week_start,
       CAST(dense_rank() OVER (PARTITION BY league ORDER BY week_start) - 1 AS INTEGER) AS gameweek
FROM w
"""

FORM_WEEKS_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY league ORDER BY CAST(date_trunc('week', date) AS DATE)) - 1 AS INTEGER) AS gameweek
FROM ({_team_window_sql(_rolling(FORM_METRICS, (5, 10)))})
"""

BASELINES_SQL = f"""
SELECT league, gameweek,
       median(home_goals_scored_L5) AS league_avg_goals_L5, median(home_goals_conceded_L5) AS league_avg_conceded_L5,
       median(home_goals_scored_L10) AS league_avg_goals_L10, median(home_goals_conceded_L10) AS league_avg_conceded_L10
FROM ({FORM_WEEKS_SQL}) GROUP BY league, gameweek
"""

RATIOS_SQL = f"""
WITH f AS ({FORM_WEEKS_SQL}), b AS ({BASELINES_SQL})
SELECT league, fixture_id, date, home_team, away_team,
  home_goals_scored_L5 / (league_avg_goals_L5 + 0.01) AS home_attack_ratio_L5,
  home_goals_scored_L10 / (league_avg_goals_L10 + 0.01) AS home_attack_ratio_L10,
  home_goals_conceded_L5 / (league_avg_conceded_L5 + 0.01) AS home_defense_ratio_L5,
  home_goals_conceded_L10 / (league_avg_conceded_L10 + 0.01) AS home_defense_ratio_L10,
  away_goals_scored_L5 / (league_avg_goals_L5 + 0.01) AS away_attack_ratio_L5,
  away_goals_scored_L10 / (league_avg_goals_L10 + 0.01) AS away_attack_ratio_L10,
  away_goals_conceded_L5 / (league_avg_conceded_L5 + 0.01) AS away_defense_ratio_L5,
  away_goals_conceded_L10 / (league_avg_conceded_L10 + 0.01) AS away_defense_ratio_L10,
  home_goals_scored_L5 / (away_goals_conceded_L5 + 0.1) AS attack_defense_ratio_L5,
  away_goals_scored_L5 / (home_goals_conceded_L5 + 0.1) AS defense_attack_ratio_L5,
  home_goal_diff_L5 - away_goal_diff_L5 AS form_diff_L5,
  home_goal_diff_L10 - away_goal_diff_L10 AS form_diff_L10
FROM f LEFT JOIN b USING (league, gameweek)
"""

MOMENTUM_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team,
  home_goals_scored_L3 - home_goals_scored_L10 AS home_goals_momentum,
  home_goals_conceded_L10 - home_goals_conceded_L3 AS home_defense_momentum,
  home_goal_diff_L3 - home_goal_diff_L10 AS home_form_momentum,
  away_goals_scored_L3 - away_goals_scored_L10 AS away_goals_momentum,
  away_goals_conceded_L10 - away_goals_conceded_L3 AS away_defense_momentum,
  away_goal_diff_L3 - away_goal_diff_L10 AS away_form_momentum
FROM ({_team_window_sql(_rolling(FORM_METRICS, (3, 10)))})
"""

_VOL = [
    (f"{c}_volatility_L5", f"coalesce(stddev_samp({c}) OVER (tw ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)")
    for c in ("goals_scored", "goals_conceded", "total_goals")
]

VOLATILITY_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team,
  home_goals_scored_volatility_L5, home_goals_conceded_volatility_L5, home_total_goals_volatility_L5,
  away_goals_scored_volatility_L5, away_goals_conceded_volatility_L5, away_total_goals_volatility_L5,
  (home_total_goals_volatility_L5 + away_total_goals_volatility_L5) / 2 AS combined_volatility
FROM ({_team_window_sql(_VOL)})
"""

CANONICAL_CITIES_SQL = """
WITH m AS (SELECT alias, min(canonical) AS canonical FROM team_aliases
           WHERE alias IS NOT NULL AND canonical IS NOT NULL GROUP BY alias HAVING count(DISTINCT canonical) = 1)
SELECT DISTINCT coalesce(m.canonical, c.team) AS team, c.city FROM team_cities c LEFT JOIN m ON c.team = m.alias
WHERE c.city IS NOT NULL
"""

DERBIES_SQL = f"""
WITH m AS ({CLEAN_MATCHES_SQL}), c AS ({CANONICAL_CITIES_SQL})
SELECT league, fixture_id, date, home_team, away_team,
  CAST(EXISTS (SELECT 1 FROM c h JOIN c a ON h.city = a.city WHERE h.team = m.home_team AND a.team = m.away_team) AS INTEGER) AS is_derby
FROM m
"""

_POINTS = [
    (
        "points_L10",
        "sum(CASE WHEN goals_scored > goals_conceded THEN 3 WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END) "
        "OVER (tw ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)",
    )
]

POSITIONS_SQL = f"""
WITH p AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY league ORDER BY CAST(date_trunc('week', date) AS DATE)) - 1 AS INTEGER) AS gameweek
  FROM ({_team_window_sql(_POINTS)})
)
SELECT league, fixture_id, date, home_team, away_team, gameweek,
  CAST(home_points_L10 AS BIGINT) AS home_points_L10, CAST(away_points_L10 AS BIGINT) AS away_points_L10,
  CAST(CASE WHEN home_points_L10 IS NULL THEN 10
       ELSE rank() OVER (PARTITION BY league, gameweek ORDER BY home_points_L10 DESC NULLS LAST) END AS INTEGER) AS home_position_L10,
  CAST(CASE WHEN away_points_L10 IS NULL THEN 10
       ELSE rank() OVER (PARTITION BY league, gameweek ORDER BY away_points_L10 DESC NULLS LAST) END AS INTEGER) AS away_position_L10
FROM p
"""

CONTEXT_SQL = f"""
SELECT league, fixture_id, date, home_team, away_team,
  CAST(home_position_L10 <= 6 AND away_position_L10 <= 6 AS INTEGER) AS is_top6_clash,
  CAST(home_position_L10 >= 16 AND away_position_L10 >= 16 AS INTEGER) AS is_relegation_battle,
  CAST(abs(home_position_L10 - away_position_L10) > 10 AS INTEGER) AS is_mismatch,
  CAST(home_position_L10 - away_position_L10 AS INTEGER) AS position_diff
FROM ({POSITIONS_SQL})
"""

VENUE_REST_SQL = f"""
WITH m AS ({CLEAN_MATCHES_SQL}),
r AS (
  SELECT *,
    CAST(coalesce(date_diff('day', lag(date) OVER (PARTITION BY league, home_team ORDER BY date, fixture_id), date), 7) AS INTEGER) AS home_days_rest,
    CAST(coalesce(date_diff('day', lag(date) OVER (PARTITION BY league, away_team ORDER BY date, fixture_id), date), 7) AS INTEGER) AS away_days_rest
  FROM m
)
SELECT league, fixture_id, date, home_team, away_team, home_days_rest, away_days_rest,
  CAST(home_days_rest - away_days_rest AS INTEGER) AS rest_advantage,
  CAST(abs(home_days_rest - away_days_rest) AS INTEGER) AS days_since_last_match_diff,
  CAST(home_days_rest < 4 AS INTEGER) AS home_short_rest, CAST(away_days_rest < 4 AS INTEGER) AS away_short_rest
FROM r
"""

V1_SQL = f"""
WITH f AS ({FORM_SQL}), s AS ({STRENGTH_SQL}), r AS ({REST_SQL}), h AS ({MEETINGS_SQL}), m AS ({PLAYED_SQL})
SELECT m.fixture_id, m.league, m.season, m.date, m.home_team, m.away_team, m.home_goals, m.away_goals, m.total_goals, m.over_2_5,
  {", ".join("f." + c for c in _side_order(FORM_METRICS))},
  s.expected_total_goals, s.form_difference, s.home_attack_strength, s.away_attack_strength,
  s.home_defense_strength, s.away_defense_strength, s.attack_strength_diff, s.defense_strength_diff, s.combined_over_rate,
  r.home_days_rest, r.away_days_rest, r.rest_advantage, h.h2h_avg_goals, h.h2h_over_rate
FROM m JOIN f USING (league, fixture_id) JOIN s USING (league, fixture_id) JOIN r USING (league, fixture_id)
       JOIN h USING (league, fixture_id)
WHERE f.home_goals_scored_L3 IS NOT NULL AND f.away_goals_scored_L3 IS NOT NULL
"""

SNAPSHOT_SQL = f"""
WITH m AS ({PLAYED_SQL}), a0 AS ({APPEARANCES_BODY}),
a AS (SELECT *, CAST(goals_scored + goals_conceded > 2.5 AS DOUBLE) AS o,
             row_number() OVER (PARTITION BY league, team ORDER BY date DESC, fixture_id DESC, side) AS rn
      FROM a0 WHERE date <= DATE '2025-04-20')
SELECT league, team, count(*) AS matches, max(date) AS last_date,
  avg(CASE WHEN rn <= 5 THEN goals_scored END) AS goals_scored_L5,
  avg(CASE WHEN rn <= 5 THEN goals_conceded END) AS goals_conceded_L5,
  avg(CASE WHEN rn <= 5 THEN o END) AS over_rate_L5,
  avg(CASE WHEN rn <= 10 THEN goals_scored END) AS goals_scored_L10,
  avg(CASE WHEN rn <= 10 THEN o END) AS over_rate_L10
FROM a GROUP BY league, team
"""

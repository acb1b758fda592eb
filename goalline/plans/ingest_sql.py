"""Reference SQL (DuckDB dialect) for API landing and data profiles."""

from goalline.plans.etl_sql import CLEAN_MATCHES_SQL
from goalline.plans.features_sql import PLAYED_SQL

PAYLOADS_FULL_SQL = """
SELECT *,
  CASE WHEN http_status <> 200 THEN 'rejected_error'
       WHEN json_valid(body) AND json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0 THEN 'rejected_error'
       WHEN json_valid(body) AND json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0 THEN 'rejected_error'
       WHEN NOT json_valid(body) OR json_type(body, '$.response') IS NULL OR json_type(body, '$.response') = 'NULL'
         THEN 'rejected_invalid'
       ELSE 'accepted' END AS status
FROM api_responses
"""

PAYLOADS_SQL = f"""
SELECT response_id, endpoint, league_id, season, status,
  CAST(CASE WHEN status = 'accepted' THEN
    CASE json_type(body, '$.response') WHEN 'ARRAY' THEN json_array_length(body, '$.response') WHEN 'OBJECT' THEN 1 END
  END AS INTEGER) AS records
FROM ({PAYLOADS_FULL_SQL})
"""

_ITEMS = """
i AS (
  SELECT response_id, requested_at, unnest(CAST(json_extract(body, '$.response') AS JSON[])) AS item
  FROM a WHERE json_type(body, '$.response') = 'ARRAY'
),
f AS (
  SELECT response_id, requested_at, item, TRY_CAST(json_extract(item, '$.fixture.id') AS BIGINT) AS fid FROM i
),
l AS (
  SELECT * FROM f WHERE fid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fid ORDER BY requested_at DESC, response_id DESC) = 1
)
"""

API_MATCHES_SQL = f"""
WITH a AS (SELECT * FROM ({PAYLOADS_FULL_SQL}) WHERE status = 'accepted' AND endpoint = 'fixtures'),
{_ITEMS},
x AS (
  SELECT fid, item,
    CAST(try_strptime(json_extract_string(item, '$.fixture.date'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) AS ko,
    TRY_CAST(json_extract(item, '$.goals.home') AS INTEGER) AS hg, TRY_CAST(json_extract(item, '$.goals.away') AS INTEGER) AS ag
  FROM l
)
SELECT CAST(fid AS VARCHAR) AS fixture_id, json_extract_string(item, '$.league.id') AS league,
  json_extract_string(item, '$.league.season') AS season, ko AS kickoff, CAST(ko AS DATE) AS date,
  json_extract_string(item, '$.teams.home.name') AS home_team, json_extract_string(item, '$.teams.away.name') AS away_team,
  hg AS home_goals, ag AS away_goals, hg + ag AS total_goals, json_extract_string(item, '$.fixture.status.short') AS status
FROM x
"""

UPCOMING_SQL = f"""
WITH a AS (SELECT * FROM ({PAYLOADS_FULL_SQL}) WHERE status = 'accepted' AND endpoint = 'fixtures?status=NS'),
{_ITEMS},
api AS (
  SELECT 'api' AS source, 'API_' || CAST(fid AS VARCHAR) AS fixture_id,
    TRY_CAST(substr(json_extract_string(item, '$.fixture.date'), 1, 10) AS DATE) AS date,
    substr(json_extract_string(item, '$.fixture.date'), 12, 5) AS time,
    json_extract_string(item, '$.teams.home.name') AS home_team, json_extract_string(item, '$.teams.away.name') AS away_team,
    CASE WHEN strpos(json_extract_string(item, '$.league.round'), '-') > 0
          AND regexp_full_match(trim(split_part(json_extract_string(item, '$.league.round'), '-', -1)), '[0-9]+')
         THEN TRY_CAST(trim(split_part(json_extract_string(item, '$.league.round'), '-', -1)) AS INTEGER) END AS gameweek,
    json_extract_string(item, '$.fixture.venue.name') AS venue, json_extract_string(item, '$.fixture.referee') AS referee
  FROM l WHERE json_extract_string(item, '$.fixture.status.short') = 'NS'
),
s AS (
  SELECT sheet_file, line_no,
    CASE WHEN regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST("date" AS DATE) END AS d,
    home_team, away_team,
    CASE WHEN regexp_full_match(regexp_replace(gameweek, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(gameweek, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS gw
  FROM fixture_sheets
),
sh AS (
  SELECT 'sheet' AS source, CAST(NULL AS VARCHAR) AS fixture_id, d AS date, CAST(NULL AS VARCHAR) AS time,
         home_team, away_team, gw AS gameweek, CAST(NULL AS VARCHAR) AS venue, CAST(NULL AS VARCHAR) AS referee
  FROM s WHERE home_team IS NOT NULL AND d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sheet_file, d, home_team, away_team ORDER BY line_no) = 1
)
SELECT * FROM api UNION ALL SELECT * FROM sh
"""

SUMMARY_SQL = f"""
WITH m AS ({CLEAN_MATCHES_SQL}),
t AS (SELECT league, count(DISTINCT team) AS teams FROM (SELECT league, home_team AS team FROM m UNION ALL SELECT league, away_team FROM m) GROUP BY league),
b AS (
  SELECT league, count(*) AS rows, min(date) AS first_date, max(date) AS last_date, avg(home_goals) AS mh, avg(away_goals) AS ma,
         avg(total_goals) AS mt, count(*) FILTER (WHERE over_2_5 = 1) AS over_rows, count(over_2_5) AS labelled_rows
  FROM m GROUP BY league
)
SELECT league, CAST(rows AS BIGINT) AS rows, first_date, last_date, CAST(last_date - first_date AS INTEGER) AS span_days,
  CAST(teams AS BIGINT) AS teams, mh AS mean_home_goals, ma AS mean_away_goals, mt AS mean_total_goals,
  CAST(over_rows AS BIGINT) AS over_rows, CAST(labelled_rows AS BIGINT) AS labelled_rows,
  over_rows / rows AS over_share_all, CASE WHEN labelled_rows > 0 THEN over_rows / labelled_rows END AS over_share_labelled
FROM b JOIN t USING (league)
"""

HISTORY_SQL = f"""
WITH m AS ({CLEAN_MATCHES_SQL}),
w AS (SELECT *, dense_rank() OVER (PARTITION BY league ORDER BY CAST(date_trunc('week', date) AS DATE)) - 1 AS gw FROM m),
t AS (SELECT league, list_sort(list(DISTINCT team)) AS teams FROM (SELECT league, home_team AS team FROM m UNION ALL SELECT league, away_team FROM m) GROUP BY league),
b AS (SELECT league, CAST(max(gw) AS INTEGER) AS last_gameweek, max(date) AS last_date, arg_max(season, (date, fixture_id)) AS last_season FROM w GROUP BY league)
SELECT league, teams, CAST(len(teams) AS INTEGER) AS team_count, last_gameweek, last_date, last_season
FROM t JOIN b USING (league)
"""

OVER_RATES_SQL = f"""
SELECT league, season, CAST(count(*) AS BIGINT) AS matches, avg(total_goals) AS mean_total_goals,
  avg(CAST(total_goals > 2.5 AS DOUBLE)) AS over_share, avg(CAST(home_goals > away_goals AS DOUBLE)) AS home_win_share
FROM ({PLAYED_SQL}) GROUP BY league, season
"""

MISSING_SQL_TEMPLATE = """
WITH c AS (SELECT {counts}, count(*) AS n FROM result_rows),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank, column_name,
  CAST(null_count AS BIGINT) AS null_count, 100.0 * null_count / (SELECT n FROM c) AS null_pct
FROM u QUALIFY rank <= 5
"""


def missing_sql(columns) -> str:
    counts = ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in columns)
    return MISSING_SQL_TEMPLATE.format(counts=counts)

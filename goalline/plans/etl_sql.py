"""Reference SQL (DuckDB dialect) for the results ETL tables.

Each constant states, independently of the Spark code, what one table holds;
the tests run it over the same Parquet tables registered as views and compare.
"""

SCANNED_RESULTS_SQL = """
SELECT source_file, line_no, loaded_at, Div AS league,
       substr(split_part(source_file, 'landing/results/', 2), 1, 4) AS season,
       "Date", HomeTeam, AwayTeam, FTHG, FTAG
FROM result_rows
"""

PARSED_RESULTS_SQL = f"""
WITH s AS ({SCANNED_RESULTS_SQL}),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match("Date", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN CAST(try_strptime("Date", '%d/%m/%Y') AS DATE) END AS d,
    CASE WHEN regexp_full_match(regexp_replace(FTHG, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(FTHG, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS hg,
    CASE WHEN regexp_full_match(regexp_replace(FTAG, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(FTAG, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS ag
  FROM s
)
SELECT source_file, line_no, loaded_at, league, season,
       strftime(d, '%Y%m%d') || '_' || replace(HomeTeam, ' ', '') || '_' || replace(AwayTeam, ' ', '') AS fixture_id,
       d AS date, HomeTeam AS home_team, AwayTeam AS away_team,
       hg AS home_goals, ag AS away_goals, hg + ag AS total_goals
FROM t
"""

DERIVED_SEASONS_SQL = f"""
SELECT source_file, line_no, loaded_at, date, season AS file_season,
       CAST(CASE WHEN month(date) >= 8 THEN year(date) ELSE year(date) - 1 END AS VARCHAR) AS derived_season
FROM ({PARSED_RESULTS_SQL})
"""

ALIAS_MAP_SQL = """
SELECT alias, min(canonical) AS canonical FROM team_aliases
WHERE alias IS NOT NULL AND canonical IS NOT NULL
GROUP BY alias HAVING count(DISTINCT canonical) = 1
"""

STANDARDIZED_FULL_SQL = f"""
WITH p AS ({PARSED_RESULTS_SQL}), m AS ({ALIAS_MAP_SQL})
SELECT p.* EXCLUDE (home_team, away_team),
       coalesce(h.canonical, p.home_team) AS home_team,
       coalesce(a.canonical, p.away_team) AS away_team,
       CAST((h.canonical IS NOT NULL AND h.canonical <> p.home_team)::INT
          + (a.canonical IS NOT NULL AND a.canonical <> p.away_team)::INT AS INTEGER) AS replaced
FROM p LEFT JOIN m h ON p.home_team = h.alias LEFT JOIN m a ON p.away_team = a.alias
"""

STANDARDIZED_RESULTS_SQL = f"""
SELECT source_file, line_no, loaded_at, fixture_id, home_team, away_team, replaced
FROM ({STANDARDIZED_FULL_SQL})
"""

LABELLED_RESULTS_SQL = f"""
SELECT source_file, line_no, loaded_at, total_goals,
       CAST(total_goals > 0.5 AS INTEGER) AS over_0_5, CAST(total_goals > 1.5 AS INTEGER) AS over_1_5,
       CAST(total_goals > 2.5 AS INTEGER) AS over_2_5, CAST(total_goals > 3.5 AS INTEGER) AS over_3_5,
       CAST(total_goals > 4.5 AS INTEGER) AS over_4_5
FROM ({PARSED_RESULTS_SQL})
"""

FIRST_LANDED_SQL = f"""
SELECT league, fixture_id, source_file, line_no, loaded_at, date, home_team, away_team, home_goals, away_goals
FROM ({PARSED_RESULTS_SQL})
QUALIFY row_number() OVER (PARTITION BY league, fixture_id ORDER BY loaded_at, source_file, line_no) = 1
"""

VALIDATED_FULL_SQL = f"""
WITH s AS ({STANDARDIZED_FULL_SQL}),
e AS (
  SELECT *, CASE WHEN date IS NULL OR home_team IS NULL OR away_team IS NULL THEN 'missing_field'
                 WHEN coalesce(home_goals < 0, false) OR coalesce(away_goals < 0, false) THEN 'negative_goals' END AS early
  FROM s
),
r AS (
  SELECT *, CASE WHEN early IS NULL THEN row_number() OVER (PARTITION BY league, fixture_id, early
                                                             ORDER BY loaded_at, source_file, line_no) END AS rn
  FROM e
)
SELECT * EXCLUDE (early, rn),
  CASE WHEN early IS NOT NULL THEN early
       WHEN rn > 1 THEN 'duplicate'
       WHEN date < DATE '1990-01-01' OR date > DATE '2030-12-31' THEN 'out_of_range'
       WHEN regexp_replace(home_team, '^\\s+|\\s+$', '', 'g') = '' OR regexp_replace(away_team, '^\\s+|\\s+$', '', 'g') = ''
         THEN 'blank_name'
  END AS reject_reason
FROM r
"""

VALIDATED_RESULTS_SQL = f"""
SELECT source_file, line_no, loaded_at, league, fixture_id, reject_reason FROM ({VALIDATED_FULL_SQL})
"""

VALIDATION_COUNTS_SQL = f"""
WITH v AS ({VALIDATED_FULL_SQL}),
rules(rule, ord) AS (VALUES ('missing_field', 0), ('negative_goals', 1), ('duplicate', 2),
                            ('out_of_range', 3), ('blank_name', 4), ('kept', 5))
SELECT rule, CAST((SELECT count(*) FROM v WHERE coalesce(v.reject_reason, 'kept') = rules.rule) AS BIGINT) AS rows
FROM rules ORDER BY ord
"""

CLEAN_MATCHES_SQL = f"""
SELECT fixture_id, league, season, date, home_team, away_team, home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       CAST(home_goals + away_goals > 0.5 AS INTEGER) AS over_0_5, CAST(home_goals + away_goals > 1.5 AS INTEGER) AS over_1_5,
       CAST(home_goals + away_goals > 2.5 AS INTEGER) AS over_2_5, CAST(home_goals + away_goals > 3.5 AS INTEGER) AS over_3_5,
       CAST(home_goals + away_goals > 4.5 AS INTEGER) AS over_4_5
FROM ({VALIDATED_FULL_SQL}) WHERE reject_reason IS NULL
"""

SELECTED_MATCHES_SQL = f"""
SELECT fixture_id, league, season, date, home_team, away_team, home_goals, away_goals, total_goals
FROM ({CLEAN_MATCHES_SQL})
WHERE date BETWEEN DATE '2023-08-01' AND DATE '2024-05-31' AND league IN ('RGN')
"""

LAST_MEETINGS_SQL = f"""
SELECT league, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       CAST(row_number() OVER (PARTITION BY league, least(home_team, away_team), greatest(home_team, away_team)
                               ORDER BY date DESC, fixture_id DESC) AS INTEGER) AS meeting_rank,
       fixture_id, date, home_team, away_team, home_goals, away_goals
FROM ({CLEAN_MATCHES_SQL}) WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
QUALIFY meeting_rank <= 5
"""

"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from goalline.plans.etl_sql import STANDARDIZED_FULL_SQL
from goalline.plans.features_sql import PLAYED_SQL, V1_SQL
from goalline.plans.monitoring_sql import RECOMMENDED_BASE_SQL, SETTLED_SQL

UPSERTED_SQL = f"""
WITH s AS ({STANDARDIZED_FULL_SQL}),
k AS (
  SELECT * FROM s
  WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND NOT coalesce(home_goals < 0, false) AND NOT coalesce(away_goals < 0, false)
    AND date BETWEEN DATE '1990-01-01' AND DATE '2030-12-31'
    AND regexp_replace(home_team, '^\\s+|\\s+$', '', 'g') <> '' AND regexp_replace(away_team, '^\\s+|\\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY league, fixture_id ORDER BY loaded_at DESC, source_file, line_no) = 1
)
SELECT fixture_id, league, season, date, home_team, away_team, home_goals, away_goals, home_goals + away_goals AS total_goals,
       loaded_at
FROM k
"""

SCORED_PREDICTIONS_SQL = f"""
SELECT prediction_id, confidence, confidence_tier, prediction_label, recommendation FROM ({RECOMMENDED_BASE_SQL})
"""

# Played matches by their latest instead of their first landed scores.
LATEST_PLAYED_SQL = f"""
SELECT *, CAST(total_goals > 2.5 AS INTEGER) AS over_2_5 FROM ({UPSERTED_SQL})
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
"""

CURRENT_TRAINING_SQL = V1_SQL.replace(PLAYED_SQL, LATEST_PLAYED_SQL)

RESETTLED_SQL = f"""
WITH b AS ({SETTLED_SQL}), a AS ({SETTLED_SQL.replace(PLAYED_SQL, LATEST_PLAYED_SQL)})
SELECT prediction_id, coalesce(b.model_id, a.model_id) AS model_id, league, fixture_id,
       CASE WHEN b.y IS NULL THEN 'settled' WHEN a.y IS NULL THEN 'withdrawn' ELSE 'reversed' END AS change,
       b.y AS y_before, a.y AS y_after, b.hit AS hit_before, a.hit AS hit_after
FROM b FULL JOIN a USING (prediction_id, league, fixture_id)
WHERE b.y IS DISTINCT FROM a.y
"""

"""Reference SQL (DuckDB dialect) for model scoring, inputs, splits and diagnostics."""

from goalline.operators.features import V1_FEATURES
from goalline.plans.features_sql import V1_SQL

_FEATS = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in V1_FEATURES)
_NAMES = ", ".join(V1_FEATURES)

V1_LONG_SQL = f"""
SELECT league, fixture_id, feature, value
FROM (SELECT league, fixture_id, {_FEATS} FROM ({V1_SQL})) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NAMES}))
"""

LAMBDAS_SQL = f"""
WITH l AS ({V1_LONG_SQL}),
t AS (SELECT intercept_home, intercept_away, unnest(terms, recursive := true) FROM model_registry WHERE model_id = 101),
e AS (
  SELECT l.league, l.fixture_id,
    max(t.intercept_home) + sum(t.coef_home * (CASE WHEN l.value IS NULL OR isnan(l.value) OR isinf(l.value) THEN 0 ELSE l.value END - t.center) / t.scale) AS eh,
    max(t.intercept_away) + sum(t.coef_away * (CASE WHEN l.value IS NULL OR isnan(l.value) OR isinf(l.value) THEN 0 ELSE l.value END - t.center) / t.scale) AS ea
  FROM l JOIN t ON l.feature = t.feature GROUP BY l.league, l.fixture_id
)
SELECT league, fixture_id, greatest(exp(eh), 0.01) AS lambda_home, greatest(exp(ea), 0.01) AS lambda_away FROM e
"""

OVER_UNDER_SQL = f"""
WITH x AS ({LAMBDAS_SQL}),
g AS (SELECT i FROM range(11) t(i)),
p AS (
  SELECT x.league, x.fixture_id, x.lambda_home + x.lambda_away AS et,
    sum(CASE WHEN h.i + a.i > 2.5
             THEN exp(h.i * ln(x.lambda_home) - x.lambda_home - ln(factorial(h.i::INTEGER)))
                * exp(a.i * ln(x.lambda_away) - x.lambda_away - ln(factorial(a.i::INTEGER))) ELSE 0 END) AS po
  FROM x, g h, g a GROUP BY x.league, x.fixture_id, x.lambda_home, x.lambda_away
)
SELECT league, fixture_id, least(greatest(po, 0), 1) AS prob_over, least(greatest(1 - least(greatest(po, 0), 1), 0), 1) AS prob_under,
  CAST(least(greatest(po, 0), 1) > 1 - least(greatest(po, 0), 1) AS INTEGER) AS prediction, et AS expected_total_goals
FROM p
"""

IMPORTANCE_SQL = """
WITH t AS (SELECT unnest(terms, recursive := true) FROM model_registry WHERE model_id = 101)
SELECT feature, (abs(coef_home) + abs(coef_away)) / 2 AS importance,
  CAST(row_number() OVER (ORDER BY (abs(coef_home) + abs(coef_away)) / 2 DESC, feature) AS INTEGER) AS importance_rank
FROM t
"""

WEIGHTS_SQL = f"""
WITH c AS (SELECT over_2_5, count(*) AS n FROM ({V1_SQL}) WHERE over_2_5 IS NOT NULL GROUP BY over_2_5)
SELECT CAST(over_2_5 AS INTEGER) AS over_2_5, CAST(n AS BIGINT) AS rows,
  CASE WHEN (SELECT count(*) FROM c) < 2 THEN 1.0 ELSE (SELECT sum(n) FROM c) / (2.0 * n) END AS weight
FROM c
"""

POSITIONS_SQL = f"""
SELECT league, fixture_id, CAST(row_number() OVER (ORDER BY date, league, fixture_id) - 1 AS BIGINT) AS position,
       count(*) OVER () AS n
FROM ({V1_SQL})
"""

SPLIT_SQL = f"""
SELECT league, fixture_id, position, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM ({POSITIONS_SQL})
"""

FOLDS_SQL = f"""
WITH p AS (SELECT *, n // 6 AS t FROM ({POSITIONS_SQL}))
SELECT league, fixture_id, position,
  CAST(CASE WHEN t > 0 AND position >= n - 5 * t THEN (position - (n - 5 * t)) // t + 1 END AS INTEGER) AS test_fold
FROM p
"""

DIAGNOSTICS_SQL = f"""
SELECT feature,
  CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE isinf(value)) AS BIGINT) AS infinite,
  CAST(count(*) FILTER (WHERE isfinite(value) AND abs(value) > 1e6) AS BIGINT) AS huge,
  stddev_samp(value) FILTER (WHERE isfinite(value)) AS std,
  coalesce(stddev_samp(value) FILTER (WHERE isfinite(value)) < 1e-10, true) AS constant
FROM ({V1_LONG_SQL}) GROUP BY feature
"""

PREPARED_SQL = f"""
WITH c AS (
  SELECT league, fixture_id, feature,
    least(greatest(CASE WHEN value IS NULL OR NOT isfinite(value) THEN 0 ELSE value END, -1e6), 1e6) AS value
  FROM ({V1_LONG_SQL})
),
k AS (SELECT feature FROM c GROUP BY feature HAVING stddev_samp(value) >= 1e-10)
SELECT league, fixture_id, feature, value FROM c WHERE feature IN (SELECT feature FROM k)
"""

STANDARDIZED_SQL = f"""
WITH p AS ({PREPARED_SQL}),
s AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM p GROUP BY feature)
SELECT league, fixture_id, feature, (value - m) / sd AS z FROM p JOIN s USING (feature)
"""

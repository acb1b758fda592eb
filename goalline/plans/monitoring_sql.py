"""Reference SQL (DuckDB dialect) for the monitoring tables.

Independent statements of the same definitions: AUC by the rank-sum formula,
cutoffs by a grid join, quantiles by ``quantile_cont``.
"""

from goalline.plans.features_sql import PLAYED_SQL

REGISTRY_SQL = "SELECT model_id, coalesce(cutoff, 0.5) AS cutoff, coalesce(line, 2.5) AS line FROM model_registry"

SETTLED_FULL_SQL = f"""
WITH m AS ({PLAYED_SQL}),
by_id AS (
  SELECT p.*, m.league, m.fixture_id AS mf, m.date, m.home_team AS mh, m.away_team AS ma, m.home_goals, m.away_goals
  FROM prediction_log p JOIN m ON p.fixture_id = m.fixture_id
),
by_name AS (
  SELECT p.*, m.league, m.fixture_id AS mf, m.date, m.home_team AS mh, m.away_team AS ma, m.home_goals, m.away_goals
  FROM prediction_log p JOIN m
    ON p.match_date = m.date
   AND lower(regexp_replace(p.home_team, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.home_team, '^\\s+|\\s+$', '', 'g'))
   AND lower(regexp_replace(p.away_team, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.away_team, '^\\s+|\\s+$', '', 'g'))
  WHERE NOT EXISTS (SELECT 1 FROM m q WHERE q.fixture_id = p.fixture_id)
),
u AS (SELECT * FROM by_id UNION ALL SELECT * FROM by_name),
l AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY model_id, league, mf ORDER BY created_at DESC, prediction_id DESC) = 1
),
r AS ({REGISTRY_SQL})
SELECT l.prediction_id, l.model_id, l.league, l.mf AS fixture_id, l.date, l.mh AS home_team, l.ma AS away_team,
       CASE WHEN l.prob_over IS NULL OR isnan(l.prob_over) THEN 0.5 ELSE l.prob_over END AS p,
       CAST(l.home_goals + l.away_goals > 2.5 AS INTEGER) AS y,
       coalesce(r.cutoff, 0.5) AS cutoff, l.gameweek, l.prob_raw, l.created_at
FROM l LEFT JOIN r USING (model_id)
"""

SETTLED_SQL = f"""
SELECT prediction_id, model_id, league, fixture_id, date, home_team, away_team, p, y,
       CAST(p >= cutoff AS INTEGER) AS predicted, CAST(CAST(p >= cutoff AS INTEGER) = y AS INTEGER) AS hit
FROM ({SETTLED_FULL_SQL})
"""

AUC_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
rk AS (
  SELECT model_id, y,
         rank() OVER (PARTITION BY model_id ORDER BY p) + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2.0 AS r
  FROM s
),
a AS (
  SELECT model_id, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg,
         sum(r) FILTER (WHERE y = 1) AS rs
  FROM rk GROUP BY model_id
)
SELECT model_id, CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc
FROM a
"""

RIGHT_BIN = " + ".join(f"CAST(p > {e} AS INTEGER)" for e in ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9"))
LEFT_BIN = " + ".join(f"CAST(p >= {e} AS INTEGER)" for e in ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9"))

CALIBRATION_SQL = f"""
WITH b AS (SELECT model_id, abs(avg(y) - avg(p)) AS gap FROM ({SETTLED_FULL_SQL}) GROUP BY model_id, {RIGHT_BIN})
SELECT model_id, CAST(count(*) AS INTEGER) AS bins_used, avg(gap) AS calibration_error FROM b GROUP BY model_id
"""

CLASSIFICATION_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
c AS (
  SELECT model_id, count(*) AS n,
    count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn,
    avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
    avg((p - y) * (p - y)) AS brier
  FROM s GROUP BY model_id
),
m AS (
  SELECT *, (tp + tn) / n AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec
  FROM c
)
SELECT model_id, CAST(n AS BIGINT) AS rows, accuracy, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1,
       log_loss, brier, a.roc_auc, ce.calibration_error
FROM m JOIN ({AUC_SQL}) a USING (model_id) JOIN ({CALIBRATION_SQL}) ce USING (model_id)
"""

CONFUSION_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
c AS (
  SELECT model_id, max(cutoff) AS cutoff, count(*) AS n,
    count(*) FILTER (WHERE p < cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p >= cutoff AND y = 0) AS fp,
    count(*) FILTER (WHERE p < cutoff AND y = 1) AS fn, count(*) FILTER (WHERE p >= cutoff AND y = 1) AS tp
  FROM s GROUP BY model_id
),
r AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
            CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity FROM c
)
SELECT model_id, cutoff, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  sensitivity, specificity,
  CASE WHEN sensitivity IS NULL THEN specificity WHEN specificity IS NULL THEN sensitivity
       ELSE (sensitivity + specificity) / 2 END AS balanced_accuracy,
  (tp + fp) / n AS predicted_over_rate
FROM r
"""

CURVE_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
t AS (SELECT model_id, count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s GROUP BY model_id),
d AS (SELECT DISTINCT model_id, p AS threshold FROM s)
SELECT d.model_id, d.threshold,
  CASE WHEN t.N > 0 THEN (SELECT count(*) FROM s WHERE s.model_id = d.model_id AND s.y = 0 AND s.p >= d.threshold) / t.N END AS fpr,
  CASE WHEN t.P > 0 THEN (SELECT count(*) FROM s WHERE s.model_id = d.model_id AND s.y = 1 AND s.p >= d.threshold) / t.P END AS tpr
FROM d JOIN t USING (model_id)
"""

YOUDEN_SQL = f"""
WITH c AS ({CURVE_SQL}),
b AS (
  SELECT model_id, bool_or(tpr IS NULL OR fpr IS NULL) AS one_class,
         arg_max(threshold, (tpr - fpr, threshold)) AS thr, max(tpr - fpr) AS j
  FROM c GROUP BY model_id
)
SELECT model_id,
  CASE WHEN one_class THEN 0.5 WHEN j > 0 THEN thr ELSE 1.0 END AS cutoff,
  CASE WHEN one_class THEN NULL WHEN j > 0 THEN j ELSE 0.0 END AS youden_j
FROM b
"""

ECE_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
b AS (SELECT model_id, count(*) AS n, avg(p) AS pm, avg(y) AS ym FROM s GROUP BY model_id, {LEFT_BIN})
SELECT model_id, sum(n / tot * abs(ym - pm)) AS ece
FROM (SELECT *, sum(n) OVER (PARTITION BY model_id) AS tot FROM b) GROUP BY model_id
"""

BRIER_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
t AS (SELECT model_id, avg((p - y) * (p - y)) AS brier, avg(y) AS ybar, count(*) AS tot FROM s GROUP BY model_id),
b AS (SELECT model_id, count(*) AS n, avg(p) AS pm, avg(y) AS ym FROM s GROUP BY model_id, {LEFT_BIN})
SELECT model_id, max(brier) AS brier, sum(n / tot * (pm - ym) * (pm - ym)) AS reliability,
       sum(n / tot * (ym - ybar) * (ym - ybar)) AS resolution, max(ybar * (1 - ybar)) AS uncertainty
FROM b JOIN t USING (model_id) GROUP BY model_id
"""

SWEEP_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
g AS (SELECT CAST(round(0.05 + 0.01 * i, 2) AS DOUBLE) AS cutoff FROM range(90) t(i)),
c AS (
  SELECT s.model_id, g.cutoff, count(*) AS n,
    count(*) FILTER (WHERE p < g.cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p >= g.cutoff AND y = 0) AS fp,
    count(*) FILTER (WHERE p < g.cutoff AND y = 1) AS fn, count(*) FILTER (WHERE p >= g.cutoff AND y = 1) AS tp
  FROM s, g GROUP BY s.model_id, g.cutoff
),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec,
            CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spec
  FROM c
)
SELECT model_id, cutoff, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  (tp + tn) / n AS accuracy, prec AS precision, rec AS recall, spec AS specificity,
  CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1,
  (rec + spec) / 2 AS balanced_accuracy, rec + spec - 1 AS youden_j, (tp + fp) / n AS over_rate
FROM r
"""

CHOSEN_CUTOFFS_SQL = f"""
WITH w AS ({SWEEP_SQL}),
m(metric) AS (VALUES ('f1'), ('accuracy'), ('balanced_accuracy'), ('youden_j')),
l AS (
  SELECT model_id, metric, cutoff,
    CASE metric WHEN 'f1' THEN f1 WHEN 'accuracy' THEN accuracy WHEN 'balanced_accuracy' THEN balanced_accuracy
                ELSE youden_j END AS value
  FROM w, m
),
best AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY model_id, metric ORDER BY value DESC, cutoff) = 1),
ok AS (
  SELECT model_id, cutoff, balanced_accuracy AS value FROM w WHERE recall >= 0.55 AND specificity >= 0.60
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY abs(over_rate - 0.5), cutoff) = 1
),
bb AS (SELECT model_id, cutoff, value FROM best WHERE metric = 'balanced_accuracy')
SELECT model_id, metric, cutoff, value FROM best
UNION ALL
SELECT bb.model_id, 'custom', coalesce(ok.cutoff, bb.cutoff), coalesce(ok.value, bb.value)
FROM bb LEFT JOIN ok USING (model_id)
"""

DISTRIBUTION_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
a AS (SELECT model_id, CAST(y AS VARCHAR) AS class, p FROM s UNION ALL SELECT model_id, 'all', p FROM s),
st AS (
  SELECT model_id, class, count(*) AS rows, avg(p) AS mean, median(p) AS median, stddev_pop(p) AS std,
         min(p) AS min, max(p) AS max
  FROM a GROUP BY model_id, class
),
g AS (
  SELECT model_id, avg(p) FILTER (WHERE y = 1) - avg(p) FILTER (WHERE y = 0) AS mean_gap,
         avg(CAST((y = 0 AND p > 0.5) OR (y = 1 AND p < 0.5) AS DOUBLE)) AS overlap
  FROM s GROUP BY model_id
)
SELECT model_id, class, CAST(rows AS BIGINT) AS rows, mean, median, std, min, max, mean_gap, overlap
FROM st JOIN g USING (model_id)
"""

HISTOGRAM_SQL = f"""
SELECT model_id, CAST(least(floor(p * 40), 39) AS INTEGER) AS bin, CAST(y AS INTEGER) AS y, CAST(count(*) AS BIGINT) AS rows
FROM ({SETTLED_FULL_SQL}) GROUP BY ALL
"""

COMPARE_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
c AS (
  SELECT model_id, count(*) AS n,
    count(*) FILTER (WHERE p <= cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p > cutoff AND y = 0) AS fp,
    count(*) FILTER (WHERE p <= cutoff AND y = 1) AS fn, count(*) FILTER (WHERE p > cutoff AND y = 1) AS tp
  FROM s GROUP BY model_id
),
r AS (
  SELECT model_id, (tp + tn) / n AS accuracy,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec
  FROM c
),
k AS (
  SELECT r.model_id, accuracy,
    CASE WHEN sens IS NULL THEN spec WHEN spec IS NULL THEN sens ELSE (sens + spec) / 2 END AS balanced_accuracy, a.roc_auc
  FROM r JOIN ({AUC_SQL}) a USING (model_id)
)
SELECT model_id, accuracy, balanced_accuracy, roc_auc,
  model_id = (SELECT model_id FROM k ORDER BY balanced_accuracy DESC NULLS LAST, model_id LIMIT 1) AS best_balanced,
  model_id = (SELECT model_id FROM k ORDER BY roc_auc DESC NULLS LAST, model_id LIMIT 1) AS best_auc,
  roc_auc - (SELECT roc_auc FROM k ORDER BY model_id LIMIT 1) AS gain_auc
FROM k
"""

MONTHLY_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
c AS (
  SELECT model_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
    count(*) FILTER (WHERE p < cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p >= cutoff AND y = 0) AS fp,
    count(*) FILTER (WHERE p < cutoff AND y = 1) AS fn, count(*) FILTER (WHERE p >= cutoff AND y = 1) AS tp
  FROM s GROUP BY ALL
)
SELECT model_id, month, CAST(rows AS BIGINT) AS rows, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
  rows >= 10 AS in_trend
FROM c
"""

ALERTS_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY model_id, league ORDER BY date DESC, fixture_id DESC) <= 10),
c AS (
  SELECT model_id, league, count(*) AS rows,
    count(*) FILTER (WHERE p < cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p >= cutoff AND y = 0) AS fp
  FROM l GROUP BY ALL
)
SELECT model_id, league, CAST(rows AS BIGINT) AS rows,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS specificity,
  CASE WHEN rows >= 10 THEN (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END) < 0.45 END AS alert
FROM c
"""

ERRORS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN p >= cutoff AND y = 0 THEN 'FP' WHEN p < cutoff AND y = 1 THEN 'FN' ELSE 'OK' END AS outcome
  FROM ({SETTLED_FULL_SQL})
)
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY date DESC, fixture_id DESC, league DESC) AS INTEGER) AS error_rank,
       league, fixture_id, date, p, y, outcome
FROM s WHERE outcome <> 'OK'
QUALIFY error_rank <= 50
"""

ERROR_TEAMS_SQL = f"""
WITH s AS (SELECT * FROM ({SETTLED_FULL_SQL}) WHERE (p >= cutoff AND y = 0) OR (p < cutoff AND y = 1)),
t AS (SELECT model_id, home_team AS team FROM s UNION ALL SELECT model_id, away_team FROM s),
c AS (SELECT model_id, team, count(*) AS errors FROM t GROUP BY ALL)
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY errors DESC, team) AS INTEGER) AS team_rank,
       team, CAST(errors AS BIGINT) AS errors
FROM c QUALIFY team_rank <= 15
"""

AGREEMENT_SQL = f"""
WITH s AS (SELECT *, CAST(p >= cutoff AS INTEGER) AS c FROM ({SETTLED_FULL_SQL}))
SELECT a.model_id AS model_a, b.model_id AS model_b, CAST(count(*) AS BIGINT) AS fixtures, avg(CAST(a.c = b.c AS DOUBLE)) AS agreement
FROM s a JOIN s b ON a.league = b.league AND a.fixture_id = b.fixture_id AND a.model_id < b.model_id
GROUP BY ALL
"""

KS_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
n AS (SELECT model_id, count(*) FILTER (WHERE y = 1) AS n1, count(*) FILTER (WHERE y = 0) AS n0 FROM s GROUP BY model_id),
v AS (SELECT DISTINCT model_id, p AS v FROM s),
g AS (
  SELECT v.model_id, max(abs(
    (SELECT count(*) FROM s WHERE s.model_id = v.model_id AND s.y = 1 AND s.p <= v.v) / n.n1 -
    (SELECT count(*) FROM s WHERE s.model_id = v.model_id AND s.y = 0 AND s.p <= v.v) / n.n0)) AS ks
  FROM v JOIN n USING (model_id) GROUP BY v.model_id
)
SELECT model_id, CAST(n1 AS BIGINT) AS n1, CAST(n0 AS BIGINT) AS n0,
  CASE WHEN n1 >= 2 AND n0 >= 2 THEN ks END AS ks
FROM g JOIN n USING (model_id)
"""

_CONF_FACTORS = """
  (50 + 100 * abs(p - 0.5))
  * CASE WHEN abs(e - 2.5) < 0.3 THEN 0.7 WHEN abs(e - 2.5) > 1 THEN 1.1 ELSE 1 END
  * CASE WHEN drift > 0.2 THEN 0.6 WHEN drift > 0.15 THEN 0.8 ELSE 1 END
  * CASE WHEN derby = 1 THEN 1.05 ELSE 1 END
  * CASE WHEN cvol > 1 THEN 0.85 ELSE 1 END
  * CASE WHEN top6 = 1 THEN 0.95 ELSE 1 END
  * CASE WHEN v < 0.5 THEN 1.1 WHEN v > 1.5 THEN 0.85 ELSE 1 END
"""

CONFIDENCE_BASE_SQL = f"""
WITH x AS (
  SELECT *, CASE WHEN isnan(prob_over) THEN NULL ELSE prob_over END AS p,
         expected_home_goals + expected_away_goals AS e, context.drift_mean AS drift, context.is_derby AS derby,
         context.combined_volatility AS cvol, context.is_top6_clash AS top6,
         (context.home_goals_volatility + context.away_goals_volatility) / 2 AS v
  FROM prediction_log
),
c AS (SELECT *, CASE WHEN p IS NOT NULL THEN least(greatest({_CONF_FACTORS}, 0), 100) END AS confidence FROM x)
SELECT *, CASE WHEN confidence IS NULL THEN NULL WHEN confidence <= 50 THEN 'Low' WHEN confidence <= 65 THEN 'Medium'
               WHEN confidence <= 80 THEN 'High' ELSE 'Very High' END AS confidence_tier
FROM c
"""

CONFIDENCES_SQL = f"SELECT prediction_id, confidence, confidence_tier FROM ({CONFIDENCE_BASE_SQL})"

RECOMMENDED_BASE_SQL = f"""
WITH c AS ({CONFIDENCE_BASE_SQL}), r AS ({REGISTRY_SQL}),
l AS (
  SELECT c.*, coalesce(r.cutoff, 0.5) AS cut,
    CASE WHEN confidence IS NULL THEN NULL WHEN p >= coalesce(r.cutoff, 0.5) THEN 'Over 2.5' ELSE 'Under 2.5' END AS prediction_label
  FROM c LEFT JOIN r USING (model_id)
)
SELECT *, CASE WHEN confidence IS NULL THEN NULL
               WHEN confidence >= 65 THEN 'BET: ' || prediction_label || ' (' || confidence_tier || ' Confidence)'
               ELSE 'SKIP: Low Confidence' END AS recommendation
FROM l
"""

RECOMMENDATIONS_SQL = f"SELECT prediction_id, prediction_label, recommendation FROM ({RECOMMENDED_BASE_SQL})"

DECISIONS_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
x AS (SELECT prediction_id, model_id, CASE WHEN isnan(prob_over) THEN NULL ELSE prob_over END AS p FROM prediction_log)
SELECT prediction_id, model_id, coalesce(r.cutoff, 0.5) AS cutoff,
       CAST(p >= coalesce(r.cutoff, 0.5) AS INTEGER) AS decision, 2 * abs(p - 0.5) AS margin
FROM x LEFT JOIN r USING (model_id)
"""

PICKS_SQL = f"""
WITH c AS ({CONFIDENCE_BASE_SQL}),
l AS (
  SELECT * FROM c WHERE match_date >= DATE '2025-04-21'
  QUALIFY row_number() OVER (PARTITION BY model_id, coalesce(fixture_id, '#' || CAST(prediction_id AS VARCHAR))
                             ORDER BY created_at DESC, prediction_id DESC) = 1
)
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY confidence DESC, prediction_id) AS INTEGER) AS pick_rank,
       prediction_id, fixture_id, match_date, confidence,
       CASE WHEN confidence >= 75 THEN 'strong' WHEN confidence >= 65 THEN 'bet' ELSE 'watch' END AS band
FROM l WHERE confidence IS NOT NULL
QUALIFY pick_rank <= 5
"""

WEEKLY_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}), r AS ({RECOMMENDED_BASE_SQL}),
j AS (
  SELECT s.model_id, s.gameweek, s.p, s.y, r.confidence, coalesce(starts_with(r.recommendation, 'BET: Over'), false) AS bet
  FROM s LEFT JOIN r USING (prediction_id)
),
a AS (
  SELECT model_id, gameweek, count(*) AS fixtures, count(*) FILTER (WHERE bet) AS bets,
         count(*) FILTER (WHERE bet AND y = 1) AS correct, avg(confidence) FILTER (WHERE bet) AS conf,
         avg(p) FILTER (WHERE bet) AS pm, avg(y) FILTER (WHERE bet) AS ym
  FROM j GROUP BY ALL
)
SELECT model_id, gameweek, CAST(fixtures AS BIGINT) AS fixtures, CAST(bets AS BIGINT) AS bets, CAST(correct AS BIGINT) AS correct,
  CASE WHEN bets > 0 THEN correct / bets ELSE 0.0 END AS accuracy, CAST(2 * correct - bets AS BIGINT) AS roi,
  coalesce(conf, 0.0) AS avg_confidence, abs(pm - ym) AS calibration_error
FROM a
"""

CALENDAR_SQL = f"""
WITH r AS ({RECOMMENDED_BASE_SQL}),
l AS (
  SELECT * FROM r WHERE model_id = 102 AND match_date BETWEEN DATE '2025-04-21' AND DATE '2025-05-04'
  QUALIFY row_number() OVER (PARTITION BY coalesce(fixture_id, '#' || CAST(prediction_id AS VARCHAR))
                             ORDER BY created_at DESC, prediction_id DESC) = 1
)
SELECT match_date, CAST(count(*) AS BIGINT) AS fixtures,
  CAST(count(*) FILTER (WHERE starts_with(recommendation, 'BET')) AS BIGINT) AS bets,
  avg(confidence) AS mean_confidence, avg(p) AS mean_p,
  count(*) FILTER (WHERE starts_with(prediction_label, 'Over')) / count(*) AS over_share
FROM l GROUP BY ROLLUP (match_date)
"""

BIAS_SQL = """
WITH x AS (SELECT model_id, prob_over AS p FROM prediction_log WHERE prob_over IS NOT NULL AND NOT isnan(prob_over))
SELECT model_id, CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean, quantile_cont(p, 0.1) AS p10, quantile_cont(p, 0.5) AS p50,
  quantile_cont(p, 0.9) AS p90, avg(CAST(p >= 0.5 AS DOUBLE)) AS over_share,
  avg(CAST(p >= 0.5 AS DOUBLE)) > 0.75 OR avg(CAST(p >= 0.5 AS DOUBLE)) < 0.25 AS biased
FROM x GROUP BY model_id
"""

BLENDED_SQL = """
WITH l AS (
  SELECT fixture_id, model_id, CASE WHEN isnan(prob_over) THEN NULL ELSE prob_over END AS p FROM prediction_log
  WHERE fixture_id IS NOT NULL AND model_id IN (102, 104)
  QUALIFY row_number() OVER (PARTITION BY fixture_id, model_id ORDER BY created_at DESC, prediction_id DESC) = 1
),
w AS (SELECT fixture_id, max(p) FILTER (WHERE model_id = 102) AS pb, max(p) FILTER (WHERE model_id = 104) AS pt FROM l GROUP BY fixture_id)
SELECT fixture_id, pb AS p_balanced, pt AS p_trees, least(greatest((0.6 * pb + 0.4 * pt) / 1.0, 0), 1) AS p_ensemble
FROM w WHERE pb IS NOT NULL AND pt IS NOT NULL
"""

CALIBRATED_SQL = """
WITH k AS (
  SELECT unnest(calibration, recursive := true) FROM model_registry WHERE model_id = 102
),
kk AS (SELECT raw, calibrated, row_number() OVER (ORDER BY raw) AS i FROM k),
x AS (SELECT prediction_id, prob_raw, CASE WHEN isnan(prob_raw) THEN NULL ELSE prob_raw END AS v FROM prediction_log WHERE model_id = 102)
SELECT prediction_id, prob_raw,
  CASE WHEN v IS NULL THEN NULL
       WHEN v <= (SELECT raw FROM kk ORDER BY i LIMIT 1) THEN (SELECT calibrated FROM kk ORDER BY i LIMIT 1)
       WHEN v >= (SELECT raw FROM kk ORDER BY i DESC LIMIT 1) THEN (SELECT calibrated FROM kk ORDER BY i DESC LIMIT 1)
       ELSE (SELECT lo.calibrated + (v - lo.raw) * (hi.calibrated - lo.calibrated) / (hi.raw - lo.raw)
             FROM kk lo JOIN kk hi ON hi.i = lo.i + 1 WHERE lo.raw <= v AND v < hi.raw)
  END AS calibrated
FROM x
"""

TUNED_CUTOFFS_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
g AS (
  SELECT CASE WHEN i = 99 THEN CAST(0.8 AS DOUBLE)
              ELSE CAST(i AS DOUBLE) * ((CAST(0.8 AS DOUBLE) - CAST(0.3 AS DOUBLE)) / 99.0) + CAST(0.3 AS DOUBLE) END AS cutoff
  FROM range(100) t(i)
),
c AS (
  SELECT s.model_id, g.cutoff, count(*) AS n,
    count(*) FILTER (WHERE p < g.cutoff AND y = 0) AS tn, count(*) FILTER (WHERE p >= g.cutoff AND y = 0) AS fp,
    count(*) FILTER (WHERE p < g.cutoff AND y = 1) AS fn, count(*) FILTER (WHERE p >= g.cutoff AND y = 1) AS tp
  FROM s, g GROUP BY s.model_id, g.cutoff
),
m AS (
  SELECT model_id, cutoff, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity, (tp + fp) / n AS over_rate
  FROM c
),
b AS (SELECT *, (sensitivity + specificity) / 2 AS balanced_accuracy FROM m),
ok AS (
  SELECT * FROM b WHERE sensitivity >= 0.55 AND specificity >= 0.60
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY abs(over_rate - 0.5), cutoff) = 1
),
best AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY balanced_accuracy DESC, cutoff) = 1),
r AS ({REGISTRY_SQL})
SELECT best.model_id,
  coalesce(ok.cutoff, best.cutoff) AS cutoff, coalesce(ok.sensitivity, best.sensitivity) AS sensitivity,
  coalesce(ok.specificity, best.specificity) AS specificity, coalesce(ok.balanced_accuracy, best.balanced_accuracy) AS balanced_accuracy,
  coalesce(ok.over_rate, best.over_rate) AS over_rate, ok.model_id IS NOT NULL AS met_targets, coalesce(r.line, 2.5) AS line
FROM best LEFT JOIN ok USING (model_id) LEFT JOIN r USING (model_id)
"""

FOLD_SUMMARY_SQL = f"""
WITH s AS ({SETTLED_FULL_SQL}),
p AS (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY date, league, fixture_id) - 1 AS pos,
         count(*) OVER (PARTITION BY model_id) AS n
  FROM s
),
f AS (
  SELECT *, n // 6 AS t FROM p
),
g AS (
  SELECT *, CASE WHEN t > 0 AND pos >= n - 5 * t THEN (pos - (n - 5 * t)) // t + 1 END AS fold FROM f
),
m AS (
  SELECT model_id, fold, avg(CAST(CAST(p >= 0.5 AS INTEGER) = y AS DOUBLE)) AS accuracy, avg((p - y) * (p - y)) AS brier,
    avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM g WHERE fold IS NOT NULL GROUP BY model_id, fold
),
l AS (
  SELECT model_id, 'accuracy' AS metric, accuracy AS value FROM m
  UNION ALL SELECT model_id, 'brier', brier FROM m
  UNION ALL SELECT model_id, 'log_loss', log_loss FROM m
)
SELECT model_id, metric, avg(value) AS mean, stddev_pop(value) AS std_pop, stddev_samp(value) AS std_sample,
       min(value) AS min, max(value) AS max
FROM l GROUP BY model_id, metric
"""

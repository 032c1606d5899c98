"""Reference SQL (DuckDB dialect) for the scoring and evaluation jobs (stand-in external-score model)."""

from __future__ import annotations

_P = "1 - list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL))"
_SCORED = f"(SELECT TARGET AS y, {_P} AS s FROM application_train WHERE TARGET IS NOT NULL) t WHERE s IS NOT NULL"
_APPS = (
    "(SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train "
    "UNION ALL SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test)"
)

_CELLS = f"""
SELECT CAST(sum(CASE WHEN y = 0 AND s < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       CAST(sum(CASE WHEN y = 0 AND s >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN y = 1 AND s < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN y = 1 AND s >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tp
FROM {_SCORED}
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CELLS})
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""

# Exact AUC as the share of (positive, negative) pairs ordered correctly, ties one half.
_AUC = f"""
WITH d AS (SELECT y, s FROM {_SCORED}),
g AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg FROM d GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg
FROM c
"""

ROC_AUC_SQL = _AUC

BINARY_METRICS_SQL = f"""
WITH c AS ({_CELLS}), m AS (
  SELECT tn + fp + fn + tp AS n,
         coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0)::DOUBLE, 0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
         coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall FROM c)
SELECT CAST(n AS BIGINT) AS n, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, (SELECT auc FROM ({_AUC})) AS auc
FROM m
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CELLS}), r AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS p1, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS r1,
            coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0) AS p0, coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0) AS r0,
            tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0 FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0)::DOUBLE, 0), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f1_0 * s0 + f1_1 * s1) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
"""

ROC_CURVE_SQL = f"""
WITH d AS (SELECT y, s FROM {_SCORED}),
t AS (SELECT sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS N FROM d),
g AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg FROM d GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t WHERE P > 0 AND N > 0
UNION ALL SELECT s, cn / N::DOUBLE, cp / P::DOUBLE FROM c, t WHERE P > 0 AND N > 0
"""

RISK_BANDS_SQL = f"""
WITH a AS (SELECT SK_ID_CURR, {_P} AS p FROM {_APPS} x)
SELECT SK_ID_CURR, p AS probability,
       CASE WHEN p IS NULL THEN NULL WHEN p >= 0.5 THEN 1 ELSE 0 END AS predicted,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.3 THEN 'Low' WHEN p < 0.6 THEN 'Medium' ELSE 'High' END AS risk_band
FROM a
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH a AS (SELECT {_P} AS p FROM {_APPS} x)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(p) AS BIGINT) AS n_scored,
       CAST(sum(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_defaults,
       CAST(sum(CASE WHEN p < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_non_defaults,
       100.0 * avg(p) AS mean_probability_pct,
       CAST(sum(CASE WHEN p < 0.3 THEN 1 ELSE 0 END) AS BIGINT) AS n_low,
       CAST(sum(CASE WHEN p >= 0.3 AND p < 0.6 THEN 1 ELSE 0 END) AS BIGINT) AS n_medium,
       CAST(sum(CASE WHEN p >= 0.6 THEN 1 ELSE 0 END) AS BIGINT) AS n_high
FROM a
"""

WEIGHTED_BLEND_SQL = f"""
SELECT SK_ID_CURR, 1 - EXT_SOURCE_2 AS prob_traditional, 1 - EXT_SOURCE_3 AS prob_behavioral,
       0.6 * (1 - EXT_SOURCE_2) + 0.4 * (1 - EXT_SOURCE_3) AS prob_blend,
       CASE WHEN EXT_SOURCE_2 IS NULL OR EXT_SOURCE_3 IS NULL THEN NULL
            WHEN 0.6 * (1 - EXT_SOURCE_2) + 0.4 * (1 - EXT_SOURCE_3) >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM {_APPS} x
"""

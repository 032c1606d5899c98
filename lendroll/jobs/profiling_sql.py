"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from __future__ import annotations

_NUMERIC = [
    "SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
    "DAYS_EMPLOYED", "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
]
_TEXT = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "ORGANIZATION_TYPE"]
_ALL = _NUMERIC[:2] + _TEXT[:3] + _NUMERIC[2:6] + _TEXT[3:5] + _NUMERIC[6:10] + _TEXT[5:] + _NUMERIC[10:]

_INS = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]

DATASET_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_columns,
       CAST(sum({' + '.join(f'(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)' for c in _INS)}) AS BIGINT) AS missing_cells,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS BIGINT) AS duplicate_rows
FROM installments_payments
"""

PREVIEW_SQL = "SELECT * FROM application_train ORDER BY SK_ID_CURR LIMIT 10"


def _describe(q: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"CAST(min({c}) AS DOUBLE) AS min, {q.format(c=c, p=0.25)} AS q25, {q.format(c=c, p=0.5)} AS q50, "
        f"{q.format(c=c, p=0.75)} AS q75, CAST(max({c}) AS DOUBLE) AS max, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS missing FROM application_train"
        for c in _NUMERIC
    )


DESCRIBE_NUMERIC_SQL = _describe("quantile_cont(CAST({c} AS DOUBLE), {p})")

DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, "
    f"coalesce((SELECT {c} FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1), 'N/A') AS mode "
    f"FROM application_train"
    for c in _TEXT
)

HISTOGRAM_SQL = """
WITH v AS (SELECT EXT_SOURCE_2 AS x FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM v),
b AS (SELECT CASE WHEN r.w = 0 THEN 0 ELSE least(CAST(floor((x - r.lo) / r.w) AS INTEGER), 19) END AS bin, count(*) AS n
      FROM v, r GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.w AS lower, r.lo + (g.bin + 1) * r.w AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM (SELECT range AS bin FROM range(20)) g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
"""

BOX_STATS_SQL = """
WITH v AS (SELECT AMT_INCOME_TOTAL AS x FROM application_train WHERE AMT_INCOME_TOTAL IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT CAST(count(*) AS BIGINT) AS n, q.q1, q.med AS median, q.q3,
       min(CASE WHEN x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN x END) AS lower_whisker,
       max(CASE WHEN x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN x END) AS upper_whisker,
       CAST(sum(CASE WHEN x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM v, q GROUP BY q.q1, q.med, q.q3
"""

TARGET_BALANCE_SQL = """
WITH s AS (SELECT CAST(count(*) AS BIGINT) AS n_labelled,
                  CAST(sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_default,
                  CAST(sum(CASE WHEN TARGET = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_non_default
           FROM application_train WHERE TARGET IS NOT NULL)
SELECT n_labelled, n_default, n_non_default,
       CASE WHEN n_labelled > 0 THEN 100.0 * n_default / n_labelled END AS default_rate_pct,
       CASE WHEN n_labelled = 0 THEN NULL WHEN 100.0 * n_default / n_labelled < 10 THEN 'low'
            WHEN 100.0 * n_default / n_labelled < 30 THEN 'moderate' ELSE 'high' END AS grade
FROM s
"""

LOW_CARDINALITY_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM application_train"
    for c in _ALL if c != "TARGET"
) + ") WHERE n_distinct < 20"

DEFAULT_RATE_BY_GROUP_SQL = """
SELECT NAME_EDUCATION_TYPE, 100.0 * avg(TARGET) AS default_rate_pct, CAST(count(TARGET) AS BIGINT) AS n_labelled
FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL AND TARGET IS NOT NULL
GROUP BY NAME_EDUCATION_TYPE ORDER BY default_rate_pct DESC, NAME_EDUCATION_TYPE ASC
"""


def _corr(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


_CAND = [c for c in _NUMERIC if c not in ("SK_ID_CURR", "TARGET")]

TOP_TARGET_CORRELATIONS_SQL = (
    "SELECT \"column\", abs_corr FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", abs({_corr(c, 'TARGET')}) AS abs_corr FROM application_train" for c in _CAND
    )
    + ") ORDER BY abs_corr DESC NULLS LAST, \"column\" ASC LIMIT 10"
)

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr(a, b)} AS corr FROM application_train"
    for a in ["TARGET", *_CAND]
    for b in ["TARGET", *_CAND]
)
_RANK = " UNION ALL ".join(
    f"SELECT '{c}' AS c, abs({_corr(c, 'TARGET')}) AS r FROM application_train" for c in _CAND
)
CORRELATION_MATRIX_SQL = f"""
WITH ranked AS (SELECT c FROM ({_RANK}) ORDER BY r DESC NULLS LAST, c ASC LIMIT 19),
chosen AS (SELECT 'TARGET' AS c UNION ALL SELECT c FROM ranked)
SELECT p.* FROM ({_PAIRS}) p WHERE p.column_a IN (SELECT c FROM chosen) AND p.column_b IN (SELECT c FROM chosen)
"""

MISSINGNESS_GRADE_SQL = f"""
WITH s AS (SELECT CAST(sum({' + '.join(f'(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)' for c in _ALL)}) AS BIGINT) AS missing_cells,
                  CAST(count(*) * {len(_ALL)} AS BIGINT) AS total_cells FROM application_train)
SELECT missing_cells, total_cells, 100.0 * missing_cells / total_cells AS missing_pct,
       CASE WHEN 100.0 * missing_cells / total_cells > 20 THEN 'high'
            WHEN 100.0 * missing_cells / total_cells > 5 THEN 'moderate' ELSE 'low' END AS grade
FROM s
"""

SKEW_SCREEN_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 "
    f"ELSE skewness({c}) END AS skewness FROM application_train"
    for c in _CAND
) + ") WHERE abs(skewness) > 1"

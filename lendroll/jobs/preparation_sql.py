"""Reference SQL (DuckDB dialect) for the loading, selection and encoding jobs."""

from __future__ import annotations

from lendroll.jobs.preparation import AMOUNT_COLUMNS, TEXT_COLUMNS

_TEST_COLS = (
    "SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, "
    "AMT_GOODS_PRICE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, DAYS_BIRTH, DAYS_EMPLOYED, OWN_CAR_AGE, "
    "CNT_FAM_MEMBERS, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3"
)
_ALL_COLS = _TEST_COLS.replace("SK_ID_CURR, ", "SK_ID_CURR, TARGET, ", 1)

APPLICANTS = (
    f"(SELECT {_ALL_COLS} FROM application_train UNION ALL "
    f"SELECT {_TEST_COLS.replace('SK_ID_CURR, ', 'SK_ID_CURR, CAST(NULL AS INTEGER) AS TARGET, ', 1)} FROM application_test)"
)

LOAD_APPLICATIONS_SQL = (
    f"SELECT {_ALL_COLS}, true AS is_train FROM application_train UNION ALL "
    f"SELECT {_TEST_COLS.replace('SK_ID_CURR, ', 'SK_ID_CURR, CAST(NULL AS INTEGER) AS TARGET, ', 1)}, false AS is_train "
    "FROM application_test"
)

LOAD_LENDING_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns FROM {t}"
    for t in [
        "application_train", "application_test", "previous_application", "bureau", "bureau_balance",
        "pos_cash_balance", "installments_payments", "credit_card_balance",
    ]
)

SELECT_FEATURES_SQL = "SELECT * EXCLUDE (TARGET) FROM application_train"

LABELED_ROWS_SQL = f"SELECT * FROM {APPLICANTS} a WHERE TARGET IS NOT NULL"

EXPORT_FILTERED_ROWS_SQL = """
SELECT * FROM application_train
WHERE AMT_INCOME_TOTAL BETWEEN (SELECT min(AMT_INCOME_TOTAL) FROM application_train)
                           AND (SELECT max(AMT_INCOME_TOTAL) FROM application_train)
"""

ASSIGN_ROW_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY SK_ID_BUREAU ASC NULLS FIRST, MONTHS_BALANCE ASC NULLS FIRST,
                               STATUS ASC NULLS FIRST) AS BIGINT) AS ID,
       SK_ID_BUREAU, MONTHS_BALANCE, STATUS
FROM bureau_balance
"""


def _coded(columns, code_of) -> str:
    ctes, selects = [], ["a.SK_ID_CURR"]
    for i, c in enumerate(columns):
        ctes.append(f"d{i} AS ({code_of(c)})")
        selects.append(f"CAST(d{i}.code AS INTEGER) AS {c}")
    joins = " ".join(
        f"LEFT JOIN d{i} ON d{i}.v IS NOT DISTINCT FROM {v}"
        for i, v in enumerate(_value_exprs(columns, code_of))
    )
    return f"WITH a AS (SELECT * FROM {APPLICANTS} x), {', '.join(ctes)} SELECT {', '.join(selects)} FROM a {joins}"


def _value_exprs(columns, code_of):
    return [getattr(code_of, "value", lambda c: f"a.{c}")(c) for c in columns]


def _first_seen(c: str) -> str:
    return (
        f"SELECT {c} AS v, row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1 AS code FROM a "
        f"WHERE {c} IS NOT NULL GROUP BY {c} UNION ALL SELECT NULL AS v, -1 AS code"
    )


def _sorted(c: str) -> str:
    return f"SELECT {c} AS v, row_number() OVER (ORDER BY {c}) - 1 AS code FROM (SELECT DISTINCT {c} FROM a WHERE {c} IS NOT NULL)"


def _sorted_missing(c: str) -> str:
    return (
        f"SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM "
        f"(SELECT DISTINCT coalesce({c}, 'MISSING') AS v FROM a)"
    )


_sorted_missing.value = lambda c: f"coalesce(a.{c}, 'MISSING')"

FACTORIZE_SQL = _coded(TEXT_COLUMNS, _first_seen)
LABEL_ENCODE_SQL = _coded(TEXT_COLUMNS, _sorted_missing)
CATEGORY_CODES_SQL = _coded(TEXT_COLUMNS, _sorted)

IMPUTE_MEDIAN_SQL = (
    f"SELECT SK_ID_CURR, "
    + ", ".join(
        f"coalesce({c}, (SELECT coalesce(median({c}), 0) FROM {APPLICANTS} m))::DOUBLE AS {c}" for c in AMOUNT_COLUMNS
    )
    + f" FROM {APPLICANTS} a"
)

IMPUTE_CONSTANT_SQL = (
    "SELECT SK_ID_CURR, "
    + ", ".join(f"coalesce({c}, '__missing__') AS {c}" for c in TEXT_COLUMNS)
    + f" FROM {APPLICANTS} a"
)

STANDARD_SCALE_SQL = (
    f"WITH f AS ({IMPUTE_MEDIAN_SQL}) SELECT SK_ID_CURR, "
    + ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in AMOUNT_COLUMNS
    )
    + " FROM f"
)

ONE_HOT_SQL = " UNION ALL ".join(
    f"SELECT SK_ID_CURR, '{c}' AS \"column\", "
    f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, '__missing__')) - 1 AS INTEGER) AS category_index, "
    f"CAST(count(DISTINCT coalesce({c}, '__missing__')) OVER () AS INTEGER) AS n_categories FROM {APPLICANTS} a"
    for c in TEXT_COLUMNS
)

ALIGN_FEATURES_SQL = """
WITH g AS (SELECT CODE_GENDER AS v, row_number() OVER (ORDER BY CODE_GENDER) - 1 AS code
           FROM (SELECT DISTINCT CODE_GENDER FROM application_test WHERE CODE_GENDER IS NOT NULL)),
     f AS (SELECT NAME_FAMILY_STATUS AS v, row_number() OVER (ORDER BY NAME_FAMILY_STATUS) - 1 AS code
           FROM (SELECT DISTINCT NAME_FAMILY_STATUS FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL)),
     b AS (SELECT t.SK_ID_CURR, t.AMT_CREDIT, t.AMT_ANNUITY, t.EXT_SOURCE_1, t.EXT_SOURCE_3,
                  CAST(g.code AS DOUBLE) AS CODE_GENDER, CAST(f.code AS DOUBLE) AS NAME_FAMILY_STATUS,
                  0.0::DOUBLE AS APPS_CREDIT_INCOME_RATIO, t.OWN_CAR_AGE
           FROM application_test t LEFT JOIN g ON t.CODE_GENDER = g.v LEFT JOIN f ON t.NAME_FAMILY_STATUS = f.v)
SELECT SK_ID_CURR,
  coalesce(AMT_CREDIT, (SELECT coalesce(median(AMT_CREDIT), 0) FROM b)) AS AMT_CREDIT,
  coalesce(AMT_ANNUITY, (SELECT coalesce(median(AMT_ANNUITY), 0) FROM b)) AS AMT_ANNUITY,
  coalesce(EXT_SOURCE_1, (SELECT coalesce(median(EXT_SOURCE_1), 0) FROM b)) AS EXT_SOURCE_1,
  coalesce(EXT_SOURCE_3, (SELECT coalesce(median(EXT_SOURCE_3), 0) FROM b)) AS EXT_SOURCE_3,
  coalesce(CODE_GENDER, (SELECT coalesce(median(CODE_GENDER), 0) FROM b)) AS CODE_GENDER,
  coalesce(NAME_FAMILY_STATUS, (SELECT coalesce(median(NAME_FAMILY_STATUS), 0) FROM b)) AS NAME_FAMILY_STATUS,
  APPS_CREDIT_INCOME_RATIO,
  coalesce(OWN_CAR_AGE, (SELECT coalesce(median(OWN_CAR_AGE), 0) FROM b)) AS OWN_CAR_AGE
FROM b
"""

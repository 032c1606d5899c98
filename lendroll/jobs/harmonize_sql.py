"""Reference SQL (DuckDB dialect) for the deterministic harmonisation jobs."""

DEMOGRAPHIC_CROSSWALK_SQL = """
WITH a AS (SELECT SK_ID_CURR, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, DAYS_BIRTH FROM application_train
           UNION ALL SELECT SK_ID_CURR, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, DAYS_BIRTH FROM application_test)
SELECT SK_ID_CURR,
  CASE WHEN CODE_GENDER = 'F' THEN 2 ELSE 1 END AS SEX,
  CASE WHEN NAME_EDUCATION_TYPE = 'Academic degree' THEN 1
       WHEN NAME_EDUCATION_TYPE IN ('Higher education', 'Incomplete higher') THEN 2
       WHEN NAME_EDUCATION_TYPE = 'Lower secondary' THEN 4 ELSE 3 END AS EDUCATION,
  CASE WHEN NAME_FAMILY_STATUS IN ('Married', 'Civil marriage') THEN 1
       WHEN NAME_FAMILY_STATUS IN ('Widow', 'Separated') THEN 3 ELSE 2 END AS MARRIAGE,
  CAST(least(greatest(trunc(-DAYS_BIRTH / 365.0), 21), 70) AS INTEGER) AS AGE
FROM a
"""

COMPLETE_HISTORY_SQL = """
SELECT ID, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT3 * 0.95 AS BILL_AMT4, BILL_AMT3 * 0.9 AS BILL_AMT5,
       BILL_AMT3 * 0.85 AS BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT3 * 0.95 AS PAY_AMT4,
       PAY_AMT3 * 0.9 AS PAY_AMT5, PAY_AMT3 * 0.85 AS PAY_AMT6, PAY_0, PAY_2, PAY_3, PAY_3 AS PAY_4, PAY_3 AS PAY_5,
       PAY_3 AS PAY_6
FROM card_statements
"""

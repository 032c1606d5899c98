"""Reference SQL (DuckDB dialect) for the row-level feature jobs of :mod:`lendroll.jobs.features`."""

from lendroll.plans.profiles_sql import (  # re-exported beside the jobs that use them
    BUREAU_BALANCE_PROFILE_SQL,
    INSTALLMENT_PROFILE_SQL,
    POS_PROFILE_SQL,
    PREVIOUS_STATUS_COUNTS_SQL,
)

__all__ = [
    "APPLICATION_RATIOS_SQL",
    "APPLICATION_SCORE_STATS_SQL",
    "BUREAU_BALANCE_PROFILE_SQL",
    "BUREAU_BRIDGE_SQL",
    "BUREAU_DERIVED_SQL",
    "CARD_UTILIZATION_SQL",
    "INSTALLMENT_DERIVED_SQL",
    "INSTALLMENT_PROFILE_SQL",
    "POS_DPD_FLAGS_SQL",
    "POS_PROFILE_SQL",
    "PREVIOUS_DERIVED_SQL",
    "PREVIOUS_STATUS_COUNTS_SQL",
    "STATEMENT_FEATURES_SQL",
]


def _ieee(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _safe(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END)"


_APPS = (
    "(SELECT SK_ID_CURR, AMT_ANNUITY, AMT_CREDIT, AMT_GOODS_PRICE, AMT_INCOME_TOTAL, CNT_FAM_MEMBERS, "
    "DAYS_EMPLOYED, DAYS_BIRTH, OWN_CAR_AGE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train "
    "UNION ALL SELECT SK_ID_CURR, AMT_ANNUITY, AMT_CREDIT, AMT_GOODS_PRICE, AMT_INCOME_TOTAL, CNT_FAM_MEMBERS, "
    "DAYS_EMPLOYED, DAYS_BIRTH, OWN_CAR_AGE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test)"
)

APPLICATION_SCORE_STATS_SQL = f"""
WITH s AS (
  SELECT SK_ID_CURR,
         list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS m,
         list_stddev_samp(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS sd
  FROM {_APPS} a
)
SELECT SK_ID_CURR, m AS APPS_EXT_SOURCE_MEAN, coalesce(sd, (SELECT avg(sd) FROM s)) AS APPS_EXT_SOURCE_STD FROM s
"""

APPLICATION_RATIOS_SQL = f"""
SELECT SK_ID_CURR,
  {_safe('AMT_ANNUITY', 'AMT_CREDIT')} AS APPS_ANNUITY_CREDIT_RATIO,
  {_safe('AMT_GOODS_PRICE', 'AMT_CREDIT')} AS APPS_GOODS_CREDIT_RATIO,
  {_safe('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS APPS_ANNUITY_INCOME_RATIO,
  {_safe('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS APPS_CREDIT_INCOME_RATIO,
  {_safe('AMT_GOODS_PRICE', 'AMT_INCOME_TOTAL')} AS APPS_GOODS_INCOME_RATIO,
  {_safe('AMT_INCOME_TOTAL', 'CNT_FAM_MEMBERS')} AS APPS_CNT_FAM_INCOME_RATIO,
  {_safe('DAYS_EMPLOYED', 'DAYS_BIRTH')} AS APPS_EMPLOYED_BIRTH_RATIO,
  {_safe('AMT_INCOME_TOTAL', 'DAYS_EMPLOYED')} AS APPS_INCOME_EMPLOYED_RATIO,
  {_safe('AMT_INCOME_TOTAL', 'DAYS_BIRTH')} AS APPS_INCOME_BIRTH_RATIO,
  {_safe('OWN_CAR_AGE', 'DAYS_BIRTH')} AS APPS_CAR_BIRTH_RATIO,
  {_safe('OWN_CAR_AGE', 'DAYS_EMPLOYED')} AS APPS_CAR_EMPLOYED_RATIO
FROM {_APPS} a
"""

_P = "(SELECT *, NULLIF(DAYS_LAST_DUE_1ST_VERSION, 365243) AS d1, NULLIF(DAYS_LAST_DUE, 365243) AS d2 FROM previous_application)"

PREVIOUS_DERIVED_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR,
  NULLIF(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
  NULLIF(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
  d1 AS DAYS_LAST_DUE_1ST_VERSION,
  d2 AS DAYS_LAST_DUE,
  NULLIF(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION,
  AMT_APPLICATION - AMT_CREDIT AS PREV_CREDIT_DIFF,
  AMT_APPLICATION - AMT_GOODS_PRICE AS PREV_GOODS_DIFF,
  {_safe('AMT_CREDIT', 'AMT_APPLICATION')} AS PREV_CREDIT_APPL_RATIO,
  {_safe('AMT_GOODS_PRICE', 'AMT_APPLICATION')} AS PREV_GOODS_APPL_RATIO,
  d1 - d2 AS PREV_DAYS_LAST_DUE_DIFF,
  {_safe(_safe('AMT_ANNUITY * CNT_PAYMENT', 'AMT_CREDIT') + ' - 1', 'CNT_PAYMENT')} AS PREV_INTERESTS_RATE
FROM {_P} p
"""

BUREAU_DERIVED_SQL = f"""
SELECT SK_ID_BUREAU, SK_ID_CURR,
  DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT AS BUREAU_ENDDATE_FACT_DIFF,
  DAYS_CREDIT - DAYS_ENDDATE_FACT AS BUREAU_CREDIT_FACT_DIFF,
  DAYS_CREDIT - DAYS_CREDIT_ENDDATE AS BUREAU_CREDIT_ENDDATE_DIFF,
  {_ieee('AMT_CREDIT_SUM_DEBT', 'AMT_CREDIT_SUM')} AS BUREAU_CREDIT_DEBT_RATIO,
  AMT_CREDIT_SUM_DEBT - AMT_CREDIT_SUM AS BUREAU_CREDIT_DEBT_DIFF,
  CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END AS BUREAU_IS_DPD,
  CASE WHEN CREDIT_DAY_OVERDUE > 120 THEN 1 ELSE 0 END AS BUREAU_IS_DPD_OVER120
FROM bureau
"""

INSTALLMENT_DERIVED_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
  AMT_INSTALMENT - AMT_PAYMENT AS AMT_DIFF,
  {_ieee('AMT_PAYMENT + 1', 'AMT_INSTALMENT + 1')} AS AMT_RATIO,
  DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS SK_DPD,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS INS_IS_DPD,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 AND DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 120
       THEN 1 ELSE 0 END AS INS_IS_DPD_UNDER_120,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT >= 120 THEN 1 ELSE 0 END AS INS_IS_DPD_OVER_120
FROM installments_payments
"""

POS_DPD_FLAGS_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD,
  CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS POS_IS_DPD,
  CASE WHEN SK_DPD > 0 AND SK_DPD < 120 THEN 1 ELSE 0 END AS POS_IS_DPD_UNDER_120,
  CASE WHEN SK_DPD >= 120 THEN 1 ELSE 0 END AS POS_IS_DPD_OVER_120
FROM pos_cash_balance
"""

CARD_UTILIZATION_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
  {_ieee('AMT_BALANCE', 'AMT_CREDIT_LIMIT_ACTUAL')} AS BALANCE_LIMIT_RATIO,
  {_ieee('AMT_DRAWINGS_CURRENT', 'AMT_CREDIT_LIMIT_ACTUAL')} AS DRAWING_LIMIT_RATIO,
  CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS CARD_IS_DPD,
  CASE WHEN SK_DPD > 0 AND SK_DPD < 120 THEN 1 ELSE 0 END AS CARD_IS_DPD_UNDER_120,
  CASE WHEN SK_DPD >= 120 THEN 1 ELSE 0 END AS CARD_IS_DPD_OVER_120
FROM credit_card_balance
"""

BUREAU_BRIDGE_SQL = """
SELECT bb.SK_ID_BUREAU, bb.MONTHS_BALANCE, bb.STATUS, b.SK_ID_CURR,
  CASE WHEN bb.STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS BUREAU_BAL_IS_DPD,
  CASE WHEN bb.STATUS = '5' THEN 1 ELSE 0 END AS BUREAU_BAL_IS_DPD_OVER120
FROM bureau_balance bb LEFT JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU
"""

_B = "[BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6]"
_Y = "[PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6]"
_CH = "[BILL_AMT2 - BILL_AMT1, BILL_AMT3 - BILL_AMT2, BILL_AMT4 - BILL_AMT3, BILL_AMT5 - BILL_AMT4, BILL_AMT6 - BILL_AMT5]"


def _nn(lst: str) -> str:
    return f"list_filter({lst}, lambda x: x IS NOT NULL)"


STATEMENT_FEATURES_SQL = f"""
WITH s AS (
  SELECT *,
    coalesce(list_sum({_nn(_B)}), 0)::DOUBLE AS tb,
    coalesce(list_sum({_nn(_Y)}), 0)::DOUBLE AS ty,
    list_avg({_nn(_B)}) AS mb,
    list_max({_nn(_B)}) AS xb,
    list_max({_nn(_Y)}) AS xy,
    list_stddev_samp({_nn(_B)}) AS sb,
    list_stddev_samp({_nn(_Y)}) AS sy,
    list_stddev_samp({_nn(_CH)}) AS sc
  FROM card_statements
)
SELECT ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6,
  BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
  PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, DEFAULT_PAYMENT_NEXT_MONTH,
  tb AS total_billed_amount, ty AS total_payment_amount, mb AS avg_transaction_amount,
  xb AS max_billed_amount, xy AS max_payment_amount, sb AS spending_volatility, sy AS income_consistency,
  sc AS rolling_balance_volatility, tb - ty AS net_flow_balance,
  {_ieee('tb', 'ty + 1')} AS debt_stress_index,
  {_ieee('ty', 'tb + 1')} AS repayment_ratio,
  {_ieee('sy', 'ty + 1')} AS payment_consistency_ratio,
  {_ieee('sb', 'sy + 1')} AS spend_to_income_volatility_ratio,
  {_ieee('xb', 'mb + 1')} AS max_to_mean_bill_ratio,
  CAST(len(list_filter({_Y}, lambda x: x = 0)) AS BIGINT) AS missed_payment_count,
  (5 * (BILL_AMT6 - BILL_AMT1) + 3 * (BILL_AMT5 - BILL_AMT2) + (BILL_AMT4 - BILL_AMT3)) / 35.0 AS credit_utilization_trend,
  BILL_AMT2 - BILL_AMT1 AS bill_change_1_2, BILL_AMT3 - BILL_AMT2 AS bill_change_2_3,
  BILL_AMT4 - BILL_AMT3 AS bill_change_3_4, BILL_AMT5 - BILL_AMT4 AS bill_change_4_5
FROM s
"""

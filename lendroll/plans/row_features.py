"""Row-wise feature projections of the lending and statement tables.

Each function is ``DataFrame -> DataFrame``: it appends (or replaces)
columns in a single projection and passes every other column through.
No function shuffles.

Ratio rules: application and earlier-loan ratios use :func:`safe_div`
(a zero divisor gives NULL); bureau, instalment, card and statement ratios
use :func:`ieee_div` (x/0 is a signed infinity, 0/0 NULL) so that an
infinite ratio reaches the later aggregates and is removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendroll.functions import (
    clean_doubles,
    flag,
    ieee_div,
    q,
    row_count,
    row_max,
    row_mean,
    row_std,
    row_sum,
    safe_div,
    scrub_nonfinite,
    with_sql,
)

# Value used by the lender's files for "no date" in day-count columns.
NO_DATE = 365243

# Earlier-loan day columns that carry the no-date marker.
PREV_DATE_COLUMNS = [
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]

# Application ratios: output name -> (numerator, denominator).
APPLICATION_RATIOS = {
    "APPS_ANNUITY_CREDIT_RATIO": ("AMT_ANNUITY", "AMT_CREDIT"),
    "APPS_GOODS_CREDIT_RATIO": ("AMT_GOODS_PRICE", "AMT_CREDIT"),
    "APPS_ANNUITY_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "APPS_CREDIT_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "APPS_GOODS_INCOME_RATIO": ("AMT_GOODS_PRICE", "AMT_INCOME_TOTAL"),
    # Income per family member, despite the name.
    "APPS_CNT_FAM_INCOME_RATIO": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    "APPS_EMPLOYED_BIRTH_RATIO": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "APPS_INCOME_EMPLOYED_RATIO": ("AMT_INCOME_TOTAL", "DAYS_EMPLOYED"),
    "APPS_INCOME_BIRTH_RATIO": ("AMT_INCOME_TOTAL", "DAYS_BIRTH"),
    "APPS_CAR_BIRTH_RATIO": ("OWN_CAR_AGE", "DAYS_BIRTH"),
    "APPS_CAR_EMPLOYED_RATIO": ("OWN_CAR_AGE", "DAYS_EMPLOYED"),
}

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


# --------------------------------------------------------------- applications


def application_score_stats(df: DataFrame, std_fill: float | None = None) -> DataFrame:
    """``APPS_EXT_SOURCE_MEAN`` and ``APPS_EXT_SOURCE_STD`` over the three external scores.

    A deviation that is undefined (fewer than two scores) takes the mean of
    the defined deviations over the whole table -- one global aggregate whose
    single number is folded back in as a literal (no join).  Pass
    ``std_fill`` to reuse a value fitted elsewhere.
    """
    scores = [f"(CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END)" for c in EXT_SOURCES]
    out = with_sql(df, {"APPS_EXT_SOURCE_MEAN": row_mean(scores), "APPS_EXT_SOURCE_STD": row_std(scores)})
    if std_fill is None:
        std_fill = out.agg(F.avg("APPS_EXT_SOURCE_STD")).first()[0]
    if std_fill is not None:
        out = with_sql(out, {"APPS_EXT_SOURCE_STD": f"coalesce(APPS_EXT_SOURCE_STD, CAST({float(std_fill)!r} AS DOUBLE))"})
    return out


def application_ratios(df: DataFrame) -> DataFrame:
    """The eleven ``APPS_*_RATIO`` columns; a NULL operand or zero divisor gives NULL."""
    return with_sql(df, {name: safe_div(q(a), q(b)) for name, (a, b) in APPLICATION_RATIOS.items()})


def application_features(df: DataFrame, std_fill: float | None = None) -> DataFrame:
    """Applications with score statistics and ratios, infinities removed everywhere."""
    df = clean_doubles(df)
    return scrub_nonfinite(application_ratios(application_score_stats(df, std_fill)))


# --------------------------------------------------------------- earlier loans


def previous_derived(df: DataFrame) -> DataFrame:
    """Clean the no-date marker and add amount differences, ratios, due shift and rate.

    Every division is NULL on a zero divisor; infinities never appear.
    """
    df = clean_doubles(df)
    df = with_sql(df, {c: f"nullif({q(c)}, {NO_DATE})" for c in PREV_DATE_COLUMNS})
    df = with_sql(
        df,
        {
            "PREV_CREDIT_DIFF": "AMT_APPLICATION - AMT_CREDIT",
            "PREV_GOODS_DIFF": "AMT_APPLICATION - AMT_GOODS_PRICE",
            "PREV_CREDIT_APPL_RATIO": safe_div("AMT_CREDIT", "AMT_APPLICATION"),
            "PREV_GOODS_APPL_RATIO": safe_div("AMT_GOODS_PRICE", "AMT_APPLICATION"),
            "PREV_DAYS_LAST_DUE_DIFF": "DAYS_LAST_DUE_1ST_VERSION - DAYS_LAST_DUE",
            "PREV_INTERESTS_RATE": safe_div(safe_div("AMT_ANNUITY * CNT_PAYMENT", "AMT_CREDIT") + " - 1", "CNT_PAYMENT"),
        },
    )
    return scrub_nonfinite(df)


# --------------------------------------------------------------- bureau


def bureau_derived(df: DataFrame) -> DataFrame:
    """Date gaps, debt ratio and difference, and overdue flags per bureau credit.

    ``BUREAU_IS_DPD_OVER120`` uses a strict ``> 120``, unlike the ledgers.
    """
    return with_sql(
        clean_doubles(df),
        {
            "BUREAU_ENDDATE_FACT_DIFF": "DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT",
            "BUREAU_CREDIT_FACT_DIFF": "DAYS_CREDIT - DAYS_ENDDATE_FACT",
            "BUREAU_CREDIT_ENDDATE_DIFF": "DAYS_CREDIT - DAYS_CREDIT_ENDDATE",
            "BUREAU_CREDIT_DEBT_RATIO": ieee_div("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
            "BUREAU_CREDIT_DEBT_DIFF": "AMT_CREDIT_SUM_DEBT - AMT_CREDIT_SUM",
            "BUREAU_IS_DPD": flag("CREDIT_DAY_OVERDUE > 0"),
            "BUREAU_IS_DPD_OVER120": flag("CREDIT_DAY_OVERDUE > 120"),
        },
    )


# Monthly bureau statuses that mean "days past due" ('5' is over 120 days or written off).
OVERDUE_STATUSES = ["1", "2", "3", "4", "5"]


def bureau_status_flags(df: DataFrame) -> DataFrame:
    """``BUREAU_BAL_IS_DPD`` and ``BUREAU_BAL_IS_DPD_OVER120`` from the text ``STATUS``."""
    statuses = ", ".join(f"'{s}'" for s in OVERDUE_STATUSES)
    return with_sql(
        df,
        {
            "BUREAU_BAL_IS_DPD": flag(f"STATUS IN ({statuses})"),
            "BUREAU_BAL_IS_DPD_OVER120": flag("STATUS = '5'"),
        },
    )


def bureau_bridge(bureau_balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Every monthly bureau row with its applicant (NULL for orphans) and overdue flags.

    A left join on ``SK_ID_BUREAU`` with only the two key columns of
    ``bureau`` on the build side; Spark broadcasts that side only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles both sides otherwise.
    """
    keys = bureau.select("SK_ID_BUREAU", "SK_ID_CURR").where(F.col("SK_ID_BUREAU").isNotNull())
    return bureau_status_flags(bureau_balance.join(keys, "SK_ID_BUREAU", "left"))


# --------------------------------------------------------------- monthly ledgers


def dpd_flag_sql(table: str, d: str = "SK_DPD") -> dict[str, str]:
    """``<table>_IS_DPD`` (d > 0), ``_UNDER_120`` (0 < d < 120), ``_OVER_120`` (d >= 120); NULL d gives 0."""
    return {
        f"{table}_IS_DPD": flag(f"{d} > 0"),
        f"{table}_IS_DPD_UNDER_120": flag(f"{d} > 0 AND {d} < 120"),
        f"{table}_IS_DPD_OVER_120": flag(f"{d} >= 120"),
    }


def installment_derived(df: DataFrame) -> DataFrame:
    """Shortfall, paid-to-due ratio, days late (negative when early) and lateness flags."""
    df = with_sql(
        clean_doubles(df),
        {
            "AMT_DIFF": "AMT_INSTALMENT - AMT_PAYMENT",
            "AMT_RATIO": ieee_div("AMT_PAYMENT + 1", "AMT_INSTALMENT + 1"),
            "SK_DPD": "DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT",
        },
    )
    return with_sql(df, dpd_flag_sql("INS"))


def pos_derived(df: DataFrame) -> DataFrame:
    """Point-of-sale ledger months with their overdue flags."""
    return with_sql(clean_doubles(df), dpd_flag_sql("POS"))


def card_utilization(df: DataFrame) -> DataFrame:
    """Balance and drawings as shares of the limit (x/0 is +-inf) and overdue flags."""
    return with_sql(
        clean_doubles(df),
        {
            "BALANCE_LIMIT_RATIO": ieee_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"),
            "DRAWING_LIMIT_RATIO": ieee_div("AMT_DRAWINGS_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL"),
            **dpd_flag_sql("CARD"),
        },
    )


# --------------------------------------------------------------- card statements

BILLS = [f"BILL_AMT{i}" for i in range(1, 7)]
PAYMENTS = [f"PAY_AMT{i}" for i in range(1, 7)]
STATEMENT_FEATURES = [
    "total_billed_amount",
    "total_payment_amount",
    "avg_transaction_amount",
    "max_billed_amount",
    "max_payment_amount",
    "spending_volatility",
    "income_consistency",
    "rolling_balance_volatility",
    "net_flow_balance",
    "debt_stress_index",
    "repayment_ratio",
    "payment_consistency_ratio",
    "spend_to_income_volatility_ratio",
    "max_to_mean_bill_ratio",
    "missed_payment_count",
    "credit_utilization_trend",
]
BILL_CHANGES = [f"bill_change_{i}_{i + 1}" for i in range(1, 5)]


def statement_features(df: DataFrame, keep_changes: bool = True) -> DataFrame:
    """The sixteen payment-behaviour features of six-month card statements.

    Suffix 1 is the newest month.  Row statistics skip NULL months; sample
    deviations need two values.  ``credit_utilization_trend`` is the
    least-squares slope of the bills on 1..6 (positive means bills are
    falling, since month 1 is the newest), NULL when any bill is missing.
    With ``keep_changes`` the first four month-on-month bill changes are kept
    as ``bill_change_i_(i+1)``.

    Two projections: the first adds row totals and deviations under private
    names, the second derives the ratios from them, so each total is
    computed once per row.
    """
    df = clean_doubles(df, BILLS + PAYMENTS)
    b = [f"CAST({c} AS DOUBLE)" for c in BILLS]
    y = [f"CAST({c} AS DOUBLE)" for c in PAYMENTS]
    changes = [f"({b[i + 1]} - {b[i]})" for i in range(5)]
    base = {
        "total_billed_amount": row_sum(b),
        "total_payment_amount": row_sum(y),
        "avg_transaction_amount": row_mean(b),
        "max_billed_amount": row_max(b),
        "max_payment_amount": row_max(y),
        "spending_volatility": row_std(b),
        "income_consistency": row_std(y),
        "rolling_balance_volatility": row_std(changes),
    }
    tb, ty, mb = "total_billed_amount", "total_payment_amount", "avg_transaction_amount"
    sb, sy = "spending_volatility", "income_consistency"
    derived = {
        "net_flow_balance": f"{tb} - {ty}",
        "debt_stress_index": ieee_div(tb, f"{ty} + 1"),
        "repayment_ratio": ieee_div(ty, f"{tb} + 1"),
        "payment_consistency_ratio": ieee_div(sy, f"{ty} + 1"),
        "spend_to_income_volatility_ratio": ieee_div(sb, f"{sy} + 1"),
        "max_to_mean_bill_ratio": ieee_div("max_billed_amount", f"{mb} + 1"),
        "missed_payment_count": f"CAST({row_count([f'(CASE WHEN {c} = 0 THEN 1 END)' for c in y])} AS BIGINT)",
        "credit_utilization_trend": f"(5 * ({b[5]} - {b[0]}) + 3 * ({b[4]} - {b[1]}) + ({b[3]} - {b[2]})) / 35.0D",
    }
    if keep_changes:
        derived.update({name: changes[i] for i, name in enumerate(BILL_CHANGES)})
    return with_sql(with_sql(df, base), derived)

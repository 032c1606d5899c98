"""Per-applicant profiles of the earlier-loan, bureau and ledger tables.

Each profile is one fused :func:`~lendroll.operators.rollup.rollup` over a
child table: the lifetime slice and the recent slice are computed in the
same aggregation (one shuffle on ``SK_ID_CURR``), and the map side
pre-aggregates, so an applicant that owns a large share of the rows (a
dealer account) does not overload a reducer.

The bureau-balance profile is the one two-hop rollup: the monthly rows are
first rolled up per bureau credit (``SK_ID_BUREAU``), then joined to the
credit's applicant and rolled up again -- the join sees one row per credit
instead of one per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendroll.functions import scrub_nonfinite
from lendroll.operators.rollup import Slice, rollup, rollup_columns
from lendroll.plans.row_features import (
    bureau_derived,
    bureau_status_flags,
    card_utilization,
    installment_derived,
    pos_derived,
    previous_derived,
)

MMS = ["min", "max", "mean"]
MMSUM = ["mean", "max", "sum"]

# Earlier applications: 39 aggregates per slice.
PREV_SPEC = [
    ("SK_ID_CURR", ["count"]),
    ("AMT_CREDIT", MMSUM),
    ("AMT_ANNUITY", MMSUM),
    ("AMT_APPLICATION", MMSUM),
    ("AMT_DOWN_PAYMENT", MMSUM),
    ("AMT_GOODS_PRICE", MMSUM),
    ("RATE_DOWN_PAYMENT", MMS),
    ("DAYS_DECISION", MMS),
    ("CNT_PAYMENT", ["mean", "sum"]),
    ("PREV_CREDIT_DIFF", MMSUM),
    ("PREV_CREDIT_APPL_RATIO", ["mean", "max"]),
    ("PREV_GOODS_DIFF", MMSUM),
    ("PREV_GOODS_APPL_RATIO", ["mean", "max"]),
    ("PREV_DAYS_LAST_DUE_DIFF", MMSUM),
    ("PREV_INTERESTS_RATE", ["mean", "max"]),
]

# Bureau credits: 46 aggregates per slice.
BUREAU_SPEC = [
    ("SK_ID_BUREAU", ["count"]),
    ("DAYS_CREDIT", MMS),
    ("CREDIT_DAY_OVERDUE", MMS),
    ("DAYS_CREDIT_ENDDATE", MMS),
    ("DAYS_ENDDATE_FACT", MMS),
    ("AMT_CREDIT_MAX_OVERDUE", ["max", "mean"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["max", "mean", "sum"]),
    ("AMT_ANNUITY", ["max", "mean", "sum"]),
    ("BUREAU_ENDDATE_FACT_DIFF", MMS),
    ("BUREAU_CREDIT_FACT_DIFF", MMS),
    ("BUREAU_CREDIT_ENDDATE_DIFF", MMS),
    ("BUREAU_CREDIT_DEBT_RATIO", MMS),
    ("BUREAU_CREDIT_DEBT_DIFF", MMS),
    ("BUREAU_IS_DPD", ["mean", "sum"]),
    ("BUREAU_IS_DPD_OVER120", ["mean", "sum"]),
]

# Point-of-sale and cash-loan months: 22 aggregates per slice.
POS_SPEC = [
    ("SK_ID_CURR", ["count"]),
    ("MONTHS_BALANCE", ["min", "mean", "max"]),
    ("SK_DPD", ["min", "max", "mean", "sum"]),
    ("CNT_INSTALMENT", ["min", "max", "mean", "sum"]),
    ("CNT_INSTALMENT_FUTURE", ["min", "max", "mean", "sum"]),
    ("POS_IS_DPD", ["mean", "sum"]),
    ("POS_IS_DPD_UNDER_120", ["mean", "sum"]),
    ("POS_IS_DPD_OVER_120", ["mean", "sum"]),
]

# Instalment payments: 29 aggregates per slice.
INS_SPEC = [
    ("SK_ID_CURR", ["count"]),
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("DAYS_ENTRY_PAYMENT", MMSUM),
    ("DAYS_INSTALMENT", MMSUM),
    ("AMT_INSTALMENT", MMSUM),
    ("AMT_PAYMENT", MMSUM),
    ("AMT_DIFF", ["mean", "min", "max", "sum"]),
    ("AMT_RATIO", ["mean", "max"]),
    ("SK_DPD", ["mean", "min", "max"]),
    ("INS_IS_DPD", ["mean", "sum"]),
    ("INS_IS_DPD_UNDER_120", ["mean", "sum"]),
    ("INS_IS_DPD_OVER_120", ["mean", "sum"]),
]

# Credit-card months: 34 aggregates per slice.
CARD_SPEC = [
    ("SK_ID_CURR", ["count"]),
    ("AMT_BALANCE", ["max"]),
    ("AMT_CREDIT_LIMIT_ACTUAL", ["max"]),
    ("AMT_DRAWINGS_ATM_CURRENT", ["max", "sum"]),
    ("AMT_DRAWINGS_CURRENT", ["max", "sum"]),
    ("AMT_DRAWINGS_POS_CURRENT", ["max", "sum"]),
    ("AMT_INST_MIN_REGULARITY", ["max", "mean"]),
    ("AMT_PAYMENT_TOTAL_CURRENT", ["max", "sum"]),
    ("AMT_TOTAL_RECEIVABLE", ["max", "mean"]),
    ("CNT_DRAWINGS_ATM_CURRENT", ["max", "sum"]),
    ("CNT_DRAWINGS_CURRENT", ["max", "mean", "sum"]),
    ("CNT_DRAWINGS_POS_CURRENT", ["mean"]),
    ("SK_DPD", ["mean", "max", "sum"]),
    ("BALANCE_LIMIT_RATIO", ["min", "max"]),
    ("DRAWING_LIMIT_RATIO", ["min", "max"]),
    ("CARD_IS_DPD", ["mean", "sum"]),
    ("CARD_IS_DPD_UNDER_120", ["mean", "sum"]),
    ("CARD_IS_DPD_OVER_120", ["mean", "sum"]),
]

# Recency windows of the recent slices (boundaries differ by table on purpose).
PREV_RECENT_DAYS = -365  # DAYS_DECISION > -365
POS_RECENT_MONTHS = -20  # MONTHS_BALANCE > -20
INS_RECENT_DAYS = -365  # DAYS_ENTRY_PAYMENT >= -365
CARD_RECENT_MONTHS = -3  # MONTHS_BALANCE >= -3


def previous_status_counts(previous: DataFrame) -> DataFrame:
    """Approved and refused earlier applications per applicant (exact status match).

    Applicants with neither status get no row.
    """
    status = F.col("NAME_CONTRACT_STATUS")
    return (
        previous.where(status.isin("Approved", "Refused") & F.col("SK_ID_CURR").isNotNull())
        .groupBy("SK_ID_CURR")
        .agg(
            F.count_if(status == "Approved").alias("PREV_APPROVED_COUNT"),
            F.count_if(status == "Refused").alias("PREV_REFUSED_COUNT"),
        )
    )


def previous_profile(previous: DataFrame) -> DataFrame:
    """80 earlier-loan features per applicant in one aggregation.

    Lifetime (``PREV_``) and last-year (``PREV_D365_``) aggregates, plus the
    refused and approved shares of all earlier applications (NULL when
    neither status occurs).
    """
    approved = "count_if(NAME_CONTRACT_STATUS = 'Approved')"
    refused = "count_if(NAME_CONTRACT_STATUS = 'Refused')"
    total = "count(SK_ID_CURR)"
    either = f"({approved} + {refused}) > 0"
    return rollup(
        previous_derived(previous),
        "SK_ID_CURR",
        PREV_SPEC,
        [Slice("PREV_"), Slice("PREV_D365_", f"DAYS_DECISION > {PREV_RECENT_DAYS}")],
        extra=[
            f"CASE WHEN {either} THEN {refused} / {total} END AS PREV_REFUSED_RATIO",
            f"CASE WHEN {either} THEN {approved} / {total} END AS PREV_APPROVED_RATIO",
        ],
    )


def bureau_balance_profile(bureau_balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Monthly bureau statuses rolled up to applicants (8 columns).

    Months are first rolled up per credit, so the join to ``bureau`` sees
    one row per credit; orphan months and NULL ids drop out.  Means weigh
    months, not credits.
    """
    bb = bureau_status_flags(bureau_balance).where(F.col("SK_ID_BUREAU").isNotNull())
    per_credit = bb.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("MONTHS_BALANCE").alias("mb_min"),
        F.max("MONTHS_BALANCE").alias("mb_max"),
        F.sum("MONTHS_BALANCE").alias("mb_sum"),
        F.count("MONTHS_BALANCE").alias("mb_n"),
        F.sum("BUREAU_BAL_IS_DPD").alias("dpd"),
        F.sum("BUREAU_BAL_IS_DPD_OVER120").alias("dpd120"),
    )
    owners = bureau.select("SK_ID_BUREAU", "SK_ID_CURR").where(
        F.col("SK_ID_BUREAU").isNotNull() & F.col("SK_ID_CURR").isNotNull()
    )
    joined = per_credit.join(owners, "SK_ID_BUREAU", "inner")
    n = F.sum("n")
    return joined.groupBy("SK_ID_CURR").agg(
        n.alias("BUREAU_BAL_SK_ID_CURR_COUNT"),
        F.min("mb_min").alias("BUREAU_BAL_MONTHS_BALANCE_MIN"),
        F.max("mb_max").alias("BUREAU_BAL_MONTHS_BALANCE_MAX"),
        F.try_divide(F.sum("mb_sum").cast("double"), F.sum("mb_n").cast("double")).alias(
            "BUREAU_BAL_MONTHS_BALANCE_MEAN"
        ),
        (F.sum("dpd") / n.cast("double")).alias("BUREAU_BAL_BUREAU_BAL_IS_DPD_MEAN"),
        F.sum("dpd").alias("BUREAU_BAL_BUREAU_BAL_IS_DPD_SUM"),
        (F.sum("dpd120") / n.cast("double")).alias("BUREAU_BAL_BUREAU_BAL_IS_DPD_OVER120_MEAN"),
        F.sum("dpd120").alias("BUREAU_BAL_BUREAU_BAL_IS_DPD_OVER120_SUM"),
    )


def bureau_profile(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """102 bureau features per applicant.

    All credits (``BUREAU_``) and active ones (``BUREAU_ACT_``, exact match
    on ``'Active'``) in one aggregation, the active overdue shares over all
    credits, and the balance profile joined on the same key.
    """
    active = "CREDIT_ACTIVE = 'Active'"
    n_all = "count(SK_ID_BUREAU)"
    extra = [
        f"CASE WHEN count_if({active}) > 0 THEN try_divide(CAST(coalesce(sum(CASE WHEN {active} THEN {c} END), 0) "
        f"AS DOUBLE), CAST({n_all} AS DOUBLE)) END AS {name}"
        for c, name in (
            ("BUREAU_IS_DPD", "BUREAU_ACT_IS_DPD_RATIO"),
            ("BUREAU_IS_DPD_OVER120", "BUREAU_ACT_IS_DPD_OVER120_RATIO"),
        )
    ]
    main = rollup(
        bureau_derived(bureau),
        "SK_ID_CURR",
        BUREAU_SPEC,
        [Slice("BUREAU_"), Slice("BUREAU_ACT_", active)],
        extra=extra,
    )
    joined = main.join(bureau_balance_profile(bureau_balance, bureau), "SK_ID_CURR", "left")
    return scrub_nonfinite(joined)


def pos_profile(pos: DataFrame) -> DataFrame:
    """44 point-of-sale ledger features: lifetime (``POS_``) and last 20 months (``POS_M20``)."""
    return rollup(
        pos_derived(pos),
        "SK_ID_CURR",
        POS_SPEC,
        [Slice("POS_"), Slice("POS_M20", f"MONTHS_BALANCE > {POS_RECENT_MONTHS}")],
    )


def installment_profile_columns():
    """Aggregate expressions of the instalment profile (for batch and streaming use)."""
    return rollup_columns(
        INS_SPEC,
        [Slice("INS_"), Slice("INS_D365", f"DAYS_ENTRY_PAYMENT >= {INS_RECENT_DAYS}")],
    )


def installment_profile(installments: DataFrame) -> DataFrame:
    """58 repayment features: lifetime (``INS_``) and last 365 days (``INS_D365``); infinities removed."""
    return scrub_nonfinite(
        rollup(
            installment_derived(installments),
            "SK_ID_CURR",
            INS_SPEC,
            [Slice("INS_"), Slice("INS_D365", f"DAYS_ENTRY_PAYMENT >= {INS_RECENT_DAYS}")],
        )
    )


def card_profile(card: DataFrame) -> DataFrame:
    """68 card features: lifetime (``CARD_``) and last three months (``CARD_M3``); infinities removed."""
    return scrub_nonfinite(
        rollup(
            card_utilization(card),
            "SK_ID_CURR",
            CARD_SPEC,
            [Slice("CARD_"), Slice("CARD_M3", f"MONTHS_BALANCE >= {CARD_RECENT_MONTHS}")],
        )
    )

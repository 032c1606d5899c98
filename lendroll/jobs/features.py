"""Feature jobs over the lending tables and the card statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendroll.plans import feature_tables, profiles, row_features
from lendroll.plans.row_features import APPLICATION_RATIOS, BILL_CHANGES, STATEMENT_FEATURES
from lendroll.session import output_dir
from lendroll.sources import load_applications, read_table
from lendroll.sources.schemas import TABLE_SCHEMAS


def applicants(spark: SparkSession, root: str) -> DataFrame:
    """Both application files united by name (``TARGET`` NULL for the test file)."""
    return load_applications(spark, root).drop("is_train")


def application_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of the three external scores per applicant, table-wide fill."""
    df = row_features.application_score_stats(applicants(spark, root))
    return df.select("SK_ID_CURR", "APPS_EXT_SOURCE_MEAN", "APPS_EXT_SOURCE_STD")


def application_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The eleven affordability, employment and car-age ratios per applicant."""
    df = row_features.application_ratios(applicants(spark, root))
    return df.select("SK_ID_CURR", *APPLICATION_RATIOS)


def previous_derived(spark: SparkSession, root: str) -> DataFrame:
    """Earlier loans with the no-date marker cleaned and six derived columns."""
    df = row_features.previous_derived(read_table(spark, root, "previous_application"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", *row_features.PREV_DATE_COLUMNS,
        "PREV_CREDIT_DIFF", "PREV_GOODS_DIFF", "PREV_CREDIT_APPL_RATIO", "PREV_GOODS_APPL_RATIO",
        "PREV_DAYS_LAST_DUE_DIFF", "PREV_INTERESTS_RATE",
    )


def bureau_derived(spark: SparkSession, root: str) -> DataFrame:
    """Per bureau credit: date gaps, debt ratio and difference, overdue flags."""
    df = row_features.bureau_derived(read_table(spark, root, "bureau"))
    return df.select(
        "SK_ID_BUREAU", "SK_ID_CURR", "BUREAU_ENDDATE_FACT_DIFF", "BUREAU_CREDIT_FACT_DIFF",
        "BUREAU_CREDIT_ENDDATE_DIFF", "BUREAU_CREDIT_DEBT_RATIO", "BUREAU_CREDIT_DEBT_DIFF",
        "BUREAU_IS_DPD", "BUREAU_IS_DPD_OVER120",
    )


def installment_derived(spark: SparkSession, root: str) -> DataFrame:
    """Per instalment payment: shortfall, paid-to-due ratio, days late and lateness flags."""
    df = row_features.installment_derived(read_table(spark, root, "installments_payments"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "AMT_DIFF", "AMT_RATIO", "SK_DPD",
        "INS_IS_DPD", "INS_IS_DPD_UNDER_120", "INS_IS_DPD_OVER_120",
    )


def pos_dpd_flags(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale ledger months flagged by days past due."""
    df = row_features.pos_derived(read_table(spark, root, "pos_cash_balance"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "SK_DPD",
        "POS_IS_DPD", "POS_IS_DPD_UNDER_120", "POS_IS_DPD_OVER_120",
    )


def card_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per card month: balance and drawings over the limit, and overdue flags."""
    df = row_features.card_utilization(read_table(spark, root, "credit_card_balance"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "BALANCE_LIMIT_RATIO", "DRAWING_LIMIT_RATIO",
        "CARD_IS_DPD", "CARD_IS_DPD_UNDER_120", "CARD_IS_DPD_OVER_120",
    )


def bureau_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly bureau status row with its applicant (NULL for orphans) and overdue flags."""
    df = row_features.bureau_bridge(read_table(spark, root, "bureau_balance"), read_table(spark, root, "bureau"))
    return df.select(
        "SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS", "SK_ID_CURR", "BUREAU_BAL_IS_DPD", "BUREAU_BAL_IS_DPD_OVER120"
    )


def build_statement_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Card statements with sixteen payment-behaviour features and four bill changes, written to ``out`` in place of earlier output."""
    stm = read_table(spark, root, "card_statements")
    df = row_features.statement_features(stm, keep_changes=True)
    inputs = [c for c, _ in TABLE_SCHEMAS["card_statements"]]
    out = out or output_dir(spark, "statement-features") + "/table"
    df.select(*inputs, *STATEMENT_FEATURES, *BILL_CHANGES).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def previous_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approved and refused earlier applications per applicant."""
    return profiles.previous_status_counts(read_table(spark, root, "previous_application"))


def previous_profile(spark: SparkSession, root: str) -> DataFrame:
    """80 earlier-loan features per applicant."""
    return profiles.previous_profile(read_table(spark, root, "previous_application"))


def bureau_profile(spark: SparkSession, root: str) -> DataFrame:
    """102 bureau features per applicant."""
    return profiles.bureau_profile(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))


def bureau_balance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bureau statuses rolled up to applicants through their credits."""
    return profiles.bureau_balance_profile(read_table(spark, root, "bureau_balance"), read_table(spark, root, "bureau"))


def pos_profile(spark: SparkSession, root: str) -> DataFrame:
    """44 point-of-sale ledger features per applicant."""
    return profiles.pos_profile(read_table(spark, root, "pos_cash_balance"))


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """58 repayment features per applicant."""
    return profiles.installment_profile(read_table(spark, root, "installments_payments"))


def card_profile(spark: SparkSession, root: str) -> DataFrame:
    """68 credit-card features per applicant."""
    return profiles.card_profile(read_table(spark, root, "credit_card_balance"))


def build_full_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with all 365 features (the flagship table)."""
    return feature_tables.build_full_feature_table(spark, root)



def build_traditional_features(spark: SparkSession, root: str) -> DataFrame:
    """Applicants of both files with application features and the profiles of earlier loans and of bureau credits."""
    tables = [read_table(spark, root, n) for n in ("previous_application", "bureau", "bureau_balance")]
    return feature_tables.traditional_features(load_applications(spark, root).drop("is_train"), *tables)


def build_behavioral_features(spark: SparkSession, root: str) -> DataFrame:
    """Applicants of both files with application features and the profiles of the three monthly ledgers."""
    tables = [read_table(spark, root, n) for n in ("pos_cash_balance", "installments_payments", "credit_card_balance")]
    return feature_tables.behavioral_features(load_applications(spark, root).drop("is_train"), *tables)

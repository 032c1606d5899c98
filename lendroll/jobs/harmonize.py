"""Harmonisation jobs between application tables and card statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.operators import harmonize as H
from lendroll.plans.row_features import (
    APPLICATION_RATIOS,
    STATEMENT_FEATURES,
    application_ratios,
    application_score_stats,
    statement_features,
)
from lendroll.sources import load_applications, read_table


def demographic_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return H.demographic_crosswalk(load_applications(spark, root))


def complete_history(spark: SparkSession, root: str, known_months: int = 3) -> DataFrame:
    stm = read_table(spark, root, "card_statements")
    cols = ["ID"] + [f"BILL_AMT{i}" for i in range(1, 7)] + [f"PAY_AMT{i}" for i in range(1, 7)]
    cols += ["PAY_0"] + [f"PAY_{i}" for i in range(2, 7)]
    return H.complete_history(stm, known_months).select(*cols)


def backfill_statements(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Invented statement columns and their sixteen features for applicants (synthetic)."""
    apps = read_table(spark, root, "application_train")
    filled = H.backfill_statements(apps, seed)
    feats = statement_features(filled, keep_changes=False)
    head = ["SK_ID_CURR", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0"] + [f"PAY_{i}" for i in range(2, 7)]
    amounts = ["LIMIT_BAL"] + [f"BILL_AMT{i}" for i in range(1, 7)] + [f"PAY_AMT{i}" for i in range(1, 7)]
    return feats.select(*head, *amounts, *STATEMENT_FEATURES, "is_synthetic")


def backfill_applications(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Invented application columns and their score statistics and ratios for cardholders (synthetic)."""
    stm = read_table(spark, root, "card_statements")
    apps = H.backfill_applications(stm, seed)
    out = application_ratios(application_score_stats(apps))
    return out.select(
        "ID", "DAYS_BIRTH", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
        "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_EMPLOYED", "CNT_FAM_MEMBERS", "OWN_CAR_AGE",
        "APPS_EXT_SOURCE_MEAN", "APPS_EXT_SOURCE_STD", *APPLICATION_RATIOS, F.lit(True).alias("is_synthetic"),
    )

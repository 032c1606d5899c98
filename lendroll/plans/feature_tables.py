"""Wide per-applicant feature tables.

The applicant table (both application files) is extended with application
features and left-joined, on ``SK_ID_CURR``, to the profiles of the child
tables.  Every profile leaves its aggregation hash-partitioned on
``SK_ID_CURR``, so a sort-merge join reuses that partitioning and only the
applicant side is exchanged.  No broadcast is hinted: Spark broadcasts a
profile only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (small inputs), and falls back to
the co-partitioned join as the profiles grow with the applicant count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.plans.profiles import (
    bureau_profile,
    card_profile,
    installment_profile,
    pos_profile,
    previous_profile,
)
from lendroll.plans.row_features import application_features
from lendroll.sources import load_applications, read_table


def _join_all(base: DataFrame, profiles: list[DataFrame]) -> DataFrame:
    """Left-join each profile on ``SK_ID_CURR`` (every part is already free of infinities).

    A profile is one struct until all are joined, since each join copies every column of its rows.
    """
    out = base
    for i, p in enumerate(profiles):
        out = out.join(p.select("SK_ID_CURR", F.struct(*[c for c in p.columns if c != "SK_ID_CURR"]).alias(f"_profile{i}")), "SK_ID_CURR", "left")
    return out.select("SK_ID_CURR", *[c for c in base.columns if c != "SK_ID_CURR"], *[f"_profile{i}.*" for i in range(len(profiles))])


def traditional_features(apps: DataFrame, previous: DataFrame, bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Applications with their features plus the earlier-loan and bureau profiles (adds 195)."""
    return _join_all(application_features(apps), [previous_profile(previous), bureau_profile(bureau, bureau_balance)])


def behavioral_features(apps: DataFrame, pos: DataFrame, installments: DataFrame, card: DataFrame) -> DataFrame:
    """Applications with their features plus the three ledger profiles (adds 183)."""
    return _join_all(
        application_features(apps),
        [pos_profile(pos), installment_profile(installments), card_profile(card)],
    )


def full_features(
    apps: DataFrame,
    previous: DataFrame,
    bureau: DataFrame,
    bureau_balance: DataFrame,
    pos: DataFrame,
    installments: DataFrame,
    card: DataFrame,
) -> DataFrame:
    """Applications with all five profiles: 365 added features, one row per applicant."""
    return _join_all(
        application_features(apps),
        [
            previous_profile(previous),
            bureau_profile(bureau, bureau_balance),
            pos_profile(pos),
            installment_profile(installments),
            card_profile(card),
        ],
    )


def build_full_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the eight lending tables under ``root`` and build the full feature table.

    Rows are both application files (``TARGET`` NULL for the test file).
    """
    apps = load_applications(spark, root).drop("is_train")
    t = {n: read_table(spark, root, n) for n in (
        "previous_application", "bureau", "bureau_balance", "pos_cash_balance",
        "installments_payments", "credit_card_balance",
    )}
    return full_features(
        apps,
        t["previous_application"],
        t["bureau"],
        t["bureau_balance"],
        t["pos_cash_balance"],
        t["installments_payments"],
        t["credit_card_balance"],
    )

"""Scoring and evaluation jobs.

Where no trained model is involved, the jobs use a transparent stand-in
score -- one minus the mean of the applicant's external scores -- so the
metric machinery can be checked exactly against plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.operators import metrics, scoring
from lendroll.sources import load_applications, read_table


def scored_train(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants with the stand-in score ``s`` (rows without any external score left out)."""
    df = read_table(spark, root, "application_train")
    return df.select("SK_ID_CURR", "TARGET", scoring.external_score_probability(df).alias("s")).where(
        F.col("TARGET").isNotNull() & F.col("s").isNotNull()
    )


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(scored_train(spark, root), "TARGET", "s")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.binary_metrics(scored_train(spark, root), "TARGET", "s")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(scored_train(spark, root), "TARGET", "s")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_points(scored_train(spark, root), "TARGET", "s")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(scored_train(spark, root), "TARGET", "s")


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc_binned(scored_train(spark, root), "TARGET", "s", 1000)


def _all_scored(spark: SparkSession, root: str) -> DataFrame:
    apps = load_applications(spark, root)
    return apps.select("SK_ID_CURR", scoring.external_score_probability(apps).alias("probability"))


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in probability, predicted class and risk band for every applicant of both files."""
    return scoring.with_bands(_all_scored(spark, root)).select("SK_ID_CURR", "probability", "predicted", "risk_band")


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return scoring.portfolio_summary(_all_scored(spark, root))


def weighted_blend(spark: SparkSession, root: str) -> DataFrame:
    """0.6 x (1 - EXT_SOURCE_2) + 0.4 x (1 - EXT_SOURCE_3), and its class at 0.5."""
    apps = load_applications(spark, root)
    t = (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("prob_traditional")
    b = (F.lit(1.0) - F.col("EXT_SOURCE_3")).alias("prob_behavioral")
    df = apps.select("SK_ID_CURR", t, b)
    blend = scoring.weighted_blend(F.col("prob_traditional"), F.col("prob_behavioral"))
    return df.withColumn("prob_blend", blend).withColumn("predicted", scoring.predicted_class(F.col("prob_blend")))

"""Jobs that watch over data and models: links between tables, drift, fairness and approval cut-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.jobs.models import full_table, train_base_model
from lendroll.operators import drift, metrics
from lendroll.operators.links import Link, check_links
from lendroll.session import output_dir
from lendroll.sources import load_applications, load_lending_tables

APPLICATIONS = "applications"
TABLE_LINKS = [
    *[Link(child, "SK_ID_CURR", APPLICATIONS) for child in (
        "previous_application", "bureau", "pos_cash_balance", "installments_payments", "credit_card_balance",
    )],
    *[Link(child, "SK_ID_PREV", "previous_application") for child in ("pos_cash_balance", "installments_payments", "credit_card_balance")],
    Link("bureau_balance", "SK_ID_BUREAU", "bureau"),
]
SEGMENTS = ["CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS"]


def check_table_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows whose parent is missing, link by link; they are written aside to ``<out>/<table>.parquet``."""
    tables = load_lending_tables(spark, root) | {APPLICATIONS: load_applications(spark, root)}
    report, parts = check_links(tables, TABLE_LINKS)
    out = out or output_dir(spark, "orphans")
    for name, (_, orphans) in parts.items():
        orphans.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return report


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature of the unlabelled applicants lies from the labelled ones."""
    return drift.column_drift(full_table(spark, root), F.col("TARGET").isNull(), exclude=["SK_ID_CURR", "TARGET"])


def audit_model_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Error, calibration and ranking of the base model per demographic group of the held-out applicants."""
    people = load_applications(spark, root).select("SK_ID_CURR", *SEGMENTS)
    return metrics.segment_audit(train_base_model(spark, root).join(people, "SK_ID_CURR"), SEGMENTS, "TARGET", "probability", "predicted")


def compare_approval_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Applicants and credit approved at each cut-off of the base model's probability, and what of it defaults."""
    credit = load_applications(spark, root).select("SK_ID_CURR", "AMT_CREDIT")
    return metrics.cutoff_table(train_base_model(spark, root).join(credit, "SK_ID_CURR"), "TARGET", "probability", "AMT_CREDIT")

"""Incrementally maintained instalment repayment profiles.

Payment rows are read as a stream and rolled up per applicant with a
stateful streaming aggregation (the same fused aggregate expressions as the
batch profile; Spark keeps each applicant's partial aggregates in its state
store and pre-aggregates each micro-batch map-side).  In update mode every
micro-batch emits only the applicants it touched; those rows are upserted
into the profile table.

Upsert layout: each micro-batch writes its changed rows to its own
``batch_id=<n>`` folder, overwriting that folder if the batch is replayed
after a restart (idempotent).  The current profile of an applicant is the
row from the highest batch that touched it (:func:`read_profile_table`),
so a write costs the size of the change, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.functions import scrub_nonfinite
from lendroll.plans.profiles import installment_profile_columns
from lendroll.plans.row_features import installment_derived
from lendroll.sources.schemas import TABLE_SCHEMAS
from lendroll.sources.tables import spark_schema


FILES_PER_BATCH = 1000


def payment_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New payment rows: Parquet files named ``installments_payments*.parquet``, or those in folders of such a name."""
    return (
        spark.readStream.schema(spark_schema(TABLE_SCHEMAS["installments_payments"]))
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/installments_payments*.parquet")
    )


def profile_updates(payments: DataFrame) -> DataFrame:
    """Streaming per-applicant profile (58 columns) of the payment rows seen so far."""
    rows = installment_derived(payments).where(F.col("SK_ID_CURR").isNotNull())
    return rows.groupBy("SK_ID_CURR").agg(*installment_profile_columns())


def read_profile_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current profile: per applicant, the row of the latest micro-batch that touched it."""
    versions = spark.read.parquet(table_path)
    latest = versions.groupBy("SK_ID_CURR").agg(F.max("batch_id").alias("batch_id"))
    current = versions.join(latest, ["SK_ID_CURR", "batch_id"], "left_semi")
    return current.drop("batch_id")


def run_profile_stream(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str) -> None:
    """Fold every arrived payment row into the profile table and stop (restartable, exactly once)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        scrub_nonfinite(batch).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    query = (
        profile_updates(payment_stream(spark, folder))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


__all__ = ["payment_stream", "profile_updates", "read_profile_table", "run_profile_stream"]

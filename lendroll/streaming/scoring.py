"""Streaming scoring of new applications.

Both application files are read as streams of new files; each arriving row
is scored and banded with stateless expressions and appended to a Parquet
table through the file sink, whose commit log makes every row appear
exactly once even when a micro-batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.operators.scoring import external_score_probability, predicted_class, risk_band
from lendroll.sources.schemas import TABLE_SCHEMAS
from lendroll.sources.tables import spark_schema


FILES_PER_BATCH = 1000


def application_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New rows of one application table: Parquet files named ``<table>*.parquet``, or those in folders of such a name."""
    return (
        spark.readStream.schema(spark_schema(TABLE_SCHEMAS[table]))
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{table}*.parquet")
    )


def score_applications(apps: DataFrame) -> DataFrame:
    """Probability (stand-in external-score model), class and risk band per application row."""
    p = external_score_probability(apps)
    scored = apps.select("SK_ID_CURR", p.alias("probability"))
    return scored.select(
        "SK_ID_CURR", "probability", predicted_class(F.col("probability")).alias("predicted"),
        risk_band(F.col("probability")).alias("risk_band"),
    )


def run_scoring_stream(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str) -> None:
    """Score everything that has arrived, append it to ``table_path``, and stop (restartable)."""
    train = application_stream(spark, folder, "application_train").drop("TARGET")
    test = application_stream(spark, folder, "application_test")
    stream = score_applications(train.unionByName(test))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()

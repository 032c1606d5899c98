"""Streaming jobs over the source folder (files arriving in it are new rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendroll.session import output_dir
from lendroll.streaming.profiles import read_profile_table, run_profile_stream
from lendroll.streaming.scoring import run_scoring_stream


def stream_score_applications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score and band every application row that has arrived; each appended exactly once."""
    out = out or output_dir(spark, "scored-stream")
    run_scoring_stream(spark, root, f"{out}/table", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_installment_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the instalment profile current as payment rows arrive; return the current table."""
    out = out or output_dir(spark, "profile-stream")
    run_profile_stream(spark, root, f"{out}/table", f"{out}/_checkpoint")
    return read_profile_table(spark, f"{out}/table")

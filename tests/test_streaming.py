"""Streaming jobs: incremental arrival and restarts give the batch results, with nothing counted twice."""

import os
import tempfile

from pyspark.sql import functions as F

from lendroll.jobs import evaluation_sql
from lendroll.plans.profiles_sql import INSTALLMENT_PROFILE_SQL
from lendroll.streaming.profiles import read_profile_table, run_profile_stream
from lendroll.streaming.scoring import run_scoring_stream
from tests.support import assert_frames_match, duck, sf, spark_pdf


def _arrive(spark, src_root, table, folder, part, parts):
    """Copy one slice of a source table into the watched folder as a new file."""
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_stage"))
    staged = [f for f in os.listdir(os.path.join(folder, "_stage")) if f.endswith(".parquet")]
    os.rename(os.path.join(folder, "_stage", staged[0]), os.path.join(folder, f"{table}-{part}.parquet"))


def test_profile_stream_matches_batch_across_restarts(spark):
    root = sf("odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, table, ckpt = os.path.join(work, "in"), os.path.join(work, "table"), os.path.join(work, "ckpt")
    os.makedirs(folder)
    _arrive(spark, root, "installments_payments", folder, 0, 2)
    run_profile_stream(spark, folder, table, ckpt)
    run_profile_stream(spark, folder, table, ckpt)  # restart with nothing new: no double counting
    _arrive(spark, root, "installments_payments", folder, 1, 2)
    run_profile_stream(spark, folder, table, ckpt)
    got = spark_pdf(read_profile_table(spark, table))
    assert_frames_match(got, duck(INSTALLMENT_PROFILE_SQL, root), ["SK_ID_CURR"], rel=1e-6)


def test_scoring_stream_appends_each_row_once(spark):
    root = sf("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder, table, ckpt = os.path.join(work, "in"), os.path.join(work, "table"), os.path.join(work, "ckpt")
    os.makedirs(folder)
    for t in ("application_train", "application_test"):
        _arrive(spark, root, t, folder, 0, 2)
    run_scoring_stream(spark, folder, table, ckpt)
    for t in ("application_train", "application_test"):
        _arrive(spark, root, t, folder, 1, 2)
    run_scoring_stream(spark, folder, table, ckpt)
    run_scoring_stream(spark, folder, table, ckpt)
    got = spark_pdf(spark.read.parquet(table))
    assert_frames_match(got, duck(evaluation_sql.RISK_BANDS_SQL, root), ["SK_ID_CURR"])

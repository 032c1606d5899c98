"""Operators that must hold on very large tables: bounded quantiles, samples, AUC counts, folders of files, CSV text."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendroll.jobs import profiling
from lendroll.operators import sampling
from lendroll.operators.quantiles import column_quantiles
from lendroll.plans import feature_tables
from lendroll.plans.profiles_sql import INSTALLMENT_PROFILE_SQL
from lendroll.sources import read_csv, write_csv
from lendroll.streaming.profiles import read_profile_table, run_profile_stream
from tests.support import assert_frames_match, duck, sf, spark_pdf


@pytest.mark.parametrize("rows", [1, 2, 7, 50_000])
def test_exact_quantiles_equal_the_sorted_ones(spark, rows):
    df = spark.range(rows).select(
        ((F.col("id") * 7919) % rows).cast("double").alias("spread"), F.when(F.col("id") % 3 > 0, F.col("id") % 4).cast("double").alias("ties"),
        F.lit(None).cast("double").alias("none"),
    )
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r["column"]: r["q"] for r in column_quantiles(df, ["spread", "ties", "none"], probs).collect()}
    want = df.agg(*[F.percentile(c, F.array(*map(F.lit, probs))).alias(c) for c in ("spread", "ties")]).first().asDict()
    assert got == {c: pytest.approx(v) for c, v in want.items() if v is not None}


def test_quantiles_of_a_wide_table_are_found_without_sorting_it(spark):
    columns = [f"c{i}" for i in range(230)]
    df = spark.range(50).select(*[(F.col("id") + i).cast("double").alias(c) for i, c in enumerate(columns)])

    def sorting_tasks(plan):
        found, inner = plan.metrics().get("numTasksFallBacked"), plan.children()
        return (found.get().value() if found.isDefined() else 0) + sum(sorting_tasks(inner.apply(i)) for i in range(inner.length()))

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan keeps its metrics in one tree
    try:
        found = column_quantiles(df, columns, [0.0, 1.0], approx=True)
        assert {r["column"]: r["q"] for r in found.collect()} == {c: [i, i + 49] for i, c in enumerate(columns)}
        assert sorting_tasks(found._jdf.queryExecution().executedPlan()) == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_sample_takes_the_smallest_draws_however_rows_are_dealt(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    want = [r.k for r in df.orderBy(sampling.draw("k", 1, "sample"), "k").limit(700).collect()]
    for parts in (1, 9):
        assert sorted(r.k for r in sampling.sample_n(df.repartition(parts), 700, 1, "k").collect()) == sorted(want)
    assert sampling.sample_n(df, 9000, 1, "k").count() == 5000


def test_csv_keeps_blanks_quotes_and_line_breaks(spark):
    # Text made up to be hard to write as CSV.
    df = spark.createDataFrame([(1, " a "), (2, "two\nlines"), (3, 'say "x", y'), (4, None)], "k long, t string")
    path = tempfile.mkdtemp(prefix="csv-test-") + "/rows"
    write_csv(df, path)
    assert_frames_match(spark_pdf(read_csv(spark, path, df.schema)), spark_pdf(df), ["k"])


def test_stream_reads_a_table_stored_as_a_folder(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    spark.read.parquet(os.path.join(sf("sf0.001"), "installments_payments.parquet")).repartition(3).write.parquet(f"{work}/in/installments_payments.parquet")
    run_profile_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ckpt")
    got = spark_pdf(read_profile_table(spark, f"{work}/table"))
    assert_frames_match(got, duck(INSTALLMENT_PROFILE_SQL, sf("sf0.001")), ["SK_ID_CURR"], rel=1e-6)


def test_report_reads_the_table_once_per_section(spark, monkeypatch):
    table = spark.range(30).selectExpr("id AS SK_ID_CURR", "CAST(id % 2 AS INT) AS TARGET", "CAST(id * id AS DOUBLE) AS x", "CAST(id % 3 AS STRING) AS s")
    monkeypatch.setattr(feature_tables, "build_full_feature_table", lambda spark, root: table)
    report = profiling.profile_feature_table(spark, "")
    # Numeric columns are read once more for their quartiles.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 7
    found = {(r["section"], r["column"], r["metric"]): r["value"] for r in report.collect()}
    assert found["summary", None, "n_rows"] == "30" and found["numeric", "x", "max"] == "841.0" and found["text", "s", "mode"] == "0"

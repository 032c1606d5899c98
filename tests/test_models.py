"""Models, attributions, sampling and splitting: brute-force checks and invariants on small built rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendroll.jobs.models import attribution_table
from lendroll.operators import encoding, sampling
from lendroll.plans import training


def _newton_logistic(X, y, iters=100):
    """Minimise 0.5 |w|^2 + sum log(1 + exp(-s (w.x + b))) with an unpenalised intercept."""
    n, k = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ theta))
        grad = A.T @ (p - y) + reg @ theta
        H = A.T @ (A * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(H, grad)
    return theta


def test_logistic_matches_newton_optimum(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        a, b = rng.normal(), rng.normal()
        cat = ["x", "y", None][i % 3]
        y = int(rng.random() < 1 / (1 + math.exp(-(0.8 * a - 0.5 * b + (0.7 if cat == "x" else 0.0)))))
        rows.append((i, float(a), float(b) if i % 17 else None, cat, y))
    df = spark.createDataFrame(rows, "id long, a double, b double, c string, TARGET int")
    model = training.fit(df, "logistic", ["a", "b"], ["c"], "id", "TARGET", tol=1e-10)
    coef = dict(zip(model.prep.names() + ["(intercept)"], list(model.model.coefficients.toArray()) + [model.model.intercept]))
    # Same features built in NumPy: median fill, population z-score, indicators.
    pdf = df.toPandas()
    b_med = float(np.median(pdf["b"].dropna()))
    a, b = pdf["a"].to_numpy(), pdf["b"].fillna(b_med).to_numpy()
    za, zb = (a - a.mean()) / a.std(), (b - b.mean()) / b.std()
    c = pdf["c"].fillna("__missing__")
    X = np.column_stack([za, zb] + [(c == v).astype(float) for v in ["__missing__", "x", "y"]])
    theta = _newton_logistic(X, pdf["TARGET"].to_numpy().astype(float))
    names = ["a", "b", "c=__missing__", "c=x", "c=y", "(intercept)"]
    for name, want in zip(names, theta):
        assert coef[name] == pytest.approx(want, rel=1e-3, abs=1e-5), name


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r.k for r in sampling.sample_n(df, 100, 42, "k").collect()}
    b = {r.k for r in sampling.sample_n(df.repartition(7), 100, 42, "k").collect()}
    c = {r.k for r in sampling.sample_n(df, 100, 43, "k").collect()}
    assert len(a) == 100 and a == b and a != c
    assert len(sampling.sample_n(df, 5000, 42, "k").collect()) == 1000


def test_stratified_split_exact_counts(spark):
    # Made-up labels: 7 defaults in 1,003 rows, plus a single-class table.
    df = spark.range(1003).select(F.col("id").alias("k"), F.when(F.col("id") % 143 == 0, 1).otherwise(0).alias("y"))
    s = sampling.stratified_split(df, "y", "k", 0.2, 42)
    counts = {(r.y, r.is_test): r["count"] for r in s.groupBy("y", "is_test").count().collect()}
    n1 = sum(v for (y, _), v in counts.items() if y == 1)
    n0 = sum(v for (y, _), v in counts.items() if y == 0)
    assert counts.get((1, True), 0) == math.floor(0.2 * n1 + 0.5)
    assert counts.get((0, True), 0) == math.floor(0.2 * n0 + 0.5)
    again = sampling.stratified_split(df.repartition(5), "y", "k", 0.2, 42).where("is_test").select("k")
    assert {r.k for r in again.collect()} == {r.k for r in s.where("is_test").select("k").collect()}
    plain = sampling.stratified_split(df, "y", "k", 0.2, 42, stratify=False, rounding="ceil")
    assert plain.where("is_test").count() == math.ceil(0.2 * 1003)


def test_scales_of_filled_columns(spark):
    rows = [(1.0, 0.1, None, 3.0), (4.0, 0.1, None, None), (None, None, None, float("inf")), (float("nan"), 0.1, None, 3.5)]
    df = spark.createDataFrame(rows, "a double, same double, none double, b double")
    got = encoding.fit_filled_scales(df, df.columns, {"a": 2.5, "same": 0.1, "none": 0.0, "b": 3.25})
    for c, filled in {"a": [1, 4, 2.5, 2.5], "same": [0.1] * 4, "none": [0] * 4, "b": [3, 3.25, 3.25, 3.5]}.items():
        assert got[c] == (pytest.approx(np.mean(filled)), pytest.approx(np.std(filled), abs=1e-15)), c
    assert got["same"][1] == got["none"][1] == 0


def test_column_with_many_categories(spark):
    """100,000 categories are one sparse vector per row, not as many SQL columns; unseen and missing values have their place."""
    n = 100_000
    df = spark.range(2 * n).select(
        F.col("id"), F.concat(F.lit("v"), (F.col("id") % n).cast("string")).alias("c"), F.when(F.col("id") % 7 > 0, "x").alias("d"),
        (F.col("id") % 10).cast("double").alias("x"), (F.col("id") % n % 2).cast("int").alias("y"),
    )
    model = training.fit(df, "logistic", ["x"], ["c", "d"], "id", "y", maxIter=15)
    assert len(model.prep.names()) == model.model.numFeatures == 1 + n + 2
    rows = spark.createDataFrame([(1, "v10", "x", 1.0), (2, "v11", None, 1.0), (3, "new", "new", None)], "id long, c string, d string, x double")
    vectors = {r.id: r.features for r in model.prep.transform(rows, ["id"]).collect()}
    place = {name: i for i, name in enumerate(model.prep.names())}
    assert [set(vectors[i].indices) - {0} for i in (1, 2, 3)] == [{place["c=v10"], place["d=x"]}, {place["c=v11"], place["d=__missing__"]}, set()]
    scored = {r.id: r.probability for r in model.score(rows).collect()}
    assert scored[1] < 0.5 < scored[2]


def test_logistic_needs_few_passes_over_correlated_inputs(spark):
    """Near copies of a column slow a first-order solver down to hundreds of passes, each of them a job."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 5))
    X = np.hstack([base + 10.0**-k * rng.normal(size=base.shape) for k in range(1, 5)] + [rng.normal(size=(400, 5))])
    y = (rng.random(400) < 1 / (1 + np.exp(-(3 * X[:, 0] - 2 * X[:, 21])))).astype(int)
    names = [f"x{i}" for i in range(X.shape[1])]
    df = spark.createDataFrame([(i, int(t), *map(float, x)) for i, (x, t) in enumerate(zip(X, y))], ["id", "TARGET", *names])
    spark.sparkContext.setJobGroup("few-passes", "")
    model = training.fit(df, "logistic", names, [], "id", "TARGET", tol=1e-10).model
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")) < 40
    want = _newton_logistic((X - X.mean(axis=0)) / X.std(axis=0), y.astype(float), 30)
    assert np.allclose([*model.coefficients.toArray(), model.intercept], want, atol=1e-6)


def test_rows_of_one_file_are_explained_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 60, 1, 1).selectExpr("id AS k", "CAST(id % 7 AS DOUBLE) AS a", "CAST(id % 5 AS DOUBLE) AS b", "CAST(id % 7 > 3 OR id % 5 = 1 AS INT) AS y")
    model = training.fit(rows, "boosted_trees", ["a", "b"], [], "k", "y", maxIter=3, maxDepth=2)
    model.save(str(tmp_path))
    explained = attribution_table(spark, model, str(tmp_path), rows)
    assert explained.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    sums = {r["k"]: r["s"] for r in explained.groupBy("k").agg(F.sum("contribution").alias("s")).collect()}
    assert sums == {r["k"]: pytest.approx(r["margin"]) for r in model.score(rows).collect()}

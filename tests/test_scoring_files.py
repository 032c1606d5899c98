"""Statement files scored with a saved model, the stack's column families, and the importance of its inputs."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendroll.jobs import features
from lendroll.operators.profiling import distinct_counts, low_cardinality_screen_approx
from lendroll.plans.row_features import statement_features
from tests.support import sf


def test_partial_tables_are_parts_of_the_full_one(spark):
    full = features.build_full_feature_table(spark, sf("sf0.001")).orderBy("SK_ID_CURR").toPandas()
    for job, added in ((features.build_traditional_features, 195), (features.build_behavioral_features, 183)):
        part = job(spark, sf("sf0.001")).orderBy("SK_ID_CURR").toPandas()
        assert len(part.columns) == 384 - 365 + added
        for c in part.columns:
            same = (part[c] == full[c]) | (part[c].isna() & full[c].isna())
            assert same.all() or np.allclose(part[c].astype(float), full[c].astype(float), rtol=1e-9, equal_nan=True), c


def test_estimates_of_a_thousand_columns(spark):
    """Made-up columns with 25 to 20,000 different values; every estimate lies within five percent."""
    sizes = np.geomspace(25, 20000, 1000).astype(int).tolist()
    df = spark.range(20000).select(*[F.pmod(F.col("id") * 7919, F.lit(n)).cast("double").alias(f"c{i}") for i, n in enumerate(sizes)])
    got = {r["column"]: r["approx_distinct"] for r in low_cardinality_screen_approx(df).collect()}
    assert all(abs(got[f"c{i}"] - n) <= 0.05 * n for i, n in enumerate(sizes))
    few = distinct_counts(df.select("c0", "c1", F.lit(None).cast("string").alias("none")), ["c0", "c1", "none"]).collect()
    assert {tuple(r) for r in few} == {("c0", sizes[0]), ("c1", sizes[1]), ("none", 0)}

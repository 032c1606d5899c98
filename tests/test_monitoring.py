"""Table links, drift, segment audits and cut-offs: direct computation on small built rows, SQL on the tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendroll.jobs import monitoring
from lendroll.jobs.monitoring_sql import CHECK_TABLE_LINKS_SQL
from lendroll.operators.drift import column_drift
from lendroll.operators.links import Link, check_links
from lendroll.sources import read_table
from tests.support import assert_frames_match, duck, sf, spark_pdf


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_links_match_sql_and_parts_add_up(spark, root, tmp_path):
    got = spark_pdf(monitoring.check_table_links(spark, sf(root), str(tmp_path)))
    assert_frames_match(got, duck(CHECK_TABLE_LINKS_SQL, sf(root)), ["child", "link_column"])
    aside = spark.read.parquet(f"{tmp_path}/bureau_balance.parquet")
    source = read_table(spark, sf(root), "bureau_balance")
    assert aside.columns == source.columns
    assert aside.count() == got[got.child == "bureau_balance"].n_orphan_rows.item()


def test_rows_without_parents_are_set_aside_once(spark):
    tables = {
        "c": spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (7, 6, "c"), (7, 6, "c"), (None, 5, "d"), (1, None, "e")], "p long, q long, key string"),
        "one": spark.createDataFrame([(1,), (2,), (2,), (None,)], "p long"),
        "two": spark.createDataFrame([(5,)], "q long"),
    }
    report, parts = check_links(tables, [Link("c", "p", "one"), Link("c", "q", "two")])
    assert sorted(tuple(r)[1:] for r in report.collect()) == [("p", "one", 6, 3, 1, 1), ("q", "two", 6, 4, 1, 0)]
    kept, orphans = ([r.key for r in part.collect()] for part in parts["c"])
    assert sorted(kept) == ["a"] and sorted(orphans) == ["b", "c", "c", "d", "e"]


def test_drift_of_small_columns(spark):
    """Known rows 1, 2, 3, 4 and new rows 3, 4 are 0.5 apart; other columns show equal, disjoint, missing and text values."""
    rows = [(1.0, 1, 0.1 + 0.2, "a", None, 1.0), (2.0, 1, 0.3, "b", None, float("nan")), (3.0, 1, 0.3, "b", None, 2.0), (4.0, 1, 0.3, None, None, 3.0)]
    new = [(3.0, 2, 0.3, "b", 1.0, None), (4.0, 2, 0.3, "B", 2.0, None)]
    df = spark.createDataFrame([(0, *r) for r in rows] + [(1, *r) for r in new], "g int, half double, apart int, same double, text string, late double, early double")
    got = {r.feature: (r.missing_known_pct, r.missing_new_pct, r.distance) for r in column_drift(df, F.col("g") == 1, ["g"]).collect()}
    assert got == {
        "half": (0, 0, 0.5), "apart": (0, 0, 1), "same": (0, 0, 0), "late": (100, 0, None), "early": (25, 100, None),
        "text": (25, 0, pytest.approx((1 / 3 + 1 / 6 + 1 / 2) / 2)),
    }
    swapped = {r.feature: r.distance for r in column_drift(df, F.col("g") == 0, ["g"]).collect()}
    assert swapped == {f: d for f, (_, _, d) in got.items()}
    alone = column_drift(df.where("g = 0"), F.col("g") == 1, ["g"]).collect()
    assert all(r.missing_new_pct is None and r.distance is None for r in alone)


def test_drift_equals_sorted_shares(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=700), rng.normal(0.3, 2, size=300)
    df = spark.createDataFrame([(0, float(x)) for x in a] + [(1, float(x)) for x in b], "g int, x double").repartition(6)
    points = np.concatenate([a, b])
    want = max(abs((a <= p).mean() - (b <= p).mean()) for p in points)
    assert column_drift(df, F.col("g") == 1, ["g"]).first().distance == pytest.approx(want, abs=1e-12)


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores with ties; one group has a single class, one has no value."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        group = ["m", "f", None, "rare"][0 if i < 450 else 1 if i < 580 else 2 if i < 597 else 3]
        y = 0 if group == "rare" else int(rng.random() < 0.3)
        rows.append((i, group, "all", y, round(float(np.clip(0.3 * y + rng.random() * 0.7, 0, 1)), 2), 10.0 * i))
    rows += [(1000, "m", "all", 1, 1.0, 5.0), (1001, "m", "all", 0, 0.0, 5.0)]
    df = spark.createDataFrame(rows, "id long, sex string, town string, y int, p double, credit double")
    return df.withColumn("hit", (F.col("p") >= 0.5).cast("int"))


def test_drift_melts_the_table_once(spark):
    df = spark.range(100).selectExpr("id", "CAST(id % 10 AS DOUBLE) AS x", "CAST(id % 3 AS STRING) AS s")
    found = column_drift(df, F.col("id") < 50, exclude=["id"])
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert {r["feature"]: r["missing_new_pct"] for r in found.collect()} == {"x": 0, "s": 0}

"""Approximate profiling jobs against exact answers."""

from lendroll.jobs import profiling
from lendroll.jobs.profiling_sql import DESCRIBE_NUMERIC_SQL
from tests.support import duck, sf, spark_pdf


def test_distinct_screen_within_bounds(spark):
    root = sf("sf0.1")
    got = {r["column"]: r["approx_distinct"] for r in profiling.low_cardinality_screen_approx(spark, root).collect()}
    cols = list(got)
    exact = duck("SELECT " + ", ".join(f'count(DISTINCT "{c}") AS "{c}"' for c in cols) + " FROM application_train", root)
    for c in cols:
        n = int(exact[c][0])
        if n < 20:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_approx_quartiles_have_close_ranks(spark):
    root = sf("sf0.01")
    got = spark_pdf(profiling.describe_numeric_approx(spark, root)).set_index("column")
    want = duck(DESCRIBE_NUMERIC_SQL, root).set_index("column")
    for c in want.index:
        assert got.loc[c, "count"] == want.loc[c, "count"] and got.loc[c, "missing"] == want.loc[c, "missing"]
        vals = duck(f'SELECT "{c}" AS v FROM application_train WHERE "{c}" IS NOT NULL ORDER BY 1', root)["v"].tolist()
        n = len(vals)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = (n - 1) * p
            ranks = [i for i, v in enumerate(vals) if v == got.loc[c, col]]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1.0, 0.001 * n) + 1, (c, col)

"""Per-applicant profiles against plain filter/group/left-join SQL, plus contract column lists."""

import pytest

from lendroll.operators.rollup import Slice, rollup
from lendroll.plans import profiles
from lendroll.plans.feature_tables import _join_all
from lendroll.plans.profiles_sql import (
    BUREAU_BALANCE_PROFILE_SQL,
    INSTALLMENT_PROFILE_SQL,
    POS_PROFILE_SQL,
    PREVIOUS_STATUS_COUNTS_SQL,
)
from lendroll.sources import read_table
from tests.support import assert_frames_match, duck, sf, spark_pdf

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_pos_profile(spark, root):
    got = profiles.pos_profile(read_table(spark, sf(root), "pos_cash_balance"))
    assert_frames_match(spark_pdf(got), duck(POS_PROFILE_SQL, sf(root)), ["SK_ID_CURR"])


@pytest.mark.parametrize("root", ROOTS)
def test_installment_profile(spark, root):
    got = profiles.installment_profile(read_table(spark, sf(root), "installments_payments"))
    assert_frames_match(spark_pdf(got), duck(INSTALLMENT_PROFILE_SQL, sf(root)), ["SK_ID_CURR"])


@pytest.mark.parametrize("root", ROOTS)
def test_bureau_balance_profile(spark, root):
    got = profiles.bureau_balance_profile(
        read_table(spark, sf(root), "bureau_balance"), read_table(spark, sf(root), "bureau")
    )
    assert_frames_match(spark_pdf(got), duck(BUREAU_BALANCE_PROFILE_SQL, sf(root)), ["SK_ID_CURR"])


@pytest.mark.parametrize("root", ROOTS)
def test_previous_status_counts(spark, root):
    got = profiles.previous_status_counts(read_table(spark, sf(root), "previous_application"))
    assert_frames_match(spark_pdf(got), duck(PREVIOUS_STATUS_COUNTS_SQL, sf(root)), ["SK_ID_CURR"])


def test_profile_widths(spark):
    root = sf("sf0.001")
    assert len(profiles.previous_profile(read_table(spark, root, "previous_application")).columns) == 81
    b = profiles.bureau_profile(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    assert len(b.columns) == 103
    assert len(profiles.pos_profile(read_table(spark, root, "pos_cash_balance")).columns) == 45
    assert len(profiles.installment_profile(read_table(spark, root, "installments_payments")).columns) == 59
    assert len(profiles.card_profile(read_table(spark, root, "credit_card_balance")).columns) == 69


def test_pos_profile_columns_in_order(spark):
    df = profiles.pos_profile(read_table(spark, sf("sf0.001"), "pos_cash_balance"))
    expected = ["SK_ID_CURR", "POS_SK_ID_CURR_COUNT", "POS_MONTHS_BALANCE_MIN", "POS_MONTHS_BALANCE_MEAN",
                "POS_MONTHS_BALANCE_MAX", "POS_SK_DPD_MIN", "POS_SK_DPD_MAX", "POS_SK_DPD_MEAN", "POS_SK_DPD_SUM"]
    assert df.columns[: len(expected)] == expected
    assert "POS_M20SK_ID_CURR_COUNT" in df.columns
    types = dict(df.dtypes)
    assert types["POS_SK_DPD_SUM"] == "bigint" and types["POS_M20POS_IS_DPD_SUM"] == "bigint"
    assert types["POS_M20MONTHS_BALANCE_MIN"] == "bigint"


def test_different_values_are_counted_without_sorting_all_rows(spark):
    rows = [(1, 1.0, 5), (1, 1.0, 5), (1, 2.0, -5), (2, None, 5), (3, 4.0, -5), (None, 1.0, 5)]
    df = spark.createDataFrame(rows, "k long, v double, d int")
    got = rollup(df, "k", [("v", ["nunique", "max"])], [Slice("A_"), Slice("B_", "d > 0")], extra=["count(d) AS n"])
    assert got.columns == ["k", "A_v_NUNIQUE", "A_v_MAX", "B_v_NUNIQUE", "B_v_MAX", "n"]
    assert {tuple(r) for r in got.collect()} == {(1, 2, 2.0, 1, 1.0, 3), (2, 0, None, 0, None, 1), (3, 1, 4.0, None, None, 1)}
    assert "ObjectHashAggregate" not in got._jdf.queryExecution().toString()


def test_joins_of_profiles_copy_few_columns(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "SK_ID_CURR long, name string")
    profiles = [spark.createDataFrame([(1, *range(50))], ["SK_ID_CURR", *[f"p{p}_{i}" for i in range(50)]]) for p in range(3)]
    joined = _join_all(people, profiles)
    assert joined.columns == ["SK_ID_CURR", "name", *[f"p{p}_{i}" for p in range(3) for i in range(50)]]
    assert {tuple(r) for r in joined.collect()} == {(1, "a", *[*range(50)] * 3), (2, "b", *[None] * 150), (None, "c", *[None] * 150)}

    def widths(plan):
        below = [w for i in range(plan.children().size()) for w in widths(plan.children().apply(i))]
        return below + ([plan.output().size()] if plan.nodeName() == "Join" else [])

    assert max(widths(joined._jdf.queryExecution().optimizedPlan())) < 10

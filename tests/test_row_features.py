"""Row-level feature jobs against reference SQL, and worked examples."""

import pytest

from lendroll.jobs import features as J
from lendroll.jobs import features_sql as Q
from tests.support import assert_frames_match, duck, sf, spark_pdf

CASES = [
    (J.application_score_stats, Q.APPLICATION_SCORE_STATS_SQL, ["SK_ID_CURR"]),
    (J.application_ratios, Q.APPLICATION_RATIOS_SQL, ["SK_ID_CURR"]),
    (J.previous_derived, Q.PREVIOUS_DERIVED_SQL, ["SK_ID_PREV"]),
    (J.bureau_derived, Q.BUREAU_DERIVED_SQL, ["SK_ID_BUREAU"]),
    (J.installment_derived, Q.INSTALLMENT_DERIVED_SQL, None),
    (J.pos_dpd_flags, Q.POS_DPD_FLAGS_SQL, None),
    (J.card_utilization, Q.CARD_UTILIZATION_SQL, None),
    (J.bureau_bridge, Q.BUREAU_BRIDGE_SQL, None),
    (J.build_statement_features, Q.STATEMENT_FEATURES_SQL, ["ID"]),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql, key):
    assert_frames_match(spark_pdf(job(spark, sf(root))), duck(sql, sf(root)), key)


def test_statement_worked_example(spark):
    from lendroll.plans.row_features import statement_features

    # Made-up statement: three known months, older months extended by 5% steps.
    row = dict(ID=1, BILL_AMT1=50000.0, BILL_AMT2=48000.0, BILL_AMT3=46000.0, BILL_AMT4=43700.0,
               BILL_AMT5=41400.0, BILL_AMT6=39100.0, PAY_AMT1=20000.0, PAY_AMT2=19000.0, PAY_AMT3=18000.0,
               PAY_AMT4=17100.0, PAY_AMT5=16200.0, PAY_AMT6=15300.0)
    df = spark.createDataFrame([row])
    r = statement_features(df).first().asDict()
    assert r["total_billed_amount"] == pytest.approx(268200)
    assert r["total_payment_amount"] == pytest.approx(105600)
    assert r["avg_transaction_amount"] == pytest.approx(44700)
    assert r["spending_volatility"] == pytest.approx(4096.828041, abs=1e-5)
    assert r["income_consistency"] == pytest.approx(1753.852901, abs=1e-5)
    assert r["rolling_balance_volatility"] == pytest.approx(164.316767, abs=1e-5)
    assert r["debt_stress_index"] == pytest.approx(2.539749, abs=1e-6)
    assert r["repayment_ratio"] == pytest.approx(0.393735, abs=1e-6)
    assert r["payment_consistency_ratio"] == pytest.approx(0.016608, abs=1e-6)
    assert r["spend_to_income_volatility_ratio"] == pytest.approx(2.334571, abs=1e-6)
    assert r["max_to_mean_bill_ratio"] == pytest.approx(1.118543, abs=1e-6)
    assert r["missed_payment_count"] == 0
    assert r["credit_utilization_trend"] == pytest.approx(-2188.571429, abs=1e-6)


def test_application_examples(spark):
    from lendroll.plans.row_features import application_ratios, application_score_stats

    rows = [
        dict(SK_ID_CURR=1, EXT_SOURCE_1=0.5, EXT_SOURCE_2=0.7, EXT_SOURCE_3=0.6, AMT_ANNUITY=1000.0,
             AMT_CREDIT=10000.0, AMT_GOODS_PRICE=9000.0, AMT_INCOME_TOTAL=50000.0, CNT_FAM_MEMBERS=2.0,
             DAYS_EMPLOYED=1000.0, DAYS_BIRTH=10000.0, OWN_CAR_AGE=5.0),
        dict(SK_ID_CURR=2, EXT_SOURCE_1=None, EXT_SOURCE_2=0.2, EXT_SOURCE_3=0.3, AMT_ANNUITY=2000.0,
             AMT_CREDIT=0.0, AMT_GOODS_PRICE=4000.0, AMT_INCOME_TOTAL=40000.0, CNT_FAM_MEMBERS=1.0,
             DAYS_EMPLOYED=200.0, DAYS_BIRTH=9000.0, OWN_CAR_AGE=None),
        dict(SK_ID_CURR=3, EXT_SOURCE_1=None, EXT_SOURCE_2=None, EXT_SOURCE_3=0.4, AMT_ANNUITY=None,
             AMT_CREDIT=1.0, AMT_GOODS_PRICE=None, AMT_INCOME_TOTAL=1.0, CNT_FAM_MEMBERS=None,
             DAYS_EMPLOYED=0.0, DAYS_BIRTH=1.0, OWN_CAR_AGE=1.0),
    ]
    schema = ("SK_ID_CURR long, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, AMT_ANNUITY double, "
              "AMT_CREDIT double, AMT_GOODS_PRICE double, AMT_INCOME_TOTAL double, CNT_FAM_MEMBERS double, "
              "DAYS_EMPLOYED double, DAYS_BIRTH double, OWN_CAR_AGE double")
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    out = {r.SK_ID_CURR: r for r in application_ratios(application_score_stats(df)).collect()}
    assert out[1].APPS_EXT_SOURCE_MEAN == pytest.approx(0.6) and out[1].APPS_EXT_SOURCE_STD == pytest.approx(0.1)
    assert out[2].APPS_EXT_SOURCE_STD == pytest.approx(0.070711, abs=1e-6)
    assert out[3].APPS_EXT_SOURCE_MEAN == pytest.approx(0.4)
    assert out[3].APPS_EXT_SOURCE_STD == pytest.approx((0.1 + 0.0707106781) / 2)
    assert [out[1][c] for c in ("APPS_ANNUITY_CREDIT_RATIO", "APPS_CNT_FAM_INCOME_RATIO", "APPS_CAR_EMPLOYED_RATIO")] \
        == pytest.approx([0.1, 25000, 0.005])
    assert out[2].APPS_ANNUITY_CREDIT_RATIO is None  # zero divisor
    assert out[3].APPS_INCOME_EMPLOYED_RATIO is None

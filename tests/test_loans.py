"""Loan history jobs against SQL on the tables and by hand on small rows."""

import pytest

from lendroll.jobs import loans, loans_sql
from tests.support import assert_frames_match, duck, sf, spark_pdf

CASES = [
    (loans.bureau_roll_rates, loans_sql.BUREAU_ROLL_RATES_SQL, ["from_status", "to_status"]),
    (loans.find_loans_in_arrears, loans_sql.FIND_LOANS_IN_ARREARS_SQL, ["SK_ID_PREV", "SK_ID_CURR"]),
    (loans.build_past_loan_examples, loans_sql.BUILD_PAST_LOAN_EXAMPLES_SQL, ["SK_ID_PREV"]),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql, key):
    assert_frames_match(spark_pdf(job(spark, sf(root))), duck(sql, sf(root)), key, rel=1e-9)


def test_moves_skip_gaps_and_copies(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, "1"), (1, 0, "0"), (2, -5, "C"), (2, -3, "C"), (3, 0, "X")]
    got = loans.roll_rates(spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")).collect()
    assert {tuple(r) for r in got} == {("0", "1", 1, 100.0), ("1", "1", 1, 50.0), ("1", "0", 1, 50.0)}


def test_payments_cover_the_oldest_dues(spark):
    """100 due on three days and 150 paid, booked on the last: 150 are open since day -60."""
    rows = [(1, 9, 1.0, 1, -90.0, None, 100.0, None), (1, 9, 1.0, 2, -60.0, None, 100.0, None), (1, 9, 1.0, 3, -30.0, -30.0, 100.0, 150.0)]
    rows += [rows[2], (1, 9, 1.0, 4, 5.0, -1.0, 100.0, None), (2, 9, 1.0, 1, -10.0, -9.0, 50.0, 20.0), (2, 9, 1.0, 1, -10.0, -8.0, 50.0, 30.0)]
    schema = ("SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, "
              "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    assert [tuple(r) for r in loans.loans_in_arrears(spark.createDataFrame(rows, schema)).collect()] == [(1, 9, 150.0, 60.0)]

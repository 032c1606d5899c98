"""Preparation, profiling, evaluation and harmonisation jobs against reference SQL."""

import pytest

from lendroll.jobs import evaluation as E
from lendroll.jobs import evaluation_sql as EQ
from lendroll.jobs import harmonize as H
from lendroll.jobs import harmonize_sql as HQ
from lendroll.jobs import preparation as P
from lendroll.jobs import preparation_sql as PQ
from lendroll.jobs import profiling as D
from lendroll.jobs import profiling_sql as DQ
from tests.support import assert_frames_match, duck, sf, spark_pdf

CASES = [
    (P.load_applications_job, PQ.LOAD_APPLICATIONS_SQL, ["SK_ID_CURR", "is_train"]),
    (P.load_lending_tables_job, PQ.LOAD_LENDING_TABLES_SQL, ["table"]),
    (P.select_features_job, PQ.SELECT_FEATURES_SQL, ["SK_ID_CURR"]),
    (P.labeled_rows_job, PQ.LABELED_ROWS_SQL, ["SK_ID_CURR"]),
    (P.export_filtered_rows, PQ.EXPORT_FILTERED_ROWS_SQL, ["SK_ID_CURR"]),
    (P.assign_row_ids, PQ.ASSIGN_ROW_IDS_SQL, None),
    (P.factorize, PQ.FACTORIZE_SQL, ["SK_ID_CURR"]),
    (P.label_encode, PQ.LABEL_ENCODE_SQL, ["SK_ID_CURR"]),
    (P.category_codes, PQ.CATEGORY_CODES_SQL, ["SK_ID_CURR"]),
    (P.impute_median, PQ.IMPUTE_MEDIAN_SQL, ["SK_ID_CURR"]),
    (P.impute_constant, PQ.IMPUTE_CONSTANT_SQL, ["SK_ID_CURR"]),
    (P.standard_scale, PQ.STANDARD_SCALE_SQL, ["SK_ID_CURR"]),
    (P.one_hot, PQ.ONE_HOT_SQL, ["SK_ID_CURR", "column"]),
    (P.align_features_job, PQ.ALIGN_FEATURES_SQL, ["SK_ID_CURR"]),
    (D.dataset_summary, DQ.DATASET_SUMMARY_SQL, None),
    (D.preview, DQ.PREVIEW_SQL, ["SK_ID_CURR"]),
    (D.describe_numeric, DQ.DESCRIBE_NUMERIC_SQL, ["column"]),
    (D.describe_categorical, DQ.DESCRIBE_CATEGORICAL_SQL, ["column"]),
    (D.histogram, DQ.HISTOGRAM_SQL, ["bin"]),
    (D.box_stats, DQ.BOX_STATS_SQL, None),
    (D.target_balance, DQ.TARGET_BALANCE_SQL, None),
    (D.low_cardinality_columns, DQ.LOW_CARDINALITY_COLUMNS_SQL, ["column"]),
    (D.default_rate_by_group, DQ.DEFAULT_RATE_BY_GROUP_SQL, ["NAME_EDUCATION_TYPE"]),
    (D.top_target_correlations, DQ.TOP_TARGET_CORRELATIONS_SQL, ["column"]),
    (D.correlation_matrix, DQ.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (D.missingness_grade, DQ.MISSINGNESS_GRADE_SQL, None),
    (D.skew_screen, DQ.SKEW_SCREEN_SQL, ["column"]),
    (E.confusion_matrix, EQ.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (E.binary_metrics, EQ.BINARY_METRICS_SQL, None),
    (E.classification_report, EQ.CLASSIFICATION_REPORT_SQL, ["label"]),
    (E.roc_curve, EQ.ROC_CURVE_SQL, ["threshold"]),
    (E.roc_auc, EQ.ROC_AUC_SQL, None),
    (E.risk_bands, EQ.RISK_BANDS_SQL, ["SK_ID_CURR"]),
    (E.portfolio_summary, EQ.PORTFOLIO_SUMMARY_SQL, None),
    (E.weighted_blend, EQ.WEIGHTED_BLEND_SQL, ["SK_ID_CURR"]),
    (H.demographic_crosswalk, HQ.DEMOGRAPHIC_CROSSWALK_SQL, ["SK_ID_CURR"]),
    (H.complete_history, HQ.COMPLETE_HISTORY_SQL, ["ID"]),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql, key):
    got = spark_pdf(job(spark, sf(root)))
    want = duck(sql, sf(root))
    assert_frames_match(got, want, key, rel=1e-6)

"""Loading, selection, sampling and encoding jobs over the applicant tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.operators import encoding, ordering, sampling
from lendroll.session import output_dir
from lendroll.sources import LENDING_TABLES, load_applications, read_table, write_csv
from lendroll.sources.tables import load_lending_tables as _load_all
from lendroll.sources.tables import table_inventory

TEXT_COLUMNS = [
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "ORGANIZATION_TYPE",
]
AMOUNT_COLUMNS = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "OWN_CAR_AGE",
    "CNT_FAM_MEMBERS",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
]
TARGET_NAMES = ["TARGET", "target", "DEFAULT_PAYMENT_NEXT_MONTH"]


def applicants(spark: SparkSession, root: str) -> DataFrame:
    return load_applications(spark, root).drop("is_train")


# ------------------------------------------------------------------ loading


def load_applications_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check both application files, write one applicant table (replacing earlier output), return it."""
    df = load_applications(spark, root)
    out = out or output_dir(spark, "applicants")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def load_lending_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check all eight lending tables, write each with its declared schema, and list their sizes.

    Every table is resolved and checked before the first write.
    """
    tables = _load_all(spark, root, LENDING_TABLES)
    out = out or output_dir(spark, "lending")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    written = {n: spark.read.parquet(f"{out}/{n}.parquet") for n in tables}
    return table_inventory(written)


# ------------------------------------------------------------------ selection


def select_features(df: DataFrame, features: str | Sequence[str] = "all", target: str = "TARGET") -> DataFrame:
    """Every column but ``target`` (``'all'``), or exactly the listed columns in list order.

    Names match exactly; unknown names or an empty list raise before any work.
    """
    if isinstance(features, str):
        if features != "all":
            raise ValueError(f"features must be 'all' or a list of names, got {features!r}")
        return df.select(*[F.col(f"`{c}`") for c in df.columns if c != target])
    features = list(features)
    if not features:
        raise ValueError("empty feature list")
    unknown = [c for c in features if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.select(*[F.col(f"`{c}`") for c in features])


def select_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Model input columns of application_train: every column but TARGET."""
    return select_features(read_table(spark, root, "application_train"), "all", "TARGET")


def find_target(df: DataFrame, names: Sequence[str] = TARGET_NAMES) -> str:
    for n in names:
        if n in df.columns:
            return n
    raise ValueError(f"no target column among {list(names)}")


def labeled_rows(df: DataFrame) -> DataFrame:
    """Rows whose target (first present of the usual names) is known; NaN counts as unknown."""
    t = find_target(df)
    c = F.col(f"`{t}`")
    typ = dict(df.dtypes)[t]
    known = c.isNotNull() & ~F.isnan(c) if typ in ("double", "float") else c.isNotNull()
    return df.where(known)


def labeled_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return labeled_rows(applicants(spark, root))


def range_filter(df: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> tuple[DataFrame, float | None, float | None]:
    """Rows with lo <= value <= hi; each missing bound defaults to the column's min or max."""
    c = F.col(f"`{column}`")
    if lo is None or hi is None:
        r = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
        lo = r["lo"] if lo is None else lo
        hi = r["hi"] if hi is None else hi
    if lo is None or hi is None:
        return df.where(F.lit(False)), lo, hi
    return df.where(c.between(F.lit(lo), F.lit(hi))), lo, hi


def export_filtered_rows(
    spark: SparkSession, root: str, column: str = "AMT_INCOME_TOTAL", lo: float | None = None,
    hi: float | None = None, out: str | None = None,
) -> DataFrame:
    """Applicants within an inclusive range of one column, written as CSV with a header.

    Also writes a one-row report (kept, total) beside the rows.
    """
    df = read_table(spark, root, "application_train")
    kept, lo, hi = range_filter(df, column, lo, hi)
    out = out or output_dir(spark, "filtered")
    write_csv(kept, f"{out}/rows")
    report = kept.agg(F.count(F.lit(1)).alias("kept")).crossJoin(df.agg(F.count(F.lit(1)).alias("total")))
    report.write.mode("overwrite").json(f"{out}/report")
    return kept


# ------------------------------------------------------------------ sampling


def sample_applicants(spark: SparkSession, root: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) applicants of application_train, reproducible from ``seed``."""
    return sampling.sample_n(read_table(spark, root, "application_train"), n, seed, "SK_ID_CURR")


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled applicants with ``is_test``: exactly round(0.2 x class rows) per class."""
    df = read_table(spark, root, "application_train").where(F.col("TARGET").isNotNull())
    split = sampling.stratified_split(df.select("SK_ID_CURR", "TARGET"), "TARGET", "SK_ID_CURR", test_size, seed)
    return split.select("SK_ID_CURR", "TARGET", "is_test")


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """bureau_balance rows numbered 1..n in (SK_ID_BUREAU, MONTHS_BALANCE, STATUS) order."""
    bb = read_table(spark, root, "bureau_balance")
    out = ordering.dense_row_numbers(bb, ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"], name="ID")
    return out.select("ID", "SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS")


CHILD_TABLES = {
    "n_previous": "previous_application",
    "n_bureau": "bureau",
    "n_pos": "pos_cash_balance",
    "n_installments": "installments_payments",
    "n_card": "credit_card_balance",
}


def cut_cohort(spark: SparkSession, root: str, n: int = 20000, seed: int = 42) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Sample ``n`` applicants of both files and cut every child table down to their rows.

    The chosen ids are bounded by ``n`` and broadcast for the semi-joins;
    bureau months are reached through the chosen applicants' bureau
    credits with an ordinary join (a hot applicant may own many credits).
    """
    apps = load_applications(spark, root).drop("is_train")
    chosen = sampling.sample_n(apps, n, seed, "SK_ID_CURR", purpose="cohort")
    ids = F.broadcast(chosen.select("SK_ID_CURR"))
    cut = {t: read_table(spark, root, t).join(ids, "SK_ID_CURR", "left_semi") for t in CHILD_TABLES.values()}
    bureau_ids = cut["bureau"].select("SK_ID_BUREAU").where(F.col("SK_ID_BUREAU").isNotNull())
    cut["bureau_balance"] = read_table(spark, root, "bureau_balance").join(bureau_ids, "SK_ID_BUREAU", "left_semi")
    return chosen, cut


def extract_cohort(spark: SparkSession, root: str, n: int = 20000, seed: int = 42, out: str | None = None) -> DataFrame:
    """Write the cut applicant and child tables; return kept-row counts per chosen applicant."""
    chosen, cut = cut_cohort(spark, root, n, seed)
    out = out or output_dir(spark, "cohort")
    chosen.write.mode("overwrite").parquet(f"{out}/applications.parquet")
    for t, df in cut.items():
        df.write.mode("overwrite").parquet(f"{out}/{t}.parquet")
    ids = spark.read.parquet(f"{out}/applications.parquet").select("SK_ID_CURR")
    result = ids
    for col, t in CHILD_TABLES.items():
        counts = spark.read.parquet(f"{out}/{t}.parquet").groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias(col))
        result = result.join(counts, "SK_ID_CURR", "left")
    owners = spark.read.parquet(f"{out}/bureau.parquet").select("SK_ID_BUREAU", "SK_ID_CURR")
    bb = (
        spark.read.parquet(f"{out}/bureau_balance.parquet").groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("c"))
        .join(owners, "SK_ID_BUREAU").groupBy("SK_ID_CURR").agg(F.sum("c").alias("n_bureau_balance"))
    )
    result = result.join(bb, "SK_ID_CURR", "left")
    cols = ["n_previous", "n_bureau", "n_bureau_balance", "n_pos", "n_installments", "n_card"]
    return result.select("SK_ID_CURR", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ------------------------------------------------------------------ encoding


def factorize(spark: SparkSession, root: str) -> DataFrame:
    """First-appearance codes (by SK_ID_CURR) of the text columns; NULL is -1."""
    df = applicants(spark, root).select("SK_ID_CURR", *TEXT_COLUMNS)
    return encoding.factorize(df, TEXT_COLUMNS, "SK_ID_CURR")


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sorted codes after NULL becomes 'MISSING'."""
    df = applicants(spark, root).select("SK_ID_CURR", *TEXT_COLUMNS)
    return encoding.label_encode(df, TEXT_COLUMNS, "MISSING")


def category_codes(spark: SparkSession, root: str, missing_code: int | None = None) -> DataFrame:
    """Sorted codes of the known values; NULL stays NULL (or ``missing_code``)."""
    df = applicants(spark, root).select("SK_ID_CURR", *TEXT_COLUMNS)
    return encoding.category_codes(df, TEXT_COLUMNS, missing_code)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing amounts and day counts filled with the exact column median over both files."""
    df = applicants(spark, root).select("SK_ID_CURR", *AMOUNT_COLUMNS)
    return encoding.impute_median(df, AMOUNT_COLUMNS)


def impute_constant(spark: SparkSession, root: str, token: str = "__missing__") -> DataFrame:
    """Missing text values filled with ``token``."""
    df = applicants(spark, root).select("SK_ID_CURR", *TEXT_COLUMNS)
    return encoding.impute_constant(df, TEXT_COLUMNS, token)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled amounts centred and divided by their population deviation."""
    df = applicants(spark, root).select("SK_ID_CURR", *AMOUNT_COLUMNS)
    filled = encoding.impute_median(df, AMOUNT_COLUMNS)
    return encoding.standard_scale(filled, AMOUNT_COLUMNS)


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Position of the set indicator per applicant and text column, with the vector length."""
    df = applicants(spark, root)
    return encoding.one_hot_positions(df, TEXT_COLUMNS, "SK_ID_CURR")


ALIGN_EXAMPLE_FEATURES = [
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "EXT_SOURCE_1",
    "EXT_SOURCE_3",
    "CODE_GENDER",
    "NAME_FAMILY_STATUS",
    "APPS_CREDIT_INCOME_RATIO",
    "OWN_CAR_AGE",
]


def align_features_job(spark: SparkSession, root: str) -> DataFrame:
    """application_test shaped to a feature list (statistics fitted on the batch itself)."""
    from lendroll.plans.models import align_features

    batch = read_table(spark, root, "application_test")
    return align_features(batch, ALIGN_EXAMPLE_FEATURES, key="SK_ID_CURR")

"""Model jobs: training, held-out scoring, batch scoring, diagnostics.

Fitted models are saved (MLlib model plus JSON manifest) under the job's
output folder; within one Spark application a model fitted for the same
input folder and settings is reused from its saved copy instead of being
refitted by every job that needs it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.jobs.preparation import AMOUNT_COLUMNS, TEXT_COLUMNS
from lendroll.operators import metrics, sampling
from lendroll.operators.encoding import numeric_columns, string_columns
from lendroll.plans import training, trees
from lendroll.plans.feature_tables import build_full_feature_table
from lendroll.session import checkpoint, output_dir, ship_package, write_once
from lendroll.sources import read_table

_SAVED: dict[tuple, str] = {}


def input_version(spark: SparkSession, root: str) -> tuple:
    """Number, size and latest change of the table files under ``root``; what was built from older ones isn't reused."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root.rstrip('/')}/*.parquet")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())


def _remember(spark: SparkSession, key: tuple, build) -> tuple[training.TrainedModel, str]:
    k = (spark.sparkContext.applicationId, *input_version(spark, key[0]), *key)
    if k in _SAVED:
        path = _SAVED[k]
        return training.TrainedModel.load(spark, path), path
    model = build()
    path = output_dir(spark, "model-" + "-".join(str(x) for x in key[1:]))
    model.save(path)
    _SAVED[k] = path
    return training.TrainedModel.load(spark, path), path


def labelled_applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train").where(F.col("TARGET").isNotNull())


def split_rows(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Labelled rows with ``is_test`` (exact per-class counts), written once to the checkpoint folder."""
    return checkpoint(sampling.stratified_split(df, label, key, 0.2, seed))


# ------------------------------------------------------------------ logistic coefficients


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression (C = 1) of default on the application columns, fitted on every labelled row.

    Returns one coefficient per standardised numeric column and per
    category indicator, plus the intercept.
    """
    df = labelled_applications(spark, root)
    # A tight tolerance: the coefficients themselves are the result.
    model = training.fit(df, "logistic", AMOUNT_COLUMNS, TEXT_COLUMNS, "SK_ID_CURR", "TARGET", tol=1e-10)
    return training.coefficients(model)


# ------------------------------------------------------------------ application-column models


def _app_model(spark: SparkSession, root: str, kind: str, preset: str = "fast"):
    def build():
        split = split_rows(labelled_applications(spark, root), "TARGET", "SK_ID_CURR")
        train = split.where(~F.col("is_test"))
        return training.fit(train, kind, AMOUNT_COLUMNS, TEXT_COLUMNS, "SK_ID_CURR", "TARGET", preset=preset)

    return _remember(spark, (root, kind, preset), build)


def _held_out(spark: SparkSession, root: str, model: training.TrainedModel) -> DataFrame:
    split = split_rows(labelled_applications(spark, root), "TARGET", "SK_ID_CURR")
    test = split.where(F.col("is_test"))
    return model.score(test, keep=["SK_ID_CURR", "TARGET"]).select("SK_ID_CURR", "TARGET", "probability", "predicted")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """200-tree random forest on the application columns; held-out applicants scored."""
    model, _ = _app_model(spark, root, "random_forest")
    return _held_out(spark, root, model)


def train_boosted_trees(spark: SparkSession, root: str, preset: str = "fast") -> DataFrame:
    """Gradient-boosted trees (log loss) on the application columns; held-out applicants scored."""
    model, _ = _app_model(spark, root, "boosted_trees", preset)
    return _held_out(spark, root, model)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean log loss after each boosting round on training and validation rows; best validation round marked.

    MLlib reports its logistic loss as 2 log(1 + exp(-2 y F)) for labels
    y in {-1, 1}; halved, that is the binary cross-entropy of
    p = 1 / (1 + exp(-2F)).
    """
    model, _ = _app_model(spark, root, "boosted_trees", "fast")
    split = split_rows(labelled_applications(spark, root), "TARGET", "SK_ID_CURR")
    rows = []
    for name, part in (("train", split.where(~F.col("is_test"))), ("validation", split.where(F.col("is_test")))):
        data = model.prep.transform(part.withColumn("_label", F.col("TARGET").cast("double")), ["_label"])
        losses = model.model.evaluateEachIteration(data)
        rows += [(name, i + 1, float(v) / 2.0) for i, v in enumerate(losses)]
    curve = spark.createDataFrame(rows, "dataset string, round int, logloss double")
    best = min((r for r in rows if r[0] == "validation"), key=lambda r: (r[2], r[1]))[1]
    return curve.withColumn("is_best", (F.col("dataset") == "validation") & (F.col("round") == best))


def feature_importance(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """Top features of the boosted-tree model by total split gain (gain x node rows), normalised."""
    model, path = _app_model(spark, root, "boosted_trees", "fast")
    gains = trees.feature_gain(trees.node_table(spark, f"{path}/model"), model.prep.names())
    top = gains.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top_n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int").alias("rank"),
        "feature",
        "importance",
    )


# ------------------------------------------------------------------ full-feature base model


_TABLES: dict[tuple, DataFrame] = {}


def full_table(spark: SparkSession, root: str) -> DataFrame:
    """The full feature table, built once per application and read from Parquet by every job after that."""
    k = (spark.sparkContext.applicationId, root, *input_version(spark, root))
    if k not in _TABLES:
        _TABLES[k] = write_once(build_full_feature_table(spark, root), "full-features")
    return _TABLES[k]


def _full_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of the full feature table with ``is_test``; only keys and labels are ranked."""
    table = full_table(spark, root).where(F.col("TARGET").isNotNull())
    marks = split_rows(table.select("SK_ID_CURR", "TARGET"), "TARGET", "SK_ID_CURR").select("SK_ID_CURR", "is_test")
    return table.join(marks, "SK_ID_CURR")


def _base_model(spark: SparkSession, root: str, classifier: str = "logistic"):
    def build():
        table = full_table(spark, root)
        train = _full_split(spark, root).where(~F.col("is_test"))
        numeric = numeric_columns(table, exclude=["SK_ID_CURR", "TARGET"], kinds=("double", "float", "integer", "long"))
        text = string_columns(table)
        return training.fit(train, classifier, numeric, text, "SK_ID_CURR", "TARGET")

    return _remember(spark, (root, "base", classifier), build)


def train_base_model(spark: SparkSession, root: str, classifier: str = "logistic", out: str | None = None) -> DataFrame:
    """Default classifier on the full feature table; held-out applicants scored, metrics written."""
    model, path = _base_model(spark, root, classifier)
    scored = model.score(_full_split(spark, root).where(F.col("is_test")), keep=["SK_ID_CURR", "TARGET"])
    scored = checkpoint(scored.select("SK_ID_CURR", "TARGET", "probability", "predicted"))
    out = out or f"{path}/evaluation"
    metrics.binary_metrics(scored, "TARGET", "probability").write.mode("overwrite").json(f"{out}/metrics")
    metrics.classification_report(scored, "TARGET", "probability").write.mode("overwrite").json(f"{out}/report")
    metrics.confusion_matrix(scored, "TARGET", "probability").write.mode("overwrite").json(f"{out}/confusion")
    return scored


def align_to_model(batch: DataFrame, model: training.TrainedModel) -> DataFrame:
    """Add the model's features that a batch lacks as 0 (its own fills cover gaps and unseen values)."""
    absent = [c for c in model.features if c not in batch.columns]
    return batch.withColumns({c: F.lit("0" if c in model.prep.text else 0.0) for c in absent}) if absent else batch


def batch_score(spark: SparkSession, root: str, kind: str = "boosted_trees", model_path: str | None = None) -> DataFrame:
    """application_test scored by the model saved in ``model_path``, or by this application's ``kind``: probability, log-odds, class."""
    model = training.TrainedModel.load(spark, model_path) if model_path else _app_model(spark, root, kind)[0]
    batch = align_to_model(read_table(spark, root, "application_test"), model)
    return model.score(batch, keep=["SK_ID_CURR"]).select("SK_ID_CURR", "probability", "margin", "predicted")


def validate_holdout_models(
    spark: SparkSession, root: str, names: tuple[str, ...] = ("base_logistic", "random_forest", "boosted_trees"),
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """AUC of each model on one common labelled holdout sample (20,000 rows, seed 42).

    ``paths`` says where a named model was saved; the others are those of this application.
    """
    sample = sampling.sample_n(read_table(spark, root, "application_train"), 20000, 42, "SK_ID_CURR")
    rows = checkpoint(sample.where(F.col("TARGET").isNotNull()))
    parts = []
    for name in names:
        if name in (paths or {}):
            model = training.TrainedModel.load(spark, paths[name])
        else:
            model = _base_model(spark, root)[0] if name == "base_logistic" else _app_model(spark, root, name)[0]
        scored = model.score(align_to_model(rows, model), keep=["SK_ID_CURR", "TARGET"])
        auc = metrics.roc_auc(scored, "TARGET", "probability")
        parts.append(auc.select(F.lit(name).alias("model"), (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ attribution


TASKS_PER_CORE = 2


def attribution_table(spark: SparkSession, model: training.TrainedModel, path: str, batch: DataFrame) -> DataFrame:
    """Long ``(key, feature, value, contribution)`` Tree SHAP rows, plus one ``'(base)'`` row per key.

    The explainer (fixed size for a given model) is shipped to the tasks
    with the function; rows are explained per Arrow batch with NumPy.
    Every row meets every leaf, so the rows are spread over all cores, even
    those of a small file that Spark reads in one task.
    """
    import pandas as pd

    from lendroll.operators.attribution import TreeExplainer

    ship_package(spark)
    explainer = TreeExplainer(trees.Forest.load(spark, f"{path}/model"), scale=2.0)
    names = model.prep.names()
    key = model.key
    x = batch.selectExpr(f"`{key}`", *model.prep.exprs()).repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    cols = [f"_f{i}" for i in range(len(names))]

    def explain(batches):
        for pdf in batches:
            X = pdf[cols].to_numpy(dtype=float)
            phi = explainer.contributions(X)
            n, k = X.shape
            ids = pdf[key].to_numpy()
            yield pd.DataFrame(
                {
                    key: np.concatenate([np.repeat(ids, k), ids]),
                    "feature": np.concatenate([np.tile(np.array(names, dtype=object), n), np.full(n, "(base)", dtype=object)]),
                    "value": np.concatenate([X.reshape(-1), np.full(n, np.nan)]),
                    "contribution": np.concatenate([phi.reshape(-1), np.full(n, explainer.base)]),
                }
            )

    out = x.mapInPandas(explain, f"`{key}` bigint, feature string, value double, contribution double")
    return out.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def attribution_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every application_test applicant's per-feature contributions to the boosted-tree margin."""
    model, path = _app_model(spark, root, "boosted_trees", "fast")
    batch = align_to_model(read_table(spark, root, "application_test"), model)
    return attribution_table(spark, model, path, batch)


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute contribution over all of application_test."""
    from pyspark.sql import Window

    rows = attribution_rows(spark, root).where(F.col("feature") != "(base)")
    per = rows.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_contribution")

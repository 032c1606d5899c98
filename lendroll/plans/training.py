"""Model training and scoring with MLlib.

A :class:`Preprocessor` holds statistics fitted on training rows only --
medians, means and population deviations, category lists -- and applies
them row by row, so a row's features (and therefore its score) never depend
on the other rows of a batch.  Numeric columns are one SQL projection; the
indicators of a text column are one sparse vector, however many values it
has.  Both are assembled into a vector for an MLlib classifier.  A :class:`TrainedModel`
saves the MLlib model with a JSON manifest (kind, ordered input features,
preprocessing state) and reloads to identical scores.

Iterative fits read assembled training rows that were written once: every
iteration is a job, and each of its tasks carries the plan of what it reads.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.functions import q
from lendroll.operators import encoding
from lendroll.plans.logistic import MOST_INPUTS, fit_newton
from lendroll.session import write_once

MISSING_TOKEN = "__missing__"

# Classifier presets.
LOGISTIC_MAX_ITER = 2000
FOREST_TREES = 200
FOREST_DEPTH = 8
BOOSTED_PRESETS = {
    "fast": {"maxIter": 200, "maxDepth": 5, "stepSize": 0.1},
    "deep": {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3},
}


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({float(v)!r} AS DOUBLE)"


@dataclass
class Preprocessor:
    """Fitted preprocessing of numeric and text input columns.

    ``mode='onehot'``: numeric columns take the training median then are
    standardised (population deviation; constants become 0); text columns
    take ``MISSING_TOKEN`` then one indicator per training category (none
    dropped; an unseen value sets none).  ``mode='codes'``: numeric columns
    take the training median; text columns become sorted category codes
    (NULL -1, unseen -2) -- the layout for tree models.
    """

    numeric: list[str]
    text: list[str]
    mode: str = "onehot"
    medians: dict[str, float] = field(default_factory=dict)
    scales: dict[str, list[float]] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, numeric: Sequence[str], text: Sequence[str], mode: str = "onehot") -> Preprocessor:
        numeric, text = list(numeric), list(text)
        medians = encoding.fit_medians(df, numeric)
        scales = {c: list(v) for c, v in encoding.fit_filled_scales(df, numeric, medians).items()} if mode == "onehot" else {}
        source = encoding.impute_constant(df, text, MISSING_TOKEN) if mode == "onehot" else df
        return cls(numeric, text, mode, medians, scales, encoding.fit_sorted(source, text))

    def names(self) -> list[str]:
        """Names of the model inputs, in vector order (``COLUMN=value`` for indicators)."""
        out = list(self.numeric)
        for c in self.text:
            out += [f"{c}={v}" for v in self.categories[c]] if self.mode == "onehot" else [c]
        return out

    def exprs(self) -> list[str]:
        """SQL texts of the inputs that are single numbers, in vector order, named ``_f0``, ``_f1``, ...

        These are all inputs of a tree model, and the numeric ones of a model
        with indicators, whose text columns follow as sparse vectors.
        """
        out = []
        for c in self.numeric:
            x = f"CAST({q(c)} AS DOUBLE)"
            x = f"(CASE WHEN isnan({x}) OR abs({x}) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {x} END)"
            filled = f"coalesce({x}, {_lit(self.medians.get(c, 0.0))})"
            if self.mode == "onehot":
                m, s = self.scales.get(c, [0.0, 0.0])
                filled = "CAST(0 AS DOUBLE)" if not s else f"(({filled}) - {_lit(m)}) / {_lit(s)}"
            out.append(filled)
        for c in self.text if self.mode == "codes" else []:
            cats = self.categories[c]
            if cats:
                pairs = ", ".join(f"{_lit(k)}, {i}" for i, k in enumerate(cats))
                code = f"coalesce(try_element_at(map({pairs}), {q(c)}), -2)"
            else:
                code = "-2"
            out.append(f"CAST(CASE WHEN {q(c)} IS NULL THEN -1 ELSE {code} END AS DOUBLE)")
        return [f"{e} AS _f{i}" for i, e in enumerate(out)]

    @property
    def indicated(self) -> list[str]:
        """Text columns that become indicators."""
        return [c for c in self.text if self.categories[c]] if self.mode == "onehot" else []

    @cached_property
    def indicators(self) -> OneHotEncoderModel:
        """From the codes ``_t0``, ``_t1``, ... to one sparse vector each; the code after the last category sets none."""
        sizes = [tuple(float(len(self.categories[c])) for c in self.indicated)]
        names = [f"_t{i}" for i in range(len(self.indicated))]
        largest = SparkSession.getActiveSession().createDataFrame(sizes, ", ".join(f"{n} double" for n in names))
        return OneHotEncoder(inputCols=names, outputCols=[f"_v{i}" for i in range(len(names))], dropLast=True).fit(largest)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus a ``features`` vector."""
        numbers, text = self.exprs(), self.indicated
        fills = [f"coalesce({q(c)}, {_lit(MISSING_TOKEN)}) AS _t{i}" for i, c in enumerate(text)]
        # The numbers become one column first, so the steps after it handle few columns.
        rows = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(numbers))], outputCol="_numbers").transform(
            df.selectExpr(*[q(k) for k in keep], *numbers, *fills)
        ).select(*[q(k) for k in keep], "_numbers", *[f"_t{i}" for i in range(len(text))])
        if text:
            codes = encoding.saved_codes(df.sparkSession, {f"_t{i}": self.categories[c] for i, c in enumerate(text)})
            for i, c in enumerate(text):
                rows = encoding.apply_codes(rows, codes, [f"_t{i}"], unseen_code=len(self.categories[c]), cast="double")
            rows = self.indicators.transform(rows)
            vectors = VectorAssembler(inputCols=["_numbers", *[f"_v{i}" for i in range(len(text))]], outputCol="features")
            rows = vectors.transform(rows)
        # The names of all categories would travel with the column's metadata.
        features = F.col("features" if text else "_numbers").alias("features", metadata={})
        return rows.select(*[F.col(q(k)) for k in keep], features)

    def to_json(self) -> dict:
        return {
            "numeric": self.numeric, "text": self.text, "mode": self.mode,
            "medians": self.medians, "scales": self.scales, "categories": self.categories,
        }

    @classmethod
    def from_json(cls, d: dict) -> Preprocessor:
        return cls(d["numeric"], d["text"], d["mode"], d["medians"], d["scales"], d["categories"])


_MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}


@dataclass
class TrainedModel:
    """A fitted classifier with its preprocessing and ordered input feature list."""

    kind: str
    key: str
    label: str
    prep: Preprocessor
    model: object
    info: dict = field(default_factory=dict)
    order: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        """Input columns in the order of the training table."""
        return self.order or (self.prep.numeric + self.prep.text)

    def score(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """``keep`` columns (default: key) plus ``probability``, ``margin`` and ``predicted``."""
        keep = [self.key] if keep is None else list(keep)
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            df = df.withColumns({c: F.lit(None).cast("double") for c in missing})
        x = self.prep.transform(df, keep)
        out = self.model.transform(x)
        prob = vector_to_array("probability")[1]
        raw = vector_to_array("rawPrediction")
        # Log-odds; MLlib's boosted trees give half of them, and a forest has none.
        margin = {"logistic": raw[1], "boosted_trees": 2 * raw[1]}.get(self.kind, F.lit(None))
        return out.select(
            *[F.col(q(k)) for k in keep],
            prob.alias("probability"),
            margin.cast("double").alias("margin"),
            F.when(prob >= 0.5, 1).otherwise(0).alias("predicted"),
        )

    def manifest(self) -> dict:
        return {
            "kind": self.kind, "key": self.key, "label": self.label, "features": self.features,
            "inputs": self.prep.names(), "preprocessing": self.prep.to_json(), "info": self.info,
        }

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(self.manifest()),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        m = json.loads(spark.read.text(f"{path}/manifest").first()["value"])
        model = _MODEL_CLASSES[m["kind"]].load(f"{path}/model")
        return cls(
            m["kind"], m["key"], m["label"], Preprocessor.from_json(m["preprocessing"]), model, m.get("info", {}),
            m.get("features", []),
        )


def _estimator(kind: str, n_rows: int, preset: str = "fast", seed: int = 42, **overrides):
    if kind == "logistic":
        params = dict(
            maxIter=LOGISTIC_MAX_ITER, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, tol=1e-6,
        )
        params.update(overrides)
        return LogisticRegression(featuresCol="features", labelCol="_label", **params)
    if kind == "random_forest":
        params = dict(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt", seed=seed)
        params.update(overrides)
        return RandomForestClassifier(featuresCol="features", labelCol="_label", **params)
    if kind == "boosted_trees":
        params = dict(BOOSTED_PRESETS[preset], lossType="logistic", seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol="features", labelCol="_label", **params)
    raise ValueError(f"unknown model kind {kind!r}")


def fit(
    train: DataFrame,
    kind: str,
    numeric: Sequence[str],
    text: Sequence[str],
    key: str,
    label: str,
    preset: str = "fast",
    seed: int = 42,
    **overrides,
) -> TrainedModel:
    """Fit preprocessing and a classifier on ``train`` (rows with a known label)."""
    mode = "onehot" if kind == "logistic" else "codes"
    inputs = [F.col(q(c)) for c in dict.fromkeys([*numeric, *text])]
    rows = write_once(train.select(F.col(q(label)).cast("double").alias("_label"), *inputs), "training-rows")
    prep = Preprocessor.fit(rows, numeric, text, mode)
    data = write_once(prep.transform(rows, ["_label"]), "training-vectors")
    n, zeros, ones = data.agg(F.count(F.lit(1)), F.count_if(F.col("_label") == 0), F.count_if(F.col("_label") == 1)).first()
    # With very many inputs or one class, and for settings of its own, MLlib's first-order solver fits the same model.
    if kind == "logistic" and len(prep.names()) <= MOST_INPUTS and zeros and ones and zeros + ones == n and set(overrides) <= {"tol"}:
        model = fit_newton(data, len(prep.names()), **overrides)
    else:
        model = _estimator(kind, n, preset, seed, **overrides).fit(data)
    info = {"n_train": n, "preset": preset if kind == "boosted_trees" else None}
    if kind == "random_forest":
        info["max_depth"] = model.getOrDefault("maxDepth")
    wanted = set(numeric) | set(text)
    order = [c for c in train.columns if c in wanted]
    return TrainedModel(kind, key, label, prep, model, info, order)


def coefficients(model: TrainedModel) -> DataFrame:
    """``(feature, coefficient)`` of a logistic model, plus ``'(intercept)'``."""
    spark = SparkSession.getActiveSession()
    lr = model.model
    rows = list(zip(model.prep.names(), [float(x) for x in lr.coefficients.toArray()]))
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")

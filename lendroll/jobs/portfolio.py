"""Scoring a portfolio that arrives as a CSV file, with a model saved earlier; nothing is fitted here."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.jobs.models import align_to_model
from lendroll.jobs.stacking import STATEMENT_LABEL, score_with_stack
from lendroll.operators.scoring import portfolio_summary, risk_band
from lendroll.plans.row_features import statement_features
from lendroll.plans.training import TrainedModel
from lendroll.session import output_dir, write_once
from lendroll.sources import read_csv, write_csv
from lendroll.sources.schemas import TABLE_SCHEMAS
from lendroll.sources.tables import spark_schema

KEY = "SK_ID_CURR"


def read_batch(spark: SparkSession, path: str, text: Collection[str]) -> DataFrame:
    """A CSV file with header, in any column order: the key, the columns in ``text`` as strings, all others as numbers."""
    names = spark.read.options(header=True, escape='"', multiLine=True).csv(path).columns
    kind = lambda c: "bigint" if c == KEY else "string" if c in text else "double"
    return read_csv(spark, path, spark_schema([(c, kind(c)) for c in names]))


def banded(spark: SparkSession, scores: DataFrame, key: str, out: str | None) -> DataFrame:
    """The scores with their risk bands, written under ``out`` as CSV with header, beside the portfolio summary (JSON)."""
    scored = write_once(scores.select(key, "probability", "predicted", risk_band(F.col("probability")).alias("risk_band")), "scored-portfolio")
    out = out or output_dir(spark, "portfolio")
    portfolio_summary(scored).write.mode("overwrite").json(f"{out}/summary")
    write_csv(scored, f"{out}/scored")
    return scored


def score_cardholders(spark: SparkSession, batch: str, model_path: str, out: str | None = None) -> DataFrame:
    """``ID``, ``probability``, ``predicted``, ``risk_band`` of every card statement in the CSV file ``batch``.

    ``model_path`` holds a saved statement model.  Columns may come in any
    order, others are ignored, and gaps take the medians saved with the model,
    so a score depends on its own row alone.  The portfolio summary (JSON) and
    the scored rows (CSV with header) are written under ``out``.
    """
    kinds = {c: t for c, t in TABLE_SCHEMAS["card_statements"] if c != STATEMENT_LABEL}
    names = spark.read.options(header=True, escape='"', multiLine=True).csv(batch).columns
    rows = read_csv(spark, batch, spark_schema([(c, kinds.get(c, "string")) for c in names])).select(*kinds)
    scores = TrainedModel.load(spark, model_path).score(statement_features(rows, keep_changes=True), keep=["ID"])
    return banded(spark, scores, "ID", out)


def score_portfolio(spark: SparkSession, batch: str, model_path: str, out: str | None = None) -> DataFrame:
    """``SK_ID_CURR``, ``probability``, ``predicted``, ``risk_band`` of every row of the CSV file ``batch``.

    ``model_path`` holds a single or a stacked model.  Features that the file
    lacks are 0, its other columns are ignored, and gaps take the fill values
    saved with the model.  The portfolio summary (JSON) and the scored rows
    (CSV with header) are written under ``out``.
    """
    stacked = "kind" not in json.loads(spark.read.text(f"{model_path}/manifest").first()["value"])
    parts = [f"{model_path}/{p}" for p in ("traditional", "behavioural")] if stacked else [model_path]
    models = [TrainedModel.load(spark, p) for p in parts]
    rows = read_batch(spark, batch, {c for m in models for c in m.prep.text})
    for m in models:
        rows = align_to_model(rows, m)
    scores = score_with_stack(spark, model_path, rows) if stacked else models[0].score(rows, keep=[KEY])
    return banded(spark, scores, KEY, out)

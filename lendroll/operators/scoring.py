"""Turning probabilities into decisions and portfolio summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendroll.functions import row_mean

# Risk bands: below LOW_CUT is Low, below HIGH_CUT Medium, else High (exactly 0.6 is High).
LOW_CUT = 0.3
HIGH_CUT = 0.6
CLASS_CUT = 0.5

# Recommended action per band.
BAND_ACTIONS = {
    "Low": "approve",
    "Medium": "approve and monitor",
    "High": "deny or ask for collateral",
}


def predicted_class(p: Column, cut: float = CLASS_CUT) -> Column:
    """1 when p >= cut, 0 otherwise, NULL when p is NULL."""
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p >= cut, F.lit(1)).otherwise(F.lit(0))


def risk_band(p: Column) -> Column:
    """'Low' (p < 0.3), 'Medium' (0.3 <= p < 0.6), 'High' (p >= 0.6); NULL stays NULL."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < LOW_CUT, "Low")
        .when(p < HIGH_CUT, "Medium")
        .otherwise("High")
    )


def external_score_probability(df: DataFrame) -> Column:
    """Stand-in default probability: 1 - mean of the non-NULL external scores (NULL if none)."""
    return F.expr(f"1 - {row_mean(['EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3'])}")


def with_bands(df: DataFrame, probability: str = "probability") -> DataFrame:
    p = F.col(probability)
    return df.withColumn("predicted", predicted_class(p)).withColumn("risk_band", risk_band(p))


def portfolio_summary(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """One row: totals, predicted defaults and non-defaults, mean probability (percent), band counts."""
    p = F.col(probability)
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count(p).cast("bigint").alias("n_scored"),
        F.count_if(p >= CLASS_CUT).cast("bigint").alias("predicted_defaults"),
        F.count_if(p < CLASS_CUT).cast("bigint").alias("predicted_non_defaults"),
        (F.avg(p) * 100.0).alias("mean_probability_pct"),
        F.count_if(p < LOW_CUT).cast("bigint").alias("n_low"),
        F.count_if((p >= LOW_CUT) & (p < HIGH_CUT)).cast("bigint").alias("n_medium"),
        F.count_if(p >= HIGH_CUT).cast("bigint").alias("n_high"),
    )


def weighted_blend(t: Column, b: Column, w_t: float = 0.6, w_b: float = 0.4) -> Column:
    """0.6 t + 0.4 b (NULL if either is NULL)."""
    return F.lit(w_t) * t + F.lit(w_b) * b

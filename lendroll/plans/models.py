"""Feature alignment for scoring: shape any batch to a model's feature list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendroll.functions import finite, q
from lendroll.operators import encoding


@dataclass
class Alignment:
    """Fitted alignment state: the ordered feature list, the code table of its text columns, and fill values."""

    features: list[str]
    codes: DataFrame
    fills: dict[str, float] = field(default_factory=dict)
    missing_code: int | None = None


def _encoded(batch: DataFrame, features: Sequence[str], key: str, codes: DataFrame, missing_code: int | None) -> DataFrame:
    text = [c for c in encoding.string_columns(batch) if c in features]
    coded = encoding.apply_codes(batch, codes, text, missing_code=missing_code)
    cols = [F.col(q(key))]
    for f in features:
        if f in batch.columns:
            cols.append(F.expr(finite(f"CAST({q(f)} AS DOUBLE)")).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return coded.select(*cols)


def fit_alignment(batch: DataFrame, features: Sequence[str], key: str, missing_code: int | None = None) -> Alignment:
    """Fit text codes (sorted) and median fills on ``batch``."""
    features = list(features)
    codes = encoding.sorted_codes(batch, [c for c in encoding.string_columns(batch) if c in features])
    fills = encoding.fit_medians(_encoded(batch, features, key, codes, missing_code), features)
    return Alignment(features, codes, fills, missing_code)


def align_features(
    batch: DataFrame,
    features: Sequence[str],
    key: str = "SK_ID_CURR",
    state: Alignment | None = None,
    missing_code: int | None = None,
) -> DataFrame:
    """Encode text, add absent features as 0, keep the list's columns in order as doubles,
    turn infinities and NaN into NULL, and fill NULL with the column median (0 if none).

    Without ``state`` the codes and medians are fitted on ``batch``; with a
    saved state the result for each row is independent of the batch.
    """
    state = state or fit_alignment(batch, features, key, missing_code)
    shaped = _encoded(batch, state.features, key, state.codes, state.missing_code)
    return shaped.select(
        F.col(q(key)),
        *[F.coalesce(F.col(q(f)), F.lit(float(state.fills.get(f, 0.0)))).alias(f) for f in state.features],
    )

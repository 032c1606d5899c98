"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    """Folder of one scale factor (``sf0.01``), or of the odd-rows copy (``odd``)."""
    return os.path.join(DATA_ROOT, name)


TABLES = [
    "application_train",
    "application_test",
    "previous_application",
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
    "card_statements",
]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same_value(a, b, rel: float = 1e-7, abs_: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-7):
    """Same columns (by name), same rows (as a multiset when no key), values within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = key or cols
    g = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (x, y) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if not same_value(x, y, rel=rel):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]


def spark_pdf(df) -> pd.DataFrame:
    """Collect a (small, test-sized) Spark result as pandas with object columns preserved."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)

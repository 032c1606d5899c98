"""Numeric steps of the text scoring model."""

import numpy as np
import pytest

from lendroll.llm.scoring import run_sums


@pytest.mark.parametrize("width", [32, 33])
def test_sums_of_runs(width):
    """Runs of one row and of several, at either end."""
    rng = np.random.default_rng(1)
    rows, owner = rng.normal(size=(40, width)).astype(np.float32), rng.integers(0, 25, 40)
    order = np.argsort(owner, kind="stable")
    first = np.append(0, np.flatnonzero(np.diff(owner[order])) + 1)
    want = [rows[owner == o].sum(axis=0) for o in np.unique(owner)]
    np.testing.assert_allclose(run_sums(rows, order, first), want, atol=1e-5)
    alone = np.arange(40)
    np.testing.assert_array_equal(run_sums(rows, alone[::-1], alone), rows[::-1])

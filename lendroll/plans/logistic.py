"""Logistic regression in few passes over the rows, by Newton's method.

First-order methods need hundreds of passes when many inputs are correlated.
A Newton step needs one, and some ten steps reach the optimum.  Each Spark
task sums up its rows' part of the loss, its slope and its curvature with
NumPy; these sums, whose size depends on the number of inputs alone, are
added in a tree.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many inputs the curvature, one number per pair of them, is small enough for every task.
MOST_INPUTS = 1500
MOST_STEPS = 100
SLICE = 2048


def _sums(data: DataFrame, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss over ``data`` (``features`` vector, ``_label`` 0 or 1) at ``point``, with its slope and curvature.

    The last number of ``point`` is the intercept.
    """
    k, size = len(point), SLICE

    def summed(batches):
        import pyarrow as pa

        loss, slope, curve = 0.0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            cells = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, k - 1)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for i in range(0, len(labels), size):
                y = labels[i : i + size]
                x = np.column_stack([cells[i : i + size], np.ones(len(y))])
                z = x @ point
                p = np.exp(-np.logaddexp(0, -z))
                loss += float(np.sum(np.logaddexp(0, z) - y * z))
                slope += x.T @ (p - y)
                curve += x.T @ (x * (p * (1 - p))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[loss], slope, curve.ravel()]).tobytes()], pa.binary())], ["sums"])

    rows = data.select(vector_to_array("features").alias("x"), F.col("_label").cast("double").alias("y"))
    total = rows.mapInArrow(summed, "sums binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(lambda a, b: a + b)
    return float(total[0]), total[1 : k + 1], total[k + 1 :].reshape(k, k)


def fit_newton(data: DataFrame, inputs: int, tol: float = 1e-6) -> LogisticRegressionModel:
    """The model that minimises half the squared coefficients plus the summed logistic loss; the intercept is free.

    Both labels must occur.  Steps end when the next one would change no
    coefficient by more than ``tol``; that step is still taken.
    """
    penalty = np.append(np.ones(inputs), 0.0)

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _sums(data, point)
        return loss + 0.5 * float(penalty @ point**2), slope + penalty * point, curve + np.diag(penalty)

    point = np.zeros(inputs + 1)
    value, slope, curve = at(point)
    for _ in range(MOST_STEPS):
        step = np.linalg.lstsq(curve, -slope, rcond=None)[0]
        if np.abs(step).max() <= tol:
            point = point + step
            break
        share = 1.0
        while True:
            tried = at(point + share * step)
            # Sums over many rows agree to some ten digits.
            if tried[0] <= value + 1e-10 * abs(value) or share < 1e-6:
                break
            share /= 2
        point, (value, slope, curve) = point + share * step, tried
    name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    made = JavaWrapper._new_java_obj(name, "logistic_newton", Vectors.dense(point[:-1]), float(point[-1]))
    return LogisticRegressionModel(made)

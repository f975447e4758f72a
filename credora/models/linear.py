"""L2-regularised weighted logistic regression solved by Newton's method.

The objective is ``||b||^2 / 2 + C * sum_i w_i (log(1 + e^f_i) - y_i f_i)``
with ``f_i = b_0 + b . x_i`` and an unpenalised intercept. Each iteration is
one pass that adds up the gradient and the Hessian in every partition -- (d+1) +
(d+1)^2 sums, independent of the row count -- and the driver solves the
small linear system. Convergence is quadratic, so a handful of passes reach
the unique optimum to machine precision.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sums(beta: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gradient and Hessian of the weighted loss over the rows of a partition, end to end in one row."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(beta)
        total = np.zeros(d + d * d)
        for batch in batches:
            y, w, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack([np.ones(len(y)), *columns])
            with np.errstate(over="ignore"):
                p = 1 / (1 + np.exp(-(x @ beta)))
            total += np.concatenate([x.T @ (w * (p - y)), (x.T @ (x * (w * p * (1 - p))[:, None])).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    return add


def newton_logistic(df: DataFrame, features: Sequence[str], label: str, weight: str | None, c: float = 1.0,
                    max_iter: int = 50, tol: float = 1e-12) -> np.ndarray:
    """Coefficients ``[intercept, b_1, ..., b_d]`` at the optimum. Rows with a null take no part."""
    names = [label, *([weight] if weight else []), *features]
    known = df.filter(reduce(and_, (F.col(n).isNotNull() for n in names)))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = known.select(F.col(label).cast("double").alias("_y"), w.alias("_w"),
                        *(F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features))).cache()
    d = len(features) + 1
    beta, reg = np.zeros(d), np.diag([0.0] + [1.0] * (d - 1))
    for _ in range(max_iter):
        parts = data.mapInArrow(_sums(beta), "sums array<double>").collect()
        total = c * np.sum([r["sums"] for r in parts] or [np.zeros(d + d * d)], axis=0)
        step = np.linalg.solve(total[d:].reshape(d, d) + reg, total[:d] + reg @ beta)
        beta = beta - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta))):
            break
    data.unpersist()
    return beta


def newton_logistic_batch(df: DataFrame, features: Sequence[str], label: str, weight: str | None,
                          fits: Sequence[tuple], max_iter: int = 50, tol: float = 1e-12) -> list[np.ndarray]:
    """Many independent fits at once: ``fits`` holds (row condition, C) pairs,
    e.g. one per (candidate, fold). Each row is tagged with the fits it
    belongs to, and every Newton step is one aggregate grouped by fit, so k
    folds x G candidates cost the passes of a single fit."""
    feats = list(features)
    d = len(feats) + 1
    g_ids = F.array_compact(F.array(*[F.when(cond, F.lit(g)) for g, (cond, _) in enumerate(fits)]))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = df.select(
        *[F.col(f).cast("double").alias(f"_x{i + 1}") for i, f in enumerate(feats)],
        w.alias("_w"), F.col(label).cast("double").alias("_y"), F.explode(g_ids).alias("_g"),
    ).withColumn("_x0", F.lit(1.0)).cache()
    cols = [F.col(f"_x{i}") for i in range(d)]
    pairs = [(j, k) for j in range(d) for k in range(j, d)]
    betas = np.zeros((len(fits), d))
    open_fits = set(range(len(fits)))
    reg = np.eye(d)
    reg[0, 0] = 0.0
    for _ in range(max_iter):
        if not open_fits:
            break
        coef = F.element_at(F.array(*[F.array(*[F.lit(float(b)) for b in row]) for row in betas]), F.col("_g") + 1)
        f = sum((coef.getItem(j) * cols[j] for j in range(d)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-f))
        r = F.col("_w") * (p - F.col("_y"))
        s = F.col("_w") * p * (F.lit(1.0) - p)
        rows = data.filter(F.col("_g").isin(*sorted(open_fits))).groupBy("_g").agg(
            *[F.sum(r * x).alias(f"g{j}") for j, x in enumerate(cols)],
            *[F.sum(s * cols[j] * cols[k]).alias(f"h{j}_{k}") for j, k in pairs],
        ).collect()
        for row in rows:
            g = row["_g"]
            c = fits[g][1]
            grad = c * np.array([row[f"g{j}"] for j in range(d)]) + reg @ betas[g]
            hess = np.zeros((d, d))
            for j, k in pairs:
                hess[j, k] = hess[k, j] = c * row[f"h{j}_{k}"]
            step = np.linalg.solve(hess + reg, grad)
            betas[g] = betas[g] - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(betas[g]))):
                open_fits.discard(g)
    data.unpersist()
    return [betas[g] for g in range(len(fits))]


class NewtonLogisticRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator wrapper of :func:`newton_logistic` (exact optimum)."""

    featuresCols = Param(Params._dummy(), "featuresCols", "input columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weights, empty for none", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCols=None, labelCol="label", weightCol="", C=1.0):
        super().__init__()
        self._setDefault(weightCol="", C=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LogisticModel":
        feats = self.getOrDefault(self.featuresCols)
        beta = newton_logistic(dataset, feats, self.getOrDefault(self.labelCol),
                               self.getOrDefault(self.weightCol) or None, self.getOrDefault(self.C))
        return LogisticModel(featuresCols=feats, coefficients=json.dumps([float(b) for b in beta]))


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """``p1 = 1 / (1 + exp(-(b0 + b . x)))`` as one column expression."""

    featuresCols = Param(Params._dummy(), "featuresCols", "input columns", TypeConverters.toListString)
    coefficients = Param(Params._dummy(), "coefficients", "[intercept, b1, ...] (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCols=None, coefficients="[]"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        beta = json.loads(self.getOrDefault(self.coefficients))
        f = F.lit(beta[0])
        for b, c in zip(beta[1:], self.getOrDefault(self.featuresCols)):
            f = f + F.lit(b) * F.col(c).cast("double")
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-f))
        return dataset.withColumn("p1", p1).withColumn("prediction", (F.col("p1") > 0.5).cast("int"))

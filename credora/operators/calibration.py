"""Calibration: the default rate that belongs to each predicted probability.

The calibrated value is the isotonic least-squares fit of the labels: it never
falls as the probability rises, and no other such function is closer to the
labels. Neighbouring probabilities whose default rates fall are pooled until
none does. Pooling may be done piecewise, so each task first pools its own range
of probabilities, and one task per model then pools what is left: at most about
n^(2/3) pools of n rows, since each pool has a default rate of its own and
different rates need ever larger pools.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credora.operators.metrics import GROUP
from credora.session import shared_dir

# Python workers need not have this package installed: the functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pool(positives: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For values in ascending order, the index of the first value of the pool
    that each one ends up in. Shares are compared as whole numbers, exactly."""
    starts: list[int] = []
    pos: list[int] = []
    size: list[int] = []
    for i, (p, n) in enumerate(zip(positives.tolist(), rows.tolist())):
        start = i
        while pos and pos[-1] * n >= p * size[-1]:
            p, n, start = p + pos.pop(), n + size.pop(), starts.pop()
        starts.append(start)
        pos.append(p)
        size.append(n)
    lengths = np.diff([*starts, len(rows)])
    return np.repeat(np.asarray(starts, dtype=np.int64), lengths)


def _pool_range(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool the sorted values of one task, each model on its own."""
    held = [p for p in parts if len(p)]
    if not held:
        return
    for _, model in pd.concat(held).groupby(GROUP, sort=False):
        first = pool(model["positives"].to_numpy(), model["row_count"].to_numpy())
        yield model.assign(pool=model["probability"].to_numpy()[first])


def _pool_model(pools: pd.DataFrame) -> pd.DataFrame:
    pools = pools.sort_values("pool")
    pos, rows = pools["positives"].to_numpy(), pools["row_count"].to_numpy()
    first = pool(pos, rows)
    together = pd.DataFrame({"p": pos, "n": rows}).groupby(first).transform("sum")
    return pools[[*GROUP, "pool"]].assign(calibrated=(together["p"] / together["n"]).to_numpy())


def calibrate(scores: DataFrame) -> DataFrame:
    """One row per model and distinct probability: its rows, their default rate
    and the calibrated default probability. Rows without a probability are left
    out, and so are models that give none.

    The pools of each range are written to the shared checkpoint folder: a second
    run could cut the ranges elsewhere, and its pools would not fit.
    """
    shared_dir(scores.sparkSession)
    p = F.col("probability")
    values = scores.filter(p.isNotNull() & ~F.isnan(p)).groupBy(*GROUP, "probability").agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count(F.lit(1)).alias("row_count"))
    order = [*GROUP, "probability"]
    ranges = values.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = "feature_set int, model string, probability double, positives long, row_count long"
    pooled = ranges.mapInPandas(_pool_range, f"{kind}, pool double").checkpoint()
    pools = pooled.groupBy(*GROUP, "pool").agg(F.sum("positives").alias("positives"), F.sum("row_count").alias("row_count"))
    fitted = pools.groupBy(*GROUP).applyInPandas(_pool_model, "feature_set int, model string, pool double, calibrated double")
    return pooled.join(fitted, [*GROUP, "pool"]).select(
        *order, "row_count", (F.col("positives") / F.col("row_count")).alias("default_rate"), "calibrated")

"""Cross-validation of many candidates at once, as Spark tasks.

Candidates that differ only in how far one fit is taken share that fit: a long boosting
run or forest is scored after each wanted number of trees, and one deep tree answers
for every depth limit, split size and pruning strength; one neighbour search answers for
every number of neighbours. Each task runs one such fit on one fold, over a sample of
bounded size that all tasks read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora.models import boosting as B
from credora.models import families as FA
from credora.models import trees as T

TUNING_ROWS = 100_000
MAX_BINS = 64
# How each family weights the classes: balanced, by a positive-class weight, by a parameter, or not.
WEIGHTING = {
    "logistic_regression": "balanced", "decision_tree": "param", "random_forest": "balanced",
    "gradient_boosting": None, "regularized_boosting": "positive", "leafwise_boosting": "balanced",
    "nearest_neighbours": None,
}
TREE_LIMITS = {"max_depth": 0, "min_samples_split": 2, "ccp_alpha": 0.0}


def weighting(family: str, params: Mapping) -> str | None:
    mode = WEIGHTING[family]
    return params.get("class_weight") if mode == "param" else mode


def weights_of(label: np.ndarray, learn: np.ndarray, mode: str | None) -> np.ndarray:
    """Row weights from the classes of the learning rows: ``balanced``, ``positive`` or none."""
    ones = max(label[learn].sum(), 1)
    zeros = max(learn.sum() - ones, 1)
    of_one, of_zero = {"balanced": (1 / (2 * ones), 1 / (2 * zeros)), "positive": (zeros / ones, 1), None: (1, 1)}[mode]
    return np.where(label > 0, of_one, of_zero) * ((ones + zeros) if mode == "balanced" else 1)


def shared_fit(family: str, params: Mapping) -> str:
    """What candidates must agree on to be answered by one fit."""
    if family == "nearest_neighbours":
        return params.get("metric", "euclidean")
    if family == "logistic_regression":
        return repr(params)
    p = FA.ensemble_params(family, params)
    return repr((params.get("class_weight"), replace(p, n_estimators=0, **(TREE_LIMITS if p.growth == "tree" else {}))))


def logistic_scores(x: np.ndarray, label: np.ndarray, learn: np.ndarray, weight: np.ndarray, c: float) -> np.ndarray:
    """Log-odds by Newton's method with an L2 penalty of ``1 / c`` on all terms but the first."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0, *[1 / c] * (x.shape[1] - 1)])
    known, w, y, beta = x[learn], weight[learn], label[learn], np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-known @ beta))
        step = np.linalg.lstsq((known * (w * p * (1 - p))[:, None]).T @ known + ridge, known.T @ (w * (p - y)) + ridge @ beta)[0]
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return x @ beta


def neighbour_scores(x: np.ndarray, label: np.ndarray, learn: np.ndarray, held: np.ndarray, metric: str, wanted: Mapping[int, Mapping]) -> Iterator[tuple[int, float]]:
    """One search for the most neighbours any candidate wants answers all of them."""
    known, asked = np.flatnonzero(learn), np.flatnonzero(held)
    most = max(p["k"] for p in wanted.values())
    votes: dict[int, list[np.ndarray]] = {n: [] for n in wanted}
    for low in range(0, len(asked), block := max(1, 4_000_000 // max(len(known), 1))):
        mine = x[asked[low : low + block]]
        far = np.zeros((len(mine), len(known)))
        for a, b in zip(mine.T, x[known].T, strict=True):
            gap = a[:, None] - b
            far += np.abs(gap) if metric == "manhattan" else gap * gap
        near = np.argsort(far, axis=1, kind="stable")[:, :most]
        far = np.take_along_axis(far, near, axis=1)
        far = far if metric == "manhattan" else np.sqrt(far)
        for number, p in wanted.items():
            away, ones = far[:, : p["k"]], label[known][near[:, : p["k"]]]
            if p.get("weights") == "distance":
                same = (away == 0).any(axis=1, keepdims=True)
                share = np.where(same, away == 0, 1 / np.maximum(away, 1e-300))
                votes[number].append((share * ones).sum(axis=1) / share.sum(axis=1))
            else:
                votes[number].append(ones.mean(axis=1))
    for number, parts in votes.items():
        yield number, T.average_precision(label[held], np.concatenate([np.zeros(0), *parts]))


def fit_scores(family: str, x, data: T.Rows, keys, label, learn, held, wanted: Mapping[int, Mapping]) -> Iterator[tuple[int, float]]:
    """Average precision on the rows ``held`` of all candidates that one fit answers for."""
    first = next(iter(wanted.values()))
    weight = weights_of(label, learn, weighting(family, first))
    if family == "nearest_neighbours":
        yield from neighbour_scores(x, label, learn, held, first.get("metric", "euclidean"), wanted)
        return
    if family == "logistic_regression":
        scores = logistic_scores(x, label, learn, weight, first.get("C", 1.0))
        yield from ((number, T.average_precision(label[held], scores[held])) for number in wanted)
        return
    limits = {number: FA.ensemble_params(family, p) for number, p in wanted.items()}
    fit = next(iter(limits.values()))
    if fit.growth == "tree":
        rule = replace(fit, **TREE_LIMITS).rule(data.bins.shape[1])
        tree, leaves = T.grow(data, -weight * label, weight, np.flatnonzero(learn), np.flatnonzero(~learn), rule)
        values, at = rule.values(tree.stats), np.empty(len(label), dtype=np.int64)
        for node, rows in leaves.items():
            at[rows] = node
        for number, p in limits.items():
            leaf = T.leaves_within(tree, p.max_depth, p.min_samples_split, p.ccp_alpha, p.criterion == "entropy")
            yield number, T.average_precision(label[held], values[leaf[at[held]]])
        return
    longest = replace(fit, n_estimators=max(p.n_estimators for p in limits.values()))
    for turn, (_, _, scores) in enumerate(longest.stages(data, keys, label, weight, learn, held), 1):
        for number, p in limits.items():
            if p.n_estimators == turn:
                yield number, T.average_precision(label[held], scores[held])


def cross_validated(
    rows: DataFrame, features: Sequence[str], label: str, family: str, candidates: Sequence[Mapping],
    splits: Sequence[tuple[Column, Column]], key: str = "id", tuning_rows: int = TUNING_ROWS,
) -> np.ndarray:
    """Average precision of every candidate's parameters on every split.

    A split names the rows that teach and the rows that are scored. Of a table with more
    than ``tuning_rows`` rows, about that many take part.
    """
    masks = [F.array(*(F.coalesce(s[k], F.lit(False)) for s in splits)).alias(n) for k, n in enumerate(("learn", "held"))]
    chosen = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("double").alias("label"), *masks,
                         F.array(*(F.col(c).cast("double") for c in features)).alias("x"))
    found = B.sampled(chosen, rows.count(), tuning_rows).toArrow().sort_by("key")
    x, learn, held = (found[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(found), size)
                      for c, size in (("x", len(features)), ("learn", len(splits)), ("held", len(splits))))
    bins = MAX_BINS
    edges = [np.unique(np.nanquantile(c, np.arange(1, bins) / bins, method="lower")) if len(c) else [] for c in x.T]
    spark = rows.sparkSession
    table = spark.sparkContext.broadcast((x, edges, found["key"].to_numpy(), found["label"].to_numpy(), learn, held))
    fits: dict[str, dict[int, Mapping]] = {}
    for number, params in enumerate(candidates):
        fits.setdefault(shared_fit(family, params), {})[number] = params
    jobs = [(wanted, split) for wanted in fits.values() for split in range(len(splits))]
    jobs.sort(key=lambda job: -max(p.get("n_estimators", 1) * p.get("num_leaves", 1) for p in job[0].values()))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, edges, keys, labels, learn, held = table.value
        data = T.binned(x, edges)
        for batch in batches:
            for at in batch["id"]:
                wanted, split = jobs[at]
                scores = list(fit_scores(family, x, data, keys, labels, learn[:, split], held[:, split], wanted))
                yield pd.DataFrame([(n, split, s) for n, s in scores], columns=["candidate", "split", "score"])

    out = np.full((len(candidates), len(splits)), np.nan)
    for r in spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(run, "candidate long, split long, score double").collect():
        out[r["candidate"], r["split"]] = r["score"] if r["score"] is not None else np.nan
    table.unpersist()
    return out

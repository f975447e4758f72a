"""Model selection: cross-validated scores, grid search, a sequential
model-based (Bayesian) search and nested cross-validation.

Candidates are fitted and scored in Spark tasks (:mod:`credora.models.search`); the
driver proposes them and keeps the scores. The tuning metric is average precision (:func:`credora.operators.metrics.ranking_metrics`).
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credora.models import search as SE
from credora.operators import metrics as M


def predictions(model, rows: DataFrame, feature_set: int, family: str, key: str = "id", label: str = "label") -> DataFrame:
    """Scores in the layout of the prediction table."""
    out = model.transform(rows)
    return out.select(
        F.lit(feature_set).cast("int").alias("feature_set"), F.lit(family).alias("model"),
        F.col(key).alias("account_id"), F.col(label).cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"), F.col("p1").cast("double").alias("probability"),
    )


def average_precision(model, rows: DataFrame, label: str = "label") -> float:
    r = M.ranking_metrics(predictions(model, rows, 0, "m", label=label)).collect()
    return float(r[0]["average_precision"]) if r and r[0]["average_precision"] is not None else float("nan")


def expand_grid(grid: Mapping[str, Sequence]) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


@dataclass
class Trial:
    candidate: int
    params: dict
    score: float


def best_of(trials: Sequence[Trial]) -> Trial:
    """The highest score; the first of equal ones."""
    return max(trials, key=lambda t: (t.score if not math.isnan(t.score) else -math.inf, -t.candidate))


def grid_search(family: str, rows: DataFrame, features: Sequence[str], label: str, grid: Mapping[str, Sequence], splits) -> list[Trial]:
    """Every candidate of the grid, scored by its mean average precision over the splits."""
    candidates = expand_grid(grid)
    scores = SE.cross_validated(rows, features, label, family, candidates, splits)
    return [Trial(i, p, float(s)) for i, (p, s) in enumerate(zip(candidates, scores.mean(axis=1), strict=True))]


@dataclass
class Dim:
    """One search dimension: ``int``, ``real``, ``log`` (log-uniform) or ``cat``."""

    kind: str
    low: float = 0.0
    high: float = 1.0
    choices: tuple = ()

    def to_unit(self, v) -> float:
        if self.kind == "cat":
            return (self.choices.index(v) + 0.5) / len(self.choices)
        if self.kind == "log":
            return (math.log(v) - math.log(self.low)) / (math.log(self.high) - math.log(self.low))
        return (v - self.low) / (self.high - self.low) if self.high > self.low else 0.5

    def from_unit(self, u: float):
        u = min(max(u, 0.0), 1.0 - 1e-12)
        if self.kind == "cat":
            return self.choices[int(u * len(self.choices))]
        if self.kind == "log":
            return float(math.exp(math.log(self.low) + u * (math.log(self.high) - math.log(self.low))))
        if self.kind == "int":
            return int(round(self.low + u * (self.high - self.low)))
        return float(self.low + u * (self.high - self.low))


def propose(space: Mapping[str, Dim], history: list[tuple[dict, float]], rng: np.random.Generator,
            n_random: int = 10, n_candidates: int = 64, gamma: float = 0.25) -> dict:
    """Next trial by a tree-structured Parzen estimator (Bergstra et al., 2011):
    random until ``n_random`` trials, then the candidate drawn around the good
    trials that maximises the ratio of good to bad kernel densities."""
    names = list(space)
    if len(history) < n_random:
        return {n: space[n].from_unit(rng.random()) for n in names}
    xs = np.array([[space[n].to_unit(p[n]) for n in names] for p, _ in history])
    ys = np.array([s if not math.isnan(s) else -math.inf for _, s in history])
    order = np.argsort(-ys)
    n_good = max(1, int(math.ceil(gamma * len(ys))))
    good, bad = xs[order[:n_good]], xs[order[n_good:]]
    bw = max(0.05, len(xs) ** (-1.0 / (len(names) + 4)) * 0.5)

    def density(points, c):
        d = ((c[:, None, :] - points[None, :, :]) / bw) ** 2
        return np.exp(-0.5 * d.sum(-1)).mean(-1) + 1e-12

    centres = good[rng.integers(0, len(good), n_candidates)]
    cands = np.clip(centres + rng.normal(0, bw, centres.shape), 0, 1 - 1e-12)
    ratio = density(good, cands) / density(bad if len(bad) else good, cands)
    best = cands[int(np.argmax(ratio))]
    return {n: space[n].from_unit(u) for n, u in zip(names, best)}


def bayes_search(family: str, rows: DataFrame, features: Sequence[str], label: str, space: Mapping[str, Dim], splits,
                 n_iter: int = 30, together: int = 5, n_random: int = 10, seed: int = 42) -> list[Trial]:
    """``n_iter`` trials: first ``n_random`` random ones at once, then each proposed from the
    scores of those before it, ``together`` at a time."""
    rng = np.random.default_rng(seed)
    trials: list[Trial] = []
    while len(trials) < n_iter:
        history = [(t.params, t.score) for t in trials]
        size = together if trials else max(n_random, together)
        drawn = [propose(space, history, rng, n_random) for _ in range(min(size, n_iter - len(trials)))]
        scores = SE.cross_validated(rows, features, label, family, drawn, splits).mean(axis=1)
        trials += [Trial(len(trials) + i, p, float(s)) for i, (p, s) in enumerate(zip(drawn, scores, strict=True))]
    return trials


def trials_frame(spark, trials: list[Trial], extra: Mapping | None = None) -> DataFrame:
    rows = [(t.candidate, json.dumps(t.params, sort_keys=True), t.score) for t in trials]
    df = spark.createDataFrame(rows, "candidate int, params string, mean_average_precision double")
    best = best_of(trials).candidate
    df = df.withColumn("is_best", F.col("candidate") == best)
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df

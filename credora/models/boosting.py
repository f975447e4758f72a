"""Tree ensembles: single trees, forests and boosted trees over binned inputs.

Inputs are cut once into quantile bins over all rows. Boosted trees are then grown in one
task and the trees of a forest in several, from all rows or, of larger tables, from a
sample of ``FIT_ROWS`` of them. A fitted model scores with column expressions while it is small, and with Arrow batches
once its expression would grow too large to compile.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora.models import trees as T

FIT_ROWS = 500_000
FOREST_PARTS = 12  # tasks that grow a forest
MOST_EXPRESSION_SPLITS = 200

# Fitting and scoring run in Python workers, which need not have this package
# installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(T)


@dataclass
class BoostParams:
    n_estimators: int = 10
    learning_rate: float = 0.1
    max_depth: int = 6            # <= 0: unlimited
    num_leaves: int = 31          # leaf cap of leafwise growth
    growth: str = "depthwise"     # leafwise, depthwise, residual (splits by squared error), tree or forest
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    gamma: float = 0.0            # minimum split gain
    min_child_weight: float = 1.0
    min_child_samples: int = 1
    min_samples_split: int = 2
    subsample: float = 1.0
    colsample: float = 1.0
    max_features: str = "all"     # drawn per split: all, sqrt or log2
    criterion: str = "gini"       # of growth "tree"; forests use gini
    ccp_alpha: float = 0.0        # pruning of growth "tree"
    max_bins: int = 64
    seed: int = 42
    base_from_mean: bool = True

    def rule(self, width: int) -> T.Rule:
        """What these parameters mean for one tree over ``width`` inputs."""
        per_split = {"all": 0, "sqrt": max(1, int(math.sqrt(width))), "log2": max(1, int(math.log2(width)))}[self.max_features]
        limits = dict(max_depth=max(self.max_depth or 0, 0), min_split=self.min_samples_split, min_leaf=self.min_child_samples, split_features=per_split)
        if self.growth in ("tree", "forest"):
            return T.Rule(**limits, worth=self.criterion)
        if self.growth == "residual":
            return T.Rule(**limits, worth="residual")
        leaves = self.num_leaves if self.growth == "leafwise" else 0
        return T.Rule(**limits, max_leaves=leaves, min_hessian=self.min_child_weight, reg_lambda=self.reg_lambda, reg_alpha=self.reg_alpha, gamma=self.gamma)

    def stages(self, data: T.Rows, keys, label, weight, learn, scored=None, turns: Sequence[int] | None = None) -> Iterator[tuple]:
        """Tree, node values and scores after each round.

        A forest scores only the rows ``scored``, if given, and can be grown in parts: the
        trees numbered ``turns``.
        """
        rule = self.rule(data.bins.shape[1])
        if self.growth == "tree":
            tree, leaves = T.grow(data, -weight * label, weight, np.flatnonzero(learn), np.flatnonzero(~learn), rule)
            values = rule.values(tree.stats)
            leaf = T.leaves_within(tree, alpha=self.ccp_alpha, entropy=self.criterion == "entropy")
            scores = np.empty(len(label))
            for node, rows in leaves.items():
                scores[rows] = values[leaf[node]]
            yield tree, values, scores
        elif self.growth == "forest":
            yield from T.forest(data, keys, label, weight, learn, rule, range(self.n_estimators) if turns is None else turns, self.seed, scored)
        else:
            yield from T.boosted(data, keys, label, weight, learn, rule, self.n_estimators, self.learning_rate,
                                 self.subsample, self.colsample, self.seed, self.base_from_mean)


def quantile_edges(df: DataFrame, features: Sequence[str], max_bins: int) -> list[list[float]]:
    """Up to ``max_bins - 1`` distinct interior cut points per feature, from one
    approximate-quantile pass (bin boundaries need not be exact)."""
    probs = [i / max_bins for i in range(1, max_bins)]
    columns = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in features]
    row = df.agg(*[F.percentile_approx(c, probs, 10_000).alias(f"e{i}") for i, c in enumerate(columns)]).first()
    return [sorted(set(row[f"e{i}"] or [])) for i in range(len(features))]


def sampled(rows: DataFrame, n: int, most: int) -> DataFrame:
    """All ``n`` rows, or about ``most`` of them drawn by the hash of their ``key``."""
    return rows if n <= most else rows.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int((1 << 30) * most / n))


def _fitter(edges: list[list[float]], p: BoostParams, parts: list[range]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        for part in table["part"].unique().to_pylist():
            keys, label, weight, *columns = (c.to_numpy() for c in table.filter(pc.field("part") == part).drop_columns("part").sort_by("key").columns)
            data = T.binned(np.stack(columns, axis=1).astype(float), edges)
            every = np.ones(len(keys), dtype=bool)
            out = []
            for tree, values, _ in p.stages(data, keys, label, weight, every, ~every, parts[part]):
                leaf = T.leaves_within(tree, alpha=p.ccp_alpha, entropy=p.criterion == "entropy") if p.ccp_alpha else None
                out.append(json.dumps(T.nodes_of(tree, values, edges, leaf)))
            turns = pa.array(range(parts[part].start, parts[part].start + len(out)), pa.int64())
            yield pa.RecordBatch.from_arrays([turns, pa.array(out, pa.string())], ["turn", "tree"])

    return fit


def fit_booster(df: DataFrame, features: Sequence[str], label: str, weight: str | None, p: BoostParams,
                key: str = "id", fit_rows: int = FIT_ROWS) -> dict:
    """Fit on ``df`` and return the model as a plain dict.

    ``key`` identifies rows: samples are drawn by its hash, so they don't depend on
    where a row is. Of a table with more than ``fit_rows`` rows, about that many teach
    the model.
    """
    edges = quantile_edges(df, features, p.max_bins)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("double").alias("label"), w.alias("weight"),
                     *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)))
    sums = rows.agg(F.count("*").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("wy"), F.sum("weight").alias("w")).first()
    size = max(-(-p.n_estimators // (FOREST_PARTS if p.growth == "forest" else 1)), 1)
    parts = [range(low, min(low + size, p.n_estimators)) for low in range(0, p.n_estimators, size)]
    # Every part needs all rows.
    taught = sampled(rows, sums["n"], fit_rows).withColumn("part", F.explode(F.lit(list(range(len(parts))))))
    taught = taught.repartitionByRange(len(parts), "part") if len(parts) > 1 else taught.repartition(1)
    found = taught.mapInArrow(_fitter(edges, p, parts), "turn long, tree string").collect()
    trees = [json.loads(r["tree"]) for r in sorted(found)]
    mean = min(max((sums["wy"] or 0.0) / sums["w"], 1e-6), 1 - 1e-6) if sums["w"] else 0.5
    boosted = p.growth not in ("tree", "forest")
    base = math.log(mean / (1 - mean)) if boosted and p.base_from_mean else 0.0
    gains, splits = np.zeros(len(features)), np.zeros(len(features))
    for node in (n for nodes in trees for n in nodes if n["feature"] is not None):
        gains[node["feature"]] += node["gain"]
        splits[node["feature"]] += 1
    mean_gain = np.divide(gains, splits, out=np.zeros_like(gains), where=splits > 0)
    return {"features": list(features), "base": base, "params": asdict(p), "trees": trees, "link": "logistic" if boosted else "mean",
            "mean_gain": mean_gain.tolist(), "total_gain": gains.tolist()}


def tree_value(nodes: list[dict], xs: list[Column], at: int = 0) -> Column:
    """The tree's output for each row as a column expression."""
    n = nodes[at]
    if n["feature"] is None:
        return F.lit(n["value"])
    go_left = F.coalesce(xs[n["feature"]] < n["threshold"], F.lit(False))
    return F.when(go_left, tree_value(nodes, xs, n["left"])).otherwise(tree_value(nodes, xs, n["right"]))


def model_bins(trees: list[list[dict]]) -> dict[int, np.ndarray]:
    """Per input that is asked for, the distinct thresholds of all trees. Rows between the
    same thresholds are alike to the model."""
    asked: dict[int, set[float]] = {}
    for n in (n for nodes in trees for n in nodes if n["feature"] is not None):
        asked.setdefault(n["feature"], set()).add(n["threshold"])
    return {f: np.array(sorted(t)) for f, t in asked.items()}


def leaf_masks(nodes: list[dict], edges: dict[int, np.ndarray]) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """For each input and bin the leaves it leaves possible, as bits, and the leaves' values.
    All inputs together leave one."""
    leaves: list[float] = []
    masks: dict[int, np.ndarray] = {}

    def visit(at: int) -> int:
        n = nodes[at]
        if n["feature"] is None:
            leaves.append(n["value"])
            return 1 << (len(leaves) - 1)
        left, right = visit(n["left"]), visit(n["right"])
        edge = edges[n["feature"]]
        lower = np.arange(len(edge) + 1) <= np.searchsorted(edge, n["threshold"])
        every = (1 << 64) - 1
        own = np.where(lower, np.uint64(every ^ right), np.uint64(every ^ left))
        masks[n["feature"]] = masks.get(n["feature"], np.uint64(every)) & own
        return left | right

    visit(0)
    only = np.uint64((1 << len(leaves)) - 1)
    return {f: m & only for f, m in masks.items()}, np.array(leaves)


def tree_sums(trees: list[list[dict]]) -> Callable[[np.ndarray], np.ndarray]:
    """Sum of all trees' outputs for a matrix of inputs; missing inputs go right."""
    small = [sum(n["feature"] is None for n in nodes) <= 64 for nodes in trees]
    edges = model_bins([nodes for nodes, s in zip(trees, small, strict=True) if s])
    packed = []
    for nodes, is_small in zip(trees, small, strict=True):
        if is_small:
            packed.append(leaf_masks(nodes, edges))
            continue
        own = range(len(nodes))
        packed.append((
            np.array([-1 if n["feature"] is None else n["feature"] for n in nodes]), np.array([n.get("threshold", 0.0) for n in nodes]),
            np.array([[n.get("left", i), n.get("right", i)] for i, n in zip(own, nodes, strict=True)]),
            np.array([n["value"] for n in nodes]), max(n["depth"] for n in nodes),
        ))

    def total(x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        bins = {f: np.searchsorted(edge, x[:, f], side="right") for f, edge in edges.items()}
        for tree, is_small in zip(packed, small, strict=True):
            if is_small:
                masks, value = tree
                left = np.ones(len(x), dtype=np.uint64) if not masks else None
                for f, mask in masks.items():
                    left = mask.take(bins[f]) if left is None else left & mask.take(bins[f])
                # One bit is left; its place is the exponent.
                out += value.take(np.frexp(left.astype(float))[1] - 1)
                continue
            feature, threshold, children, value, depth = tree
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                at = children[at, (~(x[rows, feature[at]] < threshold[at])).astype(int)]
            out += value[at]
        return out

    return total


class _BoostParamsMixin(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "input feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight column", TypeConverters.toString)
    config = Param(Params._dummy(), "config", "booster parameters (JSON)", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", weightCol="", config=json.dumps(asdict(BoostParams())))


class HistBoostingClassifier(Estimator, _BoostParamsMixin, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCols=None, labelCol="label", weightCol="", config=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, features, label, weight=None, **params) -> "HistBoostingClassifier":
        return cls(featuresCols=list(features), labelCol=label, weightCol=weight or "",
                   config=json.dumps(asdict(BoostParams(**params))))

    def _fit(self, dataset: DataFrame) -> "HistBoostingModel":
        p = BoostParams(**json.loads(self.getOrDefault(self.config)))
        weight = self.getOrDefault(self.weightCol) or None
        model = fit_booster(dataset, self.getOrDefault(self.featuresCols), self.getOrDefault(self.labelCol), weight, p)
        return HistBoostingModel(featuresCols=self.getOrDefault(self.featuresCols), model=json.dumps(model))


class HistBoostingModel(Model, _BoostParamsMixin, DefaultParamsReadable, DefaultParamsWritable):
    model = Param(Params._dummy(), "model", "fitted trees (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCols=None, labelCol="label", weightCol="", config=None, model=None):
        super().__init__()
        self._setDefault(model="{}")
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.model))

    def total(self) -> Column:
        """Sum of the trees: log-odds without the base value, or probabilities."""
        m = self.fitted()
        xs = [F.col(c).cast("double") for c in m["features"]]
        if sum(n["feature"] is not None for nodes in m["trees"] for n in nodes) <= MOST_EXPRESSION_SPLITS:
            total = F.lit(0.0)
            for nodes in m["trees"]:
                total = total + tree_value(nodes, xs)
            return total
        sums = tree_sums(m["trees"])

        @F.pandas_udf("double")
        def outputs(*columns: pd.Series) -> pd.Series:
            return pd.Series(sums(np.stack([c.to_numpy(dtype=float) for c in columns], axis=1)))

        return outputs(*xs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.fitted()
        p1 = self.total() / max(len(m["trees"]), 1) if m["link"] == "mean" else F.lit(1.0) / (F.lit(1.0) + F.exp(-(self.total() + m["base"])))
        return dataset.withColumn("p1", p1).withColumn("prediction", (F.col("p1") > 0.5).cast("int"))

    def importances(self, kind: str = "mean_gain") -> dict[str, float]:
        m = self.fitted()
        vals = np.array(m[kind], dtype=float)
        total = vals.sum()
        norm = vals / total if total > 0 else vals
        return dict(zip(m["features"], norm.tolist()))

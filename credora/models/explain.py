"""Reasons behind the log-odds of boosted trees: exact Shapley values of the inputs.

An input is worth its mean effect over all orders in which inputs can become known.
Where a split asks for an unknown input, both branches count by their training rows.
A leaf's part in the result is then a product of one factor per input on its path:
1 or 0 for a known input, and for an unknown one the share of training rows that go the
leaf's way. Letting every input be known with chance t, the mean over all orders is the
integral of the input's effect over t from 0 to 1, a polynomial that a few points
integrate exactly. It depends only on which inputs go the leaf's way. Neighbouring leaves
therefore share a table that holds their sum for every case that they tell apart, and a
row only looks up its case.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from credora.models.boosting import model_bins

MOST_CASES = 4096  # in the table of one group of leaves

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def leaf_paths(nodes: list[dict]) -> list[tuple[float, dict[int, tuple[float, list[tuple[int, bool]]]]]]:
    """Per leaf its value and, for each input on its path, the share of training rows
    that go the leaf's way and the splits with the side to take."""
    found = []
    waiting = [(0, {})]
    while waiting:
        at, path = waiting.pop()
        node = nodes[at]
        if node["feature"] is None:
            found.append((node["value"], path))
            continue
        for side in ("left", "right"):
            share, splits = path.get(node["feature"], (1.0, []))
            part = nodes[node[side]]["rows"] / node["rows"]
            waiting.append((node[side], path | {node["feature"]: (share * part, [*splits, (at, side == "left")])}))
    return found


def expected_total(trees: list[list[dict]]) -> float:
    """Sum of the trees' outputs with no input known."""
    return float(sum(v * np.prod([share for share, _ in path.values()]) for nodes in trees for v, path in leaf_paths(nodes)))


def path_worth(known: np.ndarray, shares: np.ndarray, value: float) -> np.ndarray:
    """Worth of each input on a leaf's path, by whether it goes the leaf's way (1 or 0)."""
    points, weights = np.polynomial.legendre.leggauss((len(shares) + 1) // 2)
    unknown, worth = shares[:, None], np.zeros_like(known)
    for t, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factor = t * known + (1 - t) * unknown
        worth += weight * factor.prod(axis=0) / factor
    return value * (known - unknown) * worth


def leaf_groups(nodes: list[dict], edges: dict[int, np.ndarray]) -> Iterator[tuple[dict[int, np.ndarray], list[tuple]]]:
    """Neighbouring leaves that tell at most ``MOST_CASES`` cases apart, or single ones.

    For each group, the case of every bin of its inputs, and per leaf its value, the shares
    of its inputs and the bins that go its way.
    """
    cases: dict[int, np.ndarray] = {}
    leaves: list[tuple] = []
    for value, path in leaf_paths(nodes):
        ways = {}
        for f, (_, splits) in path.items():
            bins = np.arange(len(edges[f]) + 1)
            ways[f] = np.all([(bins <= np.searchsorted(edges[f], nodes[at]["threshold"])) == left for at, left in splits], axis=0)
        leaf = value, np.array([share for share, _ in path.values()]), ways
        joined = cases | {f: np.unique(2 * cases.get(f, 0) + way, return_inverse=True)[1] for f, way in ways.items()}
        if leaves and math.prod(int(case.max()) + 1 for case in joined.values()) > MOST_CASES:
            yield cases, leaves
            leaves, joined = [], {f: np.unique(way, return_inverse=True)[1] for f, way in ways.items()}
        cases, leaves = joined, [*leaves, leaf]
    if cases:
        yield cases, leaves


def worth_table(cases: dict[int, np.ndarray], leaves: list[tuple]) -> np.ndarray:
    """Worth of each input of a group in every combination of the inputs' cases."""
    first = {f: np.unique(case, return_index=True)[1] for f, case in cases.items()}
    place = {f: k for k, f in enumerate(cases)}
    table = np.zeros((len(cases), *(len(bins) for bins in first.values())))
    for value, shares, ways in leaves:
        size = len(ways)
        corners = path_worth((np.arange(1 << size) >> np.arange(size)[:, None] & 1).astype(float), shares, value)
        which = np.zeros((1,) * len(cases), dtype=np.int64)
        for k, (f, way) in enumerate(ways.items()):
            goes = way[first[f]].astype(np.int64) << k
            which = which + goes.reshape([-1 if axis == place[f] else 1 for axis in range(len(cases))])
        for f, part in zip(ways, corners, strict=True):
            table[place[f]] += part[which]
    return table.reshape(len(cases), -1)


def contributions(trees: list[list[dict]], width: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function from rows of inputs to the worth of each input in each row."""
    edges = model_bins(trees)
    groups = [group for nodes in trees for group in leaf_groups(nodes, edges)]
    tables: list[tuple] = []

    def prepare() -> None:
        for cases, leaves in groups:
            sizes = [int(case.max()) + 1 for case in cases.values()]
            if math.prod(sizes) > MOST_CASES:  # a single leaf with many inputs on its path
                tables.append((cases, leaves[0], None))
                continue
            steps = [math.prod(sizes[k + 1 :]) for k in range(len(sizes))]
            tables.append(({f: case * step for (f, case), step in zip(cases.items(), steps, strict=True)}, None, worth_table(cases, leaves)))

    def explain(x: np.ndarray) -> np.ndarray:
        if not tables:  # once in each task, as the tables are larger than the trees
            prepare()
        out = np.zeros((width, len(x)))
        bins = {f: np.searchsorted(edge, x[:, f], side="right") for f, edge in edges.items()}
        for places, leaf, table in tables:
            if table is None:
                value, shares, ways = leaf
                parts = path_worth(np.stack([way.take(bins[f]) for f, way in ways.items()]).astype(float), shares, value)
            else:
                at = np.zeros(len(x), dtype=np.int64)
                for f, place in places.items():
                    at += place.take(bins[f])
                parts = (worth.take(at) for worth in table)
            for f, part in zip(places, parts, strict=True):
                out[f] += part
        return out.T

    return explain


def with_contributions(rows: DataFrame, trees: list[list[dict]], inputs: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, as the array ``worth``, the worth of each of ``inputs``."""
    explain = contributions(trees, len(inputs))

    def worth(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in inputs], axis=1).astype(float)
            ends = pa.array(np.arange(len(x) + 1) * len(inputs), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(explain(x).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), lists], [*keep, "worth"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, *inputs).mapInArrow(worth, f"{kinds}, worth array<double>")

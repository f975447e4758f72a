"""Growing, pruning and scoring binary trees from histograms of binned rows.

The open leaves of a tree wait in a priority queue and the one with the largest gain
always splits next. Only the smaller of two new leaves is counted; the other is what
remains of their parent. These functions run inside Spark tasks, on a bounded number
of rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

TINY = 1e-300
# From so many rows on, inputs are counted jointly, in tables of at most JOINT_CELLS cells.
MANY_ROWS = 8192
JOINT_CELLS = 4096
BLOCK_ROWS = 2048
LEVEL_CELLS = 1 << 17


@dataclass(frozen=True)
class Rule:
    """How far a tree may grow and what a split is worth. Zero stands for no limit."""

    max_leaves: int = 0
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    min_hessian: float = 0.0
    reg_lambda: float = 0.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    worth: str = "newton"  # newton, residual, gini or entropy
    split_features: int = 0

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Worth of nodes with sums ``(g, h, n)`` along the first axis; a split gains the difference.

        For gini and entropy ``-g`` is the weight of the positive rows and ``h`` of all.
        """
        g, h, n = stats
        if self.worth == "entropy":
            share = np.clip(-g / (h + TINY), 1e-12, 1 - 1e-12)
            return h * (share * np.log2(share) + (1 - share) * np.log2(1 - share))
        if self.reg_alpha:
            g = np.sign(g) * np.maximum(np.abs(g) - self.reg_alpha, 0)
        by = n if self.worth == "residual" else h + self.reg_lambda
        return g * g / (by + TINY) * (1 if self.worth == "gini" else 0.5)

    def values(self, stats: Sequence[np.ndarray]) -> np.ndarray:
        """What each node with these sums answers."""
        g, h, _ = np.array(stats).T
        size, by = np.maximum(np.abs(g) - self.reg_alpha, 0), h + self.reg_lambda
        return np.where(by > 0, -np.sign(g) * size / np.where(by > 0, by, 1), 0.0)


def joint_inputs(sizes: Sequence[int]) -> list[list[int]]:
    """Inputs in groups whose bins have at most ``JOINT_CELLS`` combinations, or alone."""
    groups: list[list[int]] = []
    cells: list[int] = []
    for f in np.argsort(-np.asarray(sizes), kind="stable").tolist():
        fitting = [k for k, c in enumerate(cells) if c * sizes[f] <= JOINT_CELLS]
        if fitting:
            k = max(fitting, key=cells.__getitem__)
            groups[k].append(f)
            cells[k] *= sizes[f]
        else:
            groups.append([f])
            cells.append(sizes[f])
    return groups


class Rows:
    """Binned inputs. Each bin of each feature is a cell, numbered across features."""

    def __init__(self, bins: np.ndarray, sizes: Sequence[int]):
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.sizes, self.first_cells = list(sizes), int(self.starts[1])
        self.bins = np.asfortranarray(bins, dtype=np.min_scalar_type(max(sizes)))
        self.codes = (bins + self.starts[:-1]).astype(np.int32)
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.cut = np.arange(self.starts[-1]) - self.starts[self.feature]
        self.joint = []
        for group in joint_inputs(self.sizes) if len(bins) >= MANY_ROWS else []:
            shape = [self.sizes[f] for f in group]
            codes = np.ravel_multi_index([bins[:, f] for f in group], shape)
            self.joint.append((group, shape, codes.astype(np.int32)))

    def histogram(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Sums ``(g, h, n)`` per cell."""
        width, cells = self.bins.shape[1], len(self.feature)
        out = np.zeros((3, cells))
        if len(rows) >= MANY_ROWS:
            mine = g.take(rows), h.take(rows), None
            for group, shape, joint in self.joint:
                codes = joint.take(rows).astype(np.intp)
                sums = np.stack([np.bincount(codes, v, math.prod(shape)) for v in mine]).reshape(3, *shape)
                for k, f in enumerate(group):
                    others = tuple(j + 1 for j in range(len(group)) if j != k)
                    out[:, self.starts[f] : self.starts[f + 1]] = sums.sum(axis=others)
            return out
        for low in range(0, len(rows), BLOCK_ROWS):
            block = rows[low : low + BLOCK_ROWS]
            codes = self.codes.take(block, axis=0).ravel().astype(np.intp)
            for k, v in enumerate((g, h)):
                out[k] += np.bincount(codes, np.repeat(v.take(block), width), cells)
            out[2] += np.bincount(codes, minlength=cells)
        return out

    def total(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self.first_cells].sum(axis=1)


def binned(values: np.ndarray, edges: Sequence[Sequence[float]]) -> Rows:
    """Bin of each value: how many edges it reaches; missing ones get a last bin of their own."""
    columns = [np.where(np.isnan(x), len(e) + 1, np.searchsorted(e, x, side="right")) for x, e in zip(values.T, edges, strict=True)]
    return Rows(np.stack(columns, axis=1), [len(e) + 2 for e in edges])


class Tree:
    """Nodes in the order in which they came up, so parents stand before children."""

    def __init__(self, stats: np.ndarray):
        self.feature, self.cut, self.left, self.right, self.gain, self.depth = [-1], [0], [0], [0], [0.0], [0]
        self.stats = [stats]

    def split(self, node: int, feature: int, cut: int, gain: float, left: np.ndarray) -> tuple[int, int]:
        self.feature[node], self.cut[node], self.gain[node] = feature, cut, gain
        self.left[node], self.right[node] = len(self.stats), len(self.stats) + 1
        for stats in (left, self.stats[node] - left):
            for values, new in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.right, 0), (self.gain, 0.0)):
                values.append(new)
            self.depth.append(self.depth[node] + 1)
            self.stats.append(stats)
        return self.left[node], self.right[node]

    def leaf_of(self, data: Rows, rows: np.ndarray) -> np.ndarray:
        """The leaf that each of the rows reaches."""
        feature, cut, left, right = (np.array(v) for v in (self.feature, self.cut, self.left, self.right))
        at = np.zeros(len(rows), dtype=np.int64)
        moving = np.arange(len(rows)) if feature[0] >= 0 else at[:0]
        while len(moving):
            node = at[moving]
            node = np.where(data.bins[rows[moving], feature[node]] <= cut[node], left[node], right[node])
            at[moving] = node
            moving = moving[feature[node] >= 0]
        return at


def best_split(data: Rows, histogram: np.ndarray, rule: Rule, features: np.ndarray | None) -> tuple[float, int, int, np.ndarray] | None:
    """Gain, feature, last bin on the left and left sums of the best allowed split."""
    total = data.total(histogram)
    # Every feature's cells add up to the total, so one running sum serves all of them.
    below = histogram.cumsum(axis=1) - total[:, None] * data.feature
    least = max(rule.min_leaf, 1)
    allowed = (below[2] >= least) & (below[2] <= total[2] - least)
    if features is not None:
        chosen = np.zeros(data.bins.shape[1], dtype=bool)
        chosen[features] = True
        allowed &= chosen[data.feature]
    places = allowed.nonzero()[0]
    left = below[:, places]
    worth = rule.score(left) + rule.score(total[:, None] - left)
    if rule.min_hessian:
        worth[(left[1] < rule.min_hessian) | (left[1] > total[1] - rule.min_hessian)] = -np.inf
    if not len(places):
        return None
    at = int(worth.argmax())
    gain = float(worth[at] - rule.score(total) - rule.gamma)
    return (gain, int(data.feature[places[at]]), int(data.cut[places[at]]), left[:, at]) if gain > 1e-9 * abs(total[0]) + 1e-12 else None


def grow(
    data: Rows, g: np.ndarray, h: np.ndarray, inside: np.ndarray, outside: np.ndarray, rule: Rule,
    features: np.ndarray | None = None, rng: np.random.Generator | None = None,
) -> tuple[Tree, dict[int, np.ndarray]]:
    """A tree learned from the rows ``inside``, and the rows of both lists in each leaf."""
    histogram = data.histogram(inside, g, h)
    tree = Tree(data.total(histogram))
    held = {0: (inside, outside)}
    queue: list[tuple] = []

    def may_split(node: int) -> bool:
        return tree.stats[node][2] >= max(rule.min_split, 2 * rule.min_leaf) and not (rule.max_depth and tree.depth[node] >= rule.max_depth)

    def wait(node: int, histogram: np.ndarray) -> None:
        if not may_split(node):
            return
        drawn = features
        if rule.split_features:
            drawn = rng.permutation(data.bins.shape[1])[: rule.split_features]
        if found := best_split(data, histogram, rule, drawn):
            heapq.heappush(queue, (-found[0], node, found[1:], histogram))

    wait(0, histogram)
    while queue and (not rule.max_leaves or len(held) < rule.max_leaves):
        gain, node, (feature, cut, left_stats), histogram = heapq.heappop(queue)
        left, right = tree.split(node, feature, cut, -gain, left_stats)
        sides = [(rows[low := data.bins[rows, feature] <= cut], rows[~low]) for rows in held.pop(node)]
        held[left], held[right] = zip(*sides, strict=True)
        if rule.max_leaves and len(held) >= rule.max_leaves:
            break
        small, large = (left, right) if tree.stats[left][2] <= tree.stats[right][2] else (right, left)
        if not may_split(large):  # nor may the small one, so neither needs counting
            continue
        counted = data.histogram(held[small][0], g, h)
        wait(small, counted)
        wait(large, histogram - counted)
    return tree, {node: np.concatenate(rows) for node, rows in held.items()}


def level_splits(
    data: Rows, g: np.ndarray, h: np.ndarray, rows: np.ndarray, slot: np.ndarray, totals: np.ndarray, rule: Rule, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Which nodes of a level split, and for each its gain, feature, last bin on the left and
    left sums. ``slot`` is the node of each row; every node draws its own features."""
    nodes, width, span = len(totals), data.bins.shape[1], max(data.sizes)
    per_node = rule.split_features or width
    drawn = np.sort(rng.random((nodes, width)).argsort(axis=1)[:, :per_node], axis=1)
    cells = data.bins[rows[:, None], drawn[slot]] + (slot[:, None] * per_node + np.arange(per_node)) * span
    cells, size = cells.ravel(), nodes * per_node * span
    sums = np.stack([np.bincount(cells, np.repeat(v[rows], per_node), size) for v in (g, h)] + [np.bincount(cells, minlength=size)])
    below = sums.reshape(3, -1, span).cumsum(axis=2).reshape(3, -1)
    least, most = max(rule.min_leaf, 1), np.repeat(totals[:, 2], per_node * span)
    # An empty cell splits like the one before it.
    places = np.flatnonzero((sums[2] > 0) & (below[2] >= least) & (below[2] <= most - least))
    owner, left = places // (per_node * span), below[:, places]
    total = totals.T[:, owner]
    gain = rule.score(left) + rule.score(total - left) - rule.score(total) - rule.gamma
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    if not len(first):
        return owner, gain, owner, owner, left.T
    best = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(owner))))
    hit = np.flatnonzero((gain == best) & (gain > 1e-9 * np.abs(total[0]) + 1e-12))
    hit = hit[np.diff(owner[hit], prepend=-1) > 0]
    node, place = owner[hit], places[hit]
    return node, gain[hit], drawn[node, place // span % per_node], place % span, left[:, hit].T


def grow_levels(data: Rows, g: np.ndarray, h: np.ndarray, inside: np.ndarray, rule: Rule, rng: np.random.Generator) -> Tree:
    """A tree without a leaf cap, learned from the rows ``inside``, for gini or entropy."""
    tree = Tree(np.array([g[inside].sum(), h[inside].sum(), len(inside)]))
    level, rows, slot = np.zeros(1, dtype=np.int64), inside, np.zeros(len(inside), dtype=np.int64)
    together = max(1, LEVEL_CELLS // ((rule.split_features or data.bins.shape[1]) * max(data.sizes)))
    while len(level):
        # Pure, small and deep nodes stay leaves.
        totals = np.array([tree.stats[k] for k in level.tolist()])
        share = -totals[:, 0] / (totals[:, 1] + TINY)
        splits = (totals[:, 2] >= max(rule.min_split, 2 * rule.min_leaf)) & (share > 1e-12) & (share < 1 - 1e-12)
        if rule.max_depth and tree.depth[level[0]] >= rule.max_depth:
            break
        kept = splits[slot]
        rows, slot, level, totals = rows[kept], (np.cumsum(splits) - 1)[slot[kept]], level[splits], totals[splits]
        borders = np.searchsorted(slot, np.arange(0, len(level) + together, together))
        children, feature, cut = np.full(len(level), -1), np.zeros(len(level), dtype=np.int64), np.zeros(len(level), dtype=np.int64)
        below: list[int] = []
        for k, (low, high) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
            first = k * together
            found = level_splits(data, g, h, rows[low:high], slot[low:high] - first, totals[first : first + together], rule, rng)
            for node, gain, f, c, left in zip(*(v.tolist() for v in found[:4]), found[4], strict=True):
                children[first + node], feature[first + node], cut[first + node] = len(below), f, c
                below += tree.split(int(level[first + node]), f, c, gain, left)
        kept = children[slot] >= 0
        rows, slot = rows[kept], slot[kept]
        slot = children[slot] + (data.bins[rows, feature[slot]] > cut[slot])
        order = np.argsort(slot.astype(np.min_scalar_type(len(below))), kind="stable")
        rows, slot, level = rows[order], slot[order], np.array(below, dtype=np.int64)
    return tree


def leaves_within(tree: Tree, max_depth: int = 0, min_split: int = 2, alpha: float = 0.0, entropy: bool = False) -> np.ndarray:
    """For every node of a deep tree, the leaf that stands for it after limiting and pruning.

    A tree limited in depth or split size is the upper part of the deep one. Pruning keeps
    the smallest subtree that minimises its impurity plus ``alpha`` for each leaf; node
    impurities are weighted by their share of all rows.
    """
    stats = np.array(tree.stats)
    share = np.clip(-stats[:, 0] / np.maximum(stats[:, 1], 1e-300), 1e-300, 1 - 1e-16)
    impurity = -(share * np.log2(share) + (1 - share) * np.log2(1 - share)) if entropy else 2 * share * (1 - share)
    cost = (impurity * stats[:, 1] / stats[0, 1] + alpha).tolist()
    stop = [f < 0 or n < min_split or bool(max_depth and d >= max_depth) for f, n, d in zip(tree.feature, stats[:, 2], tree.depth, strict=True)]
    if alpha:
        for node in range(len(cost) - 1, -1, -1):
            if not stop[node]:
                below = cost[tree.left[node]] + cost[tree.right[node]]
                stop[node] = cost[node] <= below + 1e-15
                cost[node] = min(cost[node], below)
    leaf = np.arange(len(stop))
    for node, ends in enumerate(stop):
        if tree.feature[node] >= 0 and (ends or leaf[node] != node):
            leaf[tree.left[node]] = leaf[tree.right[node]] = leaf[node]
    return leaf


def nodes_of(tree: Tree, values: Sequence[float], edges: Sequence[Sequence[float]], leaf: np.ndarray | None = None) -> list[dict]:
    """The tree as plain records; below the nodes that ``leaf`` makes leaves there are none."""
    kept = [k for k in range(len(values)) if leaf is None or leaf[k] == k]
    place = {k: i for i, k in enumerate(kept)}
    out = []
    for k in kept:
        node = {"feature": None, "value": float(values[k]), "depth": tree.depth[k], "rows": float(tree.stats[k][2])}
        if tree.feature[k] >= 0 and tree.left[k] in place:
            edge = edges[tree.feature[k]]
            threshold = float(edge[tree.cut[k]]) if tree.cut[k] < len(edge) else float("inf")
            node |= {"feature": int(tree.feature[k]), "threshold": threshold, "gain": float(tree.gain[k])}
            node |= {"left": place[tree.left[k]], "right": place[tree.right[k]]}
        out.append(node)
    return out


def spread(keys: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A number in [0, 1) for every key and turn, the same wherever the row is."""
    x = keys.astype(np.int64).view(np.uint64) ^ np.uint64((seed * 1_000_003 + turn) & 0xFFFFFFFF)
    with np.errstate(over="ignore"):
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def boosted(
    data: Rows, keys: np.ndarray, label: np.ndarray, weight: np.ndarray, learn: np.ndarray, rule: Rule,
    rounds: int, learning_rate: float, subsample: float = 1.0, colsample: float = 1.0, seed: int = 42, from_mean: bool = True,
) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
    """After each round: the new tree, its node values and the log-odds of all rows so far.

    Rows outside the mask ``learn`` are scored along but teach nothing.
    """
    totals = (weight * label)[learn].sum(), weight[learn].sum()
    share = min(max(totals[0] / totals[1], 1e-6), 1 - 1e-6) if totals[1] else 0.5
    margin = np.full(len(label), np.log(share / (1 - share)) if from_mean else 0.0)
    rng = np.random.default_rng(seed)
    width = data.bins.shape[1]
    for turn in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        g, h = weight * (chance - label), weight * chance * (1 - chance)
        drawn = learn if subsample >= 1 else learn & (spread(keys, seed, turn) < subsample)
        features = np.sort(rng.choice(width, max(1, round(colsample * width)), replace=False)) if colsample < 1 else None
        tree, leaves = grow(data, g, h, np.flatnonzero(drawn), np.flatnonzero(~drawn), rule, features, rng)
        values = learning_rate * rule.values(tree.stats)
        for leaf, rows in leaves.items():
            margin[rows] += values[leaf]
        yield tree, values, margin


def forest(
    data: Rows, keys: np.ndarray, label: np.ndarray, weight: np.ndarray, learn: np.ndarray, rule: Rule, turns: Sequence[int], seed: int = 42,
    scored: np.ndarray | None = None,
) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
    """After each tree of a bootstrapped forest: the tree, its values and the mean probability
    of the rows ``scored`` (all by default; others stay 0).

    A tree depends on its number in ``turns`` and on no other tree.
    """
    total = np.zeros(len(label))
    asked = np.arange(len(label)) if scored is None else np.flatnonzero(scored)
    ladder = np.cumsum([np.exp(-1) / np.prod(np.arange(1, k + 1)) for k in range(9)])  # Poisson draws of mean 1
    for grown, turn in enumerate(turns, 1):
        copies = np.searchsorted(ladder, spread(keys, seed, turn)) * learn
        g, h = -copies * weight * label, copies * weight
        tree = grow_levels(data, g, h, np.flatnonzero(copies), rule, np.random.default_rng([seed, turn]))
        values = rule.values(tree.stats)
        total[asked] += values[tree.leaf_of(data, asked)]
        yield tree, values, total / grown


def average_precision(label: np.ndarray, score: np.ndarray) -> float:
    """Step sum of recall gain times precision; equal scores count together."""
    order = np.argsort(-score, kind="stable")
    label, score = label[order], score[order]
    last = np.flatnonzero(np.append(score[1:] != score[:-1], True))
    found = np.cumsum(label)[last]
    return float((np.diff(found, prepend=0) * found / (last + 1)).sum() / found[-1]) if len(last) and found[-1] else float("nan")

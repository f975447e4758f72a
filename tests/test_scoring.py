"""Scoring requests: batch and stream agree row for row, across batch
boundaries, stops and restarts; features from the stream equal the batch SQL."""

from __future__ import annotations

import math
import os
import random
import tempfile
from itertools import permutations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from credora.models import boosting as B
from credora.models import explain as X
from credora.session import run_dir
from credora.sources.tables import read_requests
from credora.streaming.requests import stream_job


@pytest.fixture(scope="module")
def feed(spark, small):
    """The request feed cut into several files in arrival order."""
    path = tempfile.mkdtemp(prefix="credora-feed-")
    req = read_requests(spark, small)
    cuts = req.select(F.percentile_approx(F.unix_micros("received_at"), [0.25, 0.5, 0.75], 1000)).collect()[0][0]
    bounds = [None, *cuts, None]
    for i in range(4):
        part = req
        if bounds[i] is not None:
            part = part.filter(F.unix_micros("received_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros("received_at") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{path}/part{i}")
    return path


def test_stream_runs_wide_steps_in_short_methods(spark, feed):
    """Methods above this size would be interpreted, not compiled."""
    name = "spark.sql.codegen.hugeMethodLimit"
    base, before = run_dir(spark, "short-methods"), spark.conf.get(name)
    limit = F.udf(lambda _: TaskContext.get().getLocalProperty(name))
    out = stream_job(spark, f"{feed}/*", f"{base}/table", f"{base}/checkpoint", lambda df: df.select(limit("request_id").alias("limit")))
    assert [r.limit for r in out.distinct().collect()] == ["8000"]
    assert spark.conf.get(name) == before != "8000"


def grown(draw, depth, rows=64.0):
    """A made-up tree over four inputs that may ask for the same input twice."""
    nodes = [{"feature": None, "value": draw.uniform(-1, 1), "rows": rows}]
    if depth and rows > 2:
        left = float(draw.randint(1, int(rows) - 1))
        nodes[0] |= {"feature": draw.randrange(4), "threshold": draw.random()}
        for side, part in (("left", left), ("right", rows - left)):
            nodes[0][side] = len(nodes)
            below = grown(draw, depth - 1, part)
            nodes += [n | {k: n[k] + len(nodes) for k in ("left", "right") if k in n} for n in below]
    return nodes


def expected(nodes, x, known, at=0):
    n = nodes[at]
    if n["feature"] is None:
        return n["value"]
    left, right = (expected(nodes, x, known, n[side]) for side in ("left", "right"))
    if n["feature"] in known:
        return left if x[n["feature"]] < n["threshold"] else right
    return (left * nodes[n["left"]]["rows"] + right * nodes[n["right"]]["rows"]) / n["rows"]


def test_contributions_are_the_mean_over_all_orders():
    draw = random.Random(3)
    trees = [grown(draw, d) for d in (0, 1, 2, 4, 6)]
    rows = np.array([[draw.random() for _ in range(4)] for _ in range(6)] + [[math.nan] * 4])
    got = X.contributions(trees, 4)(rows)
    for x, worth in zip(rows, got, strict=True):
        plain = np.zeros(4)
        for order in permutations(range(4)):
            for i, feature in enumerate(order):
                plain[feature] += sum(expected(t, x, order[:i + 1]) - expected(t, x, order[:i]) for t in trees) / 24
        assert worth == pytest.approx(plain, abs=1e-12)
    assert X.expected_total(trees) == pytest.approx(sum(expected(t, rows[0], ()) for t in trees))


def test_leaves_with_shared_tables_add_up_as_single_ones(monkeypatch):
    """However many leaves share a table, and also where a leaf's own would be too large."""
    draw = random.Random(7)
    trees = [grown(draw, d, 4096.0) for d in (0, 2, 6, 8)]
    rows = np.array([[draw.random() for _ in range(4)] for _ in range(200)] + [[math.nan] * 4])
    edges, found, groups = B.model_bins(trees), [], []
    for most in (1, 16, 4096):
        monkeypatch.setattr(X, "MOST_CASES", most)
        found.append(X.contributions(trees, 4)(rows))
        groups.append(sum(1 for nodes in trees for _ in X.leaf_groups(nodes, edges)))
    assert found[1] == pytest.approx(found[0], abs=1e-12) and found[2] == pytest.approx(found[0], abs=1e-12)
    leaves = sum(n["feature"] is None for nodes in trees[1:] for n in nodes)
    assert leaves >= groups[0] > groups[1] > groups[2]


def test_trees_answer_as_if_walked():
    """Small trees by the leaves that remain possible, large ones split by split."""
    draw = random.Random(5)
    trees = [grown(draw, d, 4096.0) for d in (0, 1, 3, 6, 9)]
    for n in (n for nodes in trees for n in nodes):
        n["depth"] = 9
    assert {sum(n["feature"] is None for n in nodes) > 64 for nodes in trees} == {True, False}
    edge = next(n["threshold"] for n in trees[2] if n["feature"] is not None)
    rows = np.array([[draw.random() for _ in range(4)] for _ in range(50)] + [[edge] * 4, [math.nan] * 4, [math.inf] * 4])
    got = B.tree_sums(trees)(rows)
    assert got == pytest.approx([sum(expected(t, x, range(4)) for t in trees) for x in rows], abs=1e-12)

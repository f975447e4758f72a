"""Calibration, model differences and group rates against plain versions."""

from __future__ import annotations

import random

import pytest

from credora import schema as S
from credora.operators.calibration import calibrate


def scored(spark, models):
    """Made-up predictions: per model a list of (label, probability)."""
    rows = [(3, m, i, y, int((p or 0) >= 0.5), p) for m, pairs in models.items() for i, (y, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, S.SCORES_SCHEMA)


def largest_of_smallest_means(pairs):
    """The isotonic fit by its formula: over all starts at or before a value, the
    largest of the smallest means over all ends at or after it."""
    values = sorted({p for _, p in pairs})
    labels = [[y for y, p in pairs if p == v] for v in values]

    def mean(i, j):
        inside = [y for group in labels[i:j + 1] for y in group]
        return sum(inside) / len(inside)

    n = len(values)
    return {v: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k, v in enumerate(values)}


def test_calibration_matches_its_formula_across_task_borders(spark):
    draw = random.Random(5)
    models = {m: [(int(draw.random() < 0.3 + x / 100), x / 40) for x in draw.choices(range(30), k=150)] for m in ("a", "b")}
    models["falling"] = [(int(x < 10), x / 20) for x in range(20)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = calibrate(scored(spark, models)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for model, pairs in models.items():
        got = {r.probability: r.calibrated for r in rows if r.model == model}
        assert got == pytest.approx(largest_of_smallest_means(pairs))


def test_calibration_of_odd_models(spark):
    models = {"worked": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "none": [(1, None), (0, None)], "gaps": [(1, 0.2), (0, float("nan"))]}
    got = {(r.model, r.probability): (r.row_count, r.default_rate, r.calibrated) for r in calibrate(scored(spark, models)).collect()}
    assert got == {("worked", 0.1): (1, 0, 0), ("worked", 0.35): (1, 1, 0.5), ("worked", 0.4): (1, 0, 0.5), ("worked", 0.8): (1, 1, 1), ("gaps", 0.2): (1, 1, 1)}
    assert calibrate(scored(spark, models).limit(0)).count() == 0

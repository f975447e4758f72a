"""Drift and latency against their SQL and plain versions."""

from __future__ import annotations

import random

import pytest

from credora.operators.drift import distribution_drift
from credora.plans import monitoring as N
from conftest import compare_sql

KEYS = {"model_input_drift": ["month", "feature"], "score_request_latency": ["channel"]}


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    compare_sql(getattr(N, name)(spark, path), path, getattr(N, name.upper() + "_SQL"), KEYS[name])


def test_largest_gap_between_two_samples(spark):
    draw = random.Random(8)
    known = [float(draw.randint(0, 30)) for _ in range(80)]
    sides = {"same": known, "apart": [x + 100 for x in known], "close": [draw.gauss(14, 6) // 1 for _ in range(50)], "one": [15.0]}
    received = spark.createDataFrame([(m, x, x) for m, xs in sides.items() for x in xs], "month string, a double, b double")
    stored = spark.createDataFrame([(x, None) for x in known] + [(float("nan"), None)], "a double, b double")
    got = {(r.month, r.feature): r for r in distribution_drift(stored, received, "month", ["a", "b"]).collect()}
    for month, xs in sides.items():
        gaps = [abs(sum(k <= v for k in known) / len(known) - sum(x <= v for x in xs) / len(xs)) for v in known + xs]
        assert got[month, "a"].drift == pytest.approx(max(gaps))
        assert (got[month, "b"].drift, got[month, "b"].known_mean, got[month, "b"].received_rows) == (None, None, len(xs))
    assert got["same", "a"].drift == 0 and got["apart", "a"].drift == 1


def test_largest_gap_inside_a_bucket(spark):
    """All values lie close together, so no bucket border separates them."""
    draw = random.Random(3)
    known, received = ([1 + draw.random() ** power / 100 for _ in range(200)] for power in (1, 2))
    rows = spark.createDataFrame([("m", x) for x in received], "month string, a double")
    found = distribution_drift(spark.createDataFrame([(x,) for x in known], "a double"), rows, "month", ["a"]).first()
    gaps = [abs(sum(k <= v for k in known) - sum(x <= v for x in received)) / 200 for v in known + received]
    assert found.drift == pytest.approx(max(gaps))


def test_first_deliveries_are_found_without_sorting(spark):
    sent = spark.createDataFrame([(1, 20, 2.0), (1, 10, None), (2, 5, 3.0)], "request_id long, received_at long, age double")
    first = N.first_deliveries(sent)
    assert sorted((r.request_id, r.received_at, r.age) for r in first.collect()) == [(1, 10, None), (2, 5, 3.0)]
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()

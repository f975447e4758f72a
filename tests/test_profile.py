"""Account profiling against SQL, plus the approximate median's rank bound."""

from __future__ import annotations

import numpy as np
import pytest

from credora import schema as S
from credora.functions.quantiles import exact_quantiles
from credora.operators.profile import pairwise_correlations
from credora.plans import profile as P
from conftest import compare_sql, duck

KEYS = {
    "table_overview": ["row_count"],
    "null_check": ["column_name"],
    "describe_columns": ["column_name"],
    "class_distribution": ["default_next_month"],
    "feature_medians": ["column_name"],
    "class_weights": ["default_next_month"],
    "correlation_matrix": ["col_a", "col_b"],
    "target_correlation": ["column_name"],
    "anchor_correlation": ["column_name"],
    "class_stats": ["default_next_month"],
    "box_summary": ["column_name", "default_next_month"],
    "class_density": ["default_next_month", "point"],
    "delinquency_roll_rates": ["months_ago", "from_status", "to_status"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, medium, name):
    compare_sql(getattr(P, name)(spark, medium), medium, getattr(P, name.upper() + "_SQL"), KEYS[name],
                rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name", ["describe_columns", "box_summary", "correlation_matrix", "null_check", "feature_medians"])
def test_odd_tables(spark, odd, name):
    compare_sql(getattr(P, name)(spark, odd), odd, getattr(P, name.upper() + "_SQL"), KEYS[name],
                rel=1e-9, abs_=1e-9)


def test_approx_medians_rank_bound(spark, medium):
    got = {r.column_name: r.approx_median for r in P.approx_feature_medians(spark, medium).collect()}
    con = duck(medium)
    for c in S.INPUTS:
        below, above, n = con.execute(
            f"WITH a AS ({P.ACCOUNTS_SQL}) SELECT count(*) FILTER (WHERE {c} < ?), "
            f"count(*) FILTER (WHERE {c} > ?), count({c}) FROM a", [got[c], got[c]]
        ).fetchall()[0]
        assert below <= 0.501 * n and above <= 0.501 * n, c


def test_correlation_laws(spark, medium):
    m = {(r.col_a, r.col_b): r.corr for r in P.correlation_matrix(spark, medium).collect()}
    assert len(m) == 24 * 24
    for (a, b), v in m.items():
        assert v == m[(b, a)]
        if v is not None:
            assert -1.0 <= v <= 1.0
        if a == b and v is not None:
            assert v == pytest.approx(1.0)


def test_density_integrates_to_one(spark, medium):
    pdf = P.class_density(spark, medium).toPandas()
    for _, g in pdf.groupby("default_next_month"):
        g = g.sort_values("point")
        step = g["x"].iloc[1] - g["x"].iloc[0]
        assert (g["density"].sum() * step) == pytest.approx(1.0, abs=0.02)


def test_quantiles_when_one_value_fills_every_refined_bucket(spark):
    rng = np.random.default_rng(7)
    near = 1.0 + rng.integers(0, 50, 400) * 2.0**-50
    groups = {"dominant": np.concatenate([np.zeros(3000), rng.normal(size=500)]), "close": np.concatenate([near, [5.0, -3.0]]), "one": np.full(900, 2.5)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    probs = {"low": 0.1, "median": 0.5, "high": 0.93}
    found = exact_quantiles(spark.createDataFrame(rows, "k string, value double"), ["k"], probs, refine_rows=20).collect()
    assert len(found) == 3
    for r in found:
        assert r.n == len(groups[r.k])
        assert [r[p] for p in probs] == pytest.approx(np.quantile(groups[r.k], list(probs.values())), rel=1e-15, abs=1e-15)


def test_correlation_is_null_only_for_columns_constant_on_shared_rows(spark):
    rows = [(1e6, float(k), None) for k in range(40)] + [(float(k), None, 1.0) for k in range(40)]
    rows += [(1e6 + 1e-3 * k, None, 5.0 + k) for k in range(10)]
    found = {(r.col_a, r.col_b): r["corr"] for r in pairwise_correlations(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert found["a", "b"] is None and found["b", "c"] is None and found["a", "a"] == 1
    slight = spark.createDataFrame([(1e6 + 1e-6 * k, float(k)) for k in range(50)] + [(0.0, None)] * 50, "a double, b double")
    assert pairwise_correlations(slight, ["a", "b"]).filter("col_a != col_b").first()["corr"] == pytest.approx(1, abs=1e-6)

"""Evaluation metrics against their SQL statements and worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from credora import schema as S
from credora.operators import metrics as M
from credora.plans import evaluation as E
from credora.sources.tables import read_scores
from conftest import compare_sql

KEYS = {
    "confusion_matrix": ["feature_set", "model", "label", "prediction"],
    "threshold_metrics": ["feature_set", "model"],
    "roc_curve": ["feature_set", "model", "threshold"],
    "pr_curve": ["feature_set", "model", "threshold"],
    "roc_auc": ["feature_set", "model"],
    "average_precision": ["feature_set", "model"],
    "model_metrics": ["feature_set", "model"],
    "threshold_sweep": ["feature_set", "model", "threshold"],
    "metrics_long": ["feature_set", "model", "metric"],
    "best_model": ["feature_set"],
    "normalize_metrics": ["feature_set", "model"],
    "composite_ranking": ["feature_set", "model"],
    "model_summary": ["feature_set", "model"],
    "probability_histogram": ["feature_set", "label", "bin"],
    "risk_band": ["account_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, medium, name):
    df = getattr(E, name)(spark, medium)
    compare_sql(df, medium, getattr(E, name.upper() + "_SQL"), KEYS[name], rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name", ["model_metrics", "roc_curve", "threshold_sweep", "probability_histogram"])
def test_odd_tables(spark, odd, name):
    df = getattr(E, name)(spark, odd)
    compare_sql(df, odd, getattr(E, name.upper() + "_SQL"), KEYS[name])


def _scores(spark, labels, probs, preds, model="m"):
    """Made-up predictions for worked examples."""
    rows = [(3, model, i, y, d, p) for i, (y, p, d) in enumerate(zip(labels, probs, preds))]
    return spark.createDataFrame(rows, S.SCORES_SCHEMA)


def test_worked_examples(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], [0, 0, 0, 1])
    r = M.model_metrics(df).collect()[0]
    assert (r.accuracy, r.precision, r.recall) == (0.75, 1.0, 0.5)
    assert r.f1 == pytest.approx(2 / 3)
    assert r.roc_auc == pytest.approx(0.75)
    assert r.pr_auc == pytest.approx(0.833333, abs=1e-6)
    tied = M.model_metrics(_scores(spark, [0, 0, 1, 1], [0.5] * 4, [0] * 4)).collect()[0]
    assert (tied.roc_auc, tied.pr_auc, tied.f1) == (0.5, 0.5, 0.0)
    none = M.model_metrics(_scores(spark, [0, 0, 1, 1], [None] * 4, [0, 0, 0, 1])).collect()[0]
    assert none.roc_auc == pytest.approx(0.75) and none.pr_auc == pytest.approx(0.75)


def test_auc_invariant_under_monotone_transform(spark, medium):
    scores = read_scores(spark, medium)
    base = M.roc_auc(scores).toPandas().set_index(["feature_set", "model"])
    moved = M.roc_auc(scores.withColumn("probability", F.pow(F.col("probability"), 3.0) * 7 - 2)).toPandas()
    moved = moved.set_index(["feature_set", "model"])
    assert (base["roc_auc"] - moved.loc[base.index, "roc_auc"]).abs().max() < 1e-12


def test_binned_auc_within_tolerance(spark, medium):
    exact = E.roc_auc(spark, medium).toPandas().set_index(["feature_set", "model"])["roc_auc"]
    approx = E.binned_roc_auc(spark, medium).toPandas().set_index(["feature_set", "model"])["approx_roc_auc"]
    assert set(approx.index) == set(exact.dropna().index) - {(3, "scorecard")}
    assert ((approx - exact.loc[approx.index]).abs() <= 0.005).all()


def test_binned_auc_falls_back_to_exact_on_crowded_bins(spark):
    # made-up scores crowded into one bin so the bound forces the exact path
    labels = [i % 2 for i in range(200)]
    probs = [0.5 + (i % 7) * 1e-7 * (1 if i % 2 else -1) for i in range(200)]
    df = _scores(spark, labels, probs, [0] * 200)
    approx = M.binned_roc_auc(df).collect()[0].approx_roc_auc
    assert approx == pytest.approx(M.roc_auc(df).collect()[0].roc_auc)


def test_risk_band_edges(spark):
    df = _scores(spark, [0, 0, 0, 0], [0.5, 0.25, 0.2499, None], [0] * 4, model="leafwise_boosting")
    df = df.withColumn("feature_set", F.lit(44))
    bands = [r.band for r in M.risk_band(df, 0.5).orderBy("account_id").collect()]
    assert bands == ["High", "Medium", "Low", None]


def test_auc_of_billions_of_rows_does_not_overflow(spark, monkeypatch):
    ranked = spark.createDataFrame(
        [(3, "m", 0.9, 4 * 10**9, 10**9, 4 * 10**9, 10**9, 5 * 10**9, 5 * 10**9), (3, "m", 0.1, 10**9, 4 * 10**9, 5 * 10**9, 5 * 10**9, 5 * 10**9, 5 * 10**9)],
        "feature_set int, model string, score double, pos long, neg long, cum_pos long, cum_neg long, total_pos long, total_neg long")
    monkeypatch.setattr(M, "_ranked", lambda *a, **k: ranked)
    assert M.ranking_metrics(None).first()["roc_auc"] == pytest.approx(0.8)

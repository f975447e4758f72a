"""Learners: exact optima, brute-force neighbours, hand-checked splits,
limits, quality above the base rate and exact save/load round trips."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from credora import schema as S
from credora.models import boosting as B
from credora.models import families as FA
from credora.models import neighbours as NB
from credora.models import search as SE
from credora.models import trees as T
from credora.models import tuning as TU
from credora.plans import training as TRN
from credora.plans.profile import ACCOUNTS_SQL
from conftest import duck

INPUTS = [S.LIMIT, "pay_0", "pay_amt1"]


def _z_frame(folder):
    """Standardised inputs computed independently in DuckDB and pandas."""
    acc = duck(folder).execute(ACCOUNTS_SQL).df()
    fit = acc[acc[S.LABEL].notna()]
    out = pd.DataFrame({"id": acc["id"], S.LABEL: acc[S.LABEL]})
    for c in INPUTS:
        med = fit[c].astype(float).median()
        filled = acc[c].astype(float).fillna(med)
        ff = fit[c].astype(float).fillna(med)
        sd = ff.std(ddof=0)
        out[c] = 0.0 if sd == 0 else (filled - ff.mean()) / sd
    return out


def test_logistic_regression_matches_newton_optimum(spark, medium):
    z = _z_frame(medium)
    z = z[z[S.LABEL].notna()]
    X = np.column_stack([np.ones(len(z)), z[INPUTS].to_numpy()])
    y = z[S.LABEL].to_numpy(dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = np.zeros(4)
    reg = np.diag([0.0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (w * (p - y)) + reg @ beta
        H = (X * (w * p * (1 - p))[:, None]).T @ X + reg
        beta -= np.linalg.solve(H, g)
    got = TRN.logistic_regression(spark, medium).toPandas().set_index("term")["coefficient"]
    for term, b in zip(["intercept", *INPUTS], beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_knn_matches_brute_force(spark, odd):
    got = TRN.knn_classify(spark, odd).toPandas().set_index("id")
    z = _z_frame(odd)
    tr, q = z[z[S.LABEL].notna()], z[z[S.LABEL].isna()]
    X, ids, lab = tr[INPUTS].to_numpy(), tr["id"].to_numpy(), tr[S.LABEL].to_numpy()
    assert set(got.index) == set(q["id"])
    for qid, qx in zip(q["id"].tolist(), q[INPUTS].to_numpy()):
        d = np.sqrt(((X - qx) ** 2).sum(1))
        order = np.lexsort((ids, d))[:5]
        row = got.loc[qid]
        assert row.probability == pytest.approx(lab[order].mean())
        assert row.prediction == int(lab[order].mean() > 0.5)
        assert row.nearest_id == ids[order[0]] and row.nearest_distance == pytest.approx(d[order[0]])


def test_knn_hot_coordinate_and_distance_votes(spark):
    # made-up points: many copies of one coordinate, ties resolved by id
    train = spark.createDataFrame([(i, 0.0, 0.0, i % 2) for i in range(1, 41)] + [(100, 3.0, 3.0, 1)],
                                  "id long, a double, b double, label int")
    queries = spark.createDataFrame([(1000, 0.0, 0.0), (1001, 2.9, 3.0)], "id long, a double, b double")
    out = {r.id: r for r in NB.classify(train, queries, ["a", "b"], k=3).collect()}
    assert out[1000].nearest_id == 1 and out[1000].probability == pytest.approx(2 / 3)
    assert out[1001].nearest_id == 100
    dist = {r.id: r for r in NB.classify(train, queries, ["a", "b"], k=3, weights="distance").collect()}
    assert dist[1000].probability == pytest.approx(2 / 3)


def test_booster_first_split_matches_hand_calculation(spark):
    # made-up rows: x separates the labels except one row
    rows = [(i, float(i), 1 if i >= 6 else 0) for i in range(10)] + [(10, 2.0, 1)]
    df = spark.createDataFrame(rows, "id long, x double, label int")
    p = B.BoostParams(n_estimators=1, max_depth=1, learning_rate=1.0, reg_lambda=1.0, base_from_mean=False,
                      max_bins=16)
    model = B.fit_booster(df, ["x"], "label", None, p)
    root = model["trees"][0][0]
    y = np.array([r[2] for r in rows], dtype=float)
    x = np.array([r[1] for r in rows])
    g, h = 0.5 - y, np.full(len(y), 0.25)
    best = max(
        (0.5 * (g[x < t].sum() ** 2 / (h[x < t].sum() + 1) + g[x >= t].sum() ** 2 / (h[x >= t].sum() + 1)
                - g.sum() ** 2 / (h.sum() + 1)), t)
        for t in sorted(set(x))[1:]
    )
    assert root["threshold"] == best[1]
    assert root["gain"] == pytest.approx(best[0])


def test_booster_limits_quality_and_roundtrip(spark, medium):
    data = TRN.model_data(spark, medium, 18)
    leafwise = FA.estimator("leafwise_boosting", data.features, TRN.LABEL,
                            {"n_estimators": 3, "num_leaves": 5, "max_depth": 4, "learning_rate": 0.3}, "w_bal")
    model = leafwise.fit(data.search)
    for nodes in model.fitted()["trees"]:
        leaves = [n for n in nodes if n["feature"] is None]
        assert len(leaves) <= 5 and max(n["depth"] for n in nodes) <= 4
    ap = TU.average_precision(model, data.test, TRN.LABEL)
    base = data.test.agg(F.avg(TRN.LABEL)).collect()[0][0]
    assert ap > base


@pytest.mark.parametrize("family", FA.FAMILIES)
def test_family_roundtrip_scores_identically(spark, small, family):
    out = TRN.model_roundtrip(spark, small, sets=(3,), families=(family,)).collect()[0]
    assert out.identical and out.rows > 0


@pytest.mark.parametrize("family", FA.GROWTH)
def test_wide_models_roundtrip(spark, small, family):
    """Set 44, with models too large for a column expression among them."""
    out = TRN.model_roundtrip(spark, small, sets=(44,), families=(family,)).collect()[0]
    assert out.identical and out.rows > 0


@pytest.mark.parametrize("job", [TRN.model_roundtrip, partial(TRN.train_models, params={"decision_tree": {}, "gradient_boosting": {}})])
def test_models_are_fitted_side_by_side(spark, small, monkeypatch, job):
    families, fit, met = ("decision_tree", "gradient_boosting"), TRN.fit_family, Barrier(2, timeout=60)

    def waiting(*args):
        met.wait()  # fails unless both fits are under way
        return fit(*args)

    monkeypatch.setattr(TRN, "fit_family", waiting)
    assert [(r.model, r.feature_set) for r in job(spark, small, sets=(3,), families=families).collect()] == [(f, 3) for f in families]


def test_bayes_proposals_repeat():
    space = TRN.SPACES["regularized_boosting"]
    rng = np.random.default_rng(0)
    hist = [({n: d.from_unit(rng.random()) for n, d in space.items()}, 0.3 + i / 100) for i in range(12)]
    a, b = (TU.propose(space, hist, np.random.default_rng(1)) for _ in range(2))
    assert a == b and set(a) == set(space)
    assert 3 <= a["max_depth"] <= 8 and 0.01 <= a["learning_rate"] <= 0.2 and 0.0 <= a["gamma"] <= 0.5


def test_predictions_come_from_saved_models(spark, small):
    models = TRN.train_models(spark, small, sets=(3,), families=("logistic_regression", "decision_tree"))
    preds = TRN.predict_models(spark, small, models)
    assert preds.columns == ["feature_set", "model", "account_id", "label", "prediction", "probability"]
    per = {r.model: r["count"] for r in preds.groupBy("model").count().collect()}
    assert set(per) == {"logistic_regression", "decision_tree", "scorecard"} and len(set(per.values())) == 1


def made_up_rows(n=600, seed=3):
    """Invented inputs with few distinct values in one column, and a noisy label."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 4, n), rng.normal(size=n)])
    return x, (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=n) > 1).astype(float)


def test_largest_gain_splits_first():
    x, y = made_up_rows()
    data = T.binned(x, [np.unique(np.quantile(c, np.arange(1, 16) / 16)) for c in x.T])
    every, none = np.arange(len(y)), np.zeros(0, dtype=int)
    rule = T.Rule(worth="gini", min_leaf=5)
    whole, _ = T.grow(data, -y, np.ones(len(y)), every, none, rule)
    for leaves in (2, 5, 9):
        tree, held = T.grow(data, -y, np.ones(len(y)), every, none, replace(rule, max_leaves=leaves))
        open_nodes, expected = [0], []
        for _ in range(leaves - 1):
            best = max(open_nodes, key=lambda k: whole.gain[k])
            open_nodes.remove(best)
            open_nodes += [whole.left[best], whole.right[best]]
            expected.append(whole.gain[best])
        assert len(held) == leaves and sorted(g for g in tree.gain if g) == pytest.approx(sorted(expected))


def test_leaves_that_may_not_split_are_not_counted(monkeypatch):
    counted, histogram = [], T.Rows.histogram
    monkeypatch.setattr(T.Rows, "histogram", lambda self, rows, g, h: counted.append(len(rows)) or histogram(self, rows, g, h))
    x = np.random.default_rng(4).random((4000, 3))
    y = (x.sum(axis=1) > 1.5).astype(float)
    data = T.binned(x, [np.arange(1, 16) / 16] * 3)
    tree, held = T.grow(data, -y, np.ones(len(y)), np.arange(len(y)), np.arange(0), T.Rule(worth="gini", max_depth=2))
    # The root and the smaller of its two children; the four leaves are at the depth limit.
    assert len(held) == 4 and counted == [4000, min(tree.stats[1][2], tree.stats[2][2])]


def test_pruning_matches_weakest_links():
    """Each step removes the branch that lowers impurity least per leaf, as long as that is at most alpha."""
    x, y = made_up_rows(300)
    data = T.binned(x, [np.unique(np.quantile(c, np.arange(1, 32) / 32)) for c in x.T])
    tree, _ = T.grow(data, -y, np.ones(len(y)), np.arange(len(y)), np.zeros(0, dtype=int), T.Rule(worth="gini", min_leaf=3))

    def risk(k):
        p = -tree.stats[k][0] / tree.stats[k][1]
        return 2 * p * (1 - p) * tree.stats[k][1] / len(y)

    for alpha in (0.0005, 0.002, 0.01, 0.2):
        ends = {k for k, f in enumerate(tree.feature) if f < 0}

        def leaves(k):
            return [k] if k in ends else leaves(tree.left[k]) + leaves(tree.right[k])

        while 0 not in ends:
            inner, todo = [], [0]
            while todo:
                k = todo.pop()
                if k not in ends:
                    inner.append(k)
                    todo += [tree.left[k], tree.right[k]]
            links = {k: (risk(k) - sum(map(risk, leaves(k)))) / (len(leaves(k)) - 1) for k in inner}
            weakest = min(links, key=links.get)
            if links[weakest] > alpha + 1e-12:
                break
            ends.add(weakest)
        leaf = T.leaves_within(tree, alpha=alpha)
        assert set(leaves(0)) == set(leaf.tolist()) & {k for k in range(len(leaf)) if leaf[k] == k and (tree.feature[k] < 0 or leaf[tree.left[k]] == k)}


def test_shared_fits_score_like_separate_ones(spark, small):
    data = TRN.model_data(spark, small, 18)
    splits = TRN.fold_splits("cv_fold", 3)
    grids = {
        "leafwise_boosting": {"n_estimators": [3, 8], "num_leaves": [4, 9], "subsample": [0.8]},
        "regularized_boosting": {"n_estimators": [2, 5], "colsample": [0.7]}, "random_forest": {"n_estimators": [2, 6]},
        "decision_tree": {"max_depth": [2, None], "min_samples_split": [2, 60], "min_samples_leaf": [5], "ccp_alpha": [0.0, 0.004], "criterion": ["gini", "entropy"]},
        "nearest_neighbours": {"k": [3, 9], "weights": ["uniform", "distance"], "metric": ["manhattan"]},
    }
    for family, grid in grids.items():
        candidates = TU.expand_grid(grid)
        together = SE.cross_validated(data.search, data.features, TRN.LABEL, family, candidates, splits)
        for i in (0, len(candidates) - 1):
            alone = SE.cross_validated(data.search, data.features, TRN.LABEL, family, [candidates[i]], splits)
            assert np.allclose(together[i], alone[0])


def test_unknown_parameters_are_refused():
    with pytest.raises(TypeError):
        FA.ensemble_params("random_forest", {"min_sample_split": 3})


def test_large_tables_are_counted_like_small_ones():
    """Inputs counted jointly give the sums of each input on its own."""
    x, y = made_up_rows(T.MANY_ROWS + 5000)
    x[::7, 2] = np.nan
    data = T.binned(x, [np.unique(np.nanquantile(c, np.arange(1, 64) / 64)) for c in x.T])
    rows = np.flatnonzero(np.arange(len(y)) % 9)
    assert len(rows) > T.MANY_ROWS and len(data.joint) < x.shape[1]
    halves = [data.histogram(r, y - 0.3, y + 0.1) for r in np.array_split(rows, 2)]
    assert np.allclose(data.histogram(rows, y - 0.3, y + 0.1), sum(halves))


def test_forest_trees_follow_the_best_splits():
    """Grown level by level, a tree that sees all inputs is the one grown leaf by leaf."""
    x, y = made_up_rows(3000)
    data = T.binned(x, [np.unique(np.quantile(c, np.arange(1, 32) / 32)) for c in x.T])
    every, none, ones = np.arange(len(y)), np.zeros(0, dtype=int), np.ones(len(y))
    for limits in ({"min_leaf": 4}, {"max_depth": 5}, {"min_split": 40}):
        rule = T.Rule(worth="gini", **limits)
        one, held = T.grow(data, -y, ones, every, none, rule)
        two = T.grow_levels(data, -y, ones, every, rule, np.random.default_rng(1))
        values, expected = rule.values(one.stats), np.empty(len(y))
        for leaf, rows in held.items():
            expected[rows] = values[leaf]
        assert len(one.stats) == len(two.stats)
        assert np.allclose(rule.values(two.stats)[two.leaf_of(data, every)], expected)


def test_parts_of_a_forest_make_the_whole(spark, monkeypatch):
    x, y = made_up_rows()
    df = spark.createDataFrame([(i, *map(float, r), int(v)) for i, (r, v) in enumerate(zip(x, y))], "id long, a double, b double, c double, label int")
    p = FA.ensemble_params("random_forest", {"n_estimators": 7, "max_depth": 4})
    whole = B.fit_booster(df, ["a", "b", "c"], "label", None, p)
    monkeypatch.setattr(B, "FOREST_PARTS", 1)
    assert len(whole["trees"]) == 7 and B.fit_booster(df, ["a", "b", "c"], "label", None, p) == whole


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_neighbours_on_many_inputs_match_brute_force(spark, monkeypatch, metric):
    """Several blocks, copies and equal distances; the smaller id comes first."""
    monkeypatch.setattr(NB, "BLOCK_ROWS", (40, 70))
    monkeypatch.setattr(NB, "PART_ROWS", (16, 32))
    rng = np.random.default_rng(5)
    names = [f"x{i}" for i in range(6)]
    x, q = rng.integers(0, 3, (300, 6)).astype(float), rng.integers(0, 3, (90, 6)) + 0.5 * rng.integers(0, 2, (90, 6))
    x[:40] = x[0]
    frame = lambda v, first: spark.createDataFrame(pd.DataFrame(v, columns=names).assign(id=range(first, first + len(v)), label=[i % 2 for i in range(len(v))]))
    got = NB.nearest(frame(x, 0), frame(q, 1000), names, 7, metric).toPandas().sort_values(["query", "rank"])
    assert len(got) == 7 * len(q)
    for i, point in enumerate(q):
        gap = np.abs(x - point).sum(1) if metric == "manhattan" else np.sqrt(((x - point) ** 2).sum(1))
        order = np.lexsort((np.arange(300), gap))[:7]
        mine = got[got["query"] == 1000 + i]
        assert mine["neighbour"].tolist() == order.tolist() and mine["label"].tolist() == (order % 2).tolist()
        assert mine["distance"].to_numpy() == pytest.approx(gap[order])

"""Training jobs: the exact logistic fit and neighbour vote on the three-column
inputs, tuning and fitting of every family on the processed bundles, nested
cross-validation, predictions of saved models, model round trips, importances and
the whole training and comparison run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora import schema as S
from credora.models import families as FA
from credora.models import neighbours as NB
from credora.models import search as SE
from credora.models import tuning as TU
from credora.models.linear import newton_logistic
from credora.operators import sampling as SM
from credora.operators.rules import ScorecardModel
from credora.plans.evaluation import compare_predictions
from credora.plans.preparation import build_bundle, bundle_columns
from credora.plans.rules import RULE_INPUTS, standardised_inputs
from credora.session import run_dir, shared_dir, side_by_side
from credora.sources.tables import labelled, load_accounts

# Families tuned over a whole grid.
GRIDS = {
    "logistic_regression": {"C": [0.001, 0.01, 0.1, 1, 10]},
    "decision_tree": {"criterion": ["gini", "entropy"], "max_depth": [3, 4, 5, 6, 8, 10, None],
                      "min_samples_split": [2, 10, 25, 50], "min_samples_leaf": [10, 20, 50, 100],
                      "class_weight": [None, "balanced"], "ccp_alpha": [0.0, 0.001, 0.005, 0.01]},
    "gradient_boosting": {"n_estimators": [100, 200], "learning_rate": [0.05, 0.1], "max_depth": [3, 4, 5],
                          "subsample": [0.8, 1.0], "min_samples_split": [2, 10]},
    "leafwise_boosting": {"n_estimators": [100, 300, 500], "learning_rate": [0.01, 0.05, 0.1],
                          "num_leaves": [15, 31, 63], "max_depth": [-1, 5, 10], "subsample": [0.8, 1.0]},
    "nearest_neighbours": {"k": [5, 11, 15, 21, 25], "weights": ["uniform", "distance"],
                           "metric": ["manhattan", "euclidean"]},
}
# Families tuned by thirty trials of a model-based search.
SPACES = {
    "random_forest": {"n_estimators": TU.Dim("int", 100, 500), "max_depth": TU.Dim("int", 5, 50),
                      "min_samples_split": TU.Dim("int", 2, 20), "min_samples_leaf": TU.Dim("int", 1, 10),
                      "max_features": TU.Dim("cat", choices=("sqrt", "log2"))},
    "regularized_boosting": {"max_depth": TU.Dim("int", 3, 8), "n_estimators": TU.Dim("int", 100, 500),
                             "learning_rate": TU.Dim("log", 0.01, 0.2), "subsample": TU.Dim("real", 0.6, 1.0),
                             "colsample": TU.Dim("real", 0.6, 1.0), "gamma": TU.Dim("real", 0.0, 0.5),
                             "reg_alpha": TU.Dim("log", 0.01, 1.0), "reg_lambda": TU.Dim("log", 1.0, 10.0)},
}
LABEL = S.LABEL
TRAINED = "model string, feature_set int, params string, average_precision double, model_path string"


@dataclass
class ModelData:
    search: DataFrame   # train + validation rows, with folds and weights
    test: DataFrame
    features: list[str]
    feature_set: int
    bundle: object


def class_weight_columns(rows: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
    """Add balanced weights ``w_bal`` = n / (2 n_c) and positive weights ``w_pos``
    = n_0 / max(n_1, 1) for label 1, from the rows' own class counts."""
    counts = counts if counts is not None else SM.class_counts(rows, LABEL)
    n = sum(counts.values())
    bal = F.lit(1.0)
    for c, nc in counts.items():
        bal = F.when(F.col(LABEL) == c, F.lit(n / (2.0 * nc))).otherwise(bal)
    spw = counts.get(0, 0) / max(counts.get(1, 0), 1)
    pos = F.when(F.col(LABEL) == 1, F.lit(float(spw))).otherwise(F.lit(1.0))
    return rows.withColumn("w_bal", bal).withColumn("w_pos", pos)


def model_data(spark: SparkSession, folder: str, n: int, outer: int = 5, folds: bool = True) -> ModelData:
    """Processed rows of set ``n``: search rows (train + validation) with class
    weights and, when ``folds``, outer and 3-fold assignments; test rows apart."""
    shared_dir(spark)  # names the checkpoint folder
    bundle = build_bundle(load_accounts(spark, folder), n)
    feats = bundle_columns(bundle.model)
    rows = bundle.rows.checkpoint()
    search = SM.union_train_val(rows)
    counts = SM.class_counts(search, LABEL)
    if folds:
        search = SM.stratified_folds(search, outer, salt="outer", counts=counts).withColumnRenamed("fold", "outer_fold")
        search = SM.stratified_folds(search, 3, salt="final", counts=counts).withColumnRenamed("fold", "cv_fold")
    search = class_weight_columns(search, counts).checkpoint()
    test = rows.filter(F.col("split") == "test")
    return ModelData(search, test, feats, n, bundle)


def weight_for(family: str, params: Mapping) -> str | None:
    return {"balanced": "w_bal", "positive": "w_pos", None: None}[SE.weighting(family, params)]


def fit_family(family: str, rows: DataFrame, feats: Sequence[str], params: Mapping):
    """Fit one family with its class weighting on rows carrying w_bal / w_pos."""
    p, weight = {k: v for k, v in params.items() if k != "class_weight"}, weight_for(family, params)
    if family == "logistic_regression":
        p["_weight_sum"] = rows.agg(F.sum(weight)).first()[0]
    return FA.estimator(family, feats, LABEL, p, weight).fit(rows)


def fold_splits(column: str, folds: int) -> list:
    """Teach on all folds but one and score that one, for each."""
    return [(F.col(column) != f, F.col(column) == f) for f in range(folds)]


def tune(data: ModelData, family: str, grid: Mapping | None = None) -> list[TU.Trial]:
    """All trials of the family's search over three folds of the search rows."""
    splits = fold_splits("cv_fold", 3)
    if grid is None and family in SPACES:
        return TU.bayes_search(family, data.search, data.features, LABEL, SPACES[family], splits)
    return TU.grid_search(family, data.search, data.features, LABEL, grid or GRIDS[family], splits)


def nested(data: ModelData, family: str, grid: Mapping | None = None, outer: int = 5, inner: int = 3) -> list[dict]:
    """Per outer fold: the winner of the whole grid on the outer training rows, and
    its average precision on the held-out fold."""
    grid = grid or GRIDS[family]
    outer_df, inner_df = SM.nested_folds(data.search.drop("outer_fold", "cv_fold"), outer, inner)
    own = inner_df.groupBy(S.ID).agg(F.map_from_entries(F.collect_list(F.struct("outer_fold", "inner_fold"))).alias("inner"))
    rows = outer_df.join(own, S.ID).checkpoint()
    fold = lambda o: F.col("inner")[o]
    splits = [(fold(o) != i, fold(o) == i) for o in range(outer) for i in range(inner)]
    candidates = TU.expand_grid(grid)
    scores = SE.cross_validated(rows, data.features, LABEL, family, candidates, splits)
    means = scores.reshape(len(candidates), outer, inner).mean(axis=2)
    winners = [TU.best_of([TU.Trial(c, p, means[c, o]) for c, p in enumerate(candidates)]).params for o in range(outer)]
    held = SE.cross_validated(rows, data.features, LABEL, family, winners, fold_splits("outer_fold", outer))
    return [{"outer_fold": o, "params": p, "average_precision": float(held[o, o])} for o, p in enumerate(winners)]


def family_search(spark: SparkSession, folder: str, family: str, n: int = 44, grid: Mapping | None = None) -> DataFrame:
    """Every trial of one family's search on set ``n``; the best is fitted again on all
    search rows and saved, and its row carries the path."""
    data = model_data(spark, folder, n)
    trials = tune(data, family, grid)
    path = run_dir(spark, f"model_{family}_{n}")
    FA.save_model(fit_family(family, data.search, data.features, TU.best_of(trials).params), path)
    df = TU.trials_frame(spark, trials, {"model": family, "feature_set": n})
    return df.withColumn("model_path", F.when(F.col("is_best"), F.lit(path)))


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """1,792 trees limited and pruned in different ways."""
    return family_search(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return family_search(spark, folder, "random_forest")


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return family_search(spark, folder, "gradient_boosting")


def regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return family_search(spark, folder, "regularized_boosting")


def leafwise_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return family_search(spark, folder, "leafwise_boosting")


def grid_search(spark: SparkSession, folder: str, family: str = "logistic_regression", n: int = 3) -> DataFrame:
    """Every candidate's mean average precision over 3 stratified folds; the
    best is refit on all search rows."""
    return family_search(spark, folder, family, n, GRIDS[family])


def bayes_search(spark: SparkSession, folder: str, family: str = "regularized_boosting", n: int = 3) -> DataFrame:
    """Thirty trials over integer, real, log-uniform and categorical ranges, each a
    3-fold cross-validation; the best is refit on all search rows."""
    return family_search(spark, folder, family, n)


def nested_cv(spark: SparkSession, folder: str, family: str = "logistic_regression", n: int = 3) -> DataFrame:
    """Five outer folds, each running the whole grid search inside; reports each
    fold's winner and held-out AP with the mean and population std."""
    res = nested(model_data(spark, folder, n), family)
    scores = [r["average_precision"] for r in res]
    rows = [(r["outer_fold"], json.dumps(r["params"], sort_keys=True), r["average_precision"]) for r in res]
    df = spark.createDataFrame(rows, "outer_fold int, params string, average_precision double")
    return df.select(
        F.lit(family).alias("model"), F.lit(n).alias("feature_set"), "*",
        F.lit(float(np.mean(scores))).alias("mean_average_precision"),
        F.lit(float(np.std(scores))).alias("std_average_precision"),
    )


def train_model_family(spark: SparkSession, folder: str, family: str = "logistic_regression",
                       sets: tuple[int, ...] = (3, 18, 44), out: str | None = None) -> DataFrame:
    """For each feature set: nested CV report, final search on all search rows,
    refit and save. One row per (feature set, stage)."""
    base = out or run_dir(spark, f"family_{family}")
    rows = []
    for n in sets:
        data = model_data(spark, folder, n)
        for r in nested(data, family):
            rows.append((n, f"outer_{r['outer_fold']}", json.dumps(r["params"], sort_keys=True), r["average_precision"], None))
        best = TU.best_of(tune(data, family))
        path = f"{base}/{family}_{n}"
        FA.save_model(fit_family(family, data.search, data.features, best.params), path)
        rows.append((n, "final", json.dumps(best.params, sort_keys=True), best.score, path))
    df = spark.createDataFrame(rows, "feature_set int, stage string, params string, average_precision double, model_path string")
    return df.select(F.lit(family).alias("model"), "*")


def logistic_regression(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression of default on
    the standardised limit, latest status and latest payment."""
    z = class_weight_columns(labelled(standardised_inputs(load_accounts(spark, folder))))
    beta = newton_logistic(z, RULE_INPUTS, LABEL, "w_bal", c)
    rows = list(zip(["intercept", *RULE_INPUTS], [float(b) for b in beta]))
    return spark.createDataFrame(rows, "term string, coefficient double")


def knn_classify(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Default estimates for unlabelled accounts from their k nearest labelled
    accounts on the standardised three inputs."""
    z = standardised_inputs(load_accounts(spark, folder))
    train = z.filter(F.col(LABEL).isNotNull())
    queries = z.filter(F.col(LABEL).isNull())
    out = NB.classify(train, queries, RULE_INPUTS, k=k, label=LABEL)
    return out.select("id", "probability", "prediction", "nearest_id", "nearest_distance")


def train_models(spark: SparkSession, folder: str, sets: Sequence[int] = (3, 18, 44), families: Sequence[str] = tuple(FA.FAMILIES),
                 params: Mapping[str, Mapping] | None = None, out: str | None = None) -> DataFrame:
    """Tune, fit and save every family on every feature set.

    Families named in ``params`` are fitted with these parameters instead of a search.
    Returns one row per saved model: ``model, feature_set, params, average_precision,
    model_path``. Families and sets are worked on side by side.
    """
    base = out or run_dir(spark, "models")
    prepared = side_by_side(spark, [partial(model_data, spark, folder, n) for n in sets])

    def train(data: ModelData, family: str) -> tuple:
        fixed = (params or {}).get(family)
        best = TU.Trial(0, dict(fixed), None) if fixed is not None else TU.best_of(tune(data, family))
        path = f"{base}/{family}_{data.feature_set}"
        FA.save_model(fit_family(family, data.search, data.features, best.params), path)
        return family, data.feature_set, json.dumps(best.params, sort_keys=True), best.score, path

    return spark.createDataFrame(side_by_side(spark, [partial(train, data, family) for data in prepared for family in families]), TRAINED)


def predict_models(spark: SparkSession, folder: str, models: DataFrame) -> DataFrame:
    """Predictions of every saved model on the test rows, and of the default scorecard
    on set 3: the layout of the prediction table.

    ``models`` is what ``train_models`` returned; nothing is fitted here.
    """
    parts = []
    saved = models.collect()
    for n in sorted({m["feature_set"] for m in saved}):
        test = model_data(spark, folder, n, folds=False).test
        for m in (m for m in saved if m["feature_set"] == n):
            parts.append(TU.predictions(FA.load_model(m["model"], m["model_path"]), test, n, m["model"], label=LABEL))
        if n == 3:
            parts.append(ScorecardModel().transform(test).select(
                F.lit(3).alias("feature_set"), F.lit("scorecard").alias("model"), F.col("id").alias("account_id"),
                F.col(LABEL).cast("int").alias("label"), F.col("prediction").cast("int"),
                F.lit(None).cast("double").alias("probability")))
    return reduce(DataFrame.unionByName, parts)


def model_roundtrip(spark: SparkSession, folder: str, sets: Sequence[int] = (3, 18, 44), families: Sequence[str] = tuple(FA.FAMILIES),
                    params: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Fit, save, reload and rescore each family on each feature set; reports whether the
    reloaded model scores the test rows exactly as before. Models are checked side by side."""
    base = run_dir(spark, "roundtrip")
    prepared = side_by_side(spark, [partial(model_data, spark, folder, n, folds=False) for n in sets])

    def check(data: ModelData, family: str) -> tuple:
        n, path = data.feature_set, f"{base}/{family}_{data.feature_set}"
        model = fit_family(family, data.search, data.features, (params or {}).get(family, {}))
        FA.save_model(model, path)
        score = lambda m, side: TU.predictions(m, data.test, n, family, label=LABEL).select("account_id", F.struct("probability", "prediction").alias(side))
        both = score(model, "before").join(score(FA.load_model(family, path), "after"), "account_id", "full")
        differing = F.count_if(~F.col("before").eqNullSafe(F.col("after")))
        return family, n, path, *both.agg(F.count("*"), differing).first()

    checks = side_by_side(spark, [partial(check, data, family) for data in prepared for family in families])
    counted = spark.createDataFrame(checks, "model string, feature_set int, model_path string, rows long, differing long")
    return counted.withColumn("identical", F.col("differing") == 0)


def top_importances(spark: SparkSession, folder: str, n: int = 44, top: int = 10) -> DataFrame:
    """Ten most important inputs of the tuned tree, forest and boosted models: their
    share of all gains, or of the mean gains of a split for the booster."""
    kinds = {"decision_tree": "total_gain", "random_forest": "total_gain", "regularized_boosting": "mean_gain"}
    rows = []
    for m in train_models(spark, folder, (n,), tuple(kinds)).collect():
        shares = FA.load_model(m["model"], m["model_path"]).importances(kinds[m["model"]])
        ranked = sorted(shares.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
        rows += [(m["model"], n, i, f, float(v)) for i, (f, v) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "model string, feature_set int, rank int, feature string, importance double")


def full_training_run(spark: SparkSession, folder: str, sets: Sequence[int] = (3, 18, 44)) -> DataFrame:
    """Prepare each feature set, tune and save every family on it, predict the test split
    with the saved models and rank them per set."""
    return compare_predictions(predict_models(spark, folder, train_models(spark, folder, sets)).checkpoint())

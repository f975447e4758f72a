"""The classifier families, each as an estimator whose fitted model adds the
default probability ``p1`` and the class ``prediction`` (1 when p1 > 0.5).

* logistic_regression -- minimises ``||b||^2 / 2 + C * sum_i w_i * logloss_i``
  with balanced weights: exactly by Newton's method for up to 20 inputs,
  otherwise with MLlib ``LogisticRegression`` (no internal standardisation,
  ``regParam = 1 / (C * sum of weights)``).
* decision_tree, random_forest, gradient_boosting, regularized_boosting,
  leafwise_boosting -- ensembles of :mod:`credora.models.boosting`; they differ in what
  a split is worth, how trees are limited and how rows are weighted (``ensemble_params``).
* nearest_neighbours -- exact k-NN vote (:mod:`credora.models.neighbours`).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.models import neighbours as NB
from credora.models.boosting import BoostParams, HistBoostingClassifier, HistBoostingModel
from credora.models.linear import LogisticModel, NewtonLogisticRegression

FAMILIES = [
    "logistic_regression", "decision_tree", "random_forest", "gradient_boosting",
    "regularized_boosting", "leafwise_boosting", "nearest_neighbours",
]
GROWTH = {"decision_tree": "tree", "random_forest": "forest", "gradient_boosting": "residual",
          "regularized_boosting": "depthwise", "leafwise_boosting": "leafwise"}
FAMILY_DEFAULTS = {
    "decision_tree": {"n_estimators": 1, "max_depth": None}, "random_forest": {"n_estimators": 100, "max_depth": None, "max_features": "sqrt"},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 3}, "regularized_boosting": {"n_estimators": 100},
    "leafwise_boosting": {"n_estimators": 100, "max_depth": -1, "reg_lambda": 0.0, "min_child_weight": 1e-3, "min_child_samples": 20},
}
# Up to this many inputs the logistic fit is solved exactly by Newton's method
# (one aggregate of (d+1)(d+2)/2 sums per step); wider inputs use MLlib L-BFGS.
NEWTON_MAX_FEATURES = 20


class PositiveProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turn an MLlib output into ``p1`` and an integer ``prediction``."""

    source = Param(Params._dummy(), "source", "'vector' (probability column) or 'value' (regression output)",
                   TypeConverters.toString)

    @keyword_only
    def __init__(self, *, source="vector"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOrDefault(self.source) == "vector":
            p1 = vector_to_array(F.col("_probability"))[1]
        else:
            p1 = F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(1.0))
        out = dataset.withColumn("p1", p1).withColumn("prediction", (F.col("p1") > 0.5).cast("int"))
        return out.drop(*[c for c in ("_probability", "_raw", "_rawPrediction", "_features") if c in out.columns])


def ensemble_params(family: str, params: dict) -> BoostParams:
    """Parameters of a tree family; an unknown name is an error."""
    own = {k: v for k, v in params.items() if not k.startswith("_") and k != "class_weight"}
    if "min_samples_leaf" in own:
        own["min_child_samples"] = own.pop("min_samples_leaf")
    merged = FAMILY_DEFAULTS[family] | own
    merged["max_depth"] = merged.get("max_depth", 6) or 0
    return BoostParams(growth=GROWTH[family], **merged)


def estimator(family: str, features: Sequence[str], label: str, params: dict, weight: str | None = None):
    """An unfitted estimator of ``family`` over ``features``."""
    assemble = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    common = dict(featuresCol="_features", labelCol=label)
    if family == "logistic_regression" and len(features) <= NEWTON_MAX_FEATURES:
        return NewtonLogisticRegression(featuresCols=list(features), labelCol=label, weightCol=weight or "",
                                        C=float(params.get("C", 1.0)))
    if family == "logistic_regression":
        c = params.get("C", 1.0)
        weight_sum = params["_weight_sum"]
        lr = LogisticRegression(
            **common, weightCol=weight, regParam=1.0 / (c * weight_sum), elasticNetParam=0.0,
            standardization=False, maxIter=params.get("max_iter", 200), tol=params.get("tol", 1e-6),
            probabilityCol="_probability", rawPredictionCol="_rawPrediction", predictionCol="_prediction",
        )
        return Pipeline(stages=[assemble, lr, PositiveProbability(source="vector")])
    if family in GROWTH:
        return HistBoostingClassifier.of(features, label, weight, **asdict(ensemble_params(family, params)))
    if family == "nearest_neighbours":
        return NearestNeighbours(featuresCols=list(features), labelCol=label, config=json.dumps(params))
    raise ValueError(f"unknown family {family!r}")


class NearestNeighbours(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    featuresCols = Param(Params._dummy(), "featuresCols", "input columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    config = Param(Params._dummy(), "config", "k, weights, metric (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCols=None, labelCol="label", config="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NearestNeighboursModel":
        cols = ["id", self.getOrDefault(self.labelCol), *self.getOrDefault(self.featuresCols)]
        train = dataset.select(*cols)
        return NearestNeighboursModel(
            featuresCols=self.getOrDefault(self.featuresCols), labelCol=self.getOrDefault(self.labelCol),
            config=self.getOrDefault(self.config), train=train,
        )


class NearestNeighboursModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Holds the training table; saving writes it as Parquet beside the params."""

    featuresCols = Param(Params._dummy(), "featuresCols", "input columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    config = Param(Params._dummy(), "config", "k, weights, metric (JSON)", TypeConverters.toString)
    trainPath = Param(Params._dummy(), "trainPath", "where the training table is stored", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCols=None, labelCol="label", config="{}", trainPath="", train=None):
        super().__init__()
        kwargs = dict(self._input_kwargs)
        self._train = kwargs.pop("train", None)
        self._set(**kwargs)

    def training_table(self, spark) -> DataFrame:
        if self._train is None:
            self._train = spark.read.parquet(self.getOrDefault(self.trainPath))
        return self._train

    def store(self, path: str) -> None:
        """Write the training table and the params under ``path``."""
        self._train.write.mode("errorifexists").parquet(f"{path}/train")
        self._set(trainPath=f"{path}/train")
        self.write().save(f"{path}/params")

    @classmethod
    def restore(cls, path: str) -> "NearestNeighboursModel":
        return cls.load(f"{path}/params")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cfg = json.loads(self.getOrDefault(self.config))
        label = self.getOrDefault(self.labelCol)
        train = self.training_table(dataset.sparkSession).withColumnRenamed(label, "_label")
        votes = NB.classify(
            train, dataset, self.getOrDefault(self.featuresCols), k=int(cfg.get("k", 5)),
            metric=cfg.get("metric", "euclidean"), weights=cfg.get("weights", "uniform"), label="_label",
        ).select("id", F.col("probability").alias("p1"))
        return dataset.join(votes, on="id", how="left").withColumn("prediction", (F.col("p1") > 0.5).cast("int"))


def save_model(model, path: str) -> None:
    if isinstance(model, NearestNeighboursModel):
        model.store(path)
    else:
        model.write().save(path)


def load_model(family: str, path: str):
    if family == "nearest_neighbours":
        return NearestNeighboursModel.restore(path)
    if family in GROWTH:
        return HistBoostingModel.load(path)
    if family == "logistic_regression" and not _is_pipeline_dir(path):
        return LogisticModel.load(path)
    return PipelineModel.load(path)


def _is_pipeline_dir(path: str) -> bool:
    """Saved pipelines keep their stages in a ``stages`` folder."""
    spark = SparkSession.active()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/stages")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_pipeline(model) -> bool:
    return isinstance(model, PipelineModel)

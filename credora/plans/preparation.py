"""Preparation jobs: stratified splits and folds, the fitted transforms on
their own, and the processed bundle that training and scoring read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora import schema as S
from credora.functions.features import TRAINING, add_features
from credora.operators import sampling as SM
from credora.operators import transforms as TR
from credora.operators.transforms import Preprocessor, PreprocessorModel
from credora.plans.profile import ACCOUNTS_SQL
from credora.session import SHORT_METHODS, run_dir, session_settings, shared_dir
from credora.sources.tables import labelled, load_accounts


def stratified_split(spark: SparkSession, folder: str, seed: int = SM.DEFAULT_SEED) -> DataFrame:
    acc = labelled(load_accounts(spark, folder)).select(S.ID, S.LABEL)
    return SM.stratified_split(acc, seed=seed).select(S.ID, S.LABEL, "split")


def stratified_kfold(spark: SparkSession, folder: str, k: int = 5, seed: int = SM.DEFAULT_SEED) -> DataFrame:
    acc = labelled(load_accounts(spark, folder)).select(S.ID, S.LABEL)
    return SM.stratified_folds(acc, k, seed=seed).select(S.ID, S.LABEL, "fold")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    acc = load_accounts(spark, folder)
    meds = TR.fit_medians(acc, S.INPUTS)
    return acc.select(S.ID, *[TR.fill_column(c, v).alias(c) for c, v in meds.items() if v is not None])


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    acc = load_accounts(spark, folder)
    modes = TR.fit_modes(acc, S.DEMOGRAPHIC)
    return acc.select(S.ID, *[
        (F.coalesce(F.col(c), F.lit(int(v)) if v is not None else F.lit(None)).cast("int")).alias(c)
        for c, v in modes.items()
    ])


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    acc = load_accounts(spark, folder)
    model = Preprocessor(numeric=S.INPUTS, keep=[S.ID]).fit(acc)
    return model.transform(acc)


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    acc = add_features(labelled(load_accounts(spark, folder)), TRAINING)
    cats = TR.fit_categories(acc, S.SEVERE_FLAG)
    return acc.select(S.ID, *TR.one_hot_columns(S.SEVERE_FLAG, None, cats, as_double=False))


@dataclass
class Bundle:
    """Processed rows of one feature set and the preprocessing fitted on train."""

    rows: DataFrame
    model: PipelineModel
    path: str | None = None
    model_path: str | None = None


def feature_rows(accounts: DataFrame, n: int) -> DataFrame:
    """Labelled distinct accounts projected onto feature set ``n``."""
    if S.LABEL not in accounts.columns:
        raise ValueError(f"label column {S.LABEL!r} is absent")
    return add_features(labelled(accounts), TRAINING).select(S.ID, S.LABEL, *S.feature_set_columns(n))


def build_bundle(accounts: DataFrame, n: int = 44, seed: int = SM.DEFAULT_SEED) -> Bundle:
    """Split 70/15/15 by class, fit imputation, scaling and encoding on the
    training rows only, and transform every split with that fit."""
    shared_dir(accounts.sparkSession)  # names the checkpoint folder
    cols = S.feature_set_columns(n)
    categorical = [c for c in S.CATEGORICAL if c in cols]
    numeric = [c for c in cols if c not in categorical]
    pre = Preprocessor(numeric=numeric, categorical=categorical, keep=[S.ID, "split", S.LABEL])
    with session_settings(accounts.sparkSession, SHORT_METHODS):
        base = feature_rows(accounts, n).persist(StorageLevel.MEMORY_AND_DISK)
        rows = SM.stratified_split(base, seed=seed).checkpoint()
        base.unpersist()
        fitted = pre.fit(rows.filter(F.col("split") == "train"))
    model = PipelineModel(stages=[fitted])
    return Bundle(model.transform(rows), model)


def save_bundle(bundle: Bundle, path: str) -> Bundle:
    """Write the rows partitioned by split (each split readable alone) and the
    fitted preprocessing beside them."""
    bundle.rows.write.mode("errorifexists").partitionBy("split").parquet(f"{path}/rows")
    bundle.model.write().save(f"{path}/preprocessing")
    return load_bundle(bundle.rows.sparkSession, path)


def load_bundle(spark: SparkSession, path: str, splits: tuple[str, ...] | None = None) -> Bundle:
    rows = spark.read.parquet(f"{path}/rows")
    if splits:
        rows = rows.filter(F.col("split").isin(*splits))
    model = PipelineModel.load(f"{path}/preprocessing")
    return Bundle(rows, model, path, f"{path}/preprocessing")


def bundle_columns(model: PipelineModel) -> list[str]:
    stage = model.stages[0]
    assert isinstance(stage, PreprocessorModel)
    return stage.output_columns()


def prepare_processed_bundle(spark: SparkSession, folder: str, n: int = 44, out: str | None = None) -> DataFrame:
    """Build and write the processed bundle of feature set ``n``; returns the
    written rows in a fixed column order."""
    bundle = save_bundle(build_bundle(load_accounts(spark, folder), n), out or run_dir(spark, f"bundle_{n}"))
    return bundle.rows.select(S.ID, "split", S.LABEL, *bundle_columns(bundle.model))


# ---- reference SQL -------------------------------------------------------

_ACC = f"WITH acc AS ({ACCOUNTS_SQL})"

IMPUTE_MEDIAN_SQL = _ACC + ", m AS (SELECT " + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.5) AS m_{c}" for c in S.INPUTS
) + " FROM acc)\nSELECT id, " + ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in S.INPUTS) + " FROM acc, m"

IMPUTE_MODE_SQL = _ACC + ", m AS (SELECT " + ", ".join(
    f"(SELECT {c} FROM acc WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS m_{c}"
    for c in S.DEMOGRAPHIC
) + ")\nSELECT id, " + ", ".join(f"coalesce({c}, m_{c})::INT AS {c}" for c in S.DEMOGRAPHIC) + " FROM acc, m"

STANDARD_SCALE_SQL = f"WITH f AS ({IMPUTE_MEDIAN_SQL}), s AS (SELECT " + ", ".join(
    f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in S.INPUTS
) + " FROM f)\nSELECT id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / s_{c} END AS {c}" for c in S.INPUTS
) + " FROM f, s"

ONE_HOT_SQL = _ACC + """
, f AS (SELECT id, CASE WHEN greatest(pay_0, pay_2, pay_3, pay_4, pay_5, pay_6) >= 2 THEN 1 ELSE 0 END AS v
        FROM acc WHERE default_next_month IS NOT NULL)
SELECT id, (v = 0)::INT AS ever_severe_delq_0, (v = 1)::INT AS ever_severe_delq_1 FROM f"""

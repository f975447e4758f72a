"""Fitted column transforms: median and mode imputation, standard scaling and
one-hot encoding, as a persistable ``pyspark.ml`` Estimator / Model pair.

Fitting runs a few small aggregates (exact medians, modes, category lists,
then moments of the filled values) and keeps the statistics as JSON params;
``transform`` is then a single projection with those statistics as literals,
so applying a fitted preprocessor never shuffles and works on streams.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora.functions.quantiles import exact_quantiles, long_values

# Largest category count accepted for one-hot encoding; the indicator block is
# built as literals, so the category list must stay small.
MAX_CATEGORIES = 1000


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median per column over non-null values; None for an empty column.
    One value per column comes back to the driver."""
    if not columns:
        return {}
    found = {r["column_name"]: r["median"] for r in exact_quantiles(
        long_values(df, columns), ["column_name"], {"median": 0.5}).collect()}
    return {c: found.get(c) for c in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Most frequent non-null value per column, the smallest on a tie."""
    if not columns:
        return {}
    row = df.agg(*[F.mode(F.col(c).cast("double"), deterministic=True).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def fit_categories(df: DataFrame, column: str) -> list[float]:
    """Sorted distinct non-null values of a categorical column; the count is
    checked first, so only a small list is ever brought to the driver."""
    v = F.col(column).cast("double")
    n = df.agg(F.count_distinct(v)).collect()[0][0]
    if n > MAX_CATEGORIES:
        raise ValueError(f"{column} has {n} categories, more than {MAX_CATEGORIES}")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull()).distinct().collect()
    return sorted(r.v for r in vals)


def fill_column(c: str, value: float | None) -> Column:
    x = F.col(c).cast("double")
    return x if value is None else F.coalesce(x, F.lit(float(value)))


def fit_moments(df: DataFrame, fills: Mapping[str, float | None]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column after filling, as one grouped
    aggregate over the unpivoted columns (partial sums per partition)."""
    if not fills:
        return {}
    filled = df.select(*[fill_column(c, v).alias(c) for c, v in fills.items()])
    long = filled.unpivot([], list(fills), "column_name", "value")
    rows = long.groupBy("column_name").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    found = {r["column_name"]: (r["m"], r["s"]) for r in rows}
    return {c: found.get(c, (None, None)) for c in fills}


def category_name(column: str, value: float) -> str:
    return f"{column}_{int(value) if float(value).is_integer() else value}"


def scaled(c: str, fill: float | None, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std after filling; 0 for a constant column."""
    x = fill_column(c, fill)
    if mean is None:
        return x
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def one_hot_columns(c: str, fill: float | None, categories: Sequence[float], as_double: bool = True) -> list[Column]:
    """One indicator per fitted category, none dropped; unseen values give all 0."""
    x = fill_column(c, fill)
    t = "double" if as_double else "int"
    return [F.when(x == F.lit(v), 1).otherwise(0).cast(t).alias(category_name(c, v)) for v in categories]


class _PreprocessorParams(Params):
    numeric = Param(Params._dummy(), "numeric", "numeric input columns", TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "categorical input columns", TypeConverters.toListString)
    keep = Param(Params._dummy(), "keep", "columns passed through first", TypeConverters.toListString)
    scale = Param(Params._dummy(), "scale", "standardise numeric columns", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(numeric=[], categorical=[], keep=[], scale=True)


class Preprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median-impute and standardise numeric columns; mode-impute and one-hot
    categorical ones. Numeric outputs come first, indicators last; a numeric
    column with no value in the fit rows is dropped."""

    @keyword_only
    def __init__(self, *, numeric=None, categorical=None, keep=None, scale=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        numeric = self.getOrDefault(self.numeric)
        categorical = self.getOrDefault(self.categorical)
        medians = fit_medians(dataset, numeric)
        present = {c: v for c, v in medians.items() if v is not None}
        moments = fit_moments(dataset, present) if self.getOrDefault(self.scale) else {}
        modes = fit_modes(dataset, categorical)
        cats = {c: fit_categories(dataset, c) for c in categorical}
        stats = {
            "medians": present,
            "moments": {c: list(v) for c, v in moments.items()},
            "modes": modes,
            "categories": cats,
        }
        model = PreprocessorModel(
            numeric=[c for c in numeric if c in present], categorical=categorical,
            keep=self.getOrDefault(self.keep), stats=json.dumps(stats),
        )
        return model


class PreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "fitted statistics (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numeric=None, categorical=None, keep=None, scale=True, stats=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def statistics(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def output_columns(self) -> list[str]:
        st = self.statistics()
        cats = [category_name(c, v) for c in self.getOrDefault(self.categorical) for v in st["categories"][c]]
        return self.getOrDefault(self.numeric) + cats

    def columns(self) -> list[Column]:
        st = self.statistics()
        cols = []
        for c in self.getOrDefault(self.numeric):
            m, s = st["moments"].get(c, (None, None))
            cols.append(scaled(c, st["medians"][c], m, s).alias(c))
        for c in self.getOrDefault(self.categorical):
            cols += one_hot_columns(c, st["modes"][c], st["categories"][c])
        return cols

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*self.getOrDefault(self.keep), *self.columns())

"""Profiling of the account table: shape, summaries, gaps, class balance,
correlations and per-class distributions.

Inputs are account DataFrames (already one row per id where a report asks for
distinct accounts). Wide per-column statistics are computed in a single
aggregate pass and unpivoted afterwards; quantiles use the exact distributed
routine of :mod:`credora.functions.quantiles`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credora import schema as S
from credora.functions.quantiles import exact_quantiles, long_values

# The per-partition co-moment code runs in Python workers, which need not have
# this package installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_D = "double"


def table_overview(raw: DataFrame) -> DataFrame:
    """Rows (repeated loads included), distinct ids, columns, smallest id."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(S.ID).alias("distinct_ids"),
        F.lit(len(raw.columns)).alias("column_count"),
        F.min(S.ID).alias("first_id"),
    )


def null_check(raw: DataFrame) -> DataFrame:
    """Missing cells (null or NaN) per column, in table order."""
    aggs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    wide = raw.agg(*aggs)
    order = F.create_map(*[x for i, f in enumerate(raw.schema.fields) for x in (F.lit(f.name), F.lit(i))])
    return (
        wide.unpivot([], raw.columns, "column_name", "missing_count")
        .select("column_name", F.col("missing_count").cast("long"), (F.col("missing_count") > 0).alias("has_missing"))
        .withColumn("_o", order[F.col("column_name")])
        .orderBy("_o")
        .drop("_o")
    )


def describe_columns(accounts: DataFrame, columns: Sequence[str] = S.NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column,
    from one grouped aggregate over the unpivoted columns plus exact quartiles."""
    columns = list(columns)
    long = long_values(accounts, columns)
    per_col = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, ["column_name"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    frame = accounts.sparkSession.range(1).select(names)
    return frame.join(per_col, "column_name", "left").join(qs.drop("n"), on="column_name", how="left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def class_distribution(accounts: DataFrame) -> DataFrame:
    """Count, percentage and default rate per label over labelled accounts."""
    counts = accounts.filter(F.col(S.LABEL).isNotNull()).groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy()
    total = F.sum("row_count").over(w)
    positives = F.sum(F.when(F.col(S.LABEL) == 1, F.col("row_count")).otherwise(0)).over(w)
    return counts.select(
        S.LABEL, "row_count",
        (F.col("row_count") * 100.0 / total).alias("percent"),
        (positives / total).alias("default_rate"),
    )


def medians(accounts: DataFrame, columns: Sequence[str] = S.INPUTS) -> DataFrame:
    """Exact median of each column over non-null values: (column_name, median)."""
    columns = list(columns)
    found = exact_quantiles(long_values(accounts, columns), ["column_name"], {"median": 0.5})
    names = accounts.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _o int")
    return names.join(found, on="column_name", how="left").orderBy("_o").select("column_name", "median")


def feature_medians(accounts: DataFrame, columns: Sequence[str] = S.INPUTS) -> DataFrame:
    codes = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(S.CODES[c]))])
    return medians(accounts, columns).select(codes[F.col("column_name")].alias("code"), "column_name", "median")


# Rank error of the one-pass approximate median: 1 / APPROX_ACCURACY of the rows.
APPROX_ACCURACY = 10_000


def approx_feature_medians(accounts: DataFrame, columns: Sequence[str] = S.INPUTS) -> DataFrame:
    """One-pass approximate medians (Greenwald-Khanna summaries merged across
    partitions); the returned value occurs in the column."""
    columns = list(columns)
    wide = accounts.agg(*[
        F.percentile_approx(F.col(c).cast(_D), 0.5, APPROX_ACCURACY).alias(c) for c in columns
    ])
    return wide.unpivot([], columns, "column_name", "approx_median")


def class_weights(accounts: DataFrame) -> DataFrame:
    """Balanced weights n / (2 n_c) and the positive weight n_0 / max(n_1, 1)."""
    counts = accounts.filter(F.col(S.LABEL).isNotNull()).groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy()
    n = F.sum("row_count").over(w)
    n0 = F.sum(F.when(F.col(S.LABEL) == 0, F.col("row_count")).otherwise(0)).over(w)
    n1 = F.sum(F.when(F.col(S.LABEL) == 1, F.col("row_count")).otherwise(0)).over(w)
    return counts.select(
        S.LABEL, "row_count",
        (n / (2.0 * F.col("row_count"))).alias("balanced_weight"),
        (n0 / F.greatest(n1, F.lit(1)).cast(_D)).alias("scale_pos_weight"),
    )


def _shared_ranges(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every column i and partner j: count, sum, smallest and largest value
    of i over this partition's rows where both are present."""
    out = None
    for pdf in batches:
        x = pdf.to_numpy(dtype=float)
        k = x.shape[1]
        out = np.stack([np.zeros((k, k)), np.zeros((k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)]) if out is None else out
        for j in range(k):
            both = ~np.isnan(x) & ~np.isnan(x[:, j : j + 1])
            out[0][:, j] += both.sum(axis=0)
            out[1][:, j] += np.where(both, x, 0.0).sum(axis=0)
            out[2][:, j] = np.minimum(out[2][:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
            out[3][:, j] = np.maximum(out[3][:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
    if out is not None:
        i, j = np.indices(out[0].shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel()} | {c: v.ravel() for c, v in zip(("n", "total", "low", "high"), out)})


def _comoments_around(centre: np.ndarray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums of squares and products around ``centre[i, j]``, the mean of column
    i over the rows that it shares with j."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, product = np.zeros_like(centre), np.zeros_like(centre)
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            for j in range(len(centre)):
                own = np.nan_to_num(x - centre[:, j])
                other = np.nan_to_num(x[:, j : j + 1] - centre[j])
                square[:, j] += (own**2 * ~np.isnan(x[:, j : j + 1])).sum(axis=0)
                product[:, j] += (own * other).sum(axis=0)
        i, j = np.indices(centre.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "square": square.ravel(), "product": product.ravel()})

    return run


def pairwise_correlations(accounts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair over pairwise-complete rows:
    (col_a, col_b, corr) for a <= b in column order.

    Null when a pair shares fewer than two rows or either column is constant on
    them. One pass finds each pair's own means and ranges, a second adds up
    moments around these means, so columns that hardly vary keep their digits.
    Partitions reduce to columns x columns numbers each.
    """
    columns = list(columns)
    values = accounts.select(*[F.col(c).cast(_D).alias(f"c{i}") for i, c in enumerate(columns)])
    ranges = values.mapInPandas(_shared_ranges, "i int, j int, n double, total double, low double, high double")
    shared = ranges.groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    centre, varies = np.zeros((len(columns),) * 2), np.zeros((len(columns),) * 2, dtype=bool)
    for r in shared.collect():
        centre[r["i"], r["j"]] = min(max(r["total"] / r["n"], r["low"]), r["high"]) if r["n"] else 0.0
        varies[r["i"], r["j"]] = r["low"] < r["high"]
    defined = [(i, j, columns[i], columns[j], bool(varies[i, j] and varies[j, i])) for i in range(len(columns)) for j in range(i, len(columns))]
    pairs = accounts.sparkSession.createDataFrame(defined, "i int, j int, col_a string, col_b string, defined boolean")
    sums = values.mapInPandas(_comoments_around(centre), "i int, j int, square double, product double").groupBy("i", "j").agg(
        F.sum("square").alias("square"), F.sum("product").alias("product"))
    other = sums.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("square").alias("other_square"))
    r = F.col("product") / (F.sqrt("square") * F.sqrt("other_square"))
    corr = F.when(F.col("defined"), F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
    return pairs.join(sums, ["i", "j"], "left").join(other, ["i", "j"], "left").select("col_a", "col_b", corr.alias("corr"))


def correlation_matrix(accounts: DataFrame, columns: Sequence[str] = S.NUMERIC_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations of every ordered pair; each
    unordered pair is computed once and mirrored. The diagonal is 1 unless
    the column has fewer than two values or is constant."""
    half = pairwise_correlations(accounts, columns)
    mirrored = half.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return half.unionByName(mirrored)


def correlations_with(accounts: DataFrame, anchor: str, columns: Sequence[str]) -> DataFrame:
    """corr(anchor, c) for each c: (column_name, corr)."""
    columns = list(columns)
    cols = columns if anchor in columns else [*columns, anchor]
    half = pairwise_correlations(accounts, cols)
    one = half.filter(F.col("col_a") == anchor).select(F.col("col_b").alias("column_name"), "corr").unionByName(
        half.filter((F.col("col_b") == anchor) & (F.col("col_a") != anchor)).select(
            F.col("col_a").alias("column_name"), "corr"))
    return one.filter(F.col("column_name").isin(*columns))


def _ranked_abs(corrs: DataFrame, digits: int | None) -> DataFrame:
    w = Window.orderBy(F.desc_nulls_last(F.abs("corr")), F.asc("column_name"))
    absval = F.abs("corr")
    return corrs.select(
        "column_name",
        (F.bround(absval, digits) if digits is not None else absval).alias("abs_corr"),
        F.row_number().over(w).alias("rank"),
    )


def target_correlation(accounts: DataFrame) -> DataFrame:
    """The 23 inputs by |corr| with the label, rounded to 4 decimals."""
    return _ranked_abs(correlations_with(accounts, S.LABEL, S.NUMERIC_COLUMNS[:-1]), 4)


def anchor_correlation(accounts: DataFrame, anchor: str = S.LIMIT) -> DataFrame:
    """All 24 columns by |corr| with ``anchor`` (itself included), unrounded."""
    if anchor not in S.NUMERIC_COLUMNS:
        raise ValueError(f"anchor must be one of {S.NUMERIC_COLUMNS}")
    return _ranked_abs(correlations_with(accounts, anchor, S.NUMERIC_COLUMNS), None)


def class_stats(accounts: DataFrame) -> DataFrame:
    """Limit (in thousands), latest status and latest payment per class."""
    lab = accounts.filter(F.col(S.LABEL).isNotNull()).withColumn("limit_k", F.col(S.LIMIT) / 1000.0)
    means = lab.groupBy(S.LABEL).agg(
        F.avg("limit_k").alias("limit_mean_k"), F.avg("pay_0").alias("pay_0_mean"),
        F.avg("pay_amt1").alias("pay_amt1_mean"),
    )
    long = long_values(lab, ["limit_k", "pay_0", "pay_amt1"], ids=[S.LABEL])
    qs = exact_quantiles(long, [S.LABEL, "column_name"], {"median": 0.5, "p75": 0.75})
    piv = qs.groupBy(S.LABEL).pivot("column_name", ["limit_k", "pay_0", "pay_amt1"]).agg(
        F.first("median").alias("median"), F.first("p75").alias("p75")
    )
    return means.join(piv, on=S.LABEL, how="left").select(
        S.LABEL,
        F.col("limit_k_median").alias("limit_median_k"), "limit_mean_k",
        F.col("pay_0_median").alias("pay_0_median"), "pay_0_mean", F.col("pay_0_p75").alias("pay_0_p75"),
        F.col("pay_amt1_median").alias("pay_amt1_median"), "pay_amt1_mean", F.col("pay_amt1_p75").alias("pay_amt1_p75"),
    )


BOX_COLUMNS = [S.LIMIT, "pay_0", "pay_amt1"]


def box_summary(accounts: DataFrame, columns: Sequence[str] = BOX_COLUMNS, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside 1.5 IQR, and outlier
    counts per (column, class); fences are computed once and broadcast back
    (their size is columns x classes)."""
    columns = list(columns)
    lab = accounts.filter(F.col(S.LABEL).isNotNull())
    long = long_values(lab, columns, ids=[S.LABEL])
    keys = ["column_name", S.LABEL]
    qs = exact_quantiles(long, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    fences = qs.select(
        *keys, (F.col("q1") - whisker * F.col("iqr")).alias("_lo"), (F.col("q3") + whisker * F.col("iqr")).alias("_hi")
    )
    v = F.col("value")
    whiskers = long.join(F.broadcast(fences), on=keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
    )
    stats = qs.join(whiskers, on=keys)
    outliers = long.join(F.broadcast(stats.select(*keys, "lower_whisker", "upper_whisker")), on=keys).groupBy(*keys).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("outlier_count")
    )
    frame = lab.select(S.LABEL).distinct().select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), S.LABEL
    )
    return frame.join(stats, on=keys, how="left").join(outliers, on=keys, how="left").select(
        "column_name", S.LABEL, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.when(F.col("n").isNull(), F.lit(None).cast("long")).otherwise(F.col("outlier_count")).alias("outlier_count"),
    )


DENSITY_POINTS = 100


def class_density(accounts: DataFrame, column: str = "pay_amt1", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of ``column`` per class on a 100-point grid.

    Bandwidth is Scott's rule, sample std * n^(-1/5). Values are collapsed to
    (class, value, count) before each one is spread over the fixed grid, so
    the work is distinct values x grid points, never pairs of rows.
    """
    x = F.col(column).cast(_D)
    lab = accounts.filter(F.col(S.LABEL).isNotNull() & x.isNotNull()).select(S.LABEL, x.alias("v"))
    stats = lab.groupBy(S.LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast(_D), F.lit(-0.2)))
    grid = stats.select(
        S.LABEL, "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_k"),
        "lo", "hi",
    ).select(
        S.LABEL, "n", "h", "point",
        (F.col("lo") - 2 * F.col("h") + F.col("point") * ((F.col("hi") - F.col("lo") + 4 * F.col("h")) / (points - 1))).alias("x"),
    )
    distinct = lab.groupBy(S.LABEL, "v").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = distinct.join(F.broadcast(grid), on=S.LABEL).groupBy(S.LABEL, "point", "x", "n", "h").agg(
        F.sum(kernel).alias("_k")
    )
    return dens.select(S.LABEL, F.col("point").cast("int"), "x", (F.col("_k") / (F.col("n") * F.col("h"))).alias("density"))


def roll_rates(accounts: DataFrame) -> DataFrame:
    """Moves between repayment statuses from one month to the next, staying included:
    their number, their share of all moves from the same status in that month, and the
    default rate of the labelled accounts that made them. Steps with a gap on either
    side are left out."""
    steps = F.explode(F.array(*[
        F.struct(F.lit(ago).alias("months_ago"), F.col(before).alias("from_status"), F.col(after).alias("to_status"))
        for ago, (after, before) in enumerate(zip(S.STATUS, S.STATUS[1:]))])).alias("m")
    moves = accounts.select(S.LABEL, steps).filter("m.from_status is not null and m.to_status is not null")
    counted = moves.groupBy("m.months_ago", "m.from_status", "m.to_status").agg(
        F.count(F.lit(1)).alias("account_count"), F.avg(S.LABEL).alias("default_rate"))
    every = F.sum("account_count").over(Window.partitionBy("months_ago", "from_status"))
    return counted.select("months_ago", "from_status", "to_status", "account_count", (F.col("account_count") / every).alias("share"), "default_rate")

"""Exact, repeatable class-stratified splits and cross-validation folds.

Rows are ordered within their class by a seeded 64-bit hash of the key (ties
by key), so the assignment depends only on the seed and the data, never on
partitioning or row order. Ranks in that order are computed without a window
over a whole class: the hash's top bits cut each class into buckets, the
small (class, bucket) count table is prefix-summed and broadcast (its size is
fixed by ``BUCKET_BITS``), and row numbers are finished per (class, bucket).
Split sizes are then exact by construction.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credora import schema as S

BUCKET_BITS = 16
DEFAULT_SEED = 42
SPLITS = ("train", "validation", "test")


def _hash(key: str, seed: int, salt: str):
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))


def class_ranks(df: DataFrame, label: str = S.LABEL, key: str = S.ID, seed: int = DEFAULT_SEED, salt: str = "rank") -> DataFrame:
    """``df`` plus ``_rank``: 0-based position of the row within its class in
    seeded hash order."""
    h = _hash(key, seed, salt)
    with_h = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    per_bucket = with_h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        with_h.join(F.broadcast(offsets), on=[label, "_b"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_off")
    )


def class_counts(df: DataFrame, label: str = S.LABEL) -> dict[int, int]:
    """Rows per class; the result has one entry per class value."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def largest_remainder(total: int, weights: Mapping[int, int]) -> dict[int, int]:
    """Share ``total`` among classes in proportion to ``weights``: each gets its
    share rounded down and leftovers go to the largest fractional parts
    (ties to the smaller class value)."""
    whole = sum(weights.values())
    if whole == 0:
        return {c: 0 for c in weights}
    exact = {c: Fraction(total * w, whole) for c, w in weights.items()}
    out = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(out.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - out[c]), c))[:left]:
        out[c] += 1
    return out


def split_quotas(counts: Mapping[int, int], held_out: float = 0.3) -> dict[int, tuple[int, int]]:
    """Per class (test, test + validation) cut points of a 70/15/15 split:
    H = ceil(0.3 N) held out, T = ceil(H / 2) of those for test."""
    n = sum(counts.values())
    h = math.ceil(Fraction(held_out).limit_denominator(1000) * n)
    t = math.ceil(Fraction(h, 2))
    h_c = largest_remainder(h, counts)
    t_c = largest_remainder(t, h_c)
    return {c: (t_c[c], h_c[c]) for c in counts}


def stratified_split(
    df: DataFrame, label: str = S.LABEL, key: str = S.ID, seed: int = DEFAULT_SEED, held_out: float = 0.3
) -> DataFrame:
    """``df`` plus ``split``: train, validation or test, with exact class sizes."""
    quotas = split_quotas(class_counts(df, label), held_out)
    ranked = class_ranks(df, label, key, seed, "split")
    r = F.col("_rank")
    test_cut = F.lit(None).cast("long")
    held_cut = F.lit(None).cast("long")
    for c, (t, h) in quotas.items():
        test_cut = F.when(F.col(label) == c, F.lit(t)).otherwise(test_cut)
        held_cut = F.when(F.col(label) == c, F.lit(h)).otherwise(held_cut)
    split = F.when(r < test_cut, "test").when(r < held_cut, "validation").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(
    df: DataFrame, k: int = 5, label: str = S.LABEL, key: str = S.ID, seed: int = DEFAULT_SEED, salt: str = "fold",
    counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """``df`` plus ``fold`` in 0..k-1: classes laid end to end in hash order and
    dealt round-robin, so each class has floor or ceil of n_c / k per fold and
    fold sizes differ by at most one."""
    counts = counts if counts is not None else class_counts(df, label)
    start, offset = {}, 0
    for c in sorted(counts):
        start[c] = offset
        offset += counts[c]
    base = F.lit(0).cast("long")
    for c, s in start.items():
        base = F.when(F.col(label) == c, F.lit(s)).otherwise(base)
    ranked = class_ranks(df, label, key, seed, salt)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") + base, F.lit(k)).cast("int")).drop("_rank")


def nested_folds(
    df: DataFrame, outer: int = 5, inner: int = 3, seed: int = DEFAULT_SEED, label: str = S.LABEL, key: str = S.ID
) -> tuple[DataFrame, DataFrame]:
    """Outer folds, and inner folds drawn afresh inside each outer training set.

    Returns ``(outer_df, inner_df)``: ``outer_df`` is ``df`` plus ``outer_fold``;
    ``inner_df`` has one row per (row, outer fold it trains in) with
    ``outer_fold`` and ``inner_fold``.
    """
    outer_df = stratified_folds(df, outer, label, key, seed, "outer").withColumnRenamed("fold", "outer_fold")
    pieces = []
    for o in range(outer):
        train = outer_df.filter(F.col("outer_fold") != o).drop("outer_fold")
        pieces.append(
            stratified_folds(train, inner, label, key, seed, f"inner{o}")
            .withColumnRenamed("fold", "inner_fold")
            .withColumn("outer_fold", F.lit(o))
        )
    inner_df = pieces[0]
    for p in pieces[1:]:
        inner_df = inner_df.unionByName(p)
    return outer_df, inner_df


def union_train_val(df: DataFrame) -> DataFrame:
    """Rows for model search: training and validation; test stays held out."""
    return df.filter(F.col("split") != "test")


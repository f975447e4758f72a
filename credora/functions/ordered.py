"""Running totals over a sorted value without a single-task window.

A window partitioned only by a model or class key would stream all of that
key's rows through one task. Instead the value axis is cut into monotone
buckets: totals per bucket form a small table whose prefix sums give each
bucket's starting offset, and the exact running sum is finished by a window
that is partitioned by (key, bucket) -- so every task sees one bucket only.
Rows are first collapsed to one per distinct value, which absorbs hot values
(ties) in the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per power of two of |value|: 2**10 keeps buckets within ~0.1%
# of relative width, so a continuous score column spreads over thousands of
# buckets while the bucket table stays small.
MANTISSA_BITS = 10
_EXP_OFFSET = 1100  # larger than the most negative binary exponent of a double


def value_bucket(v: Column, mantissa_bits: int = MANTISSA_BITS) -> Column:
    """A long that never decreases as ``v`` increases (zero and signs included).

    For ``v > 0`` it is ``floor(2**m * (e + offset + f - 1))`` with
    ``v = f * 2**e``, ``1 <= f < 2``; negative values mirror it. Division by a
    power of two is exact, so the bucket stays monotone even where ``log2``
    rounds across an exponent boundary.
    """
    scale = float(2 ** mantissa_bits)
    a = F.abs(v)
    e = F.floor(F.log2(a))
    frac = a / F.pow(F.lit(2.0), e)
    key = F.floor((e + F.lit(float(_EXP_OFFSET)) + frac - F.lit(1.0)) * F.lit(scale)).cast("long")
    return (
        F.when(v > 0, key + F.lit(1))
        .when(v < 0, -key - F.lit(1))
        .otherwise(F.lit(0).cast("long"))
    )


def cumulative(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    measures: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Per (keys, distinct value): each measure's sum at that value, its running
    sum over all values at or beyond it in the given direction (``cum_<m>``),
    and its total over the key (``total_<m>``).

    ``df`` holds one or more rows per value; rows with a null value are ignored.
    """
    keys = list(keys)
    sums = [F.sum(m).alias(m) for m in measures]
    per_value = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(*sums)
        .withColumn("_bucket", value_bucket(F.col(value)))
    )
    order = F.desc if descending else F.asc

    per_bucket = per_value.groupBy(*keys, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy(*keys).orderBy(order("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(m).over(whole).alias(f"total_{m}") for m in measures],
    )

    within = Window.partitionBy(*keys, "_bucket").orderBy(order(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = per_value.join(offsets, on=[*keys, "_bucket"], how="inner")
    return joined.select(
        *keys,
        value,
        *measures,
        *[(F.col(f"_off_{m}") + F.sum(m).over(within)).alias(f"cum_{m}") for m in measures],
        *[F.col(f"total_{m}") for m in measures],
    )

"""Exact quantiles with linear interpolation, computed without a single
in-memory buffer per group.

Counts per monotone value bucket (map-side partial aggregates, so a hot
value costs one row per partition) locate the bucket holding each requested
position ``q * (n - 1)``; buckets that are still large are refined with
finer nested buckets, and only the few located buckets are then sorted.
This is the quantile definition of pandas and NumPy (``linear``) and of SQL
``quantile_cont``; Spark's ``percentile_approx`` is used only where an
approximation is asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credora.functions.ordered import value_bucket


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "column_name") -> DataFrame:
    """Unpivot ``columns`` (as double) to rows (ids..., name, value), nulls dropped."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, "value").filter(F.col("value").isNotNull())


# Resolution of the nested value buckets used to locate quantile ranks:
# sub-buckets per power of two at each level. Each level refines the one
# before it, and the last separates every distinct double.
LEVEL_BITS = (6, 20, 36, 52)
# Rows of a bucket with several values beyond which it is refined before it is
# sorted. Every bucket can be refined until it holds a single value.
REFINE_ROWS = 2_000_000


def _bucket_cols(v):
    return {f"_b{i}": value_bucket(v, bits) for i, bits in enumerate(LEVEL_BITS)}


def _in_target(keys_level: str, n_levels: int):
    cond = F.lit(False)
    for i in range(n_levels):
        cond = cond | ((F.col(keys_level) == i) & (F.col(f"_b{i}") == F.col("_bk")))
    return cond


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Mapping[str, float],
    value: str = "value",
    refine_rows: int = REFINE_ROWS,
) -> DataFrame:
    """One row per key group with a column per entry of ``probs`` (name -> q)
    and ``n``, the count of non-null values. Groups without values are absent.

    No step sorts a whole group. Counts per monotone value bucket, prefix-
    summed over the small bucket table, locate the bucket holding each wanted
    rank (``floor`` and ``ceil`` of ``q * (n - 1)``). A located bucket with
    more than ``refine_rows`` rows and several values is refined with the next,
    finer level of nested buckets, counting only its own rows; a bucket of one
    value needs no sorting however many rows it has. Finally the rows of each
    located bucket are collapsed per distinct value and ranked. The target
    table has at most keys x 2 x len(probs) rows and is broadcast.
    """
    keys = list(keys)
    v = F.col(value)
    rows = values.filter(v.isNotNull()).select(*keys, v.alias("_v")).withColumns(_bucket_cols(F.col("_v")))
    per_bucket = rows.groupBy(*keys, "_b0").agg(F.count(F.lit(1)).alias("_c"), (F.min("_v") < F.max("_v")).alias("_mixed"))
    upto = Window.partitionBy(*keys).orderBy("_b0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.select(
        *keys, "_b0", (F.sum("_c").over(upto) - F.col("_c")).alias("_start"), F.col("_c"), "_mixed",
        F.sum("_c").over(Window.partitionBy(*keys)).alias("n"),
    )
    wanted = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(side).alias("side"), idx.cast("long").alias("rank"),
                                   (pos - F.floor(pos)).alias("frac")))
    targets = (
        located.select(*keys, "_b0", "_start", "_c", "_mixed", "n", F.explode(F.array(*wanted)).alias("t"))
        .filter((F.col("_start") <= F.col("t.rank")) & (F.col("t.rank") < F.col("_start") + F.col("_c")))
        .select(*keys, F.col("t.q").alias("q"), F.col("t.side").alias("side"), F.col("t.rank").alias("rank"),
                F.col("t.frac").alias("frac"), "n", F.lit(0).alias("_level"), F.col("_b0").alias("_bk"),
                "_start", "_c", "_mixed")
    )
    local = [r.asDict() for r in targets.collect()]
    spark = values.sparkSession
    schema = targets.schema
    for level in range(1, len(LEVEL_BITS)):
        big = [r for r in local if r["_mixed"] and r["_c"] > refine_rows]
        if not big:
            break
        big_df = spark.createDataFrame(big, schema)
        sub = (
            rows.join(F.broadcast(big_df.select(*keys, "q", "side", "rank", "_bk", "_start")), on=keys)
            .filter(F.col(f"_b{level - 1}") == F.col("_bk"))
            .groupBy(*keys, "q", "side", "rank", "_start", F.col(f"_b{level}").alias("_nb"))
            .agg(F.count(F.lit(1)).alias("_nc"), (F.min("_v") < F.max("_v")).alias("_mixed"))
        )
        w = Window.partitionBy(*keys, "q", "side").orderBy("_nb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = sub.select(*keys, "q", "side", "rank", "_nb", "_nc", "_mixed",
                           (F.col("_start") + F.sum("_nc").over(w) - F.col("_nc")).alias("_ns")).filter(
            (F.col("_ns") <= F.col("rank")) & (F.col("rank") < F.col("_ns") + F.col("_nc"))).collect()
        moved = {(tuple(r[k] for k in keys), r["q"], r["side"]): r for r in found}
        for r in local:
            m = moved.get((tuple(r[k] for k in keys), r["q"], r["side"]))
            if m is not None:
                r.update(_level=level, _bk=m["_nb"], _start=m["_ns"], _c=m["_nc"], _mixed=m["_mixed"])
    if not local:
        return spark.createDataFrame([], f"{', '.join(f'{k} string' for k in keys)}, n long").select(
            *keys, "n", *[F.lit(None).cast("double").alias(name) for name in probs])
    tgt = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in local], schema)
    buckets = tgt.select(*keys, "_level", "_bk", "_start").distinct()
    inside = (
        rows.join(F.broadcast(buckets), on=keys).filter(_in_target("_level", len(LEVEL_BITS)))
        .groupBy(*keys, "_level", "_bk", "_start", "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    order = Window.partitionBy(*keys, "_level", "_bk").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(*keys, "_level", "_bk", "_v", "_c", (F.col("_start") + F.sum("_c").over(order)).alias("_to"))
    hits = ranked.join(F.broadcast(tgt.drop("_start", "_c", "_mixed")), on=[*keys, "_level", "_bk"]).filter(
        (F.col("_to") - F.col("_c") <= F.col("rank")) & (F.col("rank") < F.col("_to")))
    aggs = [F.first("n").alias("n")]
    for name in probs:
        for side in ("lo", "hi"):
            aggs.append(F.max(F.when((F.col("q") == name) & (F.col("side") == side), F.col("_v"))).alias(f"_{name}_{side}"))
        aggs.append(F.max(F.when(F.col("q") == name, F.col("frac"))).alias(f"_{name}_f"))
    picked = hits.groupBy(*keys).agg(*aggs)
    finals = []
    for name in probs:
        a, b, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        finals.append(F.when(f == 0, a).otherwise(a + (b - a) * f).alias(name))
    return picked.select(*keys, F.col("n").cast("long").alias("n"), *finals)


def median_of(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    return exact_quantiles(values, keys, {"median": 0.5}, value)

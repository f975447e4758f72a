"""How far the values that a model receives have moved from those it was built on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credora.functions.ordered import value_bucket
from credora.session import shared_dir

# Sub-buckets per power of two, as bits. Counts per bucket stay few next to the values.
BUCKET_BITS = 6


def distribution_drift(known: DataFrame, received: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Per period and column, the means of both sides and the largest gap between their
    cumulative distributions (0: alike, 1: no overlap).

    Counts per bucket of values give both distributions at the buckets' borders, and with
    them the most that the gap can reach inside each bucket. Only buckets that could exceed
    the largest gap at a border are looked at value by value, so the result is exact while
    few values are sorted. Nulls and NaN are left out. A column without known values has
    no drift.
    """
    shared_dir(known.sparkSession)  # names the checkpoint folder
    wanted = [F.col(c).cast("double").alias(c) for c in columns]
    # Read several times, so what made the columns isn't worked out again.
    known, received = known.select(*wanted).checkpoint(), received.select(period, *wanted).checkpoint()

    def values(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
        cells = F.posexplode(F.array(*columns)).alias("at", "value")
        rows = df.select(*ids, cells).filter(F.col("value").isNotNull() & ~F.isnan("value"))
        return rows.withColumn("bucket", value_bucket(F.col("value"), BUCKET_BITS))

    def counted(rows: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        both = {"known": F.lit(0).cast("long"), "received": F.lit(0).cast("long")} | {side: F.col("n")}
        sums = rows.groupBy(*keys, "at", "bucket").agg(
            one.alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
        return sums.select("*", *(c.alias(n) for n, c in both.items())).drop("n")

    def gap(of_known: Column, of_received: Column) -> Column:
        return F.abs(of_known / F.nullif(F.col("all_known"), F.lit(0)) - of_received / F.nullif(F.col("all_received"), F.lit(0)))

    one, group = F.count(F.lit(1)), [period, "at"]
    mine, theirs = values(known), values(received, [period])
    periods = received.groupBy(period).agg(one.alias("received_rows"))
    stored = counted(mine, [], "known")
    sides = counted(theirs, [period], "received").unionByName(stored.crossJoin(F.broadcast(periods.select(period))))
    buckets = sides.groupBy(*group, "bucket").agg(
        F.sum("known").alias("known"), F.sum("received").alias("received"), (F.min("low") < F.max("high")).alias("mixed"),
        F.sum(F.when(F.col("received") > 0, F.col("total"))).alias("received_total"))
    upto, whole = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*group)
    placed = buckets.select("*", *(F.sum(c).over(w).alias(f"{n}_{c}") for c in ("known", "received") for n, w in (("upto", upto), ("all", whole))))
    placed = placed.withColumns({f"under_{c}": F.col(f"upto_{c}") - F.col(c) for c in ("known", "received")})
    placed = placed.withColumn("at_border", F.max(gap(F.col("upto_known"), F.col("upto_received"))).over(whole))

    # With one value, or values of one side only, a bucket's largest gap is at its borders.
    most = F.greatest(gap(F.col("upto_known"), F.col("under_received")), gap(F.col("under_known"), F.col("upto_received")))
    open_buckets = placed.filter(F.col("mixed") & (F.col("known") > 0) & (F.col("received") > 0) & (most > F.col("at_border"))).select(
        *group, "bucket", "under_known", "under_received", "all_known", "all_received")
    none = F.lit(0).cast("long")
    inside = [
        rows.join(F.broadcast(open_buckets.select(*keys, "at", "bucket").distinct()), [*keys, "at", "bucket"], "left_semi")
        .groupBy(*keys, "at", "bucket", "value").agg(one.alias("n")) for rows, keys in ((mine, []), (theirs, [period]))]
    points = inside[1].select(*group, "bucket", "value", none.alias("known"), F.col("n").alias("received")).unionByName(
        inside[0].join(F.broadcast(open_buckets.select(*group, "bucket")), ["at", "bucket"])
        .select(*group, "bucket", "value", F.col("n").alias("known"), none.alias("received")))
    # Equal values of both sides count together.
    order = Window.partitionBy(*group, "bucket").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    running = points.select(*group, "bucket", *(F.sum(c).over(order).alias(c) for c in ("known", "received"))).join(
        F.broadcast(open_buckets), [*group, "bucket"])
    within = running.groupBy(*group).agg(
        F.max(gap(F.col("under_known") + F.col("known"), F.col("under_received") + F.col("received"))).alias("inside"))

    borders = placed.groupBy(*group).agg(
        (F.sum("received_total") / F.nullif(F.sum("received"), F.lit(0))).alias("received_mean"), F.max("at_border").alias("at_border"))
    gaps = borders.join(within, group, "left").select(*group, "received_mean", F.greatest("at_border", "inside").alias("drift"))
    means = stored.groupBy("at").agg((F.sum("total") / F.sum("known")).alias("known_mean"))
    names = F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("at", "feature")
    return periods.select(period, "received_rows", names).join(gaps, group, "left").join(F.broadcast(means), "at", "left").select(
        period, "feature", "received_rows", "known_mean", "received_mean", "drift")

"""Connected components of links that Spark holds as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credora.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node
    of ``links`` (``a``, ``b``).

    Large and small stars alternate: every node hands its neighbours to the
    smallest of them until all hang on one. The number of passes grows with the
    logarithm of the longest chain. Passes are written out, so a lost executor
    costs one pass.
    """
    stars = stored(_downward(links), "links")
    before = None
    while before != (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        stars = stored(_to_smallest(_downward(large), F.lit(True), itself=True), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.filter("a != b").distinct()


def _to_smallest(links: DataFrame, which: F.Column, itself: bool = False) -> DataFrame:
    """Link the chosen neighbours of each node, or also the node, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.filter(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if itself:
        moved = moved.unionByName(smallest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()

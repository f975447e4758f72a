"""Hash trees over the rows of a table, with a proof for every row.

Rows are ranked within their source and every node is labelled with the interval of
ranks that it covers. The node that contains a row at some level is then found by an
equi-join on the start of the interval, and the siblings of a node are what is left
of its parent's interval. One join serves several levels: a block holds 2,187 nodes
at most, however many rows a source has. The trees of the sources are
the leaves of one tree above them, which is built the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from credora.llm.tables import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = pa.schema([("tree", pa.string()), ("total", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("digest", pa.string())])
PATHS = pa.schema([
    ("tree", pa.string()), ("first", pa.int64()), ("subroot", pa.string()), ("root", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
])
PROOFS = pa.schema([(n, pa.int64() if n == "doc_id" else pa.string()) for n in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")])


@dataclass(frozen=True)
class Shape:
    """Children of a node, and how many levels one block of nodes spans."""

    fan: int = 3
    levels: int = 7

    @property
    def block(self) -> int:
        return self.fan**self.levels

    def levels_above(self, digests: Sequence[str], nodes: int) -> list[list[str]]:
        """The nodes of a block, level by level, up to its top or the root of a tree that has ``nodes`` nodes here."""
        levels = [list(digests)]
        while nodes > 1 and len(levels) <= self.levels:
            below = levels[-1]
            levels.append([joint_digest(below[i : i + self.fan]) for i in range(0, len(below), self.fan)])
            nodes = -(-nodes // self.fan)
        return levels

    def siblings(self, levels: Sequence[Sequence[str]], at: int) -> tuple[list[str], list[str]]:
        """For each level below the top, what the parent's interval holds before and after the node's own."""
        before, after = [], []
        for level in levels[:-1]:
            parent = at - at % self.fan
            before.append("".join(level[parent:at]))
            after.append("".join(level[at + 1 : parent + self.fan]))
            at //= self.fan
        return before, after

    def opened(self, table: pa.Table, width: int) -> tuple[pa.Table, list[list[str]]]:
        """One block's nodes in order, and the levels above them."""
        table = table.sort_by("first")
        return table, self.levels_above(table["digest"].to_pylist(), -(-table["total"][0].as_py() // width))

    def in_blocks(self, nodes: DataFrame, width: int) -> GroupedData:
        """Group nodes that cover ``width`` leaves each, or the nodes right above these, by block."""
        return nodes.withColumn("block", F.expr(f"first div {width * self.block}")).groupBy("tree", "block")


def spark_columns(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as its byte count and value, or as ``-`` if null."""
    written = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written)).cast("binary"), 256)


def joint_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``first``, the rank of a row within its ``tree`` from 0, and ``total``, the rows of the tree.

    Rows are sorted in ranges that may cut a tree anywhere; only the ranges' counts are
    added up.
    """
    by = ["tree", *order]
    placed = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("range", F.expr("shiftright(place, 33)"))
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("low"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ranges.select("tree", "range", (before - F.col("low")).alias("shift"), F.sum("rows").over(whole).alias("total"))
    return placed.join(offsets, ["tree", "range"]).withColumn("first", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def fold(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(before, after, strict=True):
        digest = joint_digest([left, digest, right])
    return digest


def parents(nodes: DataFrame, width: int, shape: Shape) -> DataFrame:
    """The top node of each block of ``nodes`` that cover ``width`` leaves each."""

    def build(table: pa.Table) -> pa.Table:
        table, levels = shape.opened(table, width)
        row = {"tree": table["tree"][0], "total": table["total"][0], "first": table["first"][0], "last": table["last"][-1], "digest": levels[-1][0]}
        return pa.table({k: [v if isinstance(v, str) else v.as_py()] for k, v in row.items()}, schema=NODES)

    return shape.in_blocks(nodes, width).applyInArrow(build, spark_columns(NODES))


def climb(leaves: DataFrame, shape: Shape) -> list[DataFrame]:
    """Labelled nodes of every block's top, from the leaves to one root per tree."""
    labelled = leaves.select("tree", "total", "first", F.col("first").alias("last"), "digest")
    tiers, width = [labelled], 1
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while width < largest:
        tiers.append(stored(parents(tiers[-1], width, shape), "nodes"))
        width *= shape.block
    return tiers


def paths_below(nodes: DataFrame, above: DataFrame, width: int, shape: Shape) -> DataFrame:
    """Siblings on the way to the root for ``nodes``, given those of the nodes ``above`` that contain them."""

    def extend(table: pa.Table, top: pa.Table) -> pa.Table:
        table, levels = shape.opened(table, width)
        (top,) = top.to_pylist()
        rows = []
        for at, node in enumerate(table.select(["tree", "first"]).to_pylist()):
            before, after = shape.siblings(levels, at)
            rows.append(top | node | {"before": before + top["before"], "after": after + top["after"]})
        return pa.Table.from_pylist(rows, PATHS)

    return shape.in_blocks(nodes, width).cogroup(shape.in_blocks(above, width)).applyInArrow(extend, spark_columns(PATHS))


def descend(tiers: Sequence[DataFrame], above: DataFrame, shape: Shape, lowest: int = 0) -> DataFrame:
    """Paths of the nodes in the ``lowest`` of ``tiers``; ``above`` has those of the roots."""
    for tier in range(len(tiers) - 2, lowest - 1, -1):
        above = stored(paths_below(tiers[tier], above, shape.block**tier, shape), "paths")
    return above


def leaf_proofs(leaves: DataFrame, above: DataFrame, shape: Shape) -> DataFrame:
    """The digests of every leaf's proof, and the root that its received copy leads to."""

    def prove(table: pa.Table, top: pa.Table) -> pa.Table:
        table, levels = shape.opened(table, 1)
        (top,) = top.to_pylist()
        rows = []
        for at, leaf in enumerate(table.select(["doc_id", "digest", "received"]).to_pylist()):
            before, after = shape.siblings(levels, at)
            before, after = before + top["before"], after + top["after"]
            proof = joint_digest([part for pair in zip(before, after, strict=True) for part in pair])
            values = (leaf["doc_id"], leaf["digest"], top["subroot"], top["root"], proof, fold(leaf["received"], before, after))
            rows.append(dict(zip(PROOFS.names, values, strict=True)))
        return pa.Table.from_pylist(rows, PROOFS)

    return shape.in_blocks(leaves, 1).cogroup(shape.in_blocks(above, 1)).applyInArrow(prove, spark_columns(PROOFS))


def verify_rows(docs: DataFrame, received: Mapping[str, str], shape: Shape = Shape()) -> DataFrame:
    """Check received copies of rows against the hash tree of the originals.

    ``docs`` has the columns ``FIELDS``; ``received`` names, for the fields that
    travelled, the column with what arrived. Leaves of a source ascend by ``doc_id``,
    nulls first, and rows that share an id by their digest. Sources ascend by their
    bytes, the null source first. Returns one row per input row: ``doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified``. ``folded_root`` follows from
    the received copy and the original siblings; ``verified`` tells whether it is the
    root. An empty table has no tree and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    both = docs.select(*FIELDS, *(F.col(c).alias(f"received_{f}") for f, c in received.items()))
    hashed = both.withColumn("digest", row_digest([F.col(f) for f in FIELDS]))
    changed = F.lit(False)
    for f in received:
        changed |= ~F.col(f).eqNullSafe(F.col(f"received_{f}"))
    arrived = row_digest([F.col(f"received_{f}" if f in received else f) for f in FIELDS])
    copy = F.when(changed, arrived).otherwise(F.col("digest"))
    leaves = hashed.select(tree.alias("tree"), F.col("doc_id").cast("long"), "digest", copy.alias("received"))
    leaves = stored(ranked(leaves, ["doc_id", "digest"]), "ranked")

    tiers = climb(leaves, shape)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stored(ranked(subroots, ["source"]), "sources")
    top = climb(sources, shape)
    empty = F.array().cast("array<string>")
    root = top[-1].select("tree", "first", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), empty.alias("before"), empty.alias("after"))
    of_source = sources.select("first", F.col("source").alias("tree"), F.col("digest").alias("subroot"))
    paths = descend(top, root, shape).drop("tree", "subroot").join(of_source, "first").withColumn("first", F.lit(0).cast("long"))
    proofs = leaf_proofs(leaves, descend(tiers, paths.select(PATHS.names), shape, lowest=1), shape)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))

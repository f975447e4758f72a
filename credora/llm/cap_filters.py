"""Link embeddings of high cosine through spherical caps.

A filter is a random direction, and a vector passes all filters that it leans
towards by more than a threshold. Directions are pairs of codes, one for each
half of the components, so the filters a vector passes are decoded from two
short sorted lists instead of being tried one by one. Similar vectors pass a
common filter almost surely; those that do are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm import vectors as vs
from credora.llm.components import components
from credora.llm.tables import read, stored

PASSED = 24
TOGETHER = 64
SAMPLE = 2000


def codes(size: int, count: int, rng: np.random.Generator) -> np.ndarray:
    """``count`` unit directions, orthogonal in groups of ``size``."""
    groups = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(groups)[:count]


class Caps:
    """Filters for about ``n`` vectors of ``size`` components."""

    def __init__(self, size: int, n: int, sample: np.ndarray, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        filters = max(PASSED * n // TOGETHER, 4 * PASSED)
        self.count = int(np.ceil(np.sqrt(filters)))
        self.turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        self.cut = max(1, size // 2)
        self.left = codes(self.cut, self.count, rng)
        self.right = codes(size - self.cut, self.count, rng) if size > 1 else np.zeros((self.count, 0))
        leans = [np.sort((a[:, None] + b[None]).ravel())[-PASSED] for a, b in zip(*self.halves(sample), strict=True)]
        self.threshold = float(np.mean(leans)) if leans else 0.0

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.turn
        return turned[:, : self.cut] @ self.left.T, turned[:, self.cut :] @ self.right.T

    def passed(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """Sorted numbers of all filters that each vector passes, one at least."""
        for a, b in zip(*self.halves(unit), strict=True):
            order = np.argsort(-b)
            # a[i] + b[j] only falls along the order, so each code passes with a prefix
            reach = np.searchsorted(-b[order], a - self.threshold, side="right")
            if not reach.any():
                reach[a.argmax()] = 1
            first = np.repeat(np.arange(len(a)), reach)
            second = order[np.arange(len(first)) - np.repeat(np.cumsum(reach) - reach, reach)]
            yield np.sort(first * self.count + second)


def _met_before(a: list[bytes], b: list[bytes], key: int) -> np.ndarray:
    """Which pairs also share a smaller filter, under which they count."""
    lists = [np.frombuffer(x, dtype=np.int64)[1:] for x in (*a, *b)]
    earlier = [x[x < key] for x in lists]
    found, column = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(lists), len(found)), dtype=np.float32)
    member[np.repeat(np.arange(len(lists)), [len(x) for x in earlier]), column] = 1
    return member[: len(a)] @ member[len(a) :].T > 0


def _links_of(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row reaches by the links of two blocks."""
    far = np.iinfo(np.int64).max
    a, b = ids_a.copy(), ids_b.copy()
    while True:
        new_a = np.minimum(a, np.where(linked, b[None], far).min(axis=1))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], far).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def link_similar(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and component of every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``; nearly all such pairs are found and none below it. Equal vectors
    are compared as one and counted singly. Returns ``vec_id, n_links,
    component_id`` (smallest id reachable) and ``kept``, whether the row names
    its component. Rows that can't be compared (see ``vectors.usable``) link
    with nothing. Rows with one id are rows of their own.
    """
    good, size = vs.usable(vectors)
    mark = F.xxhash64("vector").alias("mark")
    known = stored(good.select("id", mark, "vector"), "vectors")
    classes = stored(known.groupBy("mark").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "classes")
    sample = vs.opened([r["vector"] for r in classes.orderBy("mark").limit(SAMPLE).collect()], size)
    caps = Caps(size, classes.count(), sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            values = vs.opened(raw, size)
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            for low in range(0, len(raw), 256):
                rows = zip(*(batch.column(c).to_pylist()[low : low + 256] for c in ("mark", "copies")), raw[low : low + 256], caps.passed(unit[low : low + 256]), strict=True)
                filed = [(int(k), m, v, np.append(n, keys).astype(np.int64).tobytes()) for m, n, v, keys in rows for k in keys]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*filed, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id", "vector", "extra"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, ids_a, raw_a, extra_a, ids_b, raw_b, extra_b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids_a, ids_b = np.array(ids_a), np.array(ids_b)
                a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vs.opened(raw_a, size), vs.opened(raw_b, size)))
                linked = (a @ b.T >= cosine) & (ids_a[:, None] != ids_b[None])
                if not linked.any():
                    continue
                low_a, low_b = _links_of(linked, ids_a, ids_b)
                new = linked & ~_met_before(extra_a, extra_b, key)
                copies_a, copies_b = (np.array([np.frombuffer(x, dtype=np.int64)[0] for x in e]) for e in (extra_a, extra_b))
                columns = [(ids_a, new @ copies_b, low_a, linked.any(axis=1))]
                if ids_a[0] != ids_b[0]:
                    columns.append((ids_b, copies_a @ new, low_b, linked.any(axis=0)))
                found = [np.concatenate([c[k][c[3]] for c in columns]) for k in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["mark", "links", "low"])

    packed = vs.blocks(classes.mapInArrow(file, "key long, id long, vector binary, extra binary"))
    a, b = packed.alias("a"), packed.alias("b")
    sides = [F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("ids", "vectors", "extra")]
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.block") <= F.col("b.block"))).select(F.col("a.key"), *sides)
    links = stored(pairs.mapInArrow(compare, "mark long, links long, low long"), "links")

    part = components(links.select(F.col("mark").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "mark")
    count = links.groupBy("mark").agg(F.sum("links").alias("links"))
    about = classes.select("mark", "copies").join(count, "mark", "left").join(part, "mark", "left")
    rows = known.select("id", "mark").join(about, "mark").select(
        "id", F.coalesce("component", "mark").alias("part"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = rows.groupBy("part").agg(F.min("id").alias("component_id"))
    compared = rows.join(smallest, "part").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    return compared.unionByName(_left_out(vectors, known)).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _left_out(vectors: DataFrame, known: DataFrame) -> DataFrame:
    """Rows that were not compared: those of each id beyond the compared ones."""
    ids = vectors.select(F.col("vec_id").cast("long").alias("id"), F.lit(1).alias("n")).unionByName(known.select("id", F.lit(-1).alias("n")))
    missing = ids.groupBy("id").agg(F.sum("n").cast("int").alias("n")).filter("n > 0")
    rows = missing.select(F.col("id").alias("vec_id"), F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return link_similar(read(spark, folder, "embeddings"))

"""Embedding vectors as bytes, and blocks of them that meet under a key.

Vectors filed under one key are packed into blocks of bounded size, and blocks
are joined instead of vectors. A key that holds very many vectors becomes many
pairs of blocks, which Spark spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 512


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` (doubles as bytes) of rows that can be compared,
    and the number of components.

    Null and zero vectors and those with null or non-finite components are left
    out, and so are vectors of another length than most.
    """
    e = F.col("embedding").cast(T.ArrayType(T.DoubleType()))
    odd = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("id"), e.alias("e")).filter(~odd & F.exists(e, lambda x: x != 0))
    length = good.groupBy(F.size("e").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = length["n"] if length else 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("e").flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary())], ["id", "vector"])

    return good.filter(F.size("e") == size).mapInArrow(pack, "id long, vector binary"), size


def opened(vectors: list[bytes] | bytes, size: int) -> np.ndarray:
    data = vectors if isinstance(vectors, bytes) else b"".join(vectors)
    return np.frombuffer(data).reshape(-1, size)


def blocks(filed: DataFrame) -> DataFrame:
    """Blocks of at most ``BLOCK`` rows of one key (``key, id, vector, extra``)."""
    names = ["key", "id", "vector", "extra"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and (k != key or len(rows) == BLOCK):
                    yield block(key, rows)
                    rows = []
                key = k
                rows.append(row)
        if rows:
            yield block(key, rows)

    def block(key: int, rows: list) -> pa.RecordBatch:
        ids, vectors, extra = zip(*rows, strict=True)
        arrays = [pa.array([key]), pa.array([ids[0]]), pa.array([ids], pa.list_(pa.int64())), pa.array([b"".join(vectors)]), pa.array([extra], pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays(arrays, ["key", "block", "ids", "vectors", "extra"])

    ordered = filed.select(names).repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    # not written out: readers would hold thousands of such wide rows at once
    return ordered.mapInArrow(pack, "key long, block long, ids array<long>, vectors binary, extra array<binary>")

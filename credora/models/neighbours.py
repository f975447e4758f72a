"""Exact k-nearest-neighbour search and voting, without comparing all pairs.

1. Training rows at identical coordinates compete only on id (ties go to the
   smaller id), so each distinct coordinate keeps just its k smallest ids. A
   salted two-stage top-k does this, so a coordinate shared by a third of the
   table is spread over many tasks.
2. Points are placed on a grid over the first ``grid_dims`` inputs. A query is
   compared with the training points in the 3^d cells around its own cell.
   Any point outside that block is at least one cell width away in those
   inputs, hence at least as far in all inputs (Euclidean and Manhattan), so
   a query whose k-th candidate lies strictly closer than the cell width has
   its exact answer.
3. Unresolved queries retry on a grid four times coarser, until resolved or
   until their block holds every training point.

With more inputs than the grid has dimensions, cells no longer tell near points from far
ones. Then blocks of queries meet blocks of training points, and matrix products single
out the few pairs whose distance is worked out exactly.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 16
GRID_DIMS = 3
GROWTH = 4.0
BLOCK_ROWS = (5_000, 100_000)
BLOCK_PAIRS = 32
PART_ROWS = (1024, 4096)  # queries and training points compared at once

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _distance(a: Sequence[Column], b: Sequence[Column], metric: str) -> Column:
    if metric == "euclidean":
        total = F.lit(0.0)
        for x, y in zip(a, b):
            total = total + (x - y) * (x - y)
        return F.sqrt(total)
    if metric == "manhattan":
        total = F.lit(0.0)
        for x, y in zip(a, b):
            total = total + F.abs(x - y)
        return total
    raise ValueError(f"unknown metric {metric!r}")


def thin_copies(train: DataFrame, features: Sequence[str], k: int, key: str) -> DataFrame:
    """Keep the k smallest ids of every distinct coordinate, in two stages."""
    coords = list(features)
    salt = F.pmod(F.xxhash64(F.col(key)), F.lit(SALT_BUCKETS))
    w1 = Window.partitionBy(*coords, "_s").orderBy(key)
    stage1 = (
        train.withColumn("_s", salt).withColumn("_r", F.row_number().over(w1))
        .filter(F.col("_r") <= k).drop("_r", "_s")
    )
    w2 = Window.partitionBy(*coords).orderBy(key)
    return stage1.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k).drop("_r")


def _cells(df: DataFrame, dims: Sequence[str], width: float) -> DataFrame:
    return df.withColumns({f"_c{i}": F.floor(F.col(c) / F.lit(width)).cast("long") for i, c in enumerate(dims)})


def rough_distance(a: np.ndarray, b: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Distances of all pairs, squared if Euclidean, and how far off they may be per row of ``a``."""
    if metric == "manhattan":
        total = np.zeros((len(a), len(b)))
        for x, y in zip(a.T, b.T, strict=True):
            total += np.abs(x[:, None] - y)
    else:
        sizes = [np.einsum("ij,ij->i", v, v) for v in (a, b)]
        total = a @ (-2 * b.T)
        total += sizes[0][:, None]
        total += sizes[1]
    return total, 1e-12 * a.shape[1] * (1 + sum(np.abs(v).max(initial=0) for v in (a, b))) ** 2 * np.ones(len(a))


def _block_search(k: int, metric: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(known: pa.Table, asked: pa.Table) -> pa.Table:
        x = np.stack([c.to_numpy() for c in known.columns[3:]], axis=1)
        q = np.stack([c.to_numpy() for c in asked.columns[2:]], axis=1)
        ids, found = known.column(1).to_numpy(), [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
        for low in range(0, len(q), PART_ROWS[0]) if len(x) else ():
            mine, limit, pairs = q[low : low + PART_ROWS[0]], np.inf, []
            for start in range(0, len(x), PART_ROWS[1]):
                rough, slack = rough_distance(mine, x[start : start + PART_ROWS[1]], metric)
                if start == 0 and rough.shape[1] > k:
                    limit = np.partition(rough, k - 1, axis=1)[:, k - 1]
                # Both the limit and a distance may be off.
                row, point = np.nonzero(rough <= (limit + 2 * slack)[:, None])
                pairs.append((row, point + start))
            row, point = (np.concatenate(p) for p in zip(*pairs, strict=True))
            gap = np.zeros(len(row))
            for a, b in zip(mine.T, x.T, strict=True):
                apart = a[row] - b[point]
                gap += np.abs(apart) if metric == "manhattan" else apart * apart
            gap = gap if metric == "manhattan" else np.sqrt(gap)
            order = np.lexsort((ids[point], gap, row))
            row, point, gap = row[order], point[order], gap[order]
            first = np.searchsorted(row, row)
            near = np.arange(len(row)) - first < k
            found.append((row[near] + low, point[near], gap[near]))
        row, point, gap = (np.concatenate(f) for f in zip(*found, strict=True))
        columns = [asked.column(1).take(row), known.column(1).take(point), known.column(2).take(point), pa.chunked_array([gap])]
        return pa.table(columns, names=["query", "neighbour", "label", "distance"])

    return search


def nearest_in_blocks(train: DataFrame, queries: DataFrame, feats: Sequence[str], k: int, metric: str, key: str, label: str) -> DataFrame:
    """What ``nearest`` returns, from a comparison of all queries with all training rows."""
    points = thin_copies(train.select(key, label, *feats), feats, k, key).cache()
    counts = points.count(), queries.count()
    size = min(max(math.isqrt(counts[0] * counts[1] // BLOCK_PAIRS), BLOCK_ROWS[0]), BLOCK_ROWS[1])
    parts = [-(-n // size) or 1 for n in counts]

    def placed(df: DataFrame, own: int, columns: Sequence[Column]) -> DataFrame:
        """Each row once for every block of the other side."""
        mine, others = F.pmod(F.xxhash64(key), F.lit(parts[own])), F.explode(F.lit(list(range(parts[1 - own]))))
        block = F.col("_mine") * parts[1] + F.col("_other") if own == 0 else F.col("_other") * parts[1] + F.col("_mine")
        values = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(feats)]
        return df.withColumns({"_mine": mine, "_other": others}).select(block.cast("long").alias("_block"), *columns, *values)

    id_type, query_type, label_type = (df.schema[c].dataType.simpleString() for df, c in ((train, key), (queries, key), (train, label)))
    pairs = placed(points, 0, [F.col(key), F.col(label)]).groupBy("_block").cogroup(placed(queries, 1, [F.col(key)]).groupBy("_block")).applyInArrow(
        _block_search(k, metric), f"query {query_type}, neighbour {id_type}, label {label_type}, distance double")
    w = Window.partitionBy("query").orderBy("distance", "neighbour")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def nearest(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    k: int,
    metric: str = "euclidean",
    key: str = "id",
    label: str = "label",
    width: float | None = None,
) -> DataFrame:
    """Rows (query, neighbour, distance, rank 1..k, label) of each query's k
    nearest training rows by (distance, id); all rows when fewer than k."""
    feats = list(features)
    if metric not in ("euclidean", "manhattan"):
        raise ValueError(f"unknown metric {metric!r}")
    if len(feats) > GRID_DIMS and width is None:
        return nearest_in_blocks(train, queries, feats, k, metric, key, label)
    dims = feats[: min(GRID_DIMS, len(feats))]
    tr = thin_copies(train.select(key, label, *feats), feats, k, key).cache()
    n_train = tr.count()
    if width is None:
        width = 4.0 / max(1.0, n_train) ** (1.0 / len(dims))
    q = queries.select(F.col(key).alias("_q"), *[F.col(c).alias(f"_q_{c}") for c in feats]).cache()
    pending = q
    results = []
    offsets = list(itertools.product((-1, 0, 1), repeat=len(dims)))
    if n_train == 0:
        return q.filter(F.lit(False)).select(F.col("_q").alias("query"), F.lit(None).cast("long").alias("neighbour"),
                                 F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("distance"),
                                 F.lit(None).cast("int").alias("rank"))
    while True:
        cells_t = _cells(tr, dims, width)
        qc = pending.withColumns({f"_c{i}": F.floor(F.col(f"_q_{c}") / F.lit(width)).cast("long") for i, c in enumerate(dims)})
        around = qc.select("*", F.explode(F.array(*[
            F.struct(*[F.lit(o[i]).alias(f"_o{i}") for i in range(len(dims))]) for o in offsets
        ])).alias("_off")).withColumns({
            f"_c{i}": F.col(f"_c{i}") + F.col(f"_off._o{i}") for i in range(len(dims))
        }).drop("_off")
        pairs = around.join(cells_t, on=[f"_c{i}" for i in range(len(dims))]).select(
            "_q", F.col(key).alias("neighbour"), F.col(label).alias("label"),
            _distance([F.col(f"_q_{c}") for c in feats], [F.col(c) for c in feats], metric).alias("distance"),
        )
        w = Window.partitionBy("_q").orderBy("distance", "neighbour")
        ranked = pairs.withColumn("rank", F.row_number().over(w)).withColumn(
            "_found", F.count(F.lit(1)).over(Window.partitionBy("_q")))
        top = ranked.filter(F.col("rank") <= k).cache()
        kth = top.groupBy("_q").agg(F.max("distance").alias("_dk"), F.max("rank").alias("_got"),
                                    F.first("_found").alias("_found"))
        done = kth.filter(((F.col("_got") >= k) & (F.col("_dk") < F.lit(width))) | (F.col("_found") >= n_train))
        results.append(top.join(done.select("_q"), on="_q", how="left_semi").drop("_found"))
        pending = pending.join(done.select("_q"), on="_q", how="left_anti").cache()
        if pending.count() == 0:
            break
        width *= GROWTH
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.withColumnRenamed("_q", "query")


def vote(neigh: DataFrame, weights: str = "uniform") -> DataFrame:
    """Share of neighbours labelled 1 (weighted by 1/distance when asked, where
    neighbours at distance 0 take the whole vote) and the closest neighbour."""
    if weights == "uniform":
        w = F.lit(1.0)
        agg_w = F.col("_w")
    elif weights == "distance":
        has_zero = F.max((F.col("distance") == 0).cast("int")).over(Window.partitionBy("query"))
        w = F.when(has_zero == 1, (F.col("distance") == 0).cast("double")).otherwise(1.0 / F.col("distance"))
        agg_w = F.col("_w")
    else:
        raise ValueError(weights)
    scored = neigh.withColumn("_w", w)
    return scored.groupBy("query").agg(
        (F.sum(agg_w * F.col("label")) / F.sum(agg_w)).alias("probability"),
        F.min_by("neighbour", F.struct("distance", "neighbour")).alias("nearest_id"),
        F.min("distance").alias("nearest_distance"),
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def classify(train: DataFrame, queries: DataFrame, features: Sequence[str], k: int = 5, metric: str = "euclidean",
             weights: str = "uniform", key: str = "id", label: str = "label") -> DataFrame:
    neigh = nearest(train, queries, features, k, metric, key, label)
    return vote(neigh, weights).withColumnRenamed("query", key)


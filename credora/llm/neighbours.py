"""Nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts that keep
neighbours together. A small classifier learns in which parts the neighbours of
a vector lie. It files every vector under its likeliest part and sends queries
to several; how many is measured on vectors it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credora.llm import vectors as vs
from credora.llm.quality import Adam
from credora.llm.tables import read, stored

SAMPLE, PARTS, GRAPH = 6000, 16, 10


def balanced_parts(values: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Part of each vector: halved along random directions first, then moved to
    where most of its neighbours are while there is room."""
    part = np.zeros(len(values), dtype=np.int64)
    while part.max() + 1 < parts:
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            order = own[np.argsort(values[own] @ rng.normal(size=values.shape[1]))]
            part[order] = 2 * p
            part[order[len(order) // 2 :]] = 2 * p + 1 if len(order) > 1 else 2 * p
        if len(set(part)) == len(part):
            break
        part = np.unique(part, return_inverse=True)[1]
    room = int(np.ceil(1.1 * len(values) / parts))
    for _ in range(12):
        votes = np.eye(parts)[part[near]].sum(axis=1) + np.eye(parts)[part] * 0.5
        filled, new = np.zeros(parts, dtype=np.int64), part.copy()
        for i in np.argsort(-votes.max(axis=1), kind="stable"):
            wish = np.argsort(-votes[i], kind="stable")
            new[i] = wish[np.flatnonzero(filled[wish] < room)[0]]
            filled[new[i]] += 1
        if (new == part).all():
            break
        part = new
    return part


class Router:
    """One hidden layer from a vector to the parts that hold its neighbours."""

    def __init__(self, size: int, parts: int, rng: np.random.Generator, hidden: int = 64) -> None:
        self.layers = [rng.normal(0, 1 / np.sqrt(size), (size, hidden)), rng.normal(0, 1 / np.sqrt(hidden), (hidden, parts))]

    def odds(self, values: np.ndarray) -> np.ndarray:
        return np.tanh(values / np.linalg.norm(values, axis=1, keepdims=True) * 4 @ self.layers[0]) @ self.layers[1]

    def learn(self, values: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, epochs: int = 30) -> None:
        values = values / np.linalg.norm(values, axis=1, keepdims=True) * 4
        steps = [Adam(w, 0.003) for w in self.layers]
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(values)), max(1, len(values) // 128)):
                inner = np.tanh(values[batch] @ self.layers[0])
                odds = inner @ self.layers[1]
                share = np.exp(odds - odds.max(axis=1, keepdims=True))
                error = (share / share.sum(axis=1, keepdims=True) - wanted[batch]) / len(batch)
                back = error @ self.layers[1].T * (1 - inner**2)
                steps[1].step(inner.T @ error + 1e-5 * self.layers[1])
                steps[0].step(values[batch].T @ back + 1e-5 * self.layers[0])


def fit_router(values: np.ndarray, k: int, recall: float, seed: int = 5) -> tuple[Router, int]:
    """Router and how many parts a query visits to find ``recall`` of its ``k`` nearest."""
    rng = np.random.default_rng(seed)
    values = values[rng.permutation(len(values))]
    fitted = values[len(values) // 5 :]
    scores = fitted @ fitted.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :GRAPH]
    part = balanced_parts(fitted, near, PARTS, rng)
    router = Router(values.shape[1], PARTS, rng)
    router.learn(fitted, (np.eye(PARTS)[part[near]].sum(axis=1) + np.eye(PARTS)[part]) / (near.shape[1] + 1), rng)

    unseen = values[: len(values) // 5]
    home = router.odds(fitted).argmax(axis=1)
    nearest = np.argsort(-(unseen @ fitted.T), axis=1)[:, :k]
    order = np.argsort(np.argsort(-router.odds(unseen), axis=1), axis=1)
    visited = np.take_along_axis(order, home[nearest], axis=1)
    found = [(visited < n).mean() >= recall for n in range(1, PARTS + 1)]
    return router, found.index(True) + 1


def best_of(queries: np.ndarray, own: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``k`` nearest in a block, ties to smaller ids."""
    for query, own_id, rough in zip(queries, own, queries @ values.T, strict=True):
        rough[ids == own_id] = -np.inf
        least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
        some = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & (rough > -np.inf))
        # summed alike for each vector, so that equal vectors tie
        score = (values[some] * query).sum(axis=1)
        order = np.lexsort((ids[some], -score))[:k]
        yield ids[some[order]], score[order]


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    ids, score = (np.concatenate(c) for c in zip(a, b, strict=True))
    order = np.lexsort((ids, -score))[:k]
    return ids[order], score[order]


def _rows(own: list[int], best: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.repeat(own, [len(i) for i, _ in best]), *(np.concatenate(c) for c in zip(*best, strict=True))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``id``. All other rows are candidates. Returns ``query_id, rank, vec_id,
    score``, ties to the smaller id, fewer than ``k`` only where there are fewer
    candidates. Rows that can't be compared (see ``vectors.usable``) and those
    without id take no part; rows that share an id count once, by their best score.
    ``recall`` is aimed at on a sample of at most ``SAMPLE`` vectors; tables up
    to that size are searched whole.
    """
    good, size = vs.usable(vectors.filter("vec_id is not null"))
    known = stored(good.distinct(), "vectors")
    sample = vs.opened([r["vector"] for r in known.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE).collect()], size)
    router, visits = fit_router(sample, k, recall) if len(sample) == SAMPLE else (None, 1)

    def route(most: int):
        def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = batch.column("vector").to_pylist()
                if not raw:
                    continue
                keys = np.argsort(-router.odds(vs.opened(raw, size)), axis=1)[:, :most] if router else np.zeros((len(raw), 1), dtype=np.int64)
                at = np.repeat(np.arange(len(raw)), keys.shape[1])
                columns = [pa.array(keys.ravel()), batch.column("id").take(pa.array(at)), batch.column("vector").take(pa.array(at)), pa.nulls(len(at), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id", "vector", "extra"])

        return file

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks that follow each other for the same queries give one result."""
        last, best = None, []
        for batch in batches:
            for own, queries, ids, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = best_of(vs.opened(queries, size), np.array(own), vs.opened(values, size), np.array(ids), k)
                if last == (own, queries):
                    best = [_merged(a, b, k) for a, b in zip(best, found, strict=True)]
                    continue
                if last:
                    yield _rows(last[0], best)
                last, best = (own, queries), list(found)
        if last:
            yield _rows(last[0], best)

    filed = "key long, id long, vector binary, extra binary"
    index = vs.blocks(known.mapInArrow(route(1), filed)).select("key", "ids", "vectors")
    asked = vs.blocks(known.filter(is_query).mapInArrow(route(visits), filed)).select("key", F.col("ids").alias("own"), F.col("vectors").alias("queries"))
    found = asked.join(index, "key").select("own", "queries", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return best.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest embeddings for every twentieth one."""
    return nearest(read(spark, folder, "embeddings"), F.col("id") % 20 == 0)

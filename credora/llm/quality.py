"""Text quality classifier: a small convolutional network over raw bytes.

Filters slide over every byte of a document; their largest answers in each of
many overlapping chunks make one logit per chunk, and the mean, smallest and
largest chunk logits are combined into one probability. Filters are learned in
NumPy on a bounded sample of labelled documents, scoring runs inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm.tables import read

WIDTH, FILTERS, HALF = 8, 16, 256
SLICE = 1 << 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Adam:
    """Adaptive gradient steps for one parameter array."""

    value: np.ndarray
    rate: float
    moments: list[np.ndarray] = field(default_factory=list)
    steps: int = 0

    def step(self, gradient: np.ndarray) -> None:
        if not self.moments:
            self.moments = [np.zeros_like(self.value), np.zeros_like(self.value)]
        self.steps += 1
        mean, square = self.moments
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        self.value -= self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)


@dataclass
class ByteNetwork:
    """``filters[k, b, f]`` is what byte ``b`` at offset ``k`` adds to filter ``f``."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    combine: np.ndarray

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Answer of each filter at each start; ``data`` may have leading axes."""
        n = data.shape[-1] - WIDTH + 1
        out = self.filters[0][data[..., :n]]
        for k in range(1, WIDTH):
            out += self.filters[k][data[..., k : k + n]]
        return out

    def chunk_logits(self, text: bytes) -> np.ndarray:
        """One logit per chunk; each chunk shares half of its bytes with the next."""
        data = np.frombuffer(text + bytes(WIDTH), dtype=np.uint8)
        n = len(data) - WIDTH + 1
        halves = []
        for low in range(0, n, SLICE):
            found = self.answers(data[low : min(n, low + SLICE) + WIDTH - 1])
            halves.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF)))
        half = np.concatenate(halves)
        if len(half) > 1:
            half = np.maximum(half[1:], half[:-1])
        return np.maximum(half, 0) @ self.weights + self.bias

    def score(self, text: bytes) -> float:
        return float(_sigmoid(summary(self.chunk_logits(text)) @ self.combine))


def summary(logits: np.ndarray) -> np.ndarray:
    return np.array([logits.mean(), logits.min(), logits.max(), 1.0])


def fit_network(texts: list[list[bytes]], labels: np.ndarray, epochs: int = 8, seed: int = 11) -> ByteNetwork:
    """Learn from a few chunks of each labelled document.

    Both classes weigh the same while filters are learned; the last step, a
    logistic fit over each document's chunks together, restores their true share.
    """
    rng = np.random.default_rng(seed)
    size = 2 * HALF
    chunks = [(c[:size].ljust(size, b"\0"), k) for k, parts in enumerate(texts) for c in parts]
    data = np.frombuffer(b"".join(c for c, _ in chunks), dtype=np.uint8).reshape(-1, size)
    owner = np.array([k for _, k in chunks])
    wanted = labels[owner].astype(np.float32)
    share = np.clip(wanted.mean(), 0.02, 0.98)
    importance = np.where(wanted > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    filters = Adam(rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), 0.01)
    weights = Adam(rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.01)
    bias = Adam(np.zeros(1, dtype=np.float32), 0.01)
    network = ByteNetwork(filters.value, weights.value, bias.value, np.array([1.0, 0, 0, 0]))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(data)), max(1, len(data) // 128)):
            found = network.answers(data[batch])
            best = found.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(found, best[:, None], 1)[:, 0], 0)
            error = (_sigmoid(pooled @ weights.value + bias.value) - wanted[batch]) * importance[batch] / len(batch)
            back = error[:, None] * weights.value * (pooled > 0)
            gradient = np.zeros_like(filters.value)
            for k in range(WIDTH):
                seen = data[batch[:, None], best + k]
                np.add.at(gradient[k], (seen, np.arange(FILTERS)), back)
            filters.step(gradient + 1e-5 * filters.value)
            weights.step(pooled.T @ error + 1e-4 * weights.value)
            bias.step(np.array([error.sum()], dtype=np.float32))
    logits = [np.concatenate([network.chunk_logits(c) for c in parts]) for parts in texts]
    network.combine = _logistic(np.stack([summary(x) for x in logits]), labels)
    return network


def _logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = _sigmoid(inputs @ weights)
        slope = inputs.T @ (p - labels) + ridge * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def held_out(doc_id: Column) -> Column:
    """One document in five never teaches the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_chunks(docs: DataFrame, labels: DataFrame, sample: int, chunks: int = 3) -> list:
    """At most ``sample`` labelled documents, each as a few evenly spread chunks."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    size = 2 * HALF
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    room = F.greatest(F.length(text) - size, F.lit(0))
    cut = lambda k: F.substring(text, (room * k / (chunks - 1)).cast("int") + 1, F.lit(size))
    parts = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(chunks - 1)), cut))
    return docs.select("doc_id", parts.alias("parts")).join(known, "doc_id").select("parts", "quality").collect()


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ByteNetwork | None:
    """Fit on a sample bounded by ``sample`` rows; None without both classes."""
    rows = sorted((r["quality"], [p.encode() for p in r["parts"]]) for r in labelled_chunks(docs, labels, sample))
    quality = np.array([q for q, _ in rows], dtype=float)
    return fit_network([parts for _, parts in rows], quality) if len(set(quality)) > 1 else None


def score_quality(docs: DataFrame, network: ByteNetwork | None, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` under a struct ``quality_result``.

    All other columns stay. Null texts count as empty; an empty text gets the
    score of a chunk without content. Without a network every score is 0.5.
    """

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([0.5 if network is None else network.score((t or "").encode()) for t in texts], dtype=float)

    value = F.pandas_udf(score, "double")
    name = _free_name(docs)
    scored = docs.withColumn(name, value(F.col("text").cast("string")))
    result = F.struct(F.col(name).alias("score"), (F.col(name) >= threshold).cast("int").alias("predicted"))
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns if c != "quality_result"), result.alias("quality_result"))


def _free_name(docs: DataFrame) -> str:
    return "_" + "_".join(["score", *(c for c in docs.columns if c.startswith("_score"))])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "quality_result.*")

"""What each quality filter removes, in every order of applying the filters.

Documents are range-partitioned by part and id, so a large part spreads over many
tasks. Inside a task, each filter keeps a sorted list of the documents that fail it,
one range of ids at a time. How many documents any group of filters removes is the
size of the union of their lists; sizes add up over ranges. What a filter removes
after others, alone, or in vain is a difference of two such sizes, so no order has to
be run.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm.tables import read, stored

FILTERS = "ABCDE"
UPPER = bytes(range(65, 91))
INSIDE_LETTERS = bytes(range(0x80, 0xC0))
MARKUP = re.compile(rb"[#$%&*|]")
FAILING = "doc_id long, part string, digest binary, failing array<boolean>"
SIZES = ["documents", "removed", "good", "toxic"]


def text_failures(text: bytes) -> list[bool]:
    """Too few words, too much repetition, too many capitals, markup characters."""
    words = text.split()
    letters = len(text.translate(None, INSIDE_LETTERS))
    capitals = len(text) - len(text.translate(None, UPPER))
    return [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * letters, bool(MARKUP.search(text))]


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failing = pa.array([text_failures(t.as_py()) for t in batch["text"].cast(pa.binary())], pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "part", "digest")), failing], ["doc_id", "part", "digest", "failing"])


def judge_texts(docs: DataFrame) -> DataFrame:
    """Which of the filters A to E each document fails; E is repeating the text of a smaller ``doc_id``.

    One document per text is the first; they are found by text and return by id, so
    a text with very many copies never gathers in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    named = docs.select(F.col("doc_id").cast("long"), part.alias("part"), text.alias("text"))
    hashed = named.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    judged = stored(hashed.mapInArrow(_judge, FAILING), "judged")
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = judged.join(firsts, ["doc_id", "digest"], "left")
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return known.select("doc_id", "part", F.concat("failing", F.array(repeats)).alias("failing"))


def not_in(these: np.ndarray, those: np.ndarray) -> np.ndarray:
    """Members of one sorted list missing from another, found by leaps through the longer."""
    if not len(these) or not len(those):
        return these
    at = np.searchsorted(those, these)
    return these[those[np.minimum(at, len(those) - 1)] != these]


def union_sizes(lists: Sequence[np.ndarray], chosen: Sequence[np.ndarray]) -> np.ndarray:
    """For every group of lists, numbered by its bits, how many members of each of ``chosen`` its union has."""
    unions = [np.zeros(0, dtype=np.int64)]
    sizes = np.zeros((1 << len(lists), len(chosen)), dtype=np.int64)
    for group in range(1, 1 << len(lists)):
        top = group.bit_length() - 1
        rest = unions[group ^ (1 << top)]
        new = not_in(lists[top], rest)
        unions.append(np.sort(np.concatenate([rest, new])) if len(new) else rest)
        sizes[group] = sizes[group ^ (1 << top)] + [len(new), *(len(new) - len(not_in(new, c)) for c in chosen[1:])]
    return sizes


def _range_sizes(filters: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per part and batch, a range of ids, the sizes of all unions of failing lists."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            flags = np.array(batch["failing"].to_pylist(), dtype=bool).reshape(len(batch), filters)
            good, toxic = (batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            out = {n: [] for n in ("part", "group", *SIZES)}
            for code in np.unique(codes):
                ids = np.flatnonzero(codes == code)
                lists = [ids[flags[ids, f]] for f in range(filters)]
                sizes = union_sizes(lists, [ids, ids[good[ids]], ids[toxic[ids]]])
                out["part"] += [parts.dictionary[int(code)].as_py()] * len(sizes)
                out["group"].append(np.arange(len(sizes)))
                out["documents"].append(np.full(len(sizes), len(ids)))
                for name, column in zip(SIZES[1:], sizes.T, strict=True):
                    out[name].append(column)
            if out["part"]:
                arrays = [pa.array(out["part"], pa.string()), *(pa.array(np.concatenate(v), pa.int64()) for n, v in out.items() if n != "part")]
                yield pa.RecordBatch.from_arrays(arrays, list(out))

    return measure


def union_table(judged: DataFrame, filters: int) -> DataFrame:
    """Per part, an array of ``SIZES``, one for each group of filters numbered by its bits."""
    ranged = judged.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    columns = "part string, group long, " + ", ".join(f"{n} long" for n in SIZES)
    sizes = ranged.select("part", "failing", "good", "toxic").mapInArrow(_range_sizes(filters), columns)
    summed = sizes.groupBy("part", "group").agg(*(F.sum(n).alias(n) for n in SIZES))
    return summed.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("group", *SIZES))).alias("unions"))


def audit(judged: DataFrame, names: str = FILTERS) -> DataFrame:
    """Effect of every filter in every order, per part.

    ``judged`` has ``part``, ``doc_id`` (any order is right, null is allowed),
    ``failing`` (one boolean for each letter of ``names``), ``good`` and ``toxic``.
    Returns one row per part, order and step: ``part, filter_order, step, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley``, with
    ``shapley`` summed over all orders. Every row counts as a document of its own. An
    empty table has no parts and gives no rows. Orders grow as a factorial, so use few
    filters.
    """
    everything = (1 << len(names)) - 1
    orders = [list(o) for o in itertools.permutations(range(len(names)))]
    per_part = union_table(judged, len(names)).withColumn("filters", F.explode(F.lit(orders)))
    steps = per_part.select("*", F.posexplode("filters").alias("at", "own"))

    def bits(filters: Column) -> Column:
        return F.aggregate(filters, F.lit(0), lambda group, f: group + F.call_function("shiftleft", F.lit(1), f))

    def union(group: Column) -> Column:
        return F.get("unions", group)

    own = F.call_function("shiftleft", F.lit(1), F.col("own"))
    before = F.slice("filters", F.lit(1), F.col("at"))
    sized = steps.select(
        "part", F.array_join(F.transform("filters", lambda f: F.substring(F.lit(names), f + 1, F.lit(1))), "").alias("filter_order"),
        (F.col("at") + 1).alias("step"), "own", union(bits(before)).alias("past"), union(bits(before) + own).alias("now"),
        union(own).alias("alone"), union(F.lit(everything)).alias("all"), union(F.lit(everything) - own).alias("others"),
    )
    gained = lambda n: F.col(f"now.{n}") - F.col(f"past.{n}")
    counted = sized.select(
        "part", "filter_order", "step", "own", (F.col("now.documents") - F.col("now.removed")).alias("kept"),
        gained("removed").alias("removed"), (F.col("alone.removed") - gained("removed")).alias("redundant"),
        (F.col("all.removed") - F.col("others.removed")).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
    )
    total = counted.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return counted.join(total, ["part", "own"]).drop("own")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five text filters by source; ``labels`` says which documents are good or toxic.

    A null source is the part without a name. Null texts are empty. A document that
    ``labels`` marks more than once is good or toxic if any mark says so. Documents
    without an id are never repeats of others, nor are they labelled.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judge_texts(docs).join(marks.filter("doc_id is not null"), "doc_id", "left")
    return audit(marked.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    return audit_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))

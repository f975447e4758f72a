"""Mix sources to target weights by temperature.

Token shares are raised to a common exponent: 1 keeps the natural mixture, 0
gives every source the same weight, and above 1 large sources gain. Bisection finds the exponent that meets the
wanted entropy, or the flattest mixture that repeats no source too often. The
weights times the token budget say how often each source is passed over; every
pass is a fresh permutation of blocks of documents, and the last one stops
where the budget ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credora.llm.tables import read, stored

LEAST_BLOCKS = 1024
BLOCK_ROWS = 1000
SHARPEST = 64.0
MOST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def weights_at(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Normalised powers of the shares; sources without tokens get none."""
    total = sum(tokens.values())
    powers = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()} if total else dict.fromkeys(tokens, 0.0)
    whole = sum(powers.values()) or 1.0
    return {s: p / whole for s, p in powers.items()}


def entropy(weights: dict[str | None, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def _smallest(holds: Callable[[float], bool], high: float) -> float | None:
    """Smallest exponent up to ``high`` that holds, where all between them do; None if ``high`` doesn't."""
    low = 0.0
    if holds(low):
        return low
    if not holds(high):
        return None
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def passes_for(
    tokens: dict[str | None, int], repetition: float, target_entropy: float | None = None, budget: int | None = None
) -> dict[str | None, float]:
    """How many times each source is passed over.

    The mixture is the flattest one whose entropy does not exceed
    ``target_entropy`` (no target: no such bound) and that passes over no source
    more than ``repetition`` times. Without a ``budget`` there are as many tokens
    as it takes to use every source at least once. A target that no exponent
    meets is an error.
    """

    def passes(exponent: float) -> dict[str | None, float]:
        weights = weights_at(tokens, exponent)
        per_weight = {s: n / weights[s] for s, n in tokens.items() if n}
        size = max(per_weight.values(), default=0) if budget is None else budget
        return {s: size / per_weight[s] if n else 1.0 for s, n in tokens.items()}

    def sharp_enough(exponent: float) -> bool:
        return target_entropy is None or entropy(weights_at(tokens, exponent)) <= target_entropy

    def repeats(exponent: float) -> float:
        return max((p for s, p in passes(exponent).items() if tokens[s]), default=0)

    # The natural mixture passes over all sources equally often, so no other repeats less.
    for_entropy = _smallest(sharp_enough, SHARPEST)
    for_repetition = _smallest(lambda e: repeats(e) <= repetition * (1 + 1e-12), 1.0)
    if for_entropy is None:
        raise ValueError(f"no mixture of these sources has an entropy of {target_entropy}")
    if for_repetition is None:
        raise ValueError(f"a budget of {budget} tokens repeats sources more than {repetition} times")
    chosen = max(for_entropy, for_repetition)
    if repeats(chosen) > repetition * (1 + 1e-9):
        raise ValueError(f"an entropy of {target_entropy} repeats a source more than {repetition} times")
    return passes(chosen)


def mix_sources(
    docs: DataFrame, repetition: float = 1.5, target_entropy: float | None = None, budget: int | None = None, seed: int = 17
) -> DataFrame:
    """One row per use of a document in the mixture.

    ``docs`` holds ``doc_id, text, source``. Returns a struct ``doc`` with all
    input columns, ``n_tokens`` (words), ``round`` (the pass, from 0), ``slot``
    (where its block stands in the pass, 0 to 1) and ``within`` (order in the
    block); sorting by the last three gives the training order. A null source is
    a source of its own. Texts without words take no budget and appear once in
    each whole pass. Identical rows may trade places but are all counted. The
    plan has a row per source and reaches the driver, so more than
    ``MOST_SOURCES`` sources are an error. There are more blocks for larger
    tables, each of about ``BLOCK_ROWS`` documents or fewer.
    """
    n_blocks = max(LEAST_BLOCKS, docs.count() // BLOCK_ROWS)
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text").cast("string"))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col("source").cast("string").alias("source"), words.alias("n_tokens"),
        key.alias("key"), F.pmod(key, F.lit(n_blocks)).cast("int").alias("block"),
    )
    blocks = rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    totals = blocks.groupBy("source").agg(F.sum("block_tokens").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: group them before mixing")
    passes = passes_for({r["source"]: r["n"] for r in totals}, repetition, target_entropy, budget)
    plan = docs.sparkSession.createDataFrame(list(passes.items()), "plan_source string, passes double")

    in_pass = Window.partitionBy("source", "round").orderBy("slot", "block")
    last = F.floor("passes").cast("int")
    slot = F.pmod(F.xxhash64(F.lit(seed), "round", "block"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (
        blocks.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("source_tokens", F.sum("block_tokens").over(Window.partitionBy("source")))
        .withColumn("round", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("slot", slot)
        .withColumn("before", F.sum("block_tokens").over(in_pass) - F.col("block_tokens"))
        .withColumn("room", F.when(F.col("round") < last, F.lit(math.inf))
                    .otherwise((F.col("passes") - last) * F.col("source_tokens") - F.col("before")))
        .filter(F.col("room") > 0)
        .groupBy(F.col("source").alias("block_source"), F.col("block").alias("of_block"))
        .agg(F.collect_list(F.struct("round", "slot", "room", "block_tokens")).alias("uses"))
    )
    drawn = stored(drawn, "mixture")  # Spark sees its size and moves no text while it is small
    same = F.col("source").eqNullSafe(F.col("block_source")) & (F.col("block") == F.col("of_block"))
    used = rows.join(drawn, same).select("doc", "source", "block", "n_tokens", "key", F.explode("uses").alias("use"))
    whole = F.col("use.room") >= F.col("use.block_tokens")
    sure = used.filter(whole).select("doc", "n_tokens", "use.round", "use.slot", F.col("key").alias("within"))
    return sure.unionByName(_last_block(used.filter(~whole)))


def _last_block(used: DataFrame) -> DataFrame:
    """The one block of each source in which its budget ends: documents in
    order, as long as they begin within the budget."""
    order = Window.partitionBy("source", "block", "use.round").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before: Column = F.coalesce(F.sum("n_tokens").over(order), F.lit(0))
    cut = used.withColumn("before", before).filter((F.col("before") < F.col("use.room")) & (F.col("n_tokens") > 0))
    return cut.select("doc", "n_tokens", "use.round", "use.slot", F.col("key").alias("within"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mixture that repeats small sources."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc.doc_id", "doc.source", "n_tokens", "round", "slot", "within")

"""Remove byte strings that already occurred earlier in the corpus.

A sparse suffix array: suffixes that start a run of windows (see ``repeats``)
are range-partitioned by their leading bytes at splitters that Spark samples,
sorted inside each bucket by multikey quicksort, and compared with their
neighbours. A frequent string may fill many buckets; what one bucket can't tell
is settled by comparing the ends of neighbouring buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm import repeats
from credora.llm.tables import read, stored

REPEATED, UNSETTLED, FIRST_OF_BUCKET, LAST_OF_BUCKET = range(4)
SORTED = f"bucket int, state int, {repeats.ROWS}"


def remove_repeated_bytes(docs: DataFrame, length: int = 100, batch_rows: int | None = None) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts earlier.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Earlier
    means a smaller ``doc_id`` or an earlier start in the same text; strings are
    judged on the input. Returns ``doc_id, tag, n_units, n_removed, n_spans,
    kept_sha256, kept``, one row per input row. Null texts count as empty, a
    null id comes before all others. Rows that repeat both id and text are one
    document and keep the same bytes; rows that share only the id are compared
    in the order of ``tag``, a hash of their text. ``batch_rows`` bounds how many
    documents a Python worker reads at once, where memory is short.
    """
    return remove_earlier(docs, repeats.Units(window=length, pick=max(3, 2 * length // 5)), batch_rows)


def remove_earlier(docs: DataFrame, units: repeats.Units, batch_rows: int | None = None) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    runs = stored(sorted_buckets(repeats.all_runs(docs, units), whole_runs=True), "suffix-runs", batch_rows)
    unsettled = runs.filter(F.col("state") == UNSETTLED)
    single = stored(sorted_buckets(repeats.single_windows(docs, unsettled, units)), "suffix-windows", batch_rows)
    found = runs.unionByName(single).filter(F.col("state") == REPEATED).select("id", "tag", "place")
    return repeats.without_repeats(docs, found.unionByName(across_borders(single)), units)


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys; only rows that tie go on to the next key."""
    order = np.argsort(keys[0], kind="stable")
    changed = np.diff(keys[0][order], prepend=keys[0][order[:1]]) != 0
    for key in keys[1:]:
        group = np.cumsum(changed)
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        if not len(tied):
            break
        order[tied] = order[tied[np.lexsort((key[order[tied]], group[tied]))]]
        changed[1:] |= key[order[1:]] != key[order[:-1]]
        changed[:1] = False
    return order


def sorted_buckets(rows: DataFrame, whole_runs: bool = False) -> DataFrame:
    """Sort suffixes by content, then by place, and tell which repeat.

    A row is repeated when its bucket holds an earlier one of equal content.
    For runs the first of each content stays unsettled if other content shares
    its key or if its key may go on in a neighbouring bucket. For single windows
    each bucket reports its first and last row instead.
    """
    ranged = rows.repartitionByRange(*repeats.ROW_NAMES)
    return ranged.mapInArrow(_bucket_sorter(whole_runs), SORTED)


def _bucket_sorter(whole_runs: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(n, pa.int64()) for n in repeats.ROW_NAMES]))
        columns = [c.to_numpy() for c in table.columns]
        if not len(columns[0]):
            return
        order = multikey_quicksort(columns)
        lead, mark, ids, tags, places = (c[order] for c in columns)
        new_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
        new_mark = new_lead | np.concatenate([[True], mark[1:] != mark[:-1]])
        head = np.flatnonzero(new_mark)[np.cumsum(new_mark) - 1]
        repeated = (ids != ids[head]) | (tags != tags[head]) | (places != places[head])
        chosen = [(REPEATED, np.flatnonzero(repeated))]
        if whole_runs:
            group = np.cumsum(new_lead) - 1
            open_ = (np.bincount(group, weights=new_mark)[group] > 1) | (group == 0) | (group == group[-1])
            chosen.append((UNSETTLED, np.flatnonzero(~repeated & open_)))
        else:
            chosen += [(FIRST_OF_BUCKET, np.array([0])), (LAST_OF_BUCKET, np.array([len(ids) - 1]))]
        for state, at in chosen:
            states = np.full(len(at), state, dtype=np.int32)
            bucket = np.full(len(at), TaskContext.get().partitionId(), dtype=np.int32)
            arrays = [pa.array(c) for c in (bucket, states, lead[at], mark[at], ids[at], tags[at], places[at])]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "state", *repeats.ROW_NAMES])

    return sort


def across_borders(single: DataFrame) -> DataFrame:
    """Rows that open a bucket with the content that closed the one before.

    Two rows per bucket reach the driver, however large the buckets are.
    """
    ends = single.filter(F.col("state").isin(FIRST_OF_BUCKET, LAST_OF_BUCKET)).orderBy("bucket", "state").collect()
    pairs = zip(ends[1::2], ends[2::2], strict=False)
    rows = [(b["id"], b["tag"], b["place"]) for a, b in pairs if (a["lead"], a["mark"]) == (b["lead"], b["mark"])]
    return single.sparkSession.createDataFrame(rows, "id long, tag long, place long")


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 100-byte repeats are gone."""
    result = remove_repeated_bytes(read(spark, folder, "documents"))
    return result.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")

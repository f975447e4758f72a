"""Group documents whose sets of word shingles overlap.

Shingles are hashed into groups, and how many fall into each makes a document a
point. Points are found in two steps. Two sets that differ in d shingles agree
on all but d groups of a fine division, so each document is filed under the
contents of its d + 1 fullest groups and similar ones meet under a shared key.
Under each key, points are packed into the leaves of an R-tree: a leaf knows the
largest count of every group, and the sum of the smaller of two counts bounds
the overlap, of leaves as of single points. What the bounds leave over is
compared exactly.

Large groups of near copies need no comparison of all pairs: every document is
first compared with its likeliest partner in each leaf, where leaves are mixed
anew for every key. The tree then only looks for links between documents that no
chain of links connects yet. Most keys have so few documents that one leaf holds
them all; these leaves meet no other and are searched as they stream by.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm import fingerprints as fp
from credora.llm import repeats
from credora.llm.components import components
from credora.llm.tables import read, stored

COORDINATES = 512
FEWEST_GROUPS = 32
LEAF = 64
TEXT_ROWS, POINT_ROWS, LEAF_ROWS = 500, 4000, 100  # how many of them a Python worker gets at once
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SKETCH = pa.schema([
    ("id", pa.int64()), ("tag", pa.int64()), ("n", pa.int64()), ("mark", pa.int64()),
    ("point", pa.binary()), ("keys", pa.list_(pa.int64())),
])
LEAVES = pa.schema([
    ("key", pa.int64()), ("leaf", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("fewest", pa.int64()),
    ("top", pa.list_(pa.int32())), ("marks", pa.list_(pa.int64())), ("parts", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("points", pa.binary()),
])
LEAF_COLUMNS = "key long, leaf long, first long, last long, fewest long, top array<int>, " \
    "marks array<long>, parts array<long>, sizes array<long>, points binary"


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for these lengths a sort is quicker than ``np.unique``."""
    values = np.sort(values)
    return values[_new(values)]


def _new(values: np.ndarray) -> np.ndarray:
    """Where sorted values differ from the one before."""
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def _common(known: np.ndarray, other: np.ndarray) -> int:
    """How many members two sorted sets share."""
    if not len(known):
        return 0
    at = np.searchsorted(known, other)
    return int((known[np.minimum(at, len(known) - 1)] == other).sum())


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct ``words``-word shingles; a shorter
    text is one shingle as a whole, a blank one has none."""
    data = np.frombuffer(text.translate(LOWER), dtype=np.uint8)
    symbols = fp.word_symbols(data, *fp.word_bounds(data))
    if not len(symbols):
        return symbols
    size = min(words, len(symbols))
    found = [fp.windows(fp.running(symbols[a:b]), size) for a, b in fp.pieces(len(symbols), size - 1)]
    return _distinct(np.concatenate(found))


def most_different(n: int, percent: int) -> int:
    """In how many shingles a set of ``n`` can differ from a similar one."""
    return n * (100 - percent) // percent


def needed(sizes: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Smallest overlap of two similar sets with ``sizes`` shingles together."""
    return sizes * percent / (100.0 + percent)


def _divisions(n: int) -> int:
    return max(FEWEST_GROUPS, 1 << (n.bit_length() - 1))


def search_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar but different sets share at least one.

    Sets that can differ in one shingle only are filed whole, and the larger
    ones without each shingle in turn. All others are filed under their fullest
    groups. The guarantee needs more filled groups than differences; that it
    fails has a chance below 1e-11 for the smallest sets at 85 percent.
    """
    n = len(found)
    mixed = fp.mix(found)
    out = []
    if most_different(n, percent) == 1:
        out.append(mixed.sum(dtype=np.uint64)[None])
    if n and most_different(n - 1, percent) == 1:
        out.append(mixed.sum(dtype=np.uint64) - mixed)
    if most_different(n, percent) > 1:
        for divisions in {_divisions(n), _divisions(n * 100 // percent)}:
            group = (found >> np.uint64(20)) % np.uint64(divisions)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(_new(group[order]))
            contents = fp.mix(np.add.reduceat(mixed[order], starts) + np.uint64(divisions))
            sizes = np.diff(np.append(starts, n))
            out.append(contents[np.lexsort((contents, -sizes))[: most_different(n, percent) + 1]])
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, dtype=np.int64)


def point_of(found: np.ndarray) -> bytes:
    """One byte per coordinate, how many shingles fall into it, deflated; 255 is no limit."""
    count = np.bincount((found & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)
    return zlib.compress(np.minimum(count, 255).astype(np.uint8).tobytes(), 1)


def overlap_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most shingles that each point of ``a`` can share with each of ``b``."""
    least = np.minimum(a[:, None], b[None])
    return np.where((least == 255).any(axis=2), np.inf, least.sum(axis=2, dtype=np.int64))


def _opened(points: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(points), dtype=np.uint8).reshape(-1, COORDINATES)


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, set fingerprint, point and search keys of every document."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in repeats.texts(batch):
                found = shingles(text, words)
                mark = int(fp.mix(found + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))
                rows.append((i, repeats.tag_of(text), len(found), mark, point_of(found), search_keys(found, percent)))
            yield pa.RecordBatch.from_pylist([dict(zip(SKETCH.names, r, strict=True)) for r in rows], SKETCH)

    return docs.mapInArrow(sketch, "id long, tag long, n long, mark long, point binary, keys array<long>")


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop keys of a single set from sorted rows, unless they may go on in a neighbouring partition.

    The last row seen is kept back until the next ones tell whether it shares its key.
    """
    key, mark, told = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), True
    for batch in batches:
        opening = not len(key)
        key, mark = (np.append(last, batch[c].to_numpy()) for c, last in (("key", key), ("mark", mark)))
        if not len(key):
            continue
        group = np.cumsum(np.append(False, key[1:] != key[:-1]))
        once = np.append(True, (key[1:] != key[:-1]) | (mark[1:] != mark[:-1]))
        keep = once & ((np.bincount(group, weights=once)[group] > 1) | (opening & (group == 0)))
        last_told = keep[group == group[-1]].any() or (told and group[-1] == 0)
        keep[0] &= opening or not told
        yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(mark[keep])], ["key", "mark"])
        key, mark, told = key[-1:], mark[-1:], last_told
    if not told:
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(mark)], ["key", "mark"])


def _comparer(words: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs that are similar, shingle by shingle."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            links = []
            for a, b, text_a, text_b, size, point_a, point_b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if overlap_bound(_opened(point_a), _opened(point_b))[0, 0] < needed(size, percent) - 1e-6:
                    continue
                if a != last:
                    last, known = a, shingles(zlib.decompress(text_a), words)
                other = shingles(zlib.decompress(text_b), words)
                both = _common(known, other)
                if 100 * both >= percent * (len(known) + len(other) - both):
                    links.append((a, b))
            columns = zip(*links, strict=True) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return compare


def similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets ``a, b`` that are similar."""
    side = lambda s: texts.select(F.col("mark").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("packed", "n", "point")))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", "packed_a", "packed_b", F.col("n_a") + F.col("n_b"), "point_a", "point_b").mapInArrow(_comparer(words, percent), "a long, b long")


def _box(points: np.ndarray) -> np.ndarray:
    """Largest count of each coordinate; a full one has no limit."""
    top = points.max(axis=0).astype(np.int32)
    return np.where(top == 255, 1 << 20, top)


def _leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the starts of their leaves: at most ``LEAF`` points of one key each."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        if not len(table):
            continue
        key = table["key"].to_numpy()
        new_key = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        within = np.arange(len(key)) - np.repeat(new_key, np.diff(np.append(new_key, len(key))))
        starts = np.flatnonzero(within % LEAF == 0)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        rest = table.slice(starts[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest), np.array([0])


def _points(table: pa.Table) -> np.ndarray:
    return np.concatenate([_opened(p) for p in table["point"].to_pylist()])


def _pack_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in _leaves(batches):
        key, part, n, mark = (table[c].to_numpy() for c in ("key", "part", "n", "mark"))
        points = _points(table)
        rows = []
        for a, b in zip(starts, [*starts[1:], len(key)], strict=True):
            rows.append((key[a], mark[a], part[a], part[b - 1], n[a:b].min(), _box(points[a:b]), mark[a:b], part[a:b], n[a:b], zlib.compress(points[a:b].tobytes(), 1)))
        for low in range(0, len(rows), LEAF):
            yield pa.RecordBatch.from_pylist([dict(zip(LEAVES.names, r, strict=True)) for r in rows[low : low + LEAF]], LEAVES)


def _bounds_within(table: pa.Table, starts: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each pair of rows ``a, b`` of one leaf, all leaves side by side, with the most shingles
    that they can share, or -1 if those are too few."""
    n, points = table["n"].to_numpy(), _points(table)
    leaf = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(n))))
    for apart in range(1, LEAF):
        a = np.flatnonzero(leaf[apart:] == leaf[:-apart])
        if not len(a):
            break
        b = a + apart
        least = np.minimum(points[a], points[b])
        bound = np.where(least.max(axis=1) == 255, np.inf, least.sum(axis=1, dtype=np.int64))
        bound[bound < needed(n[a] + n[b], percent) - 1e-6] = -1
        yield a, b, bound


def _partner_finder(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The likeliest partner of each point in its own leaf, all leaves of a batch side by side."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _leaves(batches):
            mark = table["mark"].to_numpy()
            best, partner = np.full(len(mark), -1.0), np.arange(len(mark))
            for a, b, bound in _bounds_within(table, starts, percent):
                for one, other in ((a, b), (b, a)):
                    better = bound > best[one]
                    best[one[better]], partner[one[better]] = bound[better], other[better]
            one, other = mark[best >= 0], mark[partner[best >= 0]]
            pairs = np.unique(np.stack([np.minimum(one, other), np.maximum(one, other)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["a", "b"])

    return find


def _leaf_searcher(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of points of one leaf that may be similar and aren't connected yet."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _leaves(batches):
            part, mark, out = table["part"].to_numpy(), table["mark"].to_numpy(), [np.zeros((2, 0), dtype=np.int64)]
            for a, b, bound in _bounds_within(table, starts, percent):
                fits = (bound >= 0) & (part[a] != part[b])
                one, other = mark[a[fits]], mark[b[fits]]
                out.append(np.stack([np.minimum(one, other), np.maximum(one, other)]))
            pairs = np.unique(np.concatenate(out, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["a", "b"])

    return search


def _leaf_joiner(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of points of two leaves that may be similar and aren't connected yet."""

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((2, 0), dtype=np.int64)]
            for *one, marks, parts, sizes, points in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a_marks, a_parts, a_sizes = map(np.array, one[:3])
                b_marks, b_parts, b_sizes = map(np.array, (marks, parts, sizes))
                bound = overlap_bound(_opened(one[3]), _opened(points))
                fits = bound >= needed(a_sizes[:, None] + b_sizes[None], percent) - 1e-6
                fits &= a_parts[:, None] != b_parts[None]
                i, j = np.nonzero(fits)
                out.append(np.stack([np.minimum(a_marks[i], b_marks[j]), np.maximum(a_marks[i], b_marks[j])]))
            pairs = np.unique(np.concatenate(out, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["a", "b"])

    return expand


def sorted_points(points: DataFrame) -> DataFrame:
    """``points`` (``key, part, n, mark, point``) in ranges, so that leaves fill up as they stream by."""
    order = ["key", "part", "n", "mark"]
    return points.select(*order, "point").repartitionByRange(*order).sortWithinPartitions(*order)


def leaf_pairs(points: DataFrame, percent: int) -> DataFrame:
    """The likeliest partner of each point in its own leaf: a number of
    candidates in proportion to the points."""
    return sorted_points(points).mapInArrow(_partner_finder(percent), "a long, b long").distinct()


def pairs_of_small_keys(points: DataFrame, percent: int) -> DataFrame:
    """All candidates among ``points`` of different parts, if no key has more than ``LEAF``."""
    order = ["key", "part", "n", "mark"]
    whole = points.select(*order, "point").repartition("key").sortWithinPartitions(*order)
    return whole.mapInArrow(_leaf_searcher(percent), "a long, b long").distinct()


def tree_pairs(points: DataFrame, percent: int) -> DataFrame:
    """All candidates among ``points`` of different parts."""
    leaves = stored(sorted_points(points).mapInArrow(_pack_leaves, LEAF_COLUMNS), "leaves", POINT_ROWS)
    a, b = leaves.alias("a"), leaves.alias("b")
    bound = F.aggregate(F.zip_with("a.top", "b.top", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    mixed = ~((F.col("a.first") == F.col("b.last")) & (F.col("a.last") == F.col("b.first")) & (F.col("a.first") == F.col("a.last")))
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.leaf") <= F.col("b.leaf")) & mixed
    fits = bound >= needed(F.col("a.fewest") + F.col("b.fewest"), percent) - 1e-6
    columns = [F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("marks", "parts", "sizes", "points")]
    return a.join(b, meet & fits).select(*columns).mapInArrow(_leaf_joiner(percent), "a long, b long").distinct()


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``docs``, named by its smallest ``doc_id`` alone
    (see ``groups_by_first``)."""
    return groups_by_first(docs, words, percent).drop("component_tag")


def groups_by_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``docs`` (``doc_id``, ``text``).

    Two texts link when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``percent``; words are separated by ASCII
    white space and only A-Z are lower-cased. A shorter text is one shingle;
    null and blank texts have none and link with nothing. Returns ``doc_id, tag,
    n_shingles, component_id, component_tag``, one row per input row; ``tag`` is a
    hash of the text. The last two name the component's first text: that of the
    smallest ``doc_id`` reachable by links and, among texts that share it, of the
    smallest tag. Rows that share an id are judged by their own texts; a component
    without any id has a null one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    known = stored(sketches(docs, words, percent), "sketches", TEXT_ROWS)
    filed = known.select(F.explode("keys").alias("key"), "mark", F.pmod("id", F.lit(64)).alias("part"))
    members = stored(filed.repartitionByRange("key", "mark", "part").select("key", "mark").sortWithinPartitions("key", "mark").mapInArrow(_shared_keys, "key long, mark long"), "members")

    chosen = members.select("mark").distinct()
    one_text = known.groupBy("mark").agg(F.min(F.struct("id", "tag")).alias("text")).join(chosen, "mark").select("mark", "text.*")
    points = known.select("id", "tag", "n", "point").dropDuplicates(["id", "tag"])
    texts = repeats.packed(docs).join(one_text.join(points, ["id", "tag"]), ["id", "tag"]).dropDuplicates(["mark"])
    texts = stored(texts.select("mark", "n", "point", "packed"), "texts", TEXT_ROWS)
    placed = members.join(texts.select("mark", "n", "point"), "mark").withColumn("part", F.xxhash64("key", "mark"))
    first = stored(leaf_pairs(placed, percent), "pairs", POINT_ROWS)
    links = stored(similar(first, texts, words, percent), "similar", TEXT_ROWS)

    part = F.coalesce("component", "mark").alias("part")
    parts = members.join(components(links), F.col("mark") == F.col("node"), "left").select("key", "mark", part)
    keys = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"))
    searched = lambda which: parts.join(keys.filter("low != high").filter(which).select("key"), "key").join(texts.select("mark", "n", "point"), "mark")
    few = stored(pairs_of_small_keys(searched(F.col("size") <= LEAF), percent), "pairs", POINT_ROWS)
    many = stored(tree_pairs(searched(F.col("size") > LEAF), percent), "pairs", LEAF_ROWS)
    more = few.unionByName(many).distinct().join(first, ["a", "b"], "left_anti")
    links = links.unionByName(stored(similar(more, texts, words, percent), "similar", TEXT_ROWS))

    rows = known.join(components(links), F.col("mark") == F.col("node"), "left")
    rows = rows.select("id", "tag", "n", F.when(F.col("n") > 0, F.coalesce("component", "mark")).alias("part"))
    doc_id = F.nullif("id", F.lit(repeats.NO_ID))
    own = F.struct(doc_id.isNull().alias("unknown"), doc_id.alias("id"), "tag")
    firsts = rows.filter("part is not null").groupBy("part").agg(F.min(own).alias("first"))
    first = F.coalesce("first", own)
    named = [first["id"].alias("component_id"), first["tag"].alias("component_tag")]
    return rows.join(firsts, "part", "left").select(doc_id.alias("doc_id"), "tag", F.col("n").alias("n_shingles"), *named)


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return group_similar(read(spark, folder, "documents"), words=4, percent=85).drop("tag")

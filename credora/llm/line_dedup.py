"""Drop lines that stand in many documents, such as banners and license lines.

Only hashes of lines move, range-partitioned by hash and sorted by document and
position inside each partition. The sorted stream shows where a line occurs first
in a document; those places are counted per line. A very common line covers many
blocks of documents, which the partition borders may cut apart. What comes back is
a bitmap per document, which is applied where the text is. Only built-in column
functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credora.llm.tables import read, stored

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCKS = 1 << 16
SALTS = 64
NO_ID = -(2**63)
ROW = ["id", "tag"]
LINE = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with only A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _with_row(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the row's name: its id and a hash of its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return named.withColumns({"id": F.coalesce("doc_id", F.lit(NO_ID)), "tag": F.xxhash64("text")})


def hashed_lines(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """Place and 128-bit hash of every line whose key has ``least_chars`` code points."""
    lines = docs.select(*ROW, F.posexplode(F.split("text", "\n")).alias("line", "words"))
    keyed = lines.select(*ROW, "line", line_key(F.col("words")).alias("key")).filter(F.length("key") >= least_chars)
    return keyed.select(*ROW, "line", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), n)


def common_lines(lines: DataFrame, documents: int) -> DataFrame:
    """Hashes of lines found in at least ``documents`` documents, and where each occurs first.

    There is a row for each ``salt`` under which a line occurs, so the join back to
    ``lines`` splits the places of a very common line.
    """
    group = [*LINE, "block"]
    placed = lines.withColumn("block", F.pmod(F.xxhash64(*ROW), F.lit(BLOCKS)))
    streams = placed.repartitionByRange(*group).sortWithinPartitions(*group, *ROW, "line")
    before = Window.partitionBy(*group).orderBy(*ROW, "line")
    same = (F.lag("id").over(before) == F.col("id")) & (F.lag("tag").over(before) == F.col("tag"))
    first = streams.withColumn("again", F.coalesce(same, F.lit(False))).filter("not again")
    counted = first.groupBy(*LINE).agg(F.count("*").alias("documents"), F.min(F.struct(*ROW, "line")).alias("first"), F.bit_or(_bit(F.col("salt"))).alias("salts"))
    salts = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("salts", s) == 1)
    return counted.filter(F.col("documents") >= documents).select(*LINE, "first", F.explode(salts).alias("salt"))


def keep_bitmaps(docs: DataFrame, documents: int = 10, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines stay, for every document that loses some.

    ``docs`` has the columns ``id``, ``tag`` and ``text``. ``keep`` holds one entry
    per 64 lines that are not all kept: its number ``word`` and its ``bits``, one per
    kept line from the lowest up. Returns ``id, tag, n_dropped, keep``.
    """
    lines = stored(hashed_lines(docs, least_chars), "lines").withColumn("salt", F.pmod(F.xxhash64(*ROW), F.lit(SALTS)).cast("int"))
    dropped = lines.join(common_lines(lines, documents), [*LINE, "salt"])
    if keep_first:
        dropped = dropped.filter(F.struct(*ROW, "line") != F.col("first"))
    words = dropped.groupBy(*ROW, F.floor(F.col("line") / 64).cast("int").alias("word")).agg(F.bit_or(_bit(F.col("line") % 64)).alias("gone"))
    entry = F.struct("word", F.bitwise_not("gone").alias("bits"))
    return words.groupBy(*ROW).agg(F.sum(F.bit_count("gone")).alias("n_dropped"), F.collect_list(entry).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set, as an array."""
    known = F.map_from_entries(keep)
    last = F.floor((F.size(lines) - 1) / 64).cast("int")
    words = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(known[w], F.lit(-1).cast("long")))
    return F.filter(lines, lambda _, i: F.getbit(F.get(words, F.floor(i / 64).cast("int")), i % 64) == 1)


def drop_common_lines(docs: DataFrame, documents: int = 10, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without its common lines.

    Texts are split at line feeds; lines are compared by ``line_key``. A line whose
    key has at least ``least_chars`` code points and stands in at least ``documents``
    documents goes everywhere, or with ``keep_first`` everywhere but at its first
    place by id and position. Null and empty texts are one empty line. Rows that
    repeat both id and text count as one document and lose the same lines; rows that
    only share an id, or have none, count apart. Returns ``doc_id, text, n_lines,
    n_dropped``, where ``n_lines`` counts before dropping.
    """
    rows = _with_row(docs)
    marked = rows.join(keep_bitmaps(rows, documents, least_chars, keep_first), ROW, "left")
    lines = F.split("text", "\n")
    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept_lines(lines, F.col("keep")), "\n"))
    n_dropped = F.coalesce("n_dropped", F.lit(0)).cast("long")
    return marked.select("doc_id", text.alias("text"), F.size(lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines of ten documents or more are gone."""
    cut = drop_common_lines(read(spark, folder, "documents"), documents=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


COMMON_LINE_SQL = """
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS n, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM lines
), common AS (
    SELECT k FROM keyed WHERE length(k) >= 1 GROUP BY k HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.k) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (common.k IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (k) GROUP BY doc_id
"""

"""Shared steps for removing stretches of text that repeat across documents.

Every fixed-length window of a text is labelled with the smallest fingerprint
among the shorter windows inside it, its pick. Equal windows have equal picks,
wherever they stand, and neighbours mostly share theirs, so a text falls into
runs of windows with one pick. Whole runs are compared first; only runs that
share their pick with other text are opened into single windows. That keeps the
rows that move to about one for every thirty bytes.

A run can hold equal windows only if its pick occurs in it more than once, as in
periodic text. Such a run is cut where the first occurrence is left behind, so
that its parts share their pick and are opened too.

A document is known by its id and a tag, a wide hash of its text, so texts that
share an id or have none stay apart. Places are packed into one number that sorts
by start within a document: the start of the first window, and the number of
windows less one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora.llm import fingerprints as fp

NO_ID = -(2**63)
LONGEST_RUN = 1 << 12
ROW_NAMES = ["lead", "mark", "id", "tag", "place"]
ROWS = ", ".join(f"{name} long" for name in ROW_NAMES)
PACKED = "id long, tag long, packed binary"


@dataclass(frozen=True)
class Units:
    """What a window counts: bytes or words, how many, and the length of a pick."""

    window: int
    pick: int
    words: bool = False

    def read(self, data: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """The units of a text and how a slice of them becomes symbols."""
        if not self.words:
            return data, fp.byte_symbols
        return fp.word_symbols(data, *fp.word_bounds(data)), lambda symbols: symbols


def place(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (starts.astype(np.int64) << 12) | (counts.astype(np.int64) - 1)


def opened(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and window counts of packed places."""
    return places >> 12, (places & 0xFFF) + 1


def tag_of(text: bytes) -> int:
    return int.from_bytes(hashlib.sha256(text).digest()[:8], "big", signed=True)


def known_id(doc_id: Column) -> Column:
    """The id, or the smallest id for a null one."""
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``id`` and ``tag``, by which results name the rows of ``docs``."""
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)
    tag = F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")  # a negative base gives signed numbers
    return docs.withColumns({"id": known_id(F.col("doc_id")), "tag": tag})


def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Ids and UTF-8 bytes; a null id becomes the smallest id, a null text is empty."""
    ids = batch.column("id").to_pylist()
    for i, text in zip(ids, batch.column("text").cast(pa.binary()), strict=True):
        yield (NO_ID if i is None else i), (text.as_py() or b"")


def runs(text: bytes, units: Units) -> Iterator[tuple[np.ndarray, ...]]:
    """For a text's runs: starts, window counts, sort keys and fingerprints.

    The key belongs to the pick: its leading bytes, then a part of its
    fingerprint. While sliding, the low bits of a fingerprint hold its position,
    so of equal ones the leftmost is the pick: of two equal windows the later one
    has a later pick.
    """
    data, symbols = units.read(np.frombuffer(text, dtype=np.uint8))
    if len(data) < units.window:
        return
    width = units.window - units.pick + 1
    low_bits = np.uint64((1 << (fp.PIECE + width).bit_length()) - 1)
    for low, high in fp.pieces(len(data), units.window - 1):
        sums = fp.running(symbols(data[low:high]))
        short = fp.windows(sums, units.pick)
        short = (short & ~low_bits) | np.arange(len(short), dtype=np.uint64)
        smallest = fp.sliding_minimum(short, width)
        starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        picks = smallest[starts] | low_bits
        new = np.concatenate([[True], picks[1:] != picks[:-1]])
        starts = starts[new | np.concatenate([[False], new[:-1]])]
        ends = np.append(starts[1:], len(smallest))
        long = np.flatnonzero(ends - starts > LONGEST_RUN)
        if len(long):
            cuts = [np.arange(starts[i] + LONGEST_RUN, ends[i], LONGEST_RUN) for i in long]
            starts = np.sort(np.concatenate([starts, *cuts]))
            ends = np.append(starts[1:], len(smallest))
        pick_starts = (smallest[starts] & low_bits).astype(np.int64)
        keys = (lead(data[low:high], pick_starts, units) << 39) | (smallest[starts] >> np.uint64(25)).astype(np.int64)
        yield starts + low, ends - starts, keys, fp.stretches(sums, starts, ends + units.window - 1)


def as_rows(columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    arrays = [pa.array(np.concatenate(c).view(np.int64) if c else np.zeros(0, np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, ROW_NAMES)


def packed(docs: DataFrame) -> DataFrame:
    """Documents with their text deflated, so that joins move less."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, tag_of(t), zlib.compress(t, 1)) for i, t in texts(batch)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "tag", "packed"])

    return docs.mapInArrow(pack, PACKED)


def by_document(places: DataFrame) -> DataFrame:
    """One row per document with all its places, at most one per window."""
    return places.groupBy("id", "tag").agg(F.collect_list("place").alias("places"))


def all_runs(docs: DataFrame, units: Units) -> DataFrame:
    """Sort key, fingerprint and place of every run of every document."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in ROW_NAMES]
            for i, text in texts(batch):
                tag = tag_of(text)
                for starts, counts, keys, contents in runs(text, units):
                    out[0].append(keys)
                    out[1].append(contents)
                    out[2].append(np.full(len(starts), i, dtype=np.int64))
                    out[3].append(np.full(len(starts), tag, dtype=np.int64))
                    out[4].append(place(starts, counts))
            yield as_rows(out)

    return docs.mapInArrow(cut, ROWS)


def single_windows(docs: DataFrame, unsettled: DataFrame, units: Units) -> DataFrame:
    """Fingerprint and place of each window in the given runs.

    Windows that repeat inside the same document are told apart here: the first
    keeps its own row, and neighbouring later ones share a row under the
    fingerprint of their first window, which makes that row a repeat as well.
    """

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in ROW_NAMES]
            for i, tag, deflated, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, symbols = units.read(np.frombuffer(zlib.decompress(deflated), dtype=np.uint8))
                starts, counts = opened(np.unique(np.array(places, dtype=np.int64)))
                for low, high in fp.pieces(len(data), units.window - 1):
                    here = (starts >= low) & (starts <= high - units.window)
                    if not here.any():
                        continue
                    known = fp.windows(fp.running(symbols(data[low:high])), units.window)
                    first, many = starts[here] - low, counts[here]
                    at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                    marks = known[at]
                    once = np.zeros(len(at), dtype=bool)
                    once[np.unique(marks, return_index=True)[1]] = True
                    joined = np.zeros(len(at), dtype=bool)
                    joined[1:] = ~once[1:] & ~once[:-1] & (np.diff(at) == 1)
                    row = np.flatnonzero(~joined)
                    size = np.diff(np.append(row, len(at)))
                    for part in range(0, int(size.max()), LONGEST_RUN):
                        some = size > part
                        heads = at[row[some] + part]
                        out[0].append(lead(data, heads + low, units))
                        out[1].append(known[heads])
                        out[2].append(np.full(len(heads), i, dtype=np.int64))
                        out[3].append(np.full(len(heads), tag, dtype=np.int64))
                        out[4].append(place(heads + low, np.minimum(size[some] - part, LONGEST_RUN)))
            yield as_rows(out)

    joined = packed(docs).join(by_document(unsettled), ["id", "tag"]).select("id", "tag", "packed", "places")
    return joined.mapInArrow(expand, ROWS)


def lead(data: np.ndarray, starts: np.ndarray, units: Units) -> np.ndarray:
    """The first three bytes of each suffix as one number in text order, or as
    many bits of its first word's symbol."""
    if units.words:
        return (data[starts] >> np.uint64(40)).astype(np.int64)
    first, second, third = (data[starts + k].astype(np.int64) for k in range(3))
    return (first << 16) | (second << 8) | third


def removed_units(n: int, places: list[int] | None, window: int) -> np.ndarray:
    """Which of ``n`` units some repeated window covers."""
    edges = np.zeros(n + 1, dtype=np.int64)
    if places:
        starts, counts = opened(np.array(places, dtype=np.int64))
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + counts + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, repeated: DataFrame, units: Units) -> DataFrame:
    """Every document with what is left of it once repeated windows are gone."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, tag, deflated, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = zlib.decompress(deflated)
                data = np.frombuffer(text, dtype=np.uint8)
                if units.words:
                    starts, ends = fp.word_bounds(data)
                    gone = removed_units(len(starts), places, units.window)
                    kept = b" ".join([text[a:b] for a, b in zip(starts[~gone], ends[~gone], strict=True)])
                else:
                    gone = removed_units(len(data), places, units.window)
                    kept = data[~gone].tobytes() if places else text
                spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((None if i == NO_ID else i, tag, len(gone), int(gone.sum()), spans, digest, kept))
            yield pa.RecordBatch.from_pylist([dict(zip(KEPT.names, r, strict=True)) for r in rows], KEPT)

    schema = "doc_id long, tag long, n_units long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    joined = packed(docs).join(by_document(repeated), ["id", "tag"], "left")
    return joined.select("id", "tag", "packed", "places").mapInArrow(cut, schema)


KEPT = pa.schema([
    ("doc_id", pa.int64()), ("tag", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()),
    ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary()),
])

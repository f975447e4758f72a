"""Repeated strings and passages against a search through all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from credora.llm import fingerprints, repeats
from credora.llm.passage_dedup import remove_repeated_passages
from credora.llm.suffix_dedup import remove_repeated_bytes


def plain(rows, window, split, glue):
    """Brute force; rows sharing id and text are one document."""
    docs = sorted({(repeats.NO_ID if i is None else i, repeats.tag_of((t or "").encode()), (t or "").encode()) for i, t, *_ in rows})
    seen, out = set(), {}
    for i, tag, text in docs:
        units = split(text)
        gone = [False] * len(units)
        for at in range(len(units) - window + 1):
            key = tuple(units[at : at + window])
            if key in seen:
                gone[at : at + window] = [True] * window
            seen.add(key)
        kept = glue(u for u, g in zip(units, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i, tag] = (len(units), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def odd_rows():
    """Made-up texts: copies, shared passages, periodic and empty ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["th", "er", "é", "on", "an", "ß"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (18, 25, 40, 90)]
    rows = [(k, prose(30) + rng.choice([" ", "\n"]) + rng.choice(shared) + "  " + prose(20)) for k in range(60)]
    rows += [(100 + k, shared[3]) for k in range(5)] + [(7, "again " * 300), (200, "again " * 90), (201, "a" * 9000), (202, "a" * 150)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (None, shared[2]), (None, None), rows[3], rows[3], (5, shared[3])]
    return [(i, t, "clash", k) for k, (i, t) in enumerate(rows)]


@pytest.mark.parametrize("by_words", [False, True])
def test_matches_search_through_all_windows(spark, by_words):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, tag string, place long").repartition(3)
    if by_words:
        result = remove_repeated_passages(docs)
        expected = plain(rows, 20, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t), b" ".join)
    else:
        result = remove_repeated_bytes(docs)
        expected = plain(rows, 100, list, bytes)
    found = result.collect()
    assert len(found) == len(rows)
    for r in found:
        key = (repeats.NO_ID if r.doc_id is None else r.doc_id, r.tag)
        assert (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) == expected[key], key
        assert hashlib.sha256(r.kept).hexdigest() == r.kept_sha256


@pytest.mark.parametrize("by_words", [False, True])
def test_short_periodic_texts_among_others(spark, by_words):
    """Made-up texts; no other one shares anything with the periodic ones."""
    rng = random.Random(8)
    rows = [(k, " ".join(str(rng.randrange(10**6)) for _ in range(60))) for k in range(400)]
    if by_words:
        periodic = [" ".join([c, *c.upper() * (k % 3)] * (25 - k % 5)) for k, c in enumerate("abcdefghijklmnop")]
        result, split, glue = remove_repeated_passages, bytes.split, b" ".join
    else:
        periodic = ["-" * (k % 7) + (c + c.upper() * (k % 5)) * (150 // (1 + k % 5)) for k, c in enumerate("abcdefghijklmnop")]
        result, split, glue = remove_repeated_bytes, list, bytes
    rows += [(1000 + k, t) for k, t in enumerate(periodic)]
    expected = plain(rows, 20 if by_words else 100, split, glue)
    found = {(r.doc_id, r.tag): (r.n_units, r.n_removed, r.n_spans, r.kept_sha256) for r in result(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected and sum(v[1] > 0 for v in found.values()) == len(periodic)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_cut_into_pieces_that_share_no_window(monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", 256)
    text, units = odd_rows()[0][1].encode() * 20, repeats.Units(100, 40)
    key_of, covered = {}, []
    for starts, counts, keys, _ in repeats.runs(text, units):
        for start, count, key in zip(starts, counts, keys, strict=True):
            covered += range(start, start + count)
            for at in range(start, start + count):
                assert key_of.setdefault(text[at : at + 100], key) == key
    assert covered == list(range(len(text) - 99))

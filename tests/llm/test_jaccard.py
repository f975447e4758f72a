"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from credora.llm import jaccard
from credora.llm.components import components


def made_up_documents():
    """Invented texts: copies, chains of near copies, shared lines and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["th", "ER", "é", "on", "an", "ß"]) for _ in range(rng.randint(1, 5)))
    line = [word() for _ in range(14)]
    rows = []
    for size in (4, 7, 9, 10, 11, 12, 13, 15, 16, 18, 25, 40, 70, 140, 300):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(7):
                rows.append(" ".join(base))
                base = base[:]
                for _ in range(rng.randint(0, max(1, size // 30))):
                    at = rng.randrange(len(base))
                    base[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 2)
    rows += [" ".join([*line, *(word() for _ in range(rng.randint(1, 20)))]) for _ in range(120)]
    rows += [None, "", " \t", "one", "ONE", "one two three", rows[5].upper(), "again " * 4000]
    rng.shuffle(rows)
    return [(k, t, "clash") for k, t in enumerate(rows)] + [(None, rows[0], "x"), (3, rows[3], "x"), (3, rows[9], "x")]


def by_all_pairs(rows, words, percent):
    def found(text):
        # A-Z only, unlike str.lower
        parts = (text or "").encode().lower().split()
        return frozenset(tuple(parts[k : k + words]) for k in range(max(1, len(parts) - words + 1))) if parts else frozenset()

    sets = [found(t) for _, t, _ in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    ids = {p: min((r[0] for r, q in zip(rows, part, strict=True) if q == p and r[0] is not None), default=None) for p in set(part)}
    return sorted(((r[0], len(s), ids[p]) for r, s, p in zip(rows, sets, part, strict=True)), key=str)


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, tag string").repartition(3)
    result = jaccard.group_similar(docs, words, percent).drop("tag").collect()
    assert sorted(map(tuple, result), key=str) == by_all_pairs(rows, words, percent)


def test_tree_finds_every_similar_pair_between_parts(spark):
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 2**63, 60, dtype=np.uint64)) for _ in range(5)]
    near = [np.unique(np.append(s[rng.permutation(60)[:57]], rng.integers(0, 2**63, 2, dtype=np.uint64))) for s in sets for _ in range(40)]
    rows = [(1, k, len(s), k, jaccard.point_of(s)) for k, s in enumerate(near)]
    points = spark.createDataFrame(rows, "key long, part long, n long, mark long, point binary")
    found = {tuple(r) for r in jaccard.tree_pairs(points, 85).collect()}
    wanted = {(i, j) for j, b in enumerate(near) for i, a in enumerate(near[:j]) if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
    assert wanted <= found and len(found) < len(near) ** 2 / 4


def test_keys_of_few_documents_are_searched_without_a_tree(spark, monkeypatch):
    # Invented texts in pairs that differ in one word.
    texts = [" ".join(f"w{k}x{j}" if j != 30 * copy else "other" for j in range(1, 60)) for k in range(20) for copy in (0, 1)]
    leaves, stored = [], jaccard.stored

    def watched(df, job, *rest):
        result = stored(df, job, *rest)
        leaves.extend(result.collect() if job == "leaves" else [])
        return result

    monkeypatch.setattr(jaccard, "stored", watched)
    # Without first partners the search below each key has to find every link.
    monkeypatch.setattr(jaccard, "leaf_pairs", lambda points, percent: points.sparkSession.createDataFrame([], "a long, b long"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.group_similar(docs).collect()}
    assert found == {k: k - k % 2 for k in range(40)} and not leaves


def test_empty_table_and_long_chain(spark):
    assert jaccard.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    chain = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 400), (400, 400)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(k, 0) for k in range(201)} | {(400, 400), (500, 400)}

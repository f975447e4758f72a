"""Links and neighbours of embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from credora.llm import cap_filters, neighbours

ODD = [(90_001, None), (90_002, [0.0] * 24), (90_003, [None] + [1.0] * 23), (90_004, [float("nan")] * 24), (90_005, [1.0]), (None, [0.0] * 24)]


def made_up_vectors(n: int, groups: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    base = rng.normal(size=(n, 24))
    base[: 30 * groups] = np.repeat(base[:groups], 30, axis=0) + rng.normal(0, 0.27, (30 * groups, 24))
    base[-700:] = base[-1]
    return base.astype(np.float32).astype(float)


def table(spark, x):
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(x)] + [(*r, "clash") for r in ODD]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").repartition(3)


def test_links_match_all_pairs(spark):
    x = made_up_vectors(3000, 40)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = cap_filters.link_similar(table(spark, x)).collect()
    assert len(rows) == len(x) + len(ODD)
    found = {r.vec_id: r for r in rows}
    count = np.array([found[k].n_links for k in range(len(x))])
    assert (count <= linked.sum(axis=1)).all() and count.sum() >= 0.97 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in ODD)
    assert {found[k].component_id for k in range(len(x) - 700, len(x))} == {len(x) - 700}
    assert cap_filters.link_similar(table(spark, x).limit(0)).count() == 0


def test_neighbours_match_search_through_all(spark, monkeypatch):
    x = made_up_vectors(3000, 40)
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    rows = neighbours.nearest(table(spark, x), F.col("id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id])
    right = 0
    for q in range(0, 3000, 20):
        score = (x * x[q]).sum(axis=1)
        wanted = [int(k) for k in np.lexsort((np.arange(3000), -score)) if k != q][:20]
        assert len(found[q]) == 20
        right += len(set(wanted) & set(found[q]))
    assert len(found) == 150 and right >= 0.9 * 20 * 150
    few = neighbours.nearest(table(spark, x[:5]), F.col("id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3, 4] and neighbours.nearest(table(spark, x).limit(0), F.lit(True)).count() == 0

"""URL rules against SQL, mixtures against their targets, and the classifier."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from credora.llm import mixing, quality, url_rules


def test_url_rules_match_sql(spark):
    urls = [
        "https://WWW.Example.com/en/1?x=/es/", "http://example.com/en", "http://a.b.example.com/en/", "http://notexample.com/en/",
        "ftp://x.net/es/#a", "http://net/fr/", "http://x.net/fr", "//x.com/", "http://x.com", "http://x.com?/", "http://É.com/", "a://b://c.net/es/",
        "http://x.com:80/", "", None, "http://", "http://example.com./en/", "http://www.example.com/en/" + "y" * 50_000,
    ]
    rows = [(k, u, "clash") for k, u in enumerate(urls)] + [(3, urls[3], "clash"), (None, urls[0], "clash"), (None, None, "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "rule string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE pages(page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", [r[:2] for r in rows])
    assert Counter(map(tuple, found)) == Counter(con.execute(url_rules.URL_VERDICTS_SQL).fetchall())
    none = url_rules.judge_urls(pages, rules.limit(0)).collect()
    assert len(none) == len(rows) and {r.verdict for r in none} == {"allow"}


def made_up_sources(spark):
    rng = random.Random(3)
    rows = [(k, "word " * rng.randint(1, 40), rng.choice(["hot"] * 20 + ["a", "b", None]), "x") for k in range(3000)]
    rows += [(1, "word", "a", "x"), (1, "word", "a", "x"), (None, None, None, None), (5000, "", "hot", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, round string")


def test_mixture_meets_repetition_limit_and_keeps_every_document(spark):
    rows, docs = made_up_sources(spark)
    used = mixing.mix_sources(docs, repetition=2.5).select("doc.*", "n_tokens", F.col("slot")).collect()
    tokens, base = Counter(), Counter()
    for r in used:
        tokens[r.source] += r.n_tokens
    for _, text, source, _ in rows:
        base[source] += len((text or "").split())
    ratio = {s: tokens[s] / base[s] for s in base}
    assert math.isclose(ratio["hot"], 1, abs_tol=1e-9) and max(ratio.values()) < 2.5 + 50 / min(base.values())
    assert max(ratio.values()) > 2.4
    assert {(r.doc_id, r.text) for r in used} == {(i, t) for i, t, *_ in rows}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixture_meets_entropy_and_budget(spark):
    rows, docs = made_up_sources(spark)
    tokens = Counter()
    for _, text, source, _ in rows:
        tokens[source] += len((text or "").split())
    passes = mixing.passes_for(tokens, repetition=math.inf, target_entropy=0.9, budget=10_000)
    weights = {s: passes[s] * n / 10_000 for s, n in tokens.items()}
    assert math.isclose(sum(weights.values()), 1) and math.isclose(mixing.entropy(weights), 0.9, abs_tol=1e-6)
    used = mixing.mix_sources(docs, repetition=math.inf, target_entropy=0.9, budget=10_000).agg(F.sum("n_tokens")).first()[0]
    assert abs(used - 10_000) < 4 * 40


def test_each_kind_of_target_is_met_or_refused():
    tokens = {"large": 8000, "middle": 1500, "small": 500, "blank": 0}
    weights = lambda passes, budget: {s: passes[s] * n / budget for s, n in tokens.items()}
    for target in (0.1, 0.5, 1.0):  # the natural mixture has 0.61
        passes = mixing.passes_for(tokens, math.inf, target, budget=10_000)
        assert math.isclose(mixing.entropy(weights(passes, 10_000)), target, abs_tol=1e-6)
    assert math.isclose(max(mixing.passes_for(tokens, 1.5, budget=12_000).values()), 1.5, rel_tol=1e-6)
    assert all(math.isclose(p, 1.5) for s, p in mixing.passes_for(tokens, 1.5, budget=15_000).items() if s != "blank")
    for targets in ({"target_entropy": -0.1}, {"budget": 20_000}, {"target_entropy": 0.1, "budget": 14_000}):
        with pytest.raises(ValueError):
            mixing.passes_for(tokens, 1.5, **targets)


def test_classifier_learns_from_labelled_rows_only(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/../sf0.01/{t}.parquet") for t in ("documents", "labels"))
    network = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs.withColumn("score", F.lit("clash")), network)
    held = scored.join(labels, "doc_id").filter(quality.held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    right = held.agg(F.avg((F.col("quality_result.predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9


def test_classifier_takes_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "é" * 200_000), (2, "x"), (2, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert quality.train_quality(docs, labels) is None
    network = quality.fit_network([[b"good text"], [b"#### bad"]] * 5, np.array([1.0, 0.0] * 5), epochs=2)
    rows = quality.score_quality(docs, network).select("quality_result.*").collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(docs.limit(0), network).count() == 0


def test_held_out_rule(spark):
    ids = spark.range(200).select("id", quality.held_out(F.col("id")).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in ids)

"""Hash trees, the filter audit and line removal against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from credora.llm import filter_audit, line_dedup, merkle

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Invented texts: copies, shared lines, capitals, markup, nulls and repeated rows."""
    rng = random.Random(11)
    shared = ["  Read the Terms\t", "read the terms", "ÉCOLE", "École", "", " \t", "All Rights Reserved"]
    line = lambda: " ".join(rng.choice(["un", "Deux", "TROIS", "quatre", "$5", "été"]) for _ in range(rng.randint(1, 40)))
    rows = []
    for k in range(150):
        text = "\n".join(rng.choice([line(), line(), rng.choice(shared)]) for _ in range(rng.randint(1, 9)))
        rows.append((k, text, rng.choice(["hot"] * 4 + ["a", "", None]), rng.choice(["en", None]), len(text)))
    rows += [(200 + k, rows[5][1], "hot", "en", None) for k in range(20)]
    rows += [(300, None, "a", None, 0), (301, "", None, "fr", 0), (302, "x\n" * 20_000, "long", "en", 40_000)]
    rows += [(400, "\n".join(f"{k} same" for k in range(200)) + "\nend", "a", "en", 1), (5, "other", "hot", "en", 5), rows[7], rows[7]]
    return rows + [(None, "READ THE TERMS\nmine", "hot", "en", 3), (None, "Read the terms\nyours", None, None, None), (None, None, None, None, None)]


COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    clash = [(*r, "clash", 1, "clash") for r in rows]
    return spark.createDataFrame(clash, COLUMNS + ", digest string, first long, tag string").repartition(3).cache()


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(i, source, lang, n, text):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))


def plain_tree(leaves):
    """Root and, for each leaf, what stands before and after it level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    paths = []
    for at in range(len(leaves)):
        path = []
        for level in levels[:-1]:
            low = at - at % 3
            path.append((level[low:at], level[at + 1 : low + 3]))
            at //= 3
        paths.append(path)
    return levels[-1][0], paths


def plain_proofs(rows, change):
    trees = defaultdict(list)
    for i, text, source, lang, n in rows:
        received = change(text)
        trees[source].append((i is not None, i or 0, plain_leaf(i, source, lang, n, text), i, plain_leaf(i, source, lang, n, received)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: plain_tree([leaf[2] for leaf in sorted(trees[s])]) for s in names}
    root, above = plain_tree([below[s][0] for s in names])
    for s, top in zip(names, above, strict=True):
        for (*_, leaf, i, received), path in zip(sorted(trees[s]), below[s][1], strict=True):
            for before, after in path + top:
                received = joined(*before, received, *after)
            proof = joined(*(d for before, after in path + top for d in before + after))
            yield i, leaf, below[s][0], root, proof, received, received == root


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_match_plain_tree(rows, docs, levels):
    from pyspark.sql import functions as F

    arrived = docs.withColumn("copy", F.replace("text", F.lit("same"), F.lit("")))
    found = merkle.verify_rows(arrived, {"text": "copy"}, merkle.Shape(levels=levels))
    expected = Counter(plain_proofs(rows, lambda t: t and t.replace("same", "")))
    assert Counter(map(tuple, found.collect())) == expected
    assert {e[-1] for e in expected} == {True, False}


def test_no_rows_give_no_tree(docs):
    assert merkle.verify_rows(docs.limit(0), {"text": "text"}).count() == 0


def plain_audit(rows, good, toxic):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        parts[source or ""].append(({f for f, failed in fails.items() if failed}, i in good, i in toxic))
    for part, documents in parts.items():
        steps, total = [], Counter()
        for order in itertools.permutations("ABCDE"):
            left, gone = documents, []
            for step, f in enumerate(order, 1):
                now = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                total[f] += len(now)
                alone = sum(d[0] == {f} for d in documents)
                steps.append((f, (part, "".join(order), step, len(left), len(now), sum(f in d[0] for d in gone), alone, sum(d[1] for d in now), sum(d[2] for d in now))))
                gone = gone + now
        yield from ((*values, total[f]) for f, values in steps)


def test_audit_matches_running_every_order(spark, rows, docs):
    good, toxic = set(range(0, 120, 2)), {5, 7, 200, 201}
    marks = [(i, int(i in good), int(i in toxic)) for i in good | toxic] + [(5, 0, 0), (None, 1, 1), (9999, 1, 1), (3, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(docs, labels)
    assert {tuple(r) for r in found.collect()} == set(plain_audit(rows, good, toxic))
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0


def plain_lines(rows, least, keep_first):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for i, text, *_ in rows:
        for n, line in enumerate((text or "").split("\n")):
            held[key(line)].add((i, text or "", n))
    common = {k for k, places in held.items() if k and len({p[:2] for p in places}) >= least}
    first = {k: min(p for p in held[k] if p[0] is not None) for k in common} if keep_first else {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for n, line in enumerate(lines) if key(line) not in common or first.get(key(line)) == (i, text or "", n)]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_common_lines_go_everywhere(rows, docs):
    found = Counter(map(tuple, line_dedup.drop_common_lines(docs, documents=10).collect()))
    assert found == Counter(plain_lines(rows, 10, False))
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_first_place_of_a_line_may_stay(spark, rows):
    named = [r for r in rows if r[0] is not None and r[0] != 5]
    found = line_dedup.drop_common_lines(spark.createDataFrame(named, COLUMNS), documents=2, keep_first=True)
    assert Counter(map(tuple, found.collect())) == Counter(plain_lines(named, 2, True))


def test_report_matches_sql(spark, medium):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{medium}/documents.parquet'")
    found = {tuple(r) for r in line_dedup.common_line_report(spark, medium).collect()}
    assert found == set(con.execute(line_dedup.COMMON_LINE_SQL).fetchall())

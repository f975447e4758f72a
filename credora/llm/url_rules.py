"""URL allow and block lists, matched like a browser's safe-browsing list.

Each URL is expanded into host suffixes joined with path prefixes, but only in
the shapes that occur in the rules. Expressions meet rules in an equi-join on a
short hash prefix, matches are confirmed on the full digest, and the longest
matching rule decides. Only built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm.tables import read

DEFAULT_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    only A-Z lower-cased; empty for null or where there is no ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")


def _expressions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Host suffixes of the given label counts with path prefixes of the given lengths."""
    suffixes = F.array_distinct(F.array(*(F.substring_index(host, ".", -n) for n in labels)))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(fitting, lambda n: F.concat(h, path.substr(F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` holds ``rule``, a host directly followed by a path that starts
    with ``/``, and ``verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's path. The longest fitting rule wins; of
    one rule given twice, ``block`` wins. URLs that no rule fits, null and
    malformed ones included, get ``default`` and a null rule. Repeated rows each
    get their verdict. Returns ``page_id, url, host, path, rule, verdict``.
    """
    slash = F.instr("rule", "/")
    rules = rules.filter(slash > 0).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    shapes = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).alias("labels"),
        F.sort_array(F.collect_set(F.length("rule") - slash + 1)).alias("lengths"),
    ).first()
    digest = F.sha2("rule", 256)
    listed = rules.select("rule", "verdict", digest.alias("digest"), digest.substr(1, PREFIX_DIGITS).alias("short"))

    url = F.col("url").cast("string")
    counted = pages.groupBy("page_id", url.alias("url")).agg(F.count("*").alias("copies"))
    judged = counted.select("page_id", "url", "copies", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if shapes["labels"]:
        expressions = _expressions(F.col("host"), F.col("path"), shapes["labels"], shapes["lengths"])
        seen = F.explode_outer(F.transform(expressions, lambda e: F.sha2(e, 256)))
        expanded = judged.select("*", seen.alias("seen"))
        matched = expanded.join(listed, F.col("seen").substr(1, PREFIX_DIGITS) == F.col("short"), "left")
        sure = F.when(F.col("seen") == F.col("digest"), F.struct(F.length("rule").alias("n"), "rule", "verdict"))
        best = matched.groupBy("page_id", "url", "host", "path", "copies").agg(F.max(sure).alias("best"))
    else:
        best = judged.withColumn("best", F.lit(None).cast("struct<n:int,rule:string,verdict:string>"))
    verdict = F.coalesce("best.verdict", F.lit(default))
    one_each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    rows = best.select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"), one_each)
    return rows.drop("copy")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing allow and block rules on every crawled page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules)


URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id, url,
           CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id, url,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
)
SELECT s.page_id, s.url, s.host, s.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM split s LEFT JOIN LATERAL (
    SELECT * FROM rules r
    WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) r ON true
"""

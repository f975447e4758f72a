"""Profiling jobs over the account table, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credora import schema as S
from credora.operators import profile as P
from credora.sources.tables import load_accounts, read_accounts


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_overview(read_accounts(spark, folder))


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_check(read_accounts(spark, folder))


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_columns(load_accounts(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(load_accounts(spark, folder))


def feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.feature_medians(load_accounts(spark, folder))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_feature_medians(load_accounts(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_weights(load_accounts(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_matrix(load_accounts(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return P.target_correlation(load_accounts(spark, folder))


def anchor_correlation(spark: SparkSession, folder: str, anchor: str = S.LIMIT) -> DataFrame:
    return P.anchor_correlation(load_accounts(spark, folder), anchor)


def class_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_stats(load_accounts(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.box_summary(load_accounts(spark, folder))


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_density(load_accounts(spark, folder))


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How do accounts move between repayment statuses, and who defaults in the end?"""
    return P.roll_rates(load_accounts(spark, folder))


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c not in S.INT_COLUMNS and c != S.ID else c


# Distinct accounts with NaN read as NULL; every account query below starts here.
ACCOUNTS_SQL = (
    "SELECT DISTINCT ON (id) " + ", ".join(_clean(c) for c in S.ACCOUNT_COLUMNS) + " FROM accounts"
)
_ACC = f"WITH acc AS ({ACCOUNTS_SQL})"

TABLE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS row_count, count(DISTINCT id)::BIGINT AS distinct_ids,
       25 AS column_count, min(id) AS first_id FROM accounts
"""

NULL_CHECK_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c in S.INT_COLUMNS or c == S.ID else f" OR isnan({c})")
    + f")::BIGINT AS missing_count FROM accounts"
    for c in S.ACCOUNT_COLUMNS
) + ") SELECT column_name, missing_count, missing_count > 0 AS has_missing FROM m"

DESCRIBE_COLUMNS_SQL = _ACC + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,"
    f" min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,"
    f" quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM acc"
    for c in S.NUMERIC_COLUMNS
)

CLASS_DISTRIBUTION_SQL = _ACC + """
SELECT default_next_month, count(*)::BIGINT AS row_count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent,
       sum(count(*) FILTER (WHERE default_next_month = 1)) OVER () / sum(count(*)) OVER () AS default_rate
FROM acc WHERE default_next_month IS NOT NULL GROUP BY default_next_month
"""

FEATURE_MEDIANS_SQL = _ACC + " " + " UNION ALL ".join(
    f"SELECT '{S.CODES[c]}' AS code, '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.5) AS median FROM acc"
    for c in S.INPUTS
)

CLASS_WEIGHTS_SQL = _ACC + """
SELECT default_next_month, count(*)::BIGINT AS row_count,
       sum(count(*)) OVER () / (2.0 * count(*)) AS balanced_weight,
       sum(count(*) FILTER (WHERE default_next_month = 0)) OVER ()
         / greatest(sum(count(*) FILTER (WHERE default_next_month = 1)) OVER (), 1) AS scale_pos_weight
FROM acc WHERE default_next_month IS NOT NULL GROUP BY default_next_month
"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR var_pop({a}) FILTER (WHERE {both}) = 0"
        f" OR var_pop({b}) FILTER (WHERE {both}) = 0 THEN NULL"
        f" ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END"
    )


CORRELATION_MATRIX_SQL = _ACC + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM acc"
    for a in S.NUMERIC_COLUMNS for b in S.NUMERIC_COLUMNS
)

TARGET_CORRELATION_SQL = _ACC + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql(S.LABEL, c)} AS corr FROM acc" for c in S.NUMERIC_COLUMNS[:-1]
) + """)
SELECT column_name, round_even(abs(corr), 4) AS abs_corr,
       row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name)::INT AS rank FROM c
"""

ANCHOR_CORRELATION_SQL = _ACC + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql(S.LIMIT, c)} AS corr FROM acc" for c in S.NUMERIC_COLUMNS
) + """)
SELECT column_name, abs(corr) AS abs_corr,
       row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name)::INT AS rank FROM c
"""

CLASS_STATS_SQL = _ACC + """
SELECT default_next_month,
       quantile_cont(limit_bal / 1000.0, 0.5) AS limit_median_k, avg(limit_bal / 1000.0) AS limit_mean_k,
       quantile_cont(pay_0, 0.5) AS pay_0_median, avg(pay_0) AS pay_0_mean, quantile_cont(pay_0, 0.75) AS pay_0_p75,
       quantile_cont(pay_amt1, 0.5) AS pay_amt1_median, avg(pay_amt1) AS pay_amt1_mean,
       quantile_cont(pay_amt1, 0.75) AS pay_amt1_p75
FROM acc WHERE default_next_month IS NOT NULL GROUP BY default_next_month
"""

BOX_SUMMARY_SQL = _ACC + """,
  l AS (
    SELECT default_next_month, 'limit_bal' AS column_name, limit_bal::DOUBLE AS v FROM acc
    UNION ALL SELECT default_next_month, 'pay_0', pay_0::DOUBLE FROM acc
    UNION ALL SELECT default_next_month, 'pay_amt1', pay_amt1 FROM acc),
  q AS (
    SELECT column_name, default_next_month, count(v)::BIGINT AS n, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM l WHERE default_next_month IS NOT NULL GROUP BY ALL),
  w AS (
    SELECT q.*, q3 - q1 AS iqr,
      (SELECT min(v) FROM l WHERE l.column_name = q.column_name AND l.default_next_month = q.default_next_month
         AND v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
      (SELECT max(v) FROM l WHERE l.column_name = q.column_name AND l.default_next_month = q.default_next_month
         AND v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
    FROM q)
SELECT column_name, default_next_month, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT count(*) FROM l WHERE l.column_name = w.column_name AND l.default_next_month = w.default_next_month
     AND (v < lower_whisker OR v > upper_whisker))::BIGINT AS outlier_count
FROM w
"""

CLASS_DENSITY_SQL = _ACC + """,
  v AS (SELECT default_next_month AS y, pay_amt1 AS x FROM acc
        WHERE default_next_month IS NOT NULL AND pay_amt1 IS NOT NULL),
  s AS (SELECT y, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v GROUP BY y
        HAVING count(*) >= 2 AND stddev_samp(x) > 0),
  g AS (SELECT y, n, sd * pow(n, -0.2) AS h, k AS point,
               lo - 2 * sd * pow(n, -0.2) + k * ((hi - lo + 4 * sd * pow(n, -0.2)) / 99) AS gx
        FROM s, range(0, 100) t(k))
SELECT g.y AS default_next_month, point::INT AS point, gx AS x,
       sum(exp(-0.5 * ((gx - v.x) / h) ^ 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN v ON g.y = v.y GROUP BY g.y, point, gx, n, h
"""

DELINQUENCY_ROLL_RATES_SQL = _ACC + """,
  m AS (
    SELECT 0 AS months_ago, pay_2 AS from_status, pay_0 AS to_status, default_next_month AS y FROM acc
    UNION ALL SELECT 1, pay_3, pay_2, default_next_month FROM acc
    UNION ALL SELECT 2, pay_4, pay_3, default_next_month FROM acc
    UNION ALL SELECT 3, pay_5, pay_4, default_next_month FROM acc
    UNION ALL SELECT 4, pay_6, pay_5, default_next_month FROM acc),
  c AS (
    SELECT months_ago, from_status, to_status, count(*) AS account_count, avg(y) AS default_rate
    FROM m WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL)
SELECT *, account_count / sum(account_count) OVER (PARTITION BY months_ago, from_status) AS share FROM c
"""

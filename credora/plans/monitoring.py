"""Jobs that watch the scoring service: what it receives and how fast.

The SQL constants state the same results over the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora import schema as S
from credora.functions.quantiles import exact_quantiles
from credora.operators import requests as R
from credora.operators.drift import distribution_drift
from credora.plans.features import SELECT_FEATURE_SET_SQL, SERVING_FEATURES_SQL, select_feature_set
from credora.sources.tables import read_requests


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request: the delivery that was received first."""
    # Column by column, as rows are sorted to compare structs; all columns come from the same delivery.
    others = [c for c in requests.columns if c != "request_id"]
    return requests.groupBy("request_id").agg(*[F.min_by(c, "received_at").alias(c) for c in others])


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Have the inputs of the serving model moved from the accounts it was built on?

    Requests follow the serving rules and accounts the training rules, so a difference
    between the two counts as drift, as it does for the model. Months are in UTC.
    """
    accounts = select_feature_set(spark, folder).filter(F.col(S.LABEL).isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    columns = ["request_id", "account_id", "submitted_at", "received_at", "threshold", *S.INPUTS]
    received = R.serving_features(first_deliveries(read_requests(spark, folder).select(*columns)))
    moved = distribution_drift(accounts, received.withColumn("month", F.trunc(day, "month")), "month", S.feature_set_columns(44))
    return moved.withColumnsRenamed({"received_rows": "request_count", "known_mean": "account_mean", "received_mean": "request_mean"})


def score_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long do requests take from submission to first delivery, per channel?

    Sizes the triggers of the scoring stream and how long it has to remember requests.
    """
    columns = ["request_id", "channel", "submitted_at", "received_at"]
    first = first_deliveries(read_requests(spark, folder).select(*columns))
    micros = (F.unix_micros("received_at") - F.unix_micros("submitted_at")).alias("micros")
    delays = first.select("channel", micros).withColumn("value", F.col("micros") / 1e6)
    sums = delays.groupBy("channel").agg(
        F.count(F.lit(1)).alias("request_count"), (F.avg("micros") / 1e6).alias("mean_seconds"),
        F.min("value").alias("min_seconds"), F.max("value").alias("max_seconds"))
    within = exact_quantiles(delays, ["channel"], {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99})
    return sums.join(within, "channel").select(
        "channel", "request_count", "mean_seconds", "min_seconds", "median_seconds", "p95_seconds", "p99_seconds", "max_seconds")


SCORE_REQUEST_LATENCY_SQL = """
WITH f AS (
    SELECT channel, (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS s FROM score_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
SELECT channel, count(*) AS request_count, avg(s) AS mean_seconds, min(s) AS min_seconds, quantile_cont(s, 0.5) AS median_seconds,
       quantile_cont(s, 0.95) AS p95_seconds, quantile_cont(s, 0.99) AS p99_seconds, max(s) AS max_seconds
FROM f GROUP BY channel
"""

# Both shares at every value of either side; the gap is looked for at all of them.
MODEL_INPUT_DRIFT_SQL = f"""
WITH first_delivery AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
  a AS (
    UNPIVOT (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in S.feature_set_columns(44))}
             FROM ({SELECT_FEATURE_SET_SQL}) WHERE default_next_month IS NOT NULL)
    ON {', '.join(S.feature_set_columns(44))} INTO NAME feature VALUE v),
  q AS (SELECT date_trunc('month', submitted_at)::DATE AS month, {', '.join(f'{c}::DOUBLE AS {c}' for c in S.feature_set_columns(44))}
        FROM ({SERVING_FEATURES_SQL.replace('FROM score_requests', 'FROM first_delivery')})),
  r AS (UNPIVOT q ON {', '.join(S.feature_set_columns(44))} INTO NAME feature VALUE v),
  n AS (SELECT month, count(*) AS request_count FROM q GROUP BY month),
  b AS (
    SELECT month, feature, v, 0 AS mine, 1 AS theirs FROM r WHERE NOT isnan(v)
    UNION ALL SELECT month, feature, v, 1, 0 FROM a, n WHERE NOT isnan(v)),
  c AS (
    SELECT *, sum(mine) OVER w / nullif(sum(mine) OVER g, 0) - sum(theirs) OVER w / nullif(sum(theirs) OVER g, 0) AS gap
    FROM b WINDOW g AS (PARTITION BY month, feature), w AS (PARTITION BY month, feature ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT month, feature, any_value(request_count) AS request_count, avg(v) FILTER (WHERE mine = 1) AS account_mean,
       avg(v) FILTER (WHERE theirs = 1) AS request_mean, max(abs(gap)) AS drift
FROM c JOIN n USING (month) GROUP BY month, feature
"""

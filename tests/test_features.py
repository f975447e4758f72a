"""Engineered features and request preparation: SQL checks and worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from credora import schema as S
from credora.functions.features import SERVING, TRAINING, add_features


def _account(limit, status, bills, pays):
    cols = {S.LIMIT: float(limit)} if limit is not None else {S.LIMIT: None}
    cols.update(dict(zip(S.STATUS, status)))
    cols.update({c: (None if v is None else float(v)) for c, v in zip(S.BILLS, bills)})
    cols.update({c: (None if v is None else float(v)) for c, v in zip(S.PAYMENTS, pays)})
    return cols


# made-up accounts: a short history with every case, and the form defaults
ROW_A = _account(1000, [2, 1, 0, -1, -2, 0], [1000, 900, 0, -100, 500, 200], [100, 900, 0, 50, 0, 200])
ROW_B = _account(140000, [0] * 6, [22382, 21200, 20089, 19052, 18105, 17071], [2100, 2009, 1800, 1500, 1500, 1500])

# (feature, A training, A serving, B training, B serving)
WORKED = [
    ("delq_max", 2, 2, 0, 0), ("delq_mean", 0, 0, 0, 0), ("delq_count_positive", 2, 2, 0, 0),
    ("delq_count_severe", 1, 1, 0, 0), ("delq_recent", 2, 2, 0, 0), ("delq_trend", 2, 2, 0, 0),
    ("ever_severe_delq", 1, 1, 0, 0), ("bill_mean", 416.666667, 416.666667, 19649.833333, 19649.833333),
    ("bill_max", 1000, 1000, 22382, 22382), ("bill_std", 462.240918, 421.966297, 1972.557469, 1800.690369),
    ("bill_trend", 800, 800, 5311, 5311), ("pay_mean", 208.333333, 208.333333, 1734.833333, 1734.833333),
    ("pay_max", 900, 900, 2100, 2100), ("pay_std", 347.011047, 316.776297, 275.027574, 251.064677),
    ("pay_trend", -100, -100, 600, 600), ("zero_pay_count", 2, 2, 0, 0),
    ("bill_utilization_mean", 0.416250, 0.416667, 0.140355, 0.140356),
    ("bill_utilization_max", 0.999001, 1, 0.159870, 0.159871), ("high_util_count", 2, 2, 0, 0),
    ("pay_ratio_mean", 0.431477, 0.683333, 0.087936, 0.087940), ("pay_ratio_min", 0, 0, 0.078728, 0.078732),
    ("underpay_count", 3, 2, 6, 6), ("avg_bill_minus_pay", 208.333333, 208.333333, 17915, 17915),
    ("recent_bill_minus_pay", 900, 900, 20282, 20282),
]


def _features(spark, rows, variant):
    schema = S.REQUESTS_SCHEMA
    full = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows]
    df = spark.createDataFrame(full, schema)
    return [r.asDict() for r in add_features(df, variant).collect()]


def test_worked_rows(spark):
    train = _features(spark, [ROW_A, ROW_B], TRAINING)
    serve = _features(spark, [ROW_A, ROW_B], SERVING)
    for name, at, as_, bt, bs in WORKED:
        assert train[0][name] == pytest.approx(at, abs=1e-6), name
        assert serve[0][name] == pytest.approx(as_, abs=1e-6), name
        assert train[1][name] == pytest.approx(bt, abs=1e-6), name
        assert serve[1][name] == pytest.approx(bs, abs=1e-6), name


def test_edge_rows(spark):
    zero = _account(1000, [0] * 6, [0] * 6, [0] * 6)
    util = _account(1000, [0] * 6, [800.5] * 6, [0] * 6)
    one_bill = _account(1000, [0] * 6, [500, None, None, None, None, None], [0] * 6)
    no_status = _account(1000, [None] * 6, [0] * 6, [0] * 6)
    t = _features(spark, [zero, util, one_bill, no_status], TRAINING)
    s = _features(spark, [zero, util], SERVING)
    assert (t[0]["pay_ratio_mean"], t[0]["underpay_count"]) == (0.0, 6)
    assert (s[0]["pay_ratio_mean"], s[0]["underpay_count"]) == (1.0, 0)
    assert (t[1]["high_util_count"], s[1]["high_util_count"]) == (0, 6)
    assert (t[2]["bill_mean"], t[2]["bill_std"], t[2]["bill_trend"]) == (500.0, 0.0, None)
    r = t[3]
    assert (r["delq_max"], r["delq_mean"], r["delq_count_positive"], r["delq_count_severe"], r["ever_severe_delq"]) == (
        None, None, 0, 0, 0)

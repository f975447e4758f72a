"""Column layout of the account, sheet, request and prediction tables.

Every table is declared here once; readers apply these schemas instead of
inferring them, and operators take column groups from here as defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = "id"
LABEL = "default_next_month"
LIMIT = "limit_bal"

STATUS = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
BILLS = [f"bill_amt{i}" for i in range(1, 7)]
PAYMENTS = [f"pay_amt{i}" for i in range(1, 7)]
HISTORY = STATUS + BILLS + PAYMENTS
DEMOGRAPHIC = ["sex", "education", "marriage"]

# The 20 applicant inputs of a scoring request, in form order.
INPUTS = [LIMIT, "age"] + HISTORY

# The 24 engineered features, in output order.
FEATURES = [
    "delq_max", "delq_mean", "delq_count_positive", "delq_count_severe",
    "delq_recent", "delq_trend", "ever_severe_delq",
    "bill_mean", "bill_max", "bill_std", "bill_trend",
    "pay_mean", "pay_max", "pay_std", "pay_trend", "zero_pay_count",
    "bill_utilization_mean", "bill_utilization_max", "high_util_count",
    "pay_ratio_mean", "pay_ratio_min", "underpay_count",
    "avg_bill_minus_pay", "recent_bill_minus_pay",
]
INT_FEATURES = {
    "delq_count_positive", "delq_count_severe", "ever_severe_delq",
    "zero_pay_count", "high_util_count", "underpay_count",
}
SEVERE_FLAG = "ever_severe_delq"

# Account table columns in stored order: key, 23 inputs, label.
ACCOUNT_COLUMNS = [ID, LIMIT] + DEMOGRAPHIC + ["age"] + HISTORY + [LABEL]
# The 24 numeric account columns profiled and correlated (key excluded).
NUMERIC_COLUMNS = ACCOUNT_COLUMNS[1:]
INT_COLUMNS = set(DEMOGRAPHIC + ["age"] + STATUS + [LABEL])

# Code of each account column as it appears in sheet exports (X1..X23, Y).
CODES = {name: f"X{i}" for i, name in enumerate(ACCOUNT_COLUMNS[1:-1], start=1)}
CODES[LABEL] = "Y"
FEATURE_CODES = {name: f"X{i}" for i, name in enumerate(FEATURES, start=24)}

# Model feature sets: the stored inputs and engineered features each set uses.
FEATURE_SETS = {
    3: [LIMIT, "pay_0", "pay_amt1"],
    18: list(HISTORY),
    44: [LIMIT, "age"] + HISTORY + FEATURES,
}
# Categorical model inputs, one-hot encoded by the preprocessing.
CATEGORICAL = [SEVERE_FLAG]

# Form defaults for inputs a requester leaves blank: dataset medians as stored
# with the scoring form (limit, age, six statuses, six bills, six payments).
FORM_DEFAULTS = {
    "limit_bal": 140000.0, "age": 34,
    "pay_0": 0, "pay_2": 0, "pay_3": 0, "pay_4": 0, "pay_5": 0, "pay_6": 0,
    "bill_amt1": 22382.0, "bill_amt2": 21200.0, "bill_amt3": 20089.0,
    "bill_amt4": 19052.0, "bill_amt5": 18105.0, "bill_amt6": 17071.0,
    "pay_amt1": 2100.0, "pay_amt2": 2009.0, "pay_amt3": 1800.0,
    "pay_amt4": 1500.0, "pay_amt5": 1500.0, "pay_amt6": 1500.0,
}
DEFAULT_THRESHOLD = 0.50

# Name header row markers of a sheet export.
NAME_ROW_MARKERS = ("LIMIT_BAL", "default payment next month")
SHEET_CODE_COLUMNS = [f"x{i}" for i in range(1, 24)] + ["y"]


def _type(name: str) -> T.DataType:
    if name == ID:
        return T.LongType()
    return T.IntegerType() if name in INT_COLUMNS else T.DoubleType()


ACCOUNTS_SCHEMA = T.StructType([T.StructField(c, _type(c)) for c in ACCOUNT_COLUMNS])

SHEET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("c0", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SHEET_CODE_COLUMNS]
)

REQUESTS_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("account_id", T.LongType()),
     T.StructField("channel", T.StringType()),
     T.StructField("submitted_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, _type(c)) for c in INPUTS]
    + [T.StructField("threshold", T.DoubleType()), T.StructField("note", T.StringType())]
)

SCORES_SCHEMA = T.StructType([
    T.StructField("feature_set", T.IntegerType()), T.StructField("model", T.StringType()),
    T.StructField("account_id", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("probability", T.DoubleType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("display_name", T.StringType()), T.StructField("grp", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]


def feature_set_columns(n: int) -> list[str]:
    if n not in FEATURE_SETS:
        raise ValueError(f"feature set must be one of {sorted(FEATURE_SETS)}, got {n}")
    return list(FEATURE_SETS[n])

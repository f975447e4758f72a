"""The 24 behavioural features of an account's six-month history.

Two definitions exist and disagree on eight features:

* ``training`` -- the formulas the models were fitted on: sample standard
  deviations, utilisation ``b / (L + 1)``, pay ratio ``p / (|b| + 1)`` and an
  underpayment count of ratios below 0.2.
* ``serving`` -- the formulas of the scoring form: population standard
  deviations, utilisation ``b / max(L, 1)``, pay ratio 1 for months with no
  positive bill, an underpayment count of ``p < b`` and an unpaid average over
  months with both amounts.

Every reduction over the six months is unrolled into plain column arithmetic,
so the whole feature block is one narrow projection inside whole-stage codegen
(no arrays, no higher-order functions, no Python). Null rules: means, maxima
and minima skip nulls and are null when all six are; counts count true
comparisons only; differences and divisions with a null side, or by zero, are
null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credora import schema as S

TRAINING = "training"
SERVING = "serving"
VARIANTS = (TRAINING, SERVING)


def _d(c: Column) -> Column:
    return c.cast("double")


def _count(conds: Sequence[Column]) -> Column:
    total = F.lit(0)
    for cond in conds:
        total = total + F.when(cond, 1).otherwise(0)
    return total


def _n(xs: Sequence[Column]) -> Column:
    return _count([x.isNotNull() for x in xs])


def _sum(xs: Sequence[Column]) -> Column:
    total = F.lit(0.0)
    for x in xs:
        total = total + F.coalesce(_d(x), F.lit(0.0))
    return total


def mean_of(xs: Sequence[Column]) -> Column:
    """Mean of the non-null values; null when all are null."""
    n = _n(xs)
    return F.when(n > 0, F.try_divide(_sum(xs), n.cast("double")))


def helper_columns(variant: str = TRAINING, prefix: str = "_f") -> dict[str, Column]:
    """Per-month ratios and the three six-month means, computed once so the
    feature expressions reference them instead of repeating them."""
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")
    s = [F.col(c) for c in S.STATUS]
    b = [_d(F.col(c)) for c in S.BILLS]
    p = [_d(F.col(c)) for c in S.PAYMENTS]
    limit = _d(F.col(S.LIMIT))
    out: dict[str, Column] = {
        f"{prefix}_ms": mean_of(s), f"{prefix}_mb": mean_of(b), f"{prefix}_mp": mean_of(p),
    }
    for i, (bi, pi) in enumerate(zip(b, p)):
        if variant == TRAINING:
            u = F.try_divide(bi, limit + 1.0)
            r = F.try_divide(pi, F.abs(bi) + 1.0)
        else:
            # greatest() skips nulls, so a missing limit is kept missing explicitly
            u = F.when(limit.isNotNull(), F.try_divide(bi, F.greatest(limit, F.lit(1.0))))
            r = (
                F.when(bi.isNull(), F.lit(None).cast("double"))
                .when(bi <= 0, F.lit(1.0))
                .otherwise(F.try_divide(pi, F.greatest(bi, F.lit(1.0))))
            )
        out[f"{prefix}_u{i}"] = u
        out[f"{prefix}_r{i}"] = r
    return out


def _std_around(xs: Sequence[Column], mean: Column, ddof: int) -> Column:
    n = _n(xs)
    ss = F.lit(0.0)
    for x in xs:
        ss = ss + F.coalesce(F.pow(_d(x) - mean, F.lit(2.0)), F.lit(0.0))
    return F.when(n < 2, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(ss, (n - ddof).cast("double"))))


def feature_columns(variant: str = TRAINING, prefix: str = "_f") -> dict[str, Column]:
    """Column expressions of the 24 features, keyed by output name, in order.

    They reference the columns of :func:`helper_columns` (same ``prefix``),
    which must be added first; :func:`add_features` does both.
    """
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")
    s = [F.col(c) for c in S.STATUS]
    b = [_d(F.col(c)) for c in S.BILLS]
    p = [_d(F.col(c)) for c in S.PAYMENTS]
    u = [F.col(f"{prefix}_u{i}") for i in range(6)]
    r = [F.col(f"{prefix}_r{i}") for i in range(6)]
    ms, mb, mp = (F.col(f"{prefix}_{k}") for k in ("ms", "mb", "mp"))

    out: dict[str, Column] = {}
    out["delq_max"] = _d(F.greatest(*s))
    out["delq_mean"] = ms
    out["delq_count_positive"] = _count([x > 0 for x in s])
    out["delq_count_severe"] = _count([x >= 2 for x in s])
    out["delq_recent"] = _d(s[0])
    out["delq_trend"] = _d(s[0] - s[5])
    out["ever_severe_delq"] = F.when(F.greatest(*s) >= 2, 1).otherwise(0)

    ddof = 1 if variant == TRAINING else 0
    out["bill_mean"] = mb
    out["bill_max"] = F.greatest(*b)
    out["bill_std"] = _std_around(b, mb, ddof)
    out["bill_trend"] = b[0] - b[5]
    out["pay_mean"] = mp
    out["pay_max"] = F.greatest(*p)
    out["pay_std"] = _std_around(p, mp, ddof)
    out["pay_trend"] = p[0] - p[5]
    out["zero_pay_count"] = _count([x == 0 for x in p])
    out["bill_utilization_mean"] = mean_of(u)
    out["bill_utilization_max"] = F.greatest(*u)
    out["high_util_count"] = _count([ui > 0.8 for ui in u])
    out["pay_ratio_mean"] = mean_of(r)
    out["pay_ratio_min"] = F.least(*r)
    if variant == TRAINING:
        out["underpay_count"] = _count([ri < 0.2 for ri in r])
        out["avg_bill_minus_pay"] = mb - mp
    else:
        out["underpay_count"] = _count([pi < bi for pi, bi in zip(p, b)])
        out["avg_bill_minus_pay"] = mean_of([bi - pi for bi, pi in zip(b, p)])
    out["recent_bill_minus_pay"] = b[0] - p[0]

    typed = {}
    for k in S.FEATURES:
        typed[k] = out[k].cast("int" if k in S.INT_FEATURES else "double").alias(k)
    return typed


def with_features(df: DataFrame, variant: str = TRAINING, prefix: str = "_f") -> DataFrame:
    """``df`` plus helper columns, for selecting :func:`feature_columns` from."""
    return df.withColumns(helper_columns(variant, prefix))


def add_features(df: DataFrame, variant: str = TRAINING, indicators: bool = False) -> DataFrame:
    """Append the 24 features to ``df`` (one projection, no shuffle).

    With ``indicators`` the severe-delinquency flag is also emitted as the two
    indicator columns the scoring form produces.
    """
    base = df.columns
    cols = feature_columns(variant)
    out = with_features(df, variant).select(*base, *cols.values())
    if indicators:
        flag = F.col(S.SEVERE_FLAG)
        out = out.withColumns({f"{S.SEVERE_FLAG}_0": F.lit(1) - flag, f"{S.SEVERE_FLAG}_1": flag})
    return out

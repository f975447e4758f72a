"""Evaluation of held-out predictions: confusion counts, threshold metrics,
ROC and precision-recall curves, ROC AUC, average precision and the reports
built from them.

Input is a prediction table with columns ``feature_set, model, account_id,
label, prediction, probability`` (probability null for models without one).
Every metric is computed per (feature_set, model) with plain aggregates; the
curve and ranking metrics use :func:`credora.functions.ordered.cumulative`, so
no task ever holds all of one model's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credora import schema as S
from credora.functions.ordered import cumulative

GROUP = ["feature_set", "model"]
_D = "double"


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (the zero-division rule)."""
    return F.coalesce(F.try_divide(num.cast(_D), den.cast(_D)), F.lit(0.0))


def confusion_counts(scores: DataFrame, predicted: Column | None = None) -> DataFrame:
    """tp, fp, fn, tn per (feature_set, model) in one partial aggregate."""
    pred = predicted if predicted is not None else F.col("prediction")
    label = F.col("label")
    return scores.groupBy(*GROUP).agg(
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns({
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    })


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Four rows per model, (label, prediction) in {0,1}², zero counts kept."""
    counts = confusion_counts(scores)
    cells = F.explode(F.array(
        *[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("row_count"))
          for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )).alias("cell")
    return counts.select(*GROUP, cells).select(
        *GROUP, "cell.label", "cell.prediction", "cell.row_count"
    )


def threshold_metrics(scores: DataFrame) -> DataFrame:
    return with_rates(confusion_counts(scores)).select(
        *GROUP, "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


def _score_table(scores: DataFrame, fallback_to_prediction: bool) -> DataFrame:
    """Rows (feature_set, model, score, pos, neg), collapsed per distinct score.

    The score is the probability; with ``fallback_to_prediction`` a model with
    no probability at all is scored by its 0/1 prediction instead.
    """
    per_value = scores.groupBy(*GROUP, "probability", "prediction").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    if not fallback_to_prediction:
        return per_value.filter(F.col("probability").isNotNull()).select(
            *GROUP, F.col("probability").alias("score"), "pos", "neg"
        )
    has_prob = per_value.groupBy(*GROUP).agg(
        F.max(F.col("probability").isNotNull()).alias("_has_prob")
    )
    return (
        per_value.join(has_prob, on=GROUP)
        .select(
            *GROUP,
            F.when(F.col("_has_prob"), F.col("probability"))
            .otherwise(F.col("prediction").cast(_D)).alias("score"),
            "pos", "neg",
        )
        .filter(F.col("score").isNotNull())
    )


def _ranked(scores: DataFrame, fallback_to_prediction: bool) -> DataFrame:
    """Per distinct score, descending: counts at the score, running counts of
    rows scoring at or above it, and the model's totals."""
    return cumulative(
        _score_table(scores, fallback_to_prediction), GROUP, "score", ["pos", "neg"], descending=True
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """One row per distinct probability plus the (0, 0) start row."""
    r = _ranked(scores, fallback_to_prediction=False)
    points = r.select(
        *GROUP,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast(_D), F.col("total_neg").cast(_D)).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast(_D), F.col("total_pos").cast(_D)).alias("tpr"),
    )
    models = scores.filter(F.col("probability").isNotNull()).select(*GROUP).distinct()
    start = models.select(
        *GROUP, F.lit(None).cast(_D).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(start)


def pr_curve(scores: DataFrame) -> DataFrame:
    """One row per distinct probability plus the (recall 0, precision 1) end row."""
    r = _ranked(scores, fallback_to_prediction=False)
    points = r.select(
        *GROUP,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast(_D), (F.col("cum_pos") + F.col("cum_neg")).cast(_D)).alias("precision"),
        F.try_divide(F.col("cum_pos").cast(_D), F.col("total_pos").cast(_D)).alias("recall"),
    )
    models = scores.filter(F.col("probability").isNotNull()).select(*GROUP).distinct()
    end = models.select(
        *GROUP, F.lit(None).cast(_D).alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(end)


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """roc_auc and average_precision per model in one pass over the ranking.

    ROC AUC is the share of (positive, negative) pairs ordered correctly, ties
    counted half: sum over scores of pos * (negatives below + neg / 2) / (P N).
    Average precision is the step sum of recall gain times precision:
    sum over scores of pos * precision_at_score / P.
    """
    r = _ranked(scores, fallback_to_prediction=True)
    neg_below = F.col("total_neg") - F.col("cum_neg")
    return r.groupBy(*GROUP).agg(
        F.try_divide(
            F.sum(F.col("pos") * (neg_below + F.col("neg") * 0.5)),
            F.first("total_pos").cast(_D) * F.first("total_neg").cast(_D),
        ).alias("roc_auc"),
        F.try_divide(
            F.sum(F.col("pos") * F.try_divide(F.col("cum_pos").cast(_D), (F.col("cum_pos") + F.col("cum_neg")).cast(_D))),
            F.first("total_pos").cast(_D),
        ).alias("average_precision"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    return ranking_metrics(scores).select(*GROUP, "roc_auc")


def average_precision(scores: DataFrame) -> DataFrame:
    return ranking_metrics(scores).select(*GROUP, "average_precision")


def model_metrics(scores: DataFrame) -> DataFrame:
    """The six comparison metrics of every model, one row per (feature_set, model)."""
    rates = threshold_metrics(scores)
    ranks = ranking_metrics(scores).withColumnRenamed("average_precision", "pr_auc")
    return rates.join(ranks, on=GROUP, how="left").select(*GROUP, *S.METRICS)


THRESHOLDS = (10, 90)  # decision thresholds k/100 allowed on the scoring form


def threshold_sweep(scores: DataFrame, lo: int = THRESHOLDS[0], hi: int = THRESHOLDS[1]) -> DataFrame:
    """Flagging counts and rates at every threshold k/100, lo <= k <= hi.

    Each row is assigned the largest grid index whose threshold it reaches,
    so one small aggregate per (model, index) replaces one pass per threshold;
    running sums over at most ``hi - lo + 2`` indexes then give every row.
    """
    p = F.col("probability")
    k0 = F.floor(p * 100).cast("int")
    k = (
        F.when(p >= (k0 + 1) / F.lit(100.0), k0 + 1)
        .when(p < k0 / F.lit(100.0), k0 - 1)
        .otherwise(k0)
    )
    k = F.least(F.greatest(k, F.lit(lo - 1)), F.lit(hi))
    per_k = (
        scores.filter(p.isNotNull())
        .groupBy(*GROUP, k.alias("k"))
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )
    grid = per_k.select(*GROUP).distinct().select(
        *GROUP, F.explode(F.sequence(F.lit(lo - 1), F.lit(hi))).alias("k")
    )
    dense = grid.join(per_k, on=[*GROUP, "k"], how="left").fillna(0, subset=["pos", "neg"])
    at_or_above = Window.partitionBy(*GROUP).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*GROUP)
    swept = dense.select(
        *GROUP, "k",
        F.sum("pos").over(at_or_above).alias("tp"),
        F.sum("neg").over(at_or_above).alias("fp"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    ).filter(F.col("k") >= lo)
    tp, fp, P, N = (F.col(c) for c in ("tp", "fp", "P", "N"))
    return swept.select(
        *GROUP,
        (F.col("k") / F.lit(100.0)).alias("threshold"),
        tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        (P - tp).cast("long").alias("fn"), (N - fp).cast("long").alias("tn"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, P).alias("recall"),
        _ratio(2 * tp, tp + fp + P).alias("f1"),
        _ratio(tp + fp, P + N).alias("flagged_share"),
    )


BIN_COUNT = 1 << 14
AUC_TOLERANCE = 0.0045


def binned_roc_auc(scores: DataFrame, bins: int = BIN_COUNT, tolerance: float = AUC_TOLERANCE) -> DataFrame:
    """ROC AUC from equal-width probability bins, within ``tolerance`` of exact.

    One partial aggregate reduces the table to at most ``bins`` rows per model.
    Pairs in different bins are ordered exactly; pairs inside a bin whose
    values differ are counted half, so the error is at most half their share.
    Bins holding a single distinct value are exact ties. A model whose bound
    exceeds the tolerance is recomputed exactly, so the result always holds.
    """
    p = F.col("probability")
    b = F.least(F.greatest(F.floor(p * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = (
        scores.filter(p.isNotNull())
        .groupBy(*GROUP, b.alias("bin"))
        .agg(
            F.count_if(F.col("label") == 1).alias("pos"),
            F.count_if(F.col("label") == 0).alias("neg"),
            (F.min(p) < F.max(p)).alias("_spread"),
        )
    )
    below = Window.partitionBy(*GROUP).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*GROUP)
    ranked = per_bin.select(
        *GROUP, "pos", "neg", "_spread",
        F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    )
    pairs = F.first("P").cast(_D) * F.first("N").cast(_D)
    approx = ranked.groupBy(*GROUP).agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)), pairs).alias("approx_roc_auc"),
        F.try_divide(
            F.sum(F.when(F.col("_spread"), F.col("pos").cast(_D) * F.col("neg") * 0.5).otherwise(0.0)), pairs
        ).alias("_bound"),
    ).cache()
    loose = [(r["feature_set"], r["model"]) for r in approx.filter(F.col("_bound") > tolerance).collect()]
    result = approx.filter(~(F.col("_bound") > tolerance) | F.col("_bound").isNull()).select(*GROUP, "approx_roc_auc")
    if loose:
        keys = scores.sparkSession.createDataFrame(loose, "feature_set int, model string")
        exact = roc_auc(scores.filter(p.isNotNull()).join(F.broadcast(keys), on=GROUP, how="left_semi"))
        result = result.unionByName(exact.withColumnRenamed("roc_auc", "approx_roc_auc"))
    return result


def metrics_long(metrics: DataFrame) -> DataFrame:
    """Wide metric table to one row per (feature_set, model, metric)."""
    return metrics.unpivot(GROUP, S.METRICS, "metric", "score")


def best_model(metrics: DataFrame) -> DataFrame:
    """Highest F1 per feature set; the model name first in ascending order on ties."""
    w = Window.partitionBy("feature_set").orderBy(F.desc_nulls_last("f1"), F.asc("model"))
    return (
        metrics.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("feature_set", "model", "f1")
    )


def normalize_metrics(metrics: DataFrame) -> DataFrame:
    """Min-max scale each metric across a feature set's models; 0 when constant
    or wholly missing, a missing value otherwise stays missing."""
    w = Window.partitionBy("feature_set")
    cols = []
    for m in S.METRICS:
        lo, hi = F.min(m).over(w), F.max(m).over(w)
        cols.append(
            F.when(hi.isNull() | (hi == lo), F.lit(0.0))
            .otherwise(F.try_divide(F.col(m) - lo, hi - lo))
            .alias(f"{m}_norm")
        )
    return metrics.select(*GROUP, *cols)


def composite_ranking(normalized: DataFrame) -> DataFrame:
    """Mean of the six normalised metrics (nulls skipped) and its rank."""
    cols = [F.col(f"{m}_norm") for m in S.METRICS]
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    scored = normalized.select(*GROUP, F.when(n > 0, total / n).alias("composite_score"))
    w = Window.partitionBy("feature_set").orderBy(F.desc_nulls_last("composite_score"), F.asc("model"))
    return scored.withColumn("rank", F.row_number().over(w))


def model_summary(metrics: DataFrame, digits: int = 3) -> DataFrame:
    """Report table: models by unrounded F1, metrics rounded half-to-even."""
    w = Window.partitionBy("feature_set").orderBy(F.desc_nulls_last("f1"), F.asc("model"))
    return metrics.select(
        "feature_set",
        F.row_number().over(w).alias("position"),
        "model",
        *[F.bround(m, digits).alias(m) for m in S.METRICS],
    )


HISTOGRAM_BINS = 25


def probability_histogram(scores: DataFrame, metrics: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Density histogram of the best model's probabilities per true class.

    Bins are shared by both classes: ``bins`` equal widths from the lowest to
    the highest probability of that model. Each class integrates to one.
    """
    best = best_model(metrics).select("feature_set", "model")
    rows = scores.join(F.broadcast(best), on=GROUP, how="left_semi").filter(F.col("probability").isNotNull())
    rng = rows.groupBy("feature_set").agg(F.min("probability").alias("lo"), F.max("probability").alias("hi"))
    p, lo, hi = F.col("probability"), F.col("lo"), F.col("hi")
    bin_expr = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor(bins * (p - lo) / (hi - lo))).cast("int"))
    )
    counts = (
        rows.join(rng, on="feature_set")
        .groupBy("feature_set", "model", "label", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("label_rows"))
    )
    per_bin = rows.join(rng, on="feature_set").groupBy("feature_set", "label", bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    frame = counts.select(
        "feature_set", "model", "label", "lo", "hi", "label_rows",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    width = F.when(hi == lo, F.lit(0.0)).otherwise((hi - lo) / bins)
    out = frame.join(per_bin, on=["feature_set", "label", "bin"], how="left").fillna(0, subset=["row_count"])
    return out.select(
        "feature_set", "label", "bin", "model",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(hi == lo, F.lit(None).cast(_D))
        .otherwise(F.col("row_count") / (F.col("label_rows") * width)).alias("density"),
    )


def risk_band_column(probability: Column, threshold: Column) -> Column:
    """High at or above the threshold, Medium at or above half of it, else Low;
    null when there is no probability (an unscored row is never Low)."""
    return (
        F.when(probability.isNull(), F.lit(None).cast("string"))
        .when(probability >= threshold, F.lit("High"))
        .when(probability >= threshold / 2, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def risk_band(scores: DataFrame, threshold: float = 0.50, model: str = "leafwise_boosting", feature_set: int = 44) -> DataFrame:
    """Risk bands of the held-out accounts scored by the serving model."""
    if not 0.10 <= threshold <= 0.90:
        raise ValueError("threshold must lie in [0.10, 0.90]")
    rows = scores.filter((F.col("model") == model) & (F.col("feature_set") == feature_set))
    return rows.select(
        "account_id", "probability", risk_band_column(F.col("probability"), F.lit(threshold)).alias("band")
    )

"""Evaluation jobs over the held-out prediction table ``model_scores``.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. The SQL constants state the same results in plain SQL over the
tables (registered as views under their names); the tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credora.operators import metrics as M
from credora.session import run_dir
from credora.sources.tables import read_scores


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(read_scores(spark, folder))


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.threshold_metrics(read_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_curve(read_scores(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_auc(read_scores(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.pr_curve(read_scores(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return M.average_precision(read_scores(spark, folder))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.model_metrics(read_scores(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return M.threshold_sweep(read_scores(spark, folder))


def binned_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return M.binned_roc_auc(read_scores(spark, folder))


def metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_long(model_metrics(spark, folder))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_model(model_metrics(spark, folder))


def normalize_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.normalize_metrics(model_metrics(spark, folder))


def composite_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return M.composite_ranking(normalize_metrics(spark, folder))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.model_summary(model_metrics(spark, folder))


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_scores(spark, folder)
    return M.probability_histogram(scores, M.model_metrics(scores))


def risk_band(spark: SparkSession, folder: str, threshold: float = 0.50) -> DataFrame:
    return M.risk_band(read_scores(spark, folder), threshold)


# Confusion counts per model and the four threshold metrics.
_COUNTS_SQL = """
  SELECT feature_set, model,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn
  FROM model_scores GROUP BY feature_set, model
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT feature_set, model, 0 AS label, 0 AS prediction, tn AS row_count FROM c
UNION ALL SELECT feature_set, model, 0, 1, fp FROM c
UNION ALL SELECT feature_set, model, 1, 0, fn FROM c
UNION ALL SELECT feature_set, model, 1, 1, tp FROM c
"""

THRESHOLD_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT feature_set, model, tp, fp, fn, tn,
       coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
"""

# Per distinct probability, running counts from the top score down.
_CURVE_SQL = """
  WITH d AS (
    SELECT feature_set, model, probability AS t,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM model_scores WHERE probability IS NOT NULL GROUP BY ALL),
  c AS (
    SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
           sum(pos) OVER (PARTITION BY feature_set, model) AS P,
           sum(neg) OVER (PARTITION BY feature_set, model) AS N
    FROM d WINDOW w AS (PARTITION BY feature_set, model ORDER BY t DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_CURVE_SQL = _CURVE_SQL + """
SELECT feature_set, model, t AS threshold, cn::DOUBLE / nullif(N, 0) AS fpr, cp::DOUBLE / nullif(P, 0) AS tpr FROM c
UNION ALL
SELECT DISTINCT feature_set, model, NULL::DOUBLE, 0.0, 0.0 FROM model_scores WHERE probability IS NOT NULL
"""

PR_CURVE_SQL = _CURVE_SQL + """
SELECT feature_set, model, t AS threshold, cp::DOUBLE / (cp + cn) AS precision, cp::DOUBLE / nullif(P, 0) AS recall FROM c
UNION ALL
SELECT DISTINCT feature_set, model, NULL::DOUBLE, 1.0, 0.0 FROM model_scores WHERE probability IS NOT NULL
"""

# Score: probability, or the prediction for a model with no probability at all.
_SCORED_SQL = """
  WITH s AS (
    SELECT feature_set, model, label,
           CASE WHEN count(probability) OVER (PARTITION BY feature_set, model) = 0
                THEN prediction::DOUBLE ELSE probability END AS score
    FROM model_scores),
  p AS (SELECT * FROM s WHERE score IS NOT NULL)
"""

ROC_AUC_SQL = _SCORED_SQL + """,
  r AS (
    SELECT feature_set, model, label,
           rank() OVER (PARTITION BY feature_set, model ORDER BY score)
             + (count(*) OVER (PARTITION BY feature_set, model, score) - 1) / 2.0 AS midrank
    FROM p)
SELECT feature_set, model,
       CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
            ELSE (sum(CASE WHEN label = 1 THEN midrank ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                 / (sum(label)::DOUBLE * sum(1 - label)::DOUBLE) END AS roc_auc
FROM r GROUP BY feature_set, model
"""

AVERAGE_PRECISION_SQL = _SCORED_SQL + """,
  d AS (SELECT feature_set, model, score, sum(label) AS pos, count(*) AS n FROM p GROUP BY ALL),
  c AS (
    SELECT *, sum(pos) OVER w AS cp, sum(n) OVER w AS cn,
           sum(pos) OVER (PARTITION BY feature_set, model) AS P
    FROM d WINDOW w AS (PARTITION BY feature_set, model ORDER BY score DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT feature_set, model,
       CASE WHEN max(P) = 0 THEN NULL ELSE sum(pos * cp::DOUBLE / cn) / max(P) END AS average_precision
FROM c GROUP BY feature_set, model
"""

MODEL_METRICS_SQL = f"""
WITH m AS ({THRESHOLD_METRICS_SQL}), a AS ({ROC_AUC_SQL}), ap AS ({AVERAGE_PRECISION_SQL})
SELECT m.feature_set, m.model, accuracy, precision, recall, f1, roc_auc, average_precision AS pr_auc
FROM m LEFT JOIN a USING (feature_set, model) LEFT JOIN ap USING (feature_set, model)
"""

THRESHOLD_SWEEP_SQL = """
WITH g AS (SELECT k / 100.0 AS threshold FROM range(10, 91) r(k)),
  m AS (SELECT DISTINCT feature_set, model FROM model_scores WHERE probability IS NOT NULL),
  c AS (
    SELECT m.feature_set, m.model, g.threshold,
      (SELECT count(*) FILTER (WHERE s.probability >= g.threshold AND label = 1) FROM model_scores s
        WHERE s.feature_set = m.feature_set AND s.model = m.model AND s.probability IS NOT NULL)::BIGINT AS tp,
      (SELECT count(*) FILTER (WHERE s.probability >= g.threshold AND label = 0) FROM model_scores s
        WHERE s.feature_set = m.feature_set AND s.model = m.model AND s.probability IS NOT NULL)::BIGINT AS fp,
      (SELECT count(*) FILTER (WHERE s.probability < g.threshold AND label = 1) FROM model_scores s
        WHERE s.feature_set = m.feature_set AND s.model = m.model AND s.probability IS NOT NULL)::BIGINT AS fn,
      (SELECT count(*) FILTER (WHERE s.probability < g.threshold AND label = 0) FROM model_scores s
        WHERE s.feature_set = m.feature_set AND s.model = m.model AND s.probability IS NOT NULL)::BIGINT AS tn
    FROM m, g)
SELECT feature_set, model, threshold, tp, fp, fn, tn,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp + fp)::DOUBLE / (tp + fp + fn + tn) AS flagged_share
FROM c
"""

METRICS_LONG_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL})
UNPIVOT m ON accuracy, precision, recall, f1, roc_auc, pr_auc INTO NAME metric VALUE score
"""

BEST_MODEL_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL})
SELECT feature_set, model, f1 FROM m
QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY f1 DESC NULLS LAST, model) = 1
"""

NORMALIZE_METRICS_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL})
SELECT feature_set, model,
""" + ",\n".join(
    f"""  CASE WHEN max({c}) OVER w IS NULL OR max({c}) OVER w = min({c}) OVER w THEN 0.0
       ELSE ({c} - min({c}) OVER w) / (max({c}) OVER w - min({c}) OVER w) END AS {c}_norm"""
    for c in ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")
) + """
FROM m WINDOW w AS (PARTITION BY feature_set)
"""

COMPOSITE_RANKING_SQL = f"""
WITH n AS ({NORMALIZE_METRICS_SQL}),
  s AS (
    SELECT feature_set, model,
      (coalesce(accuracy_norm, 0) + coalesce(precision_norm, 0) + coalesce(recall_norm, 0)
       + coalesce(f1_norm, 0) + coalesce(roc_auc_norm, 0) + coalesce(pr_auc_norm, 0))
      / nullif((accuracy_norm IS NOT NULL)::INT + (precision_norm IS NOT NULL)::INT + (recall_norm IS NOT NULL)::INT
        + (f1_norm IS NOT NULL)::INT + (roc_auc_norm IS NOT NULL)::INT + (pr_auc_norm IS NOT NULL)::INT, 0)
      AS composite_score
    FROM n)
SELECT feature_set, model, composite_score,
       row_number() OVER (PARTITION BY feature_set ORDER BY composite_score DESC NULLS LAST, model)::INT AS rank
FROM s
"""

MODEL_SUMMARY_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL})
SELECT feature_set,
       row_number() OVER (PARTITION BY feature_set ORDER BY f1 DESC NULLS LAST, model)::INT AS position,
       model,
       round_even(accuracy, 3) AS accuracy, round_even(precision, 3) AS precision,
       round_even(recall, 3) AS recall, round_even(f1, 3) AS f1,
       round_even(roc_auc, 3) AS roc_auc, round_even(pr_auc, 3) AS pr_auc
FROM m
"""

PROBABILITY_HISTOGRAM_SQL = f"""
WITH b AS ({BEST_MODEL_SQL}),
  r AS (SELECT s.* FROM model_scores s JOIN b USING (feature_set, model) WHERE s.probability IS NOT NULL),
  g AS (SELECT feature_set, min(probability) AS lo, max(probability) AS hi FROM r GROUP BY feature_set),
  lab AS (SELECT feature_set, model, label, count(*) AS label_rows FROM r GROUP BY ALL),
  bins AS (
    SELECT lab.*, g.lo, g.hi, k AS bin
    FROM lab JOIN g USING (feature_set), range(1, 26) t(k)
    WHERE g.hi > g.lo OR k = 1),
  cnt AS (
    SELECT r.feature_set, r.label,
           CASE WHEN g.hi = g.lo THEN 1
                ELSE least(25, 1 + floor(25 * (r.probability - g.lo) / (g.hi - g.lo)))::INT END AS bin,
           count(*) AS row_count
    FROM r JOIN g USING (feature_set) GROUP BY ALL)
SELECT bins.feature_set, bins.label, bins.bin, bins.model,
       lo + (bins.bin - 1) * (hi - lo) / 25 AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * (hi - lo) / 25 END AS bin_end,
       coalesce(cnt.row_count, 0)::BIGINT AS row_count,
       CASE WHEN hi = lo THEN NULL ELSE coalesce(cnt.row_count, 0) / (label_rows * (hi - lo) / 25) END AS density
FROM bins LEFT JOIN cnt USING (feature_set, label, bin)
"""

RISK_BAND_SQL = """
SELECT account_id, probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5 THEN 'High'
            WHEN probability >= 0.25 THEN 'Medium' ELSE 'Low' END AS band
FROM model_scores WHERE model = 'leafwise_boosting' AND feature_set = 44
"""


def compare_predictions(scores: DataFrame) -> DataFrame:
    """Six metrics per model and feature set, the composite score of their
    min-max normalised values and the rank within the feature set."""
    metrics = M.model_metrics(scores).cache()
    ranked = M.composite_ranking(M.normalize_metrics(metrics))
    return metrics.join(ranked, on=M.GROUP).select(*M.GROUP, *M.S.METRICS, "composite_score", "rank")


def compare_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank every model per feature set, and write the comparison reports --
    confusion matrices, ROC and precision-recall points, the best model's
    probability histogram, metrics in long form and the F1-sorted summary --
    each partitioned by feature set."""
    scores = read_scores(spark, folder).cache()
    metrics = M.model_metrics(scores).cache()
    base = out or run_dir(spark, "model_comparison")
    reports = {
        "confusion_matrix": M.confusion_matrix(scores),
        "roc_curve": M.roc_curve(scores),
        "pr_curve": M.pr_curve(scores),
        "probability_histogram": M.probability_histogram(scores, metrics),
        "metrics_long": M.metrics_long(metrics),
        "model_summary": M.model_summary(metrics),
    }
    for name, df in reports.items():
        df.write.mode("errorifexists").partitionBy("feature_set").parquet(f"{base}/{name}")
    ranked = M.composite_ranking(M.normalize_metrics(metrics))
    result = metrics.join(ranked, on=M.GROUP).select(*M.GROUP, *M.S.METRICS, "composite_score", "rank")
    result.write.mode("errorifexists").partitionBy("feature_set").parquet(f"{base}/ranking")
    return spark.read.parquet(f"{base}/ranking").select(*M.GROUP, *M.S.METRICS, "composite_score", "rank")


COMPARE_MODELS_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL}), c AS ({COMPOSITE_RANKING_SQL})
SELECT m.*, c.composite_score, c.rank FROM m JOIN c USING (feature_set, model)
"""

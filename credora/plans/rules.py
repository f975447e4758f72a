"""Scorecard jobs: scoring every account, its confusion table, and the nested
cross-validated search for better thresholds and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credora import schema as S
from credora.operators import rules as RU
from credora.operators import sampling as SM
from credora.operators.transforms import Preprocessor
from credora.plans.preparation import build_bundle, load_bundle
from credora.plans.profile import ACCOUNTS_SQL
from credora.session import run_dir
from credora.sources.tables import labelled, load_accounts

RULE_INPUTS = [S.LIMIT, "pay_0", "pay_amt1"]


def standardised_inputs(accounts: DataFrame) -> DataFrame:
    """id, label and z-scores of limit, latest status and latest payment, with
    medians, means and population stds fitted on the labelled accounts."""
    model = Preprocessor(numeric=RULE_INPUTS, keep=[S.ID, S.LABEL]).fit(labelled(accounts))
    return model.transform(accounts)


def rule_score(spark: SparkSession, folder: str, rule: RU.Rule = RU.Rule()) -> DataFrame:
    z = standardised_inputs(load_accounts(spark, folder))
    return RU.ScorecardModel.of(rule).transform(z).select(S.ID, S.LABEL, "rule_score", "prediction")


def scorecard_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged against actual defaults over labelled accounts, zeros kept."""
    scored = labelled(rule_score(spark, folder))
    counts = scored.agg(*[
        F.count_if((F.col(S.LABEL) == y) & (F.col("prediction") == p)).alias(f"c{y}{p}") for y in (0, 1) for p in (0, 1)
    ])
    cells = F.explode(F.array(*[
        F.struct(F.lit(y).alias(S.LABEL), F.lit(p).alias("prediction"), F.col(f"c{y}{p}").alias("row_count"))
        for y in (0, 1) for p in (0, 1)
    ])).alias("c")
    total = sum((F.col(f"c{y}{p}") for y in (0, 1) for p in (0, 1)), F.lit(0))
    return counts.select(cells, total.alias("_n")).select(
        f"c.{S.LABEL}", "c.prediction", "c.row_count",
        F.try_divide(F.col("c.row_count").cast("double"), F.col("_n").cast("double")).alias("share"),
    )


CANDIDATES_PER_FOLD = 300


def _search_rows(spark: SparkSession, folder: str, bundle_path: str | None = None):
    """Standardised set-3 rows of train + validation (the search rows) and of
    test, from the set-3 processed bundle."""
    if bundle_path:
        bundle = load_bundle(spark, bundle_path)
    else:
        bundle = build_bundle(load_accounts(spark, folder), 3)
    rows = bundle.rows.cache()
    return SM.union_train_val(rows), rows.filter(F.col("split") == "test"), bundle


def nested_rule_search(search_rows: DataFrame, n_candidates: int = CANDIDATES_PER_FOLD, outer: int = 5, inner: int = 3) -> DataFrame:
    outer_df, inner_df = SM.nested_folds(search_rows, outer, inner)
    inner_cells = RU.grid_cells(inner_df, ["outer_fold", "inner_fold"])
    outer_cells = RU.grid_cells(outer_df.withColumnRenamed("outer_fold", "fold"), ["fold"])
    cands = RU.candidate_table(search_rows.sparkSession, outer, n_candidates)
    return RU.search(inner_cells, outer_cells, cands)


def rule_random_search(spark: SparkSession, folder: str, n_candidates: int = CANDIDATES_PER_FOLD) -> DataFrame:
    """Best of ``n_candidates`` random rules per outer fold by mean inner accuracy."""
    search_rows, _, _ = _search_rows(spark, folder)
    return nested_rule_search(search_rows, n_candidates).select(
        "outer_fold", "candidate", *RU.RULE_COLUMNS, "inner_accuracy"
    )


def rule_nested_cv(spark: SparkSession, folder: str, n_candidates: int = CANDIDATES_PER_FOLD) -> DataFrame:
    """Each outer fold's winner with inner and held-out accuracy, plus the mean
    and population std of the held-out accuracies."""
    search_rows, _, _ = _search_rows(spark, folder)
    res = nested_rule_search(search_rows, n_candidates)
    w = Window.partitionBy()
    return res.withColumns({
        "mean_outer_accuracy": F.avg("outer_accuracy").over(w),
        "std_outer_accuracy": F.stddev_pop("outer_accuracy").over(w),
    })


def rule_scorecard_search(spark: SparkSession, folder: str, n_candidates: int = CANDIDATES_PER_FOLD,
                          out: str | None = None) -> DataFrame:
    """Nested search on set 3, most frequent fold winner scored on the test
    split and saved as a model; one row describing the chosen rule."""
    search_rows, test_rows, _ = _search_rows(spark, folder)
    winners = nested_rule_search(search_rows, n_candidates).cache()
    chosen = RU.most_frequent(winners).collect()[0]
    rule = RU.Rule(**{c: chosen[c] for c in RU.RULE_COLUMNS})
    model = RU.ScorecardModel.of(rule)
    path = out or run_dir(spark, "scorecard")
    model.write().save(path)
    acc = RU.ScorecardModel.load(path).transform(test_rows).agg(
        F.avg((F.col("prediction") == F.col(S.LABEL)).cast("double")).alias("test_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    return acc.select(
        *[F.lit(chosen[c]).alias(c) for c in RU.RULE_COLUMNS],
        F.lit(chosen["votes"]).cast("long").alias("votes"), F.lit(chosen["first_fold"]).alias("first_fold"),
        "test_accuracy", "test_rows", F.lit(path).alias("model_path"),
    )


# ---- reference SQL -------------------------------------------------------

_Z = ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (coalesce({c}::DOUBLE, m_{c}) - a_{c}) / s_{c} END AS z_{c}" for c in RULE_INPUTS
)

RULE_SCORE_SQL = f"""
WITH acc AS ({ACCOUNTS_SQL}),
  fit AS (SELECT * FROM acc WHERE default_next_month IS NOT NULL),
  m AS (SELECT """ + ", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS m_{c}" for c in RULE_INPUTS) + """ FROM fit),
  s AS (SELECT """ + ", ".join(
    f"avg(coalesce({c}::DOUBLE, m_{c})) AS a_{c}, stddev_pop(coalesce({c}::DOUBLE, m_{c})) AS s_{c}" for c in RULE_INPUTS
) + f""" FROM fit, m),
  z AS (SELECT id, default_next_month, {_Z} FROM acc, m, s),
  r AS (SELECT id, default_next_month,
          ((CASE WHEN z_pay_0 > 0.5 THEN 2 ELSE 0 END) + (CASE WHEN z_limit_bal < 1.0 THEN 1 ELSE 0 END)
           + (CASE WHEN z_pay_amt1 < 0.7 THEN 1 ELSE 0 END))::INT AS rule_score FROM z)
SELECT id, default_next_month, rule_score, (rule_score >= 3)::INT AS prediction FROM r"""

SCORECARD_CONFUSION_SQL = f"""
WITH r AS ({RULE_SCORE_SQL}), l AS (SELECT * FROM r WHERE default_next_month IS NOT NULL),
  g AS (SELECT y, p FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(y, p))
SELECT g.y AS default_next_month, g.p AS prediction,
       (SELECT count(*) FROM l WHERE default_next_month = g.y AND prediction = g.p)::BIGINT AS row_count,
       (SELECT count(*) FROM l WHERE default_next_month = g.y AND prediction = g.p)::DOUBLE
         / (SELECT count(*) FROM l) AS share
FROM g"""

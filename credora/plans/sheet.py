"""Sheet export jobs: the coded view, the code dictionary, the typed account
table, the written feature table and the raw-cell and end-to-end profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora import schema as S
from credora.functions.features import TRAINING, add_features
from credora.operators import profile as P
from credora.plans.features import features_sql
from credora.session import run_dir
from credora.sources import sheet as SH
from credora.sources.tables import read_sheet, table_path


def read_coded_table(spark: SparkSession, folder: str) -> DataFrame:
    return SH.coded_rows(read_sheet(spark, folder))


def sheet_code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return SH.code_dictionary(read_sheet(spark, folder))


def describe_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    return SH.describe_cells(read_sheet(spark, folder))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_account_sheet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed account table from the exports, written to ``out`` (default: a
    new folder under the shared checkpoint folder) and returned as written."""
    typed = SH.typed_accounts(read_sheet(spark, folder))
    return write_table(typed, out or run_dir(spark, "account_sheet_typed"))


def prepare_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed accounts plus the 24 training features, written as Parquet."""
    typed = SH.typed_accounts(read_sheet(spark, folder))
    return write_table(add_features(typed, TRAINING), out or run_dir(spark, "feature_table"))


def refresh_account_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the account table up to date with newly exported sheets.

    Writes the new table to ``<out>/accounts.parquet`` and the sheet rows that could not be
    used, with the reason, to ``<out>/set_aside.parquet`` (default: a new folder under the
    shared one). The stored table stays as it is. Returns the new one.
    """
    path = out or run_dir(spark, "account_refresh")
    stored = spark.read.schema(S.ACCOUNTS_SCHEMA).parquet(table_path(folder, "accounts"))
    sheet = read_sheet(spark, folder)
    write_table(SH.unusable_rows(sheet), table_path(path, "set_aside"))
    return write_table(SH.merge_exports(stored, sheet), table_path(path, "accounts"))


def profile_account_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end profile of the exports as one long report table.

    Sections: ``dictionary`` (code -> name pairs), ``shape`` (rows, distinct
    accounts, columns), ``summary`` (count, mean, std, quartiles per column),
    ``gaps`` (missing cells per column), ``class_balance``, ``target_correlation``
    and ``class_stats``. Every value is a (section, subject, statistic, value,
    text) row so that the report is one table however the sections grow.
    """
    sheet = read_sheet(spark, folder)
    typed = SH.typed_accounts(sheet).drop("source_file", "line_no").cache()
    parts = []
    d = SH.code_dictionary(sheet)
    parts.append(d.select(F.lit("dictionary").alias("section"), F.col("code").alias("subject"),
                          F.lit("name_rows").alias("statistic"), F.col("name_rows").cast("double").alias("value"),
                          F.col("name").alias("text")))
    ov = P.table_overview(typed)
    parts.append(ov.unpivot([], ["row_count", "distinct_ids", "column_count"], "statistic", "value").select(
        F.lit("shape").alias("section"), F.lit("accounts").alias("subject"), "statistic",
        F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("text")))
    desc = P.describe_columns(typed)
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    parts.append(desc.select("column_name", *[F.col(c).cast("double").alias(c) for c in stats]).unpivot(
        ["column_name"], stats, "statistic", "value").select(
        F.lit("summary").alias("section"), F.col("column_name").alias("subject"), "statistic", "value",
        F.lit(None).cast("string").alias("text")))
    gaps = P.null_check(typed)
    parts.append(gaps.select(F.lit("gaps").alias("section"), F.col("column_name").alias("subject"),
                             F.lit("missing_count").alias("statistic"), F.col("missing_count").cast("double").alias("value"),
                             F.lit(None).cast("string").alias("text")))
    cd = P.class_distribution(typed)
    parts.append(cd.unpivot([S.LABEL], ["row_count", "percent", "default_rate"], "statistic", "value").select(
        F.lit("class_balance").alias("section"), F.col(S.LABEL).cast("string").alias("subject"), "statistic",
        F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("text")))
    tc = P.target_correlation(typed)
    parts.append(tc.select(F.lit("target_correlation").alias("section"), F.col("column_name").alias("subject"),
                           F.lit("abs_corr").alias("statistic"), F.col("abs_corr").alias("value"),
                           F.lit(None).cast("string").alias("text")))
    cs = P.class_stats(typed)
    cols = [c for c in cs.columns if c != S.LABEL]
    parts.append(cs.unpivot([S.LABEL], cols, "statistic", "value").select(
        F.lit("class_stats").alias("section"), F.col(S.LABEL).cast("string").alias("subject"), "statistic",
        F.col("value").cast("double").alias("value"), F.lit(None).cast("string").alias("text")))
    return reduce(DataFrame.unionByName, parts)


# ---- reference SQL -------------------------------------------------------

def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_NAME_ROW = "(" + " OR ".join(
    f"coalesce({_strip(c)} IN ('LIMIT_BAL', 'default payment next month'), false)" for c in SH.CELL_COLUMNS
) + ")"

READ_CODED_TABLE_SQL = (
    f"SELECT source_file, line_no, {', '.join(S.SHEET_CODE_COLUMNS)} FROM account_sheet WHERE NOT {_NAME_ROW}"
)

SHEET_CODE_DICTIONARY_SQL = "WITH n AS (SELECT * FROM account_sheet WHERE " + _NAME_ROW + "), p AS (" + " UNION ALL ".join(
    f"SELECT '{c.upper()}' AS code, {_strip(c)} AS name FROM n" for c in S.SHEET_CODE_COLUMNS
) + ") SELECT code, name, count(*)::BIGINT AS name_rows FROM p WHERE name IS NOT NULL AND name <> '' GROUP BY ALL"


def _num(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END)"


def _typed_col(code: str, name: str) -> str:
    if name in S.INT_COLUMNS:
        return f"TRY_CAST(trunc({_num(code)}) AS INTEGER) AS {name}"
    return f"{_num(code)} AS {name}"


TYPED_SHEET_SQL = (
    "SELECT * FROM (SELECT source_file, line_no, "
    f"(CASE WHEN regexp_full_match({_strip('c0')}, '[+-]?[0-9]+') THEN TRY_CAST({_strip('c0')} AS BIGINT) END) AS id, "
    + ", ".join(_typed_col(c, n) for c, n in SH.CODE_TO_NAME.items())
    + f" FROM account_sheet WHERE NOT {_NAME_ROW}) WHERE default_next_month IS NOT NULL"
)

LOAD_ACCOUNT_SHEET_SQL = TYPED_SHEET_SQL

REFRESH_ACCOUNT_TABLE_SQL = f"""
WITH e AS (
    SELECT {', '.join(S.ACCOUNT_COLUMNS)} FROM ({TYPED_SHEET_SQL}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file COLLATE "binary" DESC, line_no DESC) = 1)
SELECT * FROM e
UNION ALL
(SELECT DISTINCT ON (id) {', '.join(S.ACCOUNT_COLUMNS)} FROM accounts WHERE id NOT IN (SELECT id FROM e))
"""

PREPARE_FEATURE_TABLE_SQL = f"WITH t AS ({TYPED_SHEET_SQL}) SELECT *, {features_sql(TRAINING)} FROM t"

DESCRIBE_SHEET_CELLS_SQL = f"WITH r AS ({READ_CODED_TABLE_SQL}), l AS (" + " UNION ALL ".join(
    f"SELECT '{c.upper()}' AS code, {c} AS v FROM r" for c in S.SHEET_CODE_COLUMNS
) + """), codes AS (SELECT DISTINCT code FROM l),
  c AS (SELECT code, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY ALL),
  t AS (SELECT code, v AS top, n AS freq FROM c
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, v COLLATE "binary") = 1),
  s AS (SELECT code, sum(n)::BIGINT AS count, count(*)::BIGINT AS "unique" FROM c GROUP BY code)
SELECT codes.code, coalesce(count, 0)::BIGINT AS count, coalesce("unique", 0)::BIGINT AS "unique", top,
       coalesce(freq, 0)::BIGINT AS freq
FROM codes LEFT JOIN s USING (code) LEFT JOIN t USING (code)"""

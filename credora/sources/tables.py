"""Readers for the project tables with declared schemas.

Nothing is inferred: each reader applies the schema of ``credora.schema`` so
that a change of layout upstream fails loudly instead of changing types.
NaN in money columns is turned into SQL NULL at read time, since Spark treats
NaN as larger than every number while the feature rules treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credora import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account table as stored, repeated loads included, NaN as NULL."""
    df = spark.read.schema(S.ACCOUNTS_SCHEMA).parquet(table_path(folder, "accounts"))
    return clean_nan(df)


def distinct_accounts(df: DataFrame) -> DataFrame:
    """One row per account id. Rows sharing an id are copies, so any one serves;
    the partial aggregate collapses copies map-side before the shuffle."""
    return df.dropDuplicates([S.ID])


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col(S.LABEL).isNotNull())


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts, the starting point of nearly every account job."""
    return distinct_accounts(read_accounts(spark, folder))


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sheet exports: all cells text, exactly as stored."""
    return spark.read.schema(S.SHEET_SCHEMA).parquet(table_path(folder, "account_sheet"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests as delivered, repeated deliveries included."""
    df = spark.read.schema(S.REQUESTS_SCHEMA).parquet(table_path(folder, "score_requests"))
    return clean_nan(df)


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries carry the same payload."""
    return df.dropDuplicates(["request_id"])


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_requests(read_requests(spark, folder))


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of candidate models, one row per model and account."""
    df = spark.read.schema(S.SCORES_SCHEMA).parquet(table_path(folder, "model_scores"))
    return clean_nan(df)


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(S.DICTIONARY_SCHEMA).parquet(table_path(folder, "feature_dictionary"))

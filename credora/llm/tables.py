"""Readers of the corpus tables and storage of intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from credora.session import run_dir
from credora.sources.tables import table_path

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """Write a result to the shared folder and read it back, which cuts its
    lineage and keeps it through the loss of executors.

    ``batch_rows`` bounds how many rows reach a Python worker at once, for steps
    whose rows are large.
    """
    path = run_dir(df.sparkSession, job)
    with _batches_of(df.sparkSession, batch_rows):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _batches_of(spark: SparkSession, rows: int | None) -> Iterator[None]:
    before = spark.conf.get(BATCH_ROWS)
    if rows:
        spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)

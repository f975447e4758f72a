"""Structured Streaming over the request feed.

Requests are read as a file stream with the declared request schema, repeated
deliveries are dropped by ``request_id`` (state keyed by id; kept for the life
of the query so that a delivery arriving days late still adds nothing), the same narrow
projections as the batch jobs are applied, and results are appended to a
Parquet table whose commit log makes the sink exactly-once. The checkpoint
lets a stopped query resume without loss or duplicates. The ids seen so far are held
in RocksDB on the executors' disks, not in their heap, so they may outgrow memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from credora import schema as S
from credora.operators import requests as R
from credora.session import SHORT_METHODS, session_settings

SERVING_FEATURE_COLUMNS = (
    ["request_id", "account_id", "submitted_at"] + S.INPUTS + ["threshold_used"] + S.FEATURES
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request feed as a stream of deduplicated requests."""
    reader = spark.readStream.schema(S.REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(spark, source)).dropDuplicates(["request_id"])


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches folders; a feed held in one file is read through
    a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_to_table(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None):
    """Append ``df`` to a Parquet table under ``out`` and wait until every
    available input has been processed; returns the stopped query.

    New checkpoints keep their state in RocksDB. One that was begun with another state
    store goes on with that.
    """
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out)
    )
    if name:
        writer = writer.queryName(name)
    # A query keeps the settings it starts with.
    with session_settings(df.sparkSession, {STATE_STORE: ROCKSDB} | SHORT_METHODS):
        q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


def serving_features(df: DataFrame) -> DataFrame:
    return R.serving_features(df).select(*SERVING_FEATURE_COLUMNS)


def stream_job(spark: SparkSession, source: str, out: str, checkpoint: str,
               transform: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None) -> DataFrame:
    """Run ``transform`` over the request stream into ``out``; return the table."""
    run_to_table(transform(request_stream(spark, source, files_per_batch)), out, checkpoint)
    return spark.read.parquet(out)

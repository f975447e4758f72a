"""Session helpers: a local session for tests and command-line runs, and the
shared folder that jobs write tables, models and stream checkpoints into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
# The JVM never compiles methods of more than 8,000 bytes. Spark puts a chain of narrow steps
# into one method, which for the many columns of a model's inputs grows longer than that;
# with this limit it runs such steps one by one, in short methods.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def local_session(cores: int = 8, app: str = "credora") -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a local master with no folder configured a fresh temporary folder is
    set, so tests and single-machine runs work; a cluster must name one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="credora-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder path under the shared folder for one run
    of a job; the writer creates it."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Change settings for the jobs and streams that are started inside."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], T]], most: int = 7) -> list[T]:
    """Results of independent jobs, in order, with up to ``most`` of them running at once.

    A model that is fitted in one task leaves most cores idle, so others can use them.
    """
    # Jobs that ask for short methods themselves would put the setting back under each other.
    with session_settings(spark, SHORT_METHODS), ThreadPool(max(1, min(most, len(jobs)))) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs], chunksize=1)

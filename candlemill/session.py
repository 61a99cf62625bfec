"""Spark session configuration and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Days, weeks and months are UTC throughout.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type carries statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lakes written by pandas store nanosecond timestamps; read them as epoch longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Split skewed partitions from hot symbols in every join, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen would produce for wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Number of rows of one series that a task processes at a time.
    "spark.candlemill.chunkRows": "65536",
    # Maximum row count for broadcasting a watch list or slab layout; larger ones are shuffled.
    "spark.candlemill.broadcastRows": "1000000",
    # Maximum number of independent actions that a job submits concurrently.
    "spark.candlemill.concurrentJobs": "8",
    # Days per partition in a new stream's tables. Each micro-batch reads only the affected partitions.
    "spark.candlemill.partitionDays": "30",
}

# Maximum number of row chunks that ``task_count`` assigns to a task.
CHUNKS_PER_TASK = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("candlemill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required and default settings to a session.

    Task functions are pickled by value, so executors need numpy, pandas and pyarrow but not this package.
    """
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return the integer value of ``spark.candlemill.<name>``, or its default if unset."""
    key = f"spark.candlemill.{name}"
    return int(spark.conf.get(key, DEFAULT_SETTINGS[key]))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint in the shared directory."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but preserve partitioning and ordering so downstream joins on those keys skip the shuffle and sort.

    A checkpoint only retains partitioning and ordering when adaptive query execution is disabled. A query that reads it
    twice only retains them if no column is qualified by a view, so the columns are checkpointed under temporary names.
    """
    non_adaptive_df = with_session_settings(
        df, {"spark.sql.adaptive.enabled": "false"}
    ).toDF(*(f"_{c}" for c in df.columns))
    return _rebind_to_session(checkpoint(non_adaptive_df), df.sparkSession).toDF(
        *df.columns
    )


def with_session_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a copy of its session with ``overrides`` applied, leaving concurrent actions unaffected."""
    new_session = df.sparkSession.newSession()
    for name, value in {
        **df.sparkSession.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return _rebind_to_session(df, new_session)


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view = f"candlemill_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def task_count(df: DataFrame, least: int = 1) -> int:
    """Return a shuffle partition count that keeps task size bounded as the input grows. ``df`` should be cheap to count.

    Uses one task per chunk of rows, with a minimum of ``least``, capped at ``spark.sql.shuffle.partitions``. The cap is
    exceeded only when needed to stay within ``CHUNKS_PER_TASK``.
    """
    spark = df.sparkSession
    n_chunks = df.count() // get_tuning_setting(spark, "chunkRows") + 1
    n_tasks = min(
        max(n_chunks, least), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(n_tasks, math.ceil(n_chunks / CHUNKS_PER_TASK))


def spread(df: DataFrame) -> DataFrame:
    """Repartition if needed so that expensive per-row work uses all cores, even when reading a few small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = sys.maxsize,
) -> list[T]:
    """Run independent Spark actions on at most ``max_workers`` threads and return their results in input order."""
    with ThreadPoolExecutor(
        min(get_tuning_setting(spark, "concurrentJobs"), max_workers)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

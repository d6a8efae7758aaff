"""Helpers for creating and tuning Spark sessions and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, skew detection needs accurate sizes for oversized blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting the facts if all dimension partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One load or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression is slow for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Columnar data expands about 4x when shuffled, so this yields partitions of roughly 128 MB.
FILE_BYTES_PER_PARTITION = 2**25
MAX_SHUFFLE_PARTITIONS = 65_536
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether a frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply defaults like `session_settings`, without overriding values the user has set."""
    return session_settings(
        spark, {key: spark.conf.get(key, v) for key, v in defaults.items()}
    )


def scale_shuffle_partitions(table: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count if a stored table's size requires it.

    Adaptive query execution coalesces the partitions again for small shuffles.
    """
    spark = table.sparkSession
    target = min(
        estimate_size_bytes(table) // FILE_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    overrides = (
        {_INITIAL_PARTITIONS: str(target)}
        if target > get_shuffle_partitions(spark)
        else {}
    )
    return session_settings(spark, overrides)


def compact_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to zstd Parquet and input partitions small enough to sort in memory."""
    defaults = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.files.maxPartitionBytes": str(FILE_BYTES_PER_PARTITION),
    }
    return session_defaults(spark, defaults)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle.

    Results are returned in the order of `steps`. Exceptions are raised only after all steps have
    finished, so no writes are in progress when the caller handles a failure.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [future.result() for future in futures]

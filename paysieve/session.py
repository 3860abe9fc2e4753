"""SparkSession helpers with defaults tuned for wide payment tables. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One megabyte of these files holds millions of values, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Generated code for hundreds of columns is slow to compile, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use small reader batches so decoded rows with hundreds of columns stay in the CPU cache until they are consumed.
WIDE_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("paysieve").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in original_settings:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so independent Spark jobs overlap and keep the executors busy."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so it gets its own copy of the caller's job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

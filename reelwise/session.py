"""SparkSession setup and helpers for parallelism, caching and temporary config overrides."""

import threading
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_settings_lock = threading.Lock()
_previous_settings: weakref.WeakKeyDictionary[
    SparkSession, dict[str, list[str | None]]
] = weakref.WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("reelwise").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, min_tasks_per_core: int = 1) -> int:
    """Return the task count for a wide stage: the configured shuffle partitions, subject to a per-core minimum."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        int(shuffle_partitions or 0),
        min_tasks_per_core * spark.sparkContext.defaultParallelism,
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block so that several outputs can reuse it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. Threads share the config, so the last to exit restores the original."""
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := previous_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each write finishes instead of waiting for garbage collection."""
    return _override_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Start shuffles with at least ``num_partitions`` partitions. AQE coalesces small ones but never adds any."""
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return (
        _override_setting(spark, _INITIAL_PARTITIONS_KEY, str(num_partitions))
        if num_partitions > int(configured_partitions)
        else nullcontext()
    )

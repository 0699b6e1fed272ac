"""Helpers for working with the caller's Spark session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Concurrent file writers let a task skip the sort before writing when there are only a few partition values.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Recommended settings for new sessions. The CLI applies any that are not already set.
RECOMMENDED_SETTINGS = {**UNSORTED_WRITE_CONF}

# Parquet split size for tasks that may buffer all their rows, which can be up to 15x larger in memory.
_SMALL_SPLIT_BYTES = 32 * 1024 * 1024
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# Number of active contexts using each shared setting, and its original value, by (session, key).
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            _restore_setting(spark, key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`settings`, but apply only the settings that are not already set on the session.

    Contexts may overlap across threads. A setting stays in effect until the last one exits.
    """
    return _shared_settings(
        spark, values, lambda key: spark.conf.get(key, None) is None
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at 32 MB, or one row group if larger, for jobs planned within the context.

    A lower session limit is preserved. Contexts may overlap, as with :func:`default_settings`.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_conf = {_SPLIT_BYTES: str(_SMALL_SPLIT_BYTES)}
    return _shared_settings(
        spark,
        split_conf,
        lambda key: parse_bytes(spark.conf.get(key)) > _SMALL_SPLIT_BYTES,
    )


@contextmanager
def tasks_sized_by(*tables: DataFrame) -> Iterator[None]:
    """Temporarily apply :func:`limit_split_size` and use at least one shuffle partition per input split.

    Adaptive query execution coalesces small shuffle partitions, but never adds any when all of them are large.
    """
    spark = tables[0].sparkSession
    with limit_split_size(spark):
        # select("*") forces a new plan with the split limit, even if the caller's DataFrame was already executed.
        num_splits = sum(table.select("*").rdd.getNumPartitions() for table in tables)
        shuffle_conf = {"spark.sql.shuffle.partitions": str(num_splits)}
        with _shared_settings(
            spark, shuffle_conf, lambda key: int(spark.conf.get(key)) < num_splits
        ):
            yield


@contextmanager
def _shared_settings(
    spark: SparkSession, values: Mapping[str, str], needed: Callable[[str], bool]
) -> Iterator[None]:
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in values.items():
                if needed(key):
                    previous_value = spark.conf.get(key, None)
                    spark.conf.set(key, value)
                    _original_settings.setdefault((spark, key), previous_value)
                elif not _setting_ref_counts[spark, key]:
                    continue
                _setting_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    _restore_setting(spark, key, _original_settings.pop((spark, key)))


def _restore_setting(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    # Without this, a small batch is cached, and later written, with the full number of shuffle partitions.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an action for a few items as concurrent Spark jobs, so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}

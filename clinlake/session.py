"""SparkSession setup and helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One job generates more classes than the default codegen cache holds, so each rerun would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CACHE_SETTINGS = {
    # Let AQE size the partitions of a cached DataFrame, which also determines output file sizes.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is read only two or three times, which does not justify the compression overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_OVERRIDES_LOCK = threading.Lock()
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


def build_session(
    app_name: str = "clinlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which are optional and do not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition rows that are expensive to parse if there are too few input files to use all cores.

    Streaming DataFrames and tables with many or large files are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Spark creates a split per core even for a small file, but only splits that start a row group receive rows.
    needs_repartition = (
        not df.isStreaming
        and df.rdd.getNumPartitions() <= 2 * num_cores
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, id_column) if needs_repartition else df


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config. If contexts overlap, the last to exit restores the original values."""
    with _OVERRIDES_LOCK:
        for key, value in settings.items():
            _saved_conf_values[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                if (value := _saved_conf_values[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
                if not _saved_conf_values[spark, key]:
                    del _saved_conf_values[spark, key]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    with override_conf(df.sparkSession, _CACHE_SETTINGS):
        df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first exception, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

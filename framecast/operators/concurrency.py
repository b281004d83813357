"""Utilities for running Spark actions concurrently and tuning parallelism."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from framecast.session import temporary_settings

# Target rows per task. With a series key, this many rows use about 100 MB in a sort or hash table.
TASK_ROWS = 500_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently to improve cluster utilization.

    Returns results in input order. Spark jobs inherit the caller's job group and tags.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]


def memoize[Result](action: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``action`` to run lazily and cache its result. Concurrent callers block and share the result."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about ``TASK_ROWS`` rows.

    Spark sizes tasks by compressed bytes, a poor estimate of memory usage when rows repeat a long key.
    """
    return max(spark.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)


def scoped_scan_split_size(
    spark: SparkSession, rows: int, scan_rows: int
) -> AbstractContextManager[None]:
    """Temporarily size scan splits to about ``scan_rows`` rows, given the table's total row count ``rows``.

    Row groups cannot be split, so they must not exceed ``scan_rows``. Shuffles use at least
    ``estimate_task_count(spark, rows)`` partitions.
    """
    shuffle_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(spark, rows),
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(spark.sparkContext.defaultParallelism, rows // scan_rows + 1)
        ),
        # This is the minimum split size, and the 4 MB default can hold a million rows with a repeated key.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }
    return temporary_settings(spark, settings)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of expensive per-row work, only if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df

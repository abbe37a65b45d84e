"""Create a Spark session and run per-table jobs on it concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_TABLES = 8

# None of these settings affects results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each table generates its own code, so the default cache size of 100 entries is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which wide tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. All jobs also work with a caller-provided session."""
    builder = SparkSession.builder.appName("tablerecon")
    return builder.config(map=DEFAULT_SPARK_CONF | dict(conf or {})).getOrCreate()


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine and can access its local file system."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * _SIZE_UNITS[unit]


def concurrent_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_TABLES,
) -> Iterator[Result]:
    """Apply ``func`` to the items concurrently and yield the results in input order.

    A database typically has a few large tables and many small ones. Run sequentially, the small
    ones would leave most of the cluster idle. Worker threads inherit Spark job groups and tags.
    """
    if max_workers == 1:
        yield from map(func, items)
        return
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)

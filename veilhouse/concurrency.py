"""Helpers for running Spark actions concurrently and mitigating partition skew."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

_MAX_CONCURRENT_ACTIONS = 8

# Below this row count, a task finishes faster than the shuffle needed to split it.
_MIN_ROWS_TO_REPARTITION = 10_000


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` concurrently in the caller's job group and scratch scope; return results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def is_scan_skewed(df: DataFrame, n_rows: Column | None = None) -> bool:
    """Return whether one scan partition is large enough to leave other cores idle.

    This affects small inputs, where most rows may be in one row group. Scans with more partitions
    than cores return False without being measured. ``n_rows`` gives the number of rows that each
    input row represents.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > n_cores:
        return False
    count_expr = count("*") if n_rows is None else F.sum(n_rows)
    row_counts = [
        n or 0 for _, n in df.groupBy(spark_partition_id()).agg(count_expr).collect()
    ]
    return max(row_counts, default=0) > max(
        _MIN_ROWS_TO_REPARTITION, 2 * sum(row_counts) / n_cores
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a skewed scan. Use before work that costs far more per row than the read."""
    return repartition_across_cores(df) if is_scan_skewed(df) else df

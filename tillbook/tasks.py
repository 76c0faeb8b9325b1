"""Helpers for concurrent jobs, partitioning, and shipping Python code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Result = TypeVar("Result")


def register_pickle_by_value(*module_names: str) -> None:
    """Register these modules to be pickled by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def inherit_job_context(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap `func` to inherit this thread's job group and scheduler pool, so cancellation propagates across threads."""
    decorator = inheritable_thread_target(spark)
    # With pinned thread mode disabled there is nothing to inherit, and Spark returns the session, not a decorator.
    return decorator(func) if callable(decorator) else func


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent callables as concurrent Spark jobs, and return their results in input order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_job_context(spark, job)) for job in jobs]
        return [job.result() for job in futures]


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a non-adaptive shuffle: the configured value, or one per core if unset."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def spread(
    df: DataFrame, partition_key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition rows that are expensive to process across all cores. `partition_key` must not be skewed.

    Only small inputs need this. `df` is returned unchanged if `scan` (default: `df`) has more partitions than cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df if num_partitions > num_cores else df.repartition(num_cores, partition_key)
    )

"""Helpers for controlling partitioning, concurrency and expression evaluation."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, transform

from namesake.session import is_single_process


def task_count(spark: SparkSession) -> int:
    """Return a task count of two per core; on a cluster, at least the shuffle partition count.

    The result never equals `spark.sql.shuffle.partitions`. Otherwise Spark would reuse a preceding
    aggregation's shuffle instead of the requested one, and could coalesce its partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    if not is_single_process(spark):
        n_tasks = max(n_tasks, shuffle_partitions)
    return n_tasks + 1 if n_tasks == shuffle_partitions else n_tasks


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all cores before compute-intensive work.

    Adaptive execution sizes tasks by bytes, and would assign a few megabytes of keys to one core.
    """
    return df.repartition(task_count(df.sparkSession), *columns)


def repartition_scan_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a table scan only if it has too few splits to use the whole cluster."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(step)) for step in steps
        ]
    return [future.result() for future in futures]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so it is evaluated once per row. Use at most once per `select`.

    Predicate pushdown inlines a column's expression into later filters, even below a `distinct`.
    A generator prevents this because filters on its output cannot be pushed past it.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as one expression that evaluates `value` only once."""
    return transform(array(value), func)[0]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

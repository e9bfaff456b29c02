"""SparkSession defaults and helpers for concurrent jobs and task sizing."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.haunts.rowsPerTask"
SKEW_SPLITTING_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DEFAULT_ROWS_PER_TASK = 500_000
# Stages with row fan-out are the most expensive, so allow this many tasks per shuffle partition.
MAX_TASKS_PER_PARTITION = 4

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    SKEW_SPLITTING_SETTING: "true",
    # 1 MB of shuffled ids is many rows, which joins then fan out. Smaller partitions use idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Iterative and streaming jobs rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "haunts", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization for the session, unless it is already explicitly configured.

    By default, Spark leaves a hot key in one task if the next operator groups by that key. A job's
    result is evaluated lazily, so the setting must stay in effect after the job returns.
    """
    if spark.conf.get(SKEW_SPLITTING_SETTING, None) is None:
        spark.conf.set(SKEW_SPLITTING_SETTING, "true")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each action's shuffle files as soon as the action completes.

    Otherwise they accumulate until the driver runs garbage collection. Only materialized tables
    should be passed out of the block.
    """
    with overriding(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    While one step waits for straggler tasks, the others keep the executors busy. The steps inherit
    the caller's job group and scratch scope. All steps finish before any exception is propagated.
    """
    # Wrap each step separately so that it gets its own copy of Spark's thread-local properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def compute_task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the task count for a stage: one per core, scaling up with ``num_rows`` to a cap."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = min(
        math.ceil(num_rows / get_rows_per_task(spark)),
        MAX_TASKS_PER_PARTITION * shuffle_partitions,
    )
    return max(
        required_tasks, min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )

"""Spark session setup with tuned defaults, and helpers for jobs that write multiple tables."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only improve performance and file pruning; they do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CACHED_PLAN_AQE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_cache_lock = Lock()

_LEAST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 500_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallyfleet").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' PYTHONPATH, for sessions running from a source checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count that lets each task group its partition in memory. `rows` must be cheap to count."""
    n_rows = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_rows // _MOST_TASK_ROWS + 1, min(n_rows // _LEAST_TASK_ROWS, cores))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    All actions finish before the first failure is raised. They inherit the caller's job group,
    so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def active(spark: SparkSession) -> Iterator[None]:
    """Temporarily make `spark` the current thread's active session in the JVM."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for multiple writes. Lineage is kept, so lost partitions can be recomputed."""
    # By default, AQE neither coalesces small partitions nor splits skewed ones in a cached plan, so every write
    # would produce one file per shuffle partition. Spark reads this setting when persist() is called.
    with _cache_lock, setting(rows.sparkSession, _CACHED_PLAN_AQE_KEY, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

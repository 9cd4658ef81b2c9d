"""Helpers for creating and configuring Spark sessions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when a lookup table's partitions are this small, to avoid sorting the citations.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Citation tables compress so well that far less than a megabyte of input justifies a task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job can generate more classes than the default limit of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("doiweave").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE cannot resize, capped at the core count in local mode."""
    n_partitions = get_shuffle_partitions(spark)
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else n_partitions
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to another session of the same application."""
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, df._jdf.logicalPlan()
    )
    return DataFrame(jdf, spark)


def with_isolated_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a clone of its session, whose settings can change without affecting other queries."""
    spark = df.sparkSession
    return bind_to_session(
        df, SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    )


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that deletes each action's shuffle files as soon as the action finishes.

    Otherwise, shuffle files from every step of a job stay on disk until garbage collection runs on the driver.
    """
    isolated_df = with_isolated_session(df)
    isolated_df.sparkSession.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return isolated_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

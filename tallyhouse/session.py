"""Helpers for creating Spark sessions and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A build compiles over 1,000 generated classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Omit the stage ID from class names so that identical stages in different plans share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # No session adds its own classes, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several round trips to the JVM for every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Post-shuffle stages often explode rows or write one file per month, so they benefit from more tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # List ten years of monthly partitions on the driver, without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's default parallelism and the session's shuffle partition count, if set."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def with_thread_context(
    spark: SparkSession, action: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``action`` for a single call on another thread, inheriting the caller's job group, pool and tags."""
    decorator = inheritable_thread_target(spark)
    return action if decorator is spark else decorator(action)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(with_thread_context(spark, action), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def format_error(error: BaseException) -> str:
    """Return the error message without JVM stack frames, for audits and run reports."""
    lines = (
        line for line in str(error).splitlines() if line and not line.startswith("\t")
    )
    return " ".join(dict.fromkeys(lines)) or type(error).__name__

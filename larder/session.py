"""Helpers for creating a Spark session and running independent jobs in it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Results do not depend on these settings; the library also works with an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # This is also the minimum split size. At Spark's 4 MB default, one task would read about 700,000 order lines.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("larder").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if the setting is not numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. By default, Spark starts one task per path."""
    cores = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs concurrently and return their results in input order.

    Every job runs to completion even if another fails; the first failure is raised afterwards. Jobs
    inherit the caller's job group and tags, so cancelling the caller's work cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

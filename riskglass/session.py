"""Spark session helpers and recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 4
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED_BATCH_BYTES = str(2**31 - 1)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("riskglass")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only for this thread's jobs.

    To enforce a byte limit, Spark recomputes the size of every column in a batch after each row,
    which costs several times as much as converting the row. A byte limit set explicitly on the
    session still applies.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(BATCH_BYTES_SETTING)
    limit = spark.conf.get(BATCH_BYTES_SETTING, UNLIMITED_BATCH_BYTES)
    sc.setLocalProperty(BATCH_BYTES_SETTING, limit)
    try:
        yield
    finally:
        sc.setLocalProperty(BATCH_BYTES_SETTING, previous_limit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each action gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

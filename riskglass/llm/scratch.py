"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.sources.folders import WorkingTable

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of the default 64 MB, unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4MB")


def materialise(df: DataFrame) -> WorkingTable:
    """Write ``df`` to a working table and clean up its shuffle files, which are no longer needed."""
    configure_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return WorkingTable(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchSpace(ExitStack):
    """Context manager that tracks a job's temporary tables and deletes them on exit."""

    def keep(self, df: DataFrame) -> DataFrame:
        return self.enter_context(materialise(df)).rows


def bounded_sample(df: DataFrame, limit: int, hash_column: Column) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, selected and ordered by ``hash_column``."""
    # Filter first to keep the final merge small, regardless of the number of partitions.
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(hash_to_unit_interval(hash_column) < fraction)
        .orderBy(hash_to_unit_interval(hash_column))
        .limit(limit)
    )


def hash_to_unit_interval(hash_column: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hash_column, 11) / 2.0**53

"""Monotonic probability calibration using exact isotonic regression.

Uses the pool adjacent violators algorithm (PAVA): adjacent margins whose default rates do not
increase are pooled, in any order, until the rates are strictly increasing. Each task pools one
range partition of margins, and the few remaining pools are merged in successively fewer partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.models.base import apply_scalar_kernel
from riskglass.sources.folders import checkpoint
from riskglass.sources.small import collect_small, create_local_dataframe

# Number of partitions merged into one in each round.
FAN_IN = 64
# The steps are broadcast to every task. Their number is roughly the cube root of the row count.
MAX_STEPS = 1_000_000
POOL_SCHEMA = "lowest_margin double, positives bigint, n bigint"
STEP_SCHEMA = (
    "step_no int, lowest_margin double, calibrated_p double, step_requests bigint"
)


def fit_isotonic_steps(scored_df: DataFrame) -> DataFrame:
    """Fit the non-decreasing function of ``margin`` that minimises squared error against ``label``.

    Returns one row per step, numbered from 1 in ascending order. Equal margins share a step.
    """
    pools_df = scored_df.groupBy(F.col("margin").alias("lowest_margin")).agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count("*").alias("n")
    )
    pools_df = _pool_partitions(pools_df.repartitionByRange("lowest_margin"))
    while (n_partitions := pools_df.rdd.getNumPartitions()) > 1:
        pools_df = _pool_partitions(
            pools_df.repartitionByRange(
                math.ceil(n_partitions / FAN_IN), "lowest_margin"
            )
        )
    numbered_pools = enumerate(
        sorted(collect_small(pools_df, MAX_STEPS, "steps")), start=1
    )
    steps = [
        (step_no, margin, positives / n, n)
        for step_no, (margin, positives, n) in numbered_pools
    ]
    return create_local_dataframe(scored_df.sparkSession, steps, STEP_SCHEMA)


def calibrate(scored_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Left-join the last step starting at or below each ``margin``, falling back to the first."""
    lower_bounds = np.sort(
        [row.lowest_margin for row in collect_small(steps_df, MAX_STEPS, "steps")]
    )

    def assign_steps(batch: pa.RecordBatch) -> np.ndarray:
        return np.maximum(
            lower_bounds.searchsorted(batch["margin"].to_numpy(), "right"), 1.0
        )

    step_no = (
        apply_scalar_kernel(assign_steps, ["margin"], "step")
        if len(lower_bounds)
        else F.lit(None)
    )
    binned_df = scored_df.withColumn("step_no", step_no.cast("int"))
    return binned_df.join(
        F.broadcast(steps_df.drop("lowest_margin")), "step_no", "left"
    )


def _pool_partitions(partitioned_df: DataFrame) -> DataFrame:
    return checkpoint(
        partitioned_df.sortWithinPartitions("lowest_margin").mapInArrow(
            _pool_adjacent_violators, POOL_SCHEMA
        )
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    margins = np.empty(0)
    counts = np.empty((2, 0), np.int64)
    for batch in batches:
        margins = np.append(margins, batch["lowest_margin"])
        counts = np.hstack(
            [counts, [batch["positives"].to_numpy(), batch["n"].to_numpy()]]
        )
        while not (
            is_increasing := np.diff(counts[0] / counts[1], prepend=-1) > 0
        ).all():
            margins = margins[is_increasing]
            counts = np.add.reduceat(counts, np.flatnonzero(is_increasing), axis=1)
    yield pa.record_batch([margins, *counts], ["lowest_margin", "positives", "n"])

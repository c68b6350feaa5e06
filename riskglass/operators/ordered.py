"""Skew-resistant window operations for groups of any size.

A plain window processes each group in a single task. Here groups are range-partitioned instead. The
window runs within each partition, and one summary row per partition carries state across partition
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.sources.folders import checkpoint

SLICE = "_slice"
# Groups with more rows than this are worth range-partitioning. Only the largest can skew a shuffle.
LARGE_GROUP_ROWS = 10_000
MAX_LARGE_GROUPS = 10_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<column>`` and a per-group ``total_<column>`` per value column.

    The sort key must be unique within a group. Aggregate duplicate keys first, which also removes
    skew from hot keys.
    """
    partitioned = _range_partition(df, [*by, *order_by]).withColumn(
        "_key", F.struct(*by, SLICE)
    )
    # A group has at most one summary row per partition. The literal handles an empty ``by``.
    group_window = Window.partitionBy(
        F.struct(F.lit(0), *[f"_key.{column}" for column in by])
    )
    prior_window = group_window.orderBy(f"_key.{SLICE}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_key")
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            "_key",
            *[
                F.sum(column).over(prior_window).alias(f"running_{column}")
                for column in value_cols
            ],
            *[
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in value_cols
            ],
        )
    )
    window = (
        Window.partitionBy("_key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{column}": F.zeroifnull(f"running_{column}")
        + F.sum(column).over(window)
        for column in value_cols
    }
    return (
        partitioned.join(offsets, "_key").withColumns(running_cols).drop("_key", SLICE)
    )


def partition_with_overlap(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign range partition ids in ``SLICE`` and copy each partition's last row into the next.

    Within a partition, ``lag`` then returns every row's true predecessor, and null for the copy.
    The sort key must be unique.
    """
    partitioned = _range_partition(df, order_by)
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    next_partition = F.lead(SLICE).over(Window.orderBy(SLICE))
    overlap_rows = (
        partitioned.groupBy(SLICE)
        .agg(last_row.alias("last"))
        .select("last.*", next_partition.alias(SLICE))
        .filter(F.col(SLICE).isNotNull())
    )
    return partitioned.unionByName(overlap_rows)


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the lagged ``columns`` as a ``previous`` struct, dropping the first row of each ``key``.

    Range partitioning costs an extra shuffle, so it is only applied to large groups. The sort key
    must be unique within a group.
    """
    df = checkpoint(df)
    sizes = df.groupBy(key).count().filter(F.col("count") > LARGE_GROUP_ROWS)
    hot_keys = F.broadcast(
        checkpoint(sizes.orderBy(F.desc("count"), key).limit(MAX_LARGE_GROUPS))
    )
    large_groups = partition_with_overlap(
        df.join(hot_keys, key, "semi"), [key, *order_by]
    )
    small_groups = df.join(hot_keys, key, "anti").withColumn(SLICE, F.lit(0))
    window = Window.partitionBy(key, SLICE).orderBy(*order_by)
    # A lagged struct would be built before the shuffle, so each column would be shuffled twice.
    previous = F.struct(
        *[F.lag(column).over(window).alias(column) for column in columns]
    )
    return (
        small_groups.unionByName(large_groups)
        .withColumns(
            {"previous": previous, "_follows": F.lag(SLICE).over(window).isNotNull()}
        )
        .filter("_follows")
        .drop("_follows", SLICE)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep partition ids stable across repeated reads.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )

"""Exact ranks of the values in many columns at once.

Low-cardinality columns get their ranks from a lookup table. For high-cardinality columns such as
amounts, that table would be nearly as large as the input and take several shuffles to build and
join. Those columns are bucketed into ranges instead. Only the ranges are looked up, and one shuffle
ranks the rows within each range.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.operators import joins
from riskglass.operators.ordered import running_totals
from riskglass.operators.quantiles import unpivot_numeric_values
from riskglass.operators.records import SEED
from riskglass.predictors import Predictor

KEY_BYTES = 8
MAX_ROWS_PER_TASK = 1_000_000
# 100 samples per task, matching Spark's sample size for range partitioning.
RANGES_PER_TASK = 10
SAMPLES_PER_RANGE = 10


def with_ranks(df: DataFrame, prefix: str) -> DataFrame:
    """Add a rank column ``<prefix><column>`` for each column. Values must be finite or null.

    Ties get their average rank, and nulls get a null rank.
    """
    row_count = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
    bounds = _sample_range_bounds(df, row_count, num_tasks * RANGES_PER_TASK)
    keys = [f"_range_{name}" if name in bounds else name for name in df.columns]
    unpivoted = unpivot_numeric_values(
        _with_ranges(df, bounds), [Predictor(key, "double") for key in keys]
    )
    counts = unpivoted.groupBy("series", "value").count()
    rank_lookup = running_totals(counts, ["series"], ["value"], ["count"]).select(
        F.get(F.lit(keys), "series").alias("feature"),
        F.col("value").alias("key"),
        (F.col("running_count") - (F.col("count") - 1) / 2).alias("value"),
    )
    ranks = {
        name: F.col(sql.identifier(prefix + key)) for name, key in zip(df.columns, keys)
    }
    with_offsets = df
    for name, col_bounds in bounds.items():
        with_offsets = _with_rank_offset(with_offsets, name, col_bounds, num_tasks)
        ranks[name] += F.col(sql.identifier(f"_offset_{name}"))
    return joins.look_up(
        _with_ranges(with_offsets, bounds), rank_lookup, keys, prefix
    ).select(
        *map(sql.identifier, df.columns),
        *[rank.alias(prefix + name) for name, rank in ranks.items()],
    )


def _sample_range_bounds(
    df: DataFrame, row_count: int, num_ranges: int
) -> dict[str, list[float]]:
    """Return equal-frequency range bounds for columns with too many distinct values to broadcast.

    As in any range partitioning, the bounds are sampled. They only affect where a row is ranked.
    """
    # Bucketing only helps if there are fewer ranges and bounds than distinct values.
    max_entries = max(
        joins.BROADCAST_BYTES / (joins.ROW_OVERHEAD_BYTES + KEY_BYTES), 2 * num_ranges
    )
    if row_count <= max_entries:
        return {}
    is_sampled = F.rand(SEED) < num_ranges * SAMPLES_PER_RANGE / row_count
    agg_exprs = [
        f"struct(approx_count_distinct({value}), collect_list({value}) FILTER (WHERE _drawn))"
        for value in map(_value_sql, df.columns)
    ]
    stats = df.withColumn("_drawn", is_sampled).selectExpr(*agg_exprs).first()
    high_cardinality_samples = {
        name: sorted(sample)
        for name, (cardinality, sample) in zip(df.columns, stats)
        if cardinality > max_entries and sample
    }
    return {
        name: sorted({sample[len(sample) * i // num_ranges] for i in range(num_ranges)})
        for name, sample in high_cardinality_samples.items()
    }


def _with_ranges(df: DataFrame, bounds: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add a monotonic range index ``_range_<column>``. Each bound gets its own range."""
    for name, col_bounds in bounds.items():
        splits = {
            -math.inf,
            *col_bounds,
            *(math.nextafter(bound, math.inf) for bound in col_bounds),
            math.inf,
        }
        bucketizer = Bucketizer(
            splits=sorted(splits), inputCol="_value", outputCol="_bucket"
        )
        df = (
            bucketizer.transform(df.withColumn("_value", F.expr(_value_sql(name))))
            .withColumn(f"_range_{name}", F.col("_bucket").cast("int"))
            .drop("_value", "_bucket")
        )
    return df


def _with_rank_offset(
    df: DataFrame, name: str, bounds: Sequence[float], num_tasks: int
) -> DataFrame:
    """Add ``_offset_<name>``: the value's rank minus the average rank of its range."""
    columns = list(map(sql.identifier, df.columns))
    # Any frequent value is a bound. Its rows tie, so like nulls they can be salted across tasks.
    is_bound_or_null = F.expr(
        f"({_value_sql(name)} IN ({', '.join(map(sql.literal, bounds))})) IS NOT FALSE"
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *columns), num_tasks * RANGES_PER_TASK)
    # At least every other range is a bound, so halve the index to avoid tasks with no ranges.
    range_id = F.shiftright(sql.identifier(f"_range_{name}"), 1)
    window = Window.partitionBy("_group").orderBy(sql.identifier(name))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    below = F.rank().over(window) - 1
    above = F.count("*").over(full_window) - F.count("*").over(window)
    offset = F.when(F.col("_group") < 0, 0.0).otherwise((below - above) / 2)
    return (
        _with_ranges(df, {name: bounds})
        .select(
            *columns,
            F.when(is_bound_or_null, -1 - salt).otherwise(range_id).alias("_group"),
        )
        .repartitionById(num_tasks, "_group")
        .select(*columns, offset.alias(f"_offset_{name}"))
    )


def _value_sql(name: str) -> str:
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    return f"(double({sql.identifier(name)}) + 0D)"

"""Exact quantiles without sorting or shuffling the values.

Spark's exact ``percentile`` collects all distinct values of a group in one buffer. Here values are
only counted into buckets: first on a log scale, then in finer subdivisions of the few buckets that
contain a target rank. Each pass is an aggregation with a bounded result size. A pass narrows a
bucket about 1000x, so two to four passes are typical, and double precision limits it to six.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.predictors import Predictor
from riskglass.session import run_concurrently
from riskglass.sources.folders import WorkingTable
from riskglass.sources.small import create_local_dataframe

DECILES = tuple(Fraction(decile, 10) for decile in range(11))
BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_REFINEMENT = 1024


class Bucket(NamedTuple):
    """The minimum, maximum and count of a contiguous range of sorted values."""

    low: float
    high: float
    n: int


def log_bucket_sql(value: str) -> str:
    """Return SQL for a finite value's monotonic log-scale bucket index, in steps of about 1%."""
    # The offset keeps the log of the smallest double positive, reserving index 0 for zero.
    index_sql = f"floor((log2(abs(double({value}))) + 1100) * {BUCKETS_PER_DOUBLING})"
    return f"if({value} = 0, 0, int(signum({value}) * {index_sql}))"


def unpivot_numeric_values(
    records: DataFrame, predictors: Sequence[Predictor]
) -> DataFrame:
    """Unpivot non-missing values into rows of ``series`` (the predictor index) and ``value``."""
    values_sql = ", ".join(predictor.number_sql for predictor in predictors)
    return records.selectExpr(
        f"posexplode(array({values_sql})) AS (series, value)"
    ).dropna()


def build_value_buckets(
    values: DataFrame, select_to_refine: Callable[[list[Bucket]], Iterable[Bucket]]
) -> dict[int, list[Bucket]]:
    """Build sorted buckets for each of a small number of series.

    Refinement repeats until every bucket returned by ``select_to_refine`` has one distinct value.
    """
    bucketed = values.withColumn("magnitude", F.expr(log_bucket_sql("value")))
    buckets_by_series = _aggregate_buckets(bucketed, "magnitude")
    while to_refine := [
        (series, *bucket)
        for series, buckets in buckets_by_series.items()
        for bucket in set(select_to_refine(buckets))
        if bucket.low < bucket.high
    ]:
        schema = "series int, low double, high double, n bigint"
        ranges = create_local_dataframe(values.sparkSession, to_refine, schema)
        ranges = F.broadcast(
            ranges.withColumn("magnitude", F.expr(log_bucket_sql("low")))
        )
        index_sql = f"floor((value - low) / (high - low) * {BUCKETS_PER_REFINEMENT})"
        in_range = (
            bucketed.join(ranges, ["series", "magnitude"])
            .filter("value BETWEEN low AND high")
            .withColumn(
                "place",
                F.expr(f"if(n <= {BUCKETS_PER_REFINEMENT}, value, {index_sql})"),
            )
        )
        refined, replaced = _aggregate_buckets(in_range, "low", "place"), set(to_refine)
        for series, buckets in buckets_by_series.items():
            unchanged = [
                bucket for bucket in buckets if (series, *bucket) not in replaced
            ]
            buckets_by_series[series] = sorted(unchanged + refined.get(series, []))
    return buckets_by_series


def find_buckets_at_ranks(
    buckets: Sequence[Bucket], ranks: Iterable[int]
) -> list[Bucket]:
    """Return the bucket containing each 0-based rank."""
    cumulative_counts = list(itertools.accumulate(bucket.n for bucket in buckets))
    return [buckets[bisect_right(cumulative_counts, rank)] for rank in ranks]


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[Fraction]
) -> dict[int, list[float]]:
    """Compute linearly interpolated quantiles of the finite ``value`` column per ``series``."""

    def get_ranks(buckets: list[Bucket]) -> list[Fraction]:
        max_rank = sum(bucket.n for bucket in buckets) - 1
        return [max_rank * probability for probability in probabilities]

    def find_bounds(buckets: list[Bucket]) -> tuple[list[Bucket], list[Bucket]]:
        ranks = get_ranks(buckets)
        return find_buckets_at_ranks(
            buckets, map(math.floor, ranks)
        ), find_buckets_at_ranks(buckets, map(math.ceil, ranks))

    def interpolate(buckets: list[Bucket]) -> list[float]:
        return [
            float((1 - rank % 1) * Fraction(lower.low) + rank % 1 * Fraction(upper.low))
            for rank, lower, upper in zip(get_ranks(buckets), *find_bounds(buckets))
        ]

    buckets_by_series = build_value_buckets(
        values, lambda buckets: itertools.chain(*find_bounds(buckets))
    )
    return {
        series: interpolate(buckets) for series, buckets in buckets_by_series.items()
    }


def deciles(
    records: DataFrame, predictors: Sequence[Predictor], distinct: bool = False
) -> dict[str, list[float]]:
    """Return each predictor's 11 exact deciles of all or distinct values, or [] if it has none."""
    if not predictors:
        return {}
    values = unpivot_numeric_values(records, predictors)
    if distinct:
        with WorkingTable(values.distinct()) as materialised:
            quantiles = exact_quantiles(materialised.rows, DECILES)
    else:
        quantiles = exact_quantiles(values, DECILES)
    return {
        predictor.name: quantiles.get(index, [])
        for index, predictor in enumerate(predictors)
    }


def decile_table(records: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Return 11 rows per predictor, with the exact deciles of all values and of distinct values."""
    jobs = [
        partial(deciles, records, predictors, distinct) for distinct in (False, True)
    ]
    all_deciles, distinct_deciles = run_concurrently(records.sparkSession, jobs)
    rows = [
        (name, *row)
        for name in all_deciles
        for row in itertools.zip_longest(
            range(len(DECILES)), all_deciles[name], distinct_deciles[name]
        )
    ]
    schema = "feature string, decile int, num_value double, distinct_value double"
    return create_local_dataframe(records.sparkSession, rows, schema)


def approximate_decile_table(
    records: DataFrame, predictors: Sequence[Predictor], rank_error: float = 0.001
) -> DataFrame:
    """Estimate deciles in one pass using mergeable sketches. The count, min and max are exact."""
    probabilities = sql.array(map(float, DECILES[1:-1]), "double")
    # Request half the allowed error to leave headroom for merging many sketches.
    accuracy = math.ceil(2 / rank_error)
    sketches = [
        f"""named_struct(
            'feature', {sql.literal(p.name)}, 'n', count({p.column_sql}),
            'low', min({p.column_sql}), 'high', max({p.column_sql}),
            'middle', percentile_approx({p.column_sql}, {probabilities}, {accuracy}))"""
        for p in predictors
    ]
    return (
        records.selectExpr(*[f"{p.number_sql} AS {p.column_sql}" for p in predictors])
        .selectExpr(f"inline(array({', '.join(sketches)}))")
        .selectExpr("*", "explode(sequence(0, 10)) AS decile")
        .selectExpr(
            "feature",
            "decile",
            "n",
            "get(concat(array(low), middle, array(high)), decile) AS num_value",
        )
    )


def _aggregate_buckets(values: DataFrame, *keys: str) -> dict[int, list[Bucket]]:
    stats = values.groupBy("series", *keys).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    buckets_by_series: dict[int, list[Bucket]] = {}
    for series, *fields in sorted(
        zip(*stats.drop(*keys).toArrow().to_pydict().values())
    ):
        buckets_by_series.setdefault(series, []).append(Bucket(*fields))
    return buckets_by_series

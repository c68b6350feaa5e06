"""Partial dependence and individual conditional expectation (ICE).

Models score a record at many grid values at once, so records are never replicated per grid point,
and a record's whole curve is available in one row without a shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions.columns import squared, uniform_hash
from riskglass.models.base import Model, FeatureOverrides, margins_to_probabilities
from riskglass.operators.grids import POINT_COLUMNS, Grid, expand_over_grid
from riskglass.operators.records import SEED, get_first_records
from riskglass.operators.scoring import compute_per_model
from riskglass.sources.folders import checkpoint
from riskglass.sources.small import create_local_dataframe

RESPONSE_COLUMNS = ("mean_response", "stddev_response", "n")
# Maximum number of (record, setting) pairs that a task scores at a time.
SWEEP_CELLS = 2**21


def mean_responses(
    records: DataFrame,
    models: Mapping[str, Model],
    settings: Sequence[FeatureOverrides],
) -> DataFrame:
    """Compute ``RESPONSE_COLUMNS`` and ``mean_margin`` per ``model`` and ``setting``.

    Each task pre-aggregates its records, so only one row per task, model and setting is shuffled.
    """
    kernels = {name: model.sweep_kernel(settings) for name, model in models.items()}
    features = dict.fromkeys(
        feature for model in models.values() for feature in model.features
    )
    chunk_size = max(1, SWEEP_CELLS // max(1, len(settings)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = {name: _RunningMoments() for name in kernels}
        for batch in batches:
            for start, name in itertools.product(
                range(0, len(batch), chunk_size), kernels
            ):
                moments[name].add(kernels[name](batch.slice(start, chunk_size)))
        yield from (stats.to_batch(name) for name, stats in moments.items() if stats.n)

    partials = records.select(*features).mapInArrow(
        aggregate_partition, _RunningMoments.SCHEMA
    )
    window = Window.partitionBy("model", "setting")
    partial_n, n = F.col("n"), F.sum("n")
    overall_mean = F.sum(partial_n * F.col("mean")).over(window) / F.sum(
        partial_n
    ).over(window)
    sum_squares = F.sum(
        F.col("deviation") + partial_n * squared(F.col("mean") - F.col("overall"))
    )
    return (
        partials.withColumn("overall", overall_mean)
        .groupBy("model", "setting")
        .agg(
            F.first("overall").alias("mean_response"),
            F.sqrt(F.try_divide(sum_squares, n - 1)).alias("stddev_response"),
            n.alias("n"),
            (F.sum("margin") / n).alias("mean_margin"),
        )
    )


def partial_dependence(
    records: DataFrame, models: Mapping[str, Model], grid: Grid
) -> DataFrame:
    """Compute each model's mean prediction with one predictor set to each of its grid points."""
    settings, points = grid.settings(models.values())
    responses = mean_responses(records, models, settings)
    curves = grid.fan_out(responses, points, ["setting"])
    return curves.select("model", *POINT_COLUMNS, *RESPONSE_COLUMNS)


def sample_for_error_bound(
    records: DataFrame,
    key: str,
    grid: Grid,
    error: float,
    alpha: float = 1e-4,
    seed: int = SEED,
) -> DataFrame:
    """Sample keys deterministically, keeping partial dependence within ``error`` at every point.

    The sample size comes from Hoeffding's inequality and does not grow with the table. ``alpha``
    bounds the probability that any point exceeds ``error``. Rows that share a key are kept or
    dropped together.
    """
    sample_size = math.log(2 * max(1, grid.points.count()) / alpha) / (2 * error**2)
    num_keys = records.select(F.approx_count_distinct(key)).first()[0]
    # Oversample by 20% to allow for the approximate count and random variation in sample size.
    return records.filter(
        uniform_hash(key, seed) < 1.2 * sample_size / max(1, num_keys)
    )


def ice_curves(
    records: DataFrame,
    models: Mapping[str, Model],
    grid: Grid,
    keep_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Compute each record's ``response`` per model and grid point. Supports streaming input."""
    settings, points = grid.settings(models.values())
    responses = compute_per_model(
        records, models, "curve", lambda m: m.responses(settings)
    ).select(
        "model", *keep_cols, F.posexplode_outer("curve").alias("setting", "response")
    )
    curves = grid.fan_out(responses, points, ["setting"])
    return curves.select("model", *keep_cols, *POINT_COLUMNS, "response")


def ice_curves_from_scorer(
    records: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    grid: Grid,
    keep_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Compute ICE curves for any function that adds a ``p1`` column, such as an MLlib pipeline."""
    scored = scorer(expand_over_grid(records, grid))
    return scored.select(*keep_cols, *POINT_COLUMNS, F.col("p1").alias("response"))


def average_curves(
    curves: DataFrame, by: Sequence[Column | str] = POINT_COLUMNS
) -> DataFrame:
    """Aggregate ICE curves into partial dependence."""
    return curves.groupBy(*by).agg(
        F.avg("response").alias("mean_response"),
        F.stddev_samp("response").alias("stddev_response"),
        F.count("*").alias("n"),
    )


def curve_report(
    records: DataFrame, models: Mapping[str, Model], grid: Grid
) -> DataFrame:
    """Return partial dependence joined with the first record's ICE curve as ``ice_response``."""
    first_record_curves = ice_curves(
        checkpoint(get_first_records(records)), models, grid
    )
    join_keys = ["model", "feature", "grid_pos"]
    return partial_dependence(records, models, grid).join(
        first_record_curves.select(*join_keys, F.col("response").alias("ice_response")),
        join_keys,
    )


def two_way_dependence(records: DataFrame, model: Model, grid: Grid) -> DataFrame:
    """Compute the mean prediction for every pair of points in a two-predictor grid.

    ``interaction`` is the part of the mean margin not explained by the two additive main effects.
    """
    pairs = list(itertools.product(*grid.stops([model]).values()))
    pairs_df = create_local_dataframe(
        records.sparkSession,
        [
            (i, a.number, b.number, a.points * b.points)
            for i, (a, b) in enumerate(pairs)
        ],
        "setting int, first int, second int, weight bigint",
    )
    settings = [{**a.setting, **b.setting} for a, b in pairs]
    surface = pairs_df.join(
        mean_responses(records, {"model": model}, settings), "setting"
    )

    def average_margin(*partition_cols: str) -> Column:
        window = Window.partitionBy("model", *partition_cols)
        weight = F.col("weight")
        return F.sum(weight * F.col("mean_margin")).over(window) / F.sum(weight).over(
            window
        )

    additive = average_margin("first") + average_margin("second") - average_margin()
    interaction = F.col("mean_margin") - additive
    surface = surface.repartition("model").withColumn("interaction", interaction)
    _, points = grid.settings([model])
    for axis, p in zip(("first", "second"), grid.predictors, strict=True):
        value_sql = (
            f"CAST(cat_value AS {p.data_type})" if p.categorical else "num_value"
        )
        axis_points = points.filter(F.col("feature") == p.name).selectExpr(
            f"setting AS {axis}",
            f"grid_pos AS {axis}_pos",
            f"{value_sql} AS {p.column_sql}",
        )
        surface = grid.fan_out(surface, axis_points, [axis])
    axis_cols = "first_pos", "second_pos", *(p.column_sql for p in grid.predictors)
    return surface.select(*axis_cols, "mean_response", "mean_margin", "interaction")


class _RunningMoments:
    """Numerically stable running mean and sum of squared deviations of p1, per setting."""

    SCHEMA = "model string, setting int, n bigint, mean double, deviation double, margin double"

    def __init__(self):
        self.n = 0
        self.mean = 0.0
        self.deviation = 0.0
        self.margin = 0.0

    def add(self, margins: np.ndarray) -> None:
        p1 = margins_to_probabilities(margins)
        batch_size, mean = len(p1), p1.mean(axis=0)
        delta = mean - self.mean
        weight = batch_size / (self.n + batch_size)
        self.deviation += (
            np.square(p1 - mean).sum(axis=0) + np.square(delta) * self.n * weight
        )
        self.mean += delta * weight
        self.margin += margins.sum(axis=0)
        self.n += batch_size

    def to_batch(self, model_name: str) -> pa.RecordBatch:
        num_settings = len(self.mean)
        return pa.record_batch(
            {
                "model": pa.repeat(model_name, num_settings),
                "setting": np.arange(num_settings, dtype=np.int32),
                "n": np.full(num_settings, self.n),
                "mean": self.mean,
                "deviation": self.deviation,
                "margin": self.margin,
            }
        )

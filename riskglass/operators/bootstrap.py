"""Poisson bootstrap confidence intervals for the AUC of two models and for their difference.

Each resample derives record weights from a hash, so both models use the same sample and task
retries are deterministic. Records are sorted once by each model's exact margin. Each task counts
the concordant pairs in its partition for all resamples, and the partial aggregates (one row per
model, partition and resample) are then merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskglass.models.base import Model
from riskglass.operators.records import SEED
from riskglass.sources.small import create_local_dataframe

DIFFERENCE = "difference"
# Each draw selects one of 2 ** DRAW_BITS equally likely quantiles of its distribution.
DRAW_BITS = 12
# Groups of at least this many identical records use a normal approximation for their total weight.
LARGE_GROUP_THRESHOLD = 32
# Number of (record, resample) weights that a task generates at a time.
WEIGHTS_PER_BATCH = 2**17
SLICE_SCHEMA = "model int, slice int, resample int, positives double, negatives double, pairs double"


def bootstrap_auc_intervals(
    df: DataFrame,
    models: Mapping[str, Model],
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute two models' exact AUCs on labelled data and their difference, with intervals."""
    model_a, model_b = models.values()
    grouped_df = (
        df.select("label", model_a.margin().alias("a"), model_b.margin().alias("b"))
        .groupBy("label", "a", "b")
        .agg(F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64(F.lit(seed), "label", "a", "b"))
    )
    # Sort half of each negative's weight before tied positives and half after, so ties count 0.5.
    sort_cols = ["model", "margin", "side", "key"]
    sorted_df = (
        grouped_df.selectExpr("*", "posexplode(array(a, b)) AS (model, margin)")
        .selectExpr("*", "explode(if(label = 1, array(0), array(-1, 1))) AS side")
        .select(*sort_cols, "copies")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    partials_df = sorted_df.mapInArrow(
        lambda batches: _count_concordant_pairs(batches, num_resamples), SLICE_SCHEMA
    )
    is_resampled = F.col("resample") > 0
    tail_prob = (1 - confidence) / 2
    resampled_value = F.when(is_resampled, F.col("value"))
    intervals_df = (
        _compute_resample_metrics(partials_df)
        .groupBy("place")
        .agg(
            F.max(F.when(~is_resampled, F.col("n"))).cast("long").alias("n"),
            F.max(F.when(~is_resampled, F.col("value"))).alias("estimate"),
            F.round(F.stddev_samp(resampled_value), 12).alias("std_error"),
            F.percentile(resampled_value, tail_prob).alias("low"),
            F.percentile(resampled_value, 1 - tail_prob).alias("high"),
        )
    )
    measures = enumerate([*models, DIFFERENCE])
    measures_df = create_local_dataframe(
        df.sparkSession, measures, "place int, measure string"
    )
    return (
        measures_df.join(intervals_df, "place", "left").drop("place").fillna({"n": 0})
    )


def _compute_resample_metrics(partials_df: DataFrame) -> DataFrame:
    """Return each resample's size, with one ``value`` row per AUC and one for their difference."""
    running_window = Window.partitionBy("resample", "model").orderBy("slice")
    preceding_negatives = F.sum("negatives").over(running_window) - F.col("negatives")
    auc = F.expr(
        "try_divide(sum(pairs + positives * below), sum(positives) * sum(negatives))"
    )
    auc_a, auc_b = (F.max(F.when(F.col("model") == i, F.col("auc"))) for i in (0, 1))
    return (
        partials_df.repartition("resample")
        .withColumn("below", preceding_negatives)
        .groupBy("resample", "model")
        .agg(F.expr("sum(positives + negatives) AS n"), auc.alias("auc"))
        .groupBy("resample")
        .agg(
            F.max("n").alias("n"), F.array(auc_a, auc_b, auc_a - auc_b).alias("values")
        )
        .selectExpr("resample", "n", "posexplode(values) AS (place, value)")
    )


def _count_concordant_pairs(
    batches: Iterator[pa.RecordBatch], num_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted counts of positives, negatives and concordant pairs in a sorted partition."""
    draw_weights = _BootstrapWeights(num_resamples)
    chunk_size = max(1, WEIGHTS_PER_BATCH // num_resamples)
    totals_by_model = defaultdict(lambda: np.zeros((3, num_resamples + 1)))
    for batch in batches:
        for model in batch["model"].unique():
            rows = batch.filter(pc.equal(batch["model"], model))
            keys, counts, sides = (
                rows[name].to_numpy() for name in ("key", "copies", "side")
            )
            positives, negatives, pairs = totals_by_model[model.as_py()]
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                weights = draw_weights(keys[chunk], counts[chunk])
                is_positive = sides[chunk] == 0
                pos_weights = weights[is_positive]
                weights[is_positive] = 0
                neg_cumsum = weights.cumsum(axis=0)
                pairs += (pos_weights * (negatives + neg_cumsum[is_positive] / 2)).sum(
                    axis=0
                )
                positives += pos_weights.sum(axis=0)
                negatives += neg_cumsum[-1] / 2
    resample_ids = np.arange(num_resamples + 1, dtype=np.int32)
    for model, totals in totals_by_model.items():
        id_cols = [
            np.full_like(resample_ids, i)
            for i in (model, TaskContext.get().partitionId())
        ]
        yield pa.record_batch(
            [*id_cols, resample_ids, *totals], SLICE_SCHEMA.split()[::2]
        )


class _BootstrapWeights:
    """Generates resample weights for groups of identical records. Resample 0 is the original data."""

    def __init__(self, num_resamples: int):
        probs = (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
        pmfs = [
            [
                math.exp(-mean) * (mean**k / math.factorial(k))
                for k in range(3 * LARGE_GROUP_THRESHOLD)
            ]
            for mean in range(LARGE_GROUP_THRESHOLD)
        ]
        self._poisson = np.array(
            [np.cumsum(pmf).searchsorted(probs) for pmf in pmfs], float
        )
        self._normal = np.array([NormalDist().inv_cdf(prob) for prob in probs])
        self._salts = np.arange(num_resamples + 1, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )

    def __call__(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # Apply the SplitMix64 mixing steps.
        x = keys.view(np.uint64)[:, None] + self._salts
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        draws = (x >> np.uint64(64 - DRAW_BITS)).view(np.int64)
        is_large = counts >= LARGE_GROUP_THRESHOLD
        weights = self._poisson.take(
            draws + (np.where(is_large, 0, counts) << DRAW_BITS)[:, None]
        )
        sizes = counts[is_large, None]
        weights[is_large] = np.rint(
            sizes + np.sqrt(sizes) * self._normal[draws[is_large]]
        )
        weights[:, 0] = counts
        return weights

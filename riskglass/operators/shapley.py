"""Compute, validate and summarise per-record Shapley contributions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import EPSILON, row_sum, fraction_where, sigmoid
from riskglass.models.base import Model, apply_array_kernel, margins_to_probabilities
from riskglass.models.trees import TreeModel
from riskglass.operators.grids import Grid, point_histogram
from riskglass.operators.records import SEED
from riskglass.operators.scoring import compute_per_model
from riskglass.sources.folders import checkpoint
from riskglass.sources.small import create_local_dataframe

ADDITIVITY_TOLERANCE = 1e-9
PREFIX = "contrib_"
SWEEP_WIDTH = 200
EVALUATIONS_PER_TASK = 2**28


def explain(records: DataFrame, model: Model) -> DataFrame:
    """Add ``contributions``, an array in the order of the model's predictors."""
    return records.withColumn("contributions", model.contributions())


def contribution_table(
    explained_df: DataFrame, model: Model, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Expand contributions into ``contrib_<predictor>``, with ``bias``, ``p1`` and ``rebuilt_p1``.

    The job fails on any row whose contributions do not reconstruct the model's prediction.
    """
    columns = [PREFIX + feature for feature in model.features]
    rebuilt_p1 = sigmoid(row_sum(["bias", *columns]))
    mismatch_error = F.raise_error(
        F.format_string("contributions do not rebuild p1 = %s", "p1")
    )
    is_additive = F.abs(rebuilt_p1 - F.col("p1")) <= ADDITIVITY_TOLERANCE
    validated_p1 = F.when(is_additive, rebuilt_p1).otherwise(mismatch_error)
    return (
        explained_df.withColumn("p1", model.p1())
        .selectExpr(
            *keep,
            *[
                f"contributions[{i}] AS {sql.identifier(name)}"
                for i, name in enumerate(columns)
            ],
            f"{sql.literal(model.bias)} AS bias",
            "p1",
        )
        .withColumn("rebuilt_p1", validated_p1)
    )


def additivity_audit(records: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Measure how closely summed contributions reconstruct each model's predictions."""

    def build_audit_struct(model: Model) -> Column:
        return F.struct(
            model.contributions().alias("contributions"),
            F.lit(model.bias).alias("bias"),
            model.p1().alias("p1"),
        )

    rebuilt_p1 = sigmoid(F.aggregate("contributions", "bias", lambda acc, x: acc + x))
    total_effect = F.aggregate(
        "contributions", F.lit(0.0), lambda acc, x: acc + F.abs(x)
    )
    abs_diff = F.abs(F.col("rebuilt") - F.col("p1"))
    metrics_df = (
        compute_per_model(records, models, "audit", build_audit_struct)
        .select("model", "audit.*")
        .select(
            "model", "p1", rebuilt_p1.alias("rebuilt"), total_effect.alias("effect")
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("n"),
            F.avg("p1").alias("mean_p1"),
            F.avg("rebuilt").alias("mean_rebuilt"),
            F.avg("effect").alias("mean_total_effect"),
            F.max(abs_diff).alias("max_abs_diff"),
            F.count_if(abs_diff > ADDITIVITY_TOLERANCE).alias("failures"),
        )
    )
    biases = [(name, model.bias) for name, model in models.items()]
    return (
        create_local_dataframe(
            records.sparkSession, biases, "model string, bias double"
        )
        .join(metrics_df, "model", "left")
        .fillna(0, ["n", "failures"])
        .select("model", "n", "bias", *metrics_df.columns[2:])
    )


def contribution_summary(records: DataFrame, model: Model) -> DataFrame:
    """Return mean absolute contribution, mean contribution and positive share per ``feature``."""
    contribution = F.col("contribution")
    summary_df = (
        records.select(
            F.posexplode(model.contributions()).alias("place", "contribution")
        )
        .groupBy("place")
        .agg(
            F.avg(F.abs(contribution)).alias("mean_abs"),
            F.avg(contribution).alias("mean_contribution"),
            fraction_where(contribution > EPSILON).alias("positive_share"),
        )
    )
    feature_rows = enumerate(model.features)
    features_df = create_local_dataframe(
        records.sparkSession, feature_rows, "place int, feature string"
    )
    return features_df.join(summary_df, "place", "left").drop("place")


def interaction_summary(records: DataFrame, model: TreeModel) -> DataFrame:
    """Return the mean and max absolute Shapley interaction index (log-odds) per predictor pair."""
    summary_df = (
        records.select(F.posexplode(model.interactions()).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.avg(F.abs("value")).alias("mean_abs"),
            F.max(F.abs("value")).alias("max_abs"),
        )
    )
    pairs = [(i, *pair) for i, pair in enumerate(model.pairs)]
    schema = "place int, feature_a string, feature_b string"
    return (
        create_local_dataframe(records.sparkSession, pairs, schema)
        .join(summary_df, "place")
        .drop("place")
    )


def dependence(records: DataFrame, model: Model, grid: Grid) -> DataFrame:
    """Return the mean, min and max contribution per predictor and grid point.

    Numeric values are rounded down to the nearest grid point, or assigned position -1 if missing.
    """
    indices_sql = sql.array(
        (model.features.index(p.name) for p in grid.predictors), "int"
    )
    contribution = F.expr(f"contributions[{indices_sql}[place]]")
    return point_histogram(
        explain(records, model),
        grid,
        F.avg(contribution).alias("mean_contribution"),
        F.min(contribution).alias("min_contribution"),
        F.max(contribution).alias("max_contribution"),
        keep_empty=False,
    )


def sample_ensemble_contributions(
    records: DataFrame, models: Sequence[Model], orders: int = 128, seed: int = SEED
) -> DataFrame:
    """Estimate Shapley values of the models' mean probability by permutation sampling.

    Predictors outside a coalition are treated as missing. Each permutation is paired with its
    reverse (antithetic sampling), which makes pairwise interactions exact. Every permutation runs
    from the empty to the full coalition, so a record's contributions sum to ``blend_p - base_p``.
    """
    predictors = models[0].predictors
    features = models[0].features
    coalitions, weights = _coalition_weights(features, orders, seed)
    overrides = [dict.fromkeys(set(features) - coalition) for coalition in coalitions]
    sweeps = [
        (model.sweep_kernel(overrides[chunk]), weights[chunk] / len(models))
        for model in models
        for chunk in (
            slice(i, i + SWEEP_WIDTH) for i in range(0, len(overrides), SWEEP_WIDTH)
        )
    ]

    def estimate_contributions(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            margins_to_probabilities(sweep(batch)) @ weight for sweep, weight in sweeps
        )

    unpivot_sql = sql.rows(
        {
            "feature": sql.literal(p.name),
            "contribution": f"if({p.missing_sql}, 0D, sums[{i}])",
        }
        for i, p in enumerate(predictors)
    )
    probability_exprs = (
        "element_at(sums, -1) AS blend_p",
        "element_at(sums, -2) AS base_p",
    )
    # Repartition evenly first: the per-record computation costs far more than the shuffle.
    records = checkpoint(records.select("id", *features))
    min_partitions = math.ceil(records.count() * len(overrides) / EVALUATIONS_PER_TASK)
    num_partitions = max(
        min_partitions, records.sparkSession.sparkContext.defaultParallelism
    )
    return (
        records.repartition(num_partitions, "id")
        .withColumn(
            "sums",
            apply_array_kernel(
                estimate_contributions, features, "sampled_contributions"
            ),
        )
        .selectExpr("id", *probability_exprs, unpivot_sql)
        .select("id", "feature", "blend_p", "base_p", "contribution")
    )


def _coalition_weights(
    features: Sequence[str], orders: int, seed: int
) -> tuple[list[frozenset], np.ndarray]:
    """Return sampled coalitions and the weight matrix to apply to their predictions.

    The matrix has one row per coalition. Its columns produce each predictor's contribution,
    followed by the predictions for the empty and full coalitions.
    """
    rng = random.Random(seed)
    permutations = [
        rng.sample(features, len(features)) for _ in range(max(1, orders // 2))
    ]
    permutations += [order[::-1] for order in permutations]
    weights = defaultdict(lambda: np.zeros(len(features) + 2))
    weights[frozenset()][-2] = weights[frozenset(features)][-1] = 1
    for order in permutations:
        for i, feature in enumerate(order):
            weights[frozenset(order[:i])][features.index(feature)] -= 1 / len(
                permutations
            )
            weights[frozenset(order[: i + 1])][features.index(feature)] += 1 / len(
                permutations
            )
    return list(weights), np.array(list(weights.values()))

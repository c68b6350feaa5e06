"""Compare decisions across demographic groups and between models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import is_declined, fraction_where
from riskglass.models.base import Model
from riskglass.operators.scoring import score_models_wide
from riskglass.sources.folders import checkpoint


def group_fairness(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute approval and error rates per ``model`` and group.

    ``impact_ratio`` is the approval rate relative to that of the attribute's largest group.
    Rows without a ``label`` count towards approval rates but not towards error rates.
    """
    unpivot_sql = sql.rows(
        {"attribute": sql.literal(name), "group_code": sql.identifier(name)}
        for name in attributes
    )
    declined, label = is_declined(), F.col("label")
    group_rates = checkpoint(
        scored.selectExpr("model", "label", "p1", unpivot_sql)
        .groupBy("model", "attribute", "group_code")
        .agg(
            F.count("*").alias("n"),
            fraction_where(~declined).alias("approval_rate"),
            fraction_where(F.when(label == 0, declined)).alias("false_positive_rate"),
            fraction_where(F.when(label == 1, ~declined)).alias("false_negative_rate"),
        )
    )
    largest_first = F.struct(-F.col("n"), F.col("group_code").isNull(), "group_code")
    reference_rates = group_rates.groupBy("model", "attribute").agg(
        F.min_by("approval_rate", largest_first).alias("usual_rate")
    )
    return group_rates.join(reference_rates, ["model", "attribute"]).select(
        *("model", "attribute", "group_code", "n", "approval_rate"),
        F.try_divide("approval_rate", "usual_rate").alias("impact_ratio"),
        *("false_positive_rate", "false_negative_rate"),
    )


def swap_sets(
    records: DataFrame, models: Mapping[str, Model], segment: Column
) -> DataFrame:
    """Count records and known defaults per segment and combination of the models' decisions."""
    decisions = [
        is_declined(f"{name}_p1").cast("int").alias(f"{name}_predict")
        for name in models
    ]
    return (
        score_models_wide(records, models)
        .groupBy(segment, *decisions)
        .agg(
            F.count("*").alias("n"),
            F.count("label").alias("n_labelled"),
            F.count_if(F.col("label") == 1).alias("positives"),
            *[F.avg(f"{name}_p1").alias(f"mean_{name}_p1") for name in models],
        )
    )

"""Score records with fitted models. All transformations are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import CUTOFF, is_declined, sigmoid
from riskglass.models.base import Model


def score(records: DataFrame, model: Model) -> DataFrame:
    """Add ``margin`` (log-odds of default) and ``p1`` (probability of default)."""
    return records.withColumn("margin", model.margin()).withColumn(
        "p1", sigmoid("margin")
    )


def score_models_long(records: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per record and ``model`` with ``margin`` and ``p1``, using a single scan."""
    margins_df = compute_per_model(
        records, models, "margin", lambda model: model.margin()
    )
    return margins_df.withColumn("p1", sigmoid("margin"))


def score_models_wide(records: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a column ``<name>_p1`` for each model."""
    return records.withColumns(
        {f"{name}_p1": model.p1() for name, model in models.items()}
    )


def compute_per_model(
    records: DataFrame,
    models: Mapping[str, Model],
    name: str,
    compute: Callable[[Model], Column],
) -> DataFrame:
    """Return one row per record and ``model``, with ``compute(model)`` in column ``name``."""
    columns = {
        f"_{name}_{i}": compute(model) for i, model in enumerate(models.values())
    }
    unpivot_sql = sql.rows(
        {"model": sql.literal(model), name: column}
        for model, column in zip(models, columns)
    )
    return records.withColumns(columns).selectExpr("*", unpivot_sql).drop(*columns)


def with_prediction(scored_df: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Add ``predict`` (1 at or above the cutoff) and ``p0`` (probability of no default)."""
    return scored_df.withColumns(
        {"predict": is_declined("p1", cutoff).cast("int"), "p0": 1 - F.col("p1")}
    )

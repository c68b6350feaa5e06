"""Accumulated local effects (Apley and Zhu, 2020).

Partial dependence scores every record at every grid value, which creates impossible records when
predictors are correlated. ALE uses only the two grid points on either side of a record's value.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.models.base import Model
from riskglass.operators.grids import Grid
from riskglass.operators.histograms import bin_index_sql, with_bin_codes
from riskglass.operators.scoring import compute_per_model
from riskglass.predictors import names, numeric
from riskglass.sources.small import create_local_dataframe


def accumulated_local_effects(
    records: DataFrame, models: Mapping[str, Model], grid: Grid
) -> DataFrame:
    """Compute ALE curves for the grid's numeric predictors, with one row per model and grid point.

    ``n`` counts the records in the bin that ends at the point, and ``local_effect`` is their mean
    change in p1 across it. ``effect`` is the cumulative sum, centred to average 0 over the records.
    """
    predictors = numeric(grid.predictors)
    spans = grid.spans()
    settings, _ = grid.settings(models.values())
    # Bins are indexed by their upper grid point. A predictor with a single point has no bins.
    bins = {
        p.name: (
            f"{bin_index_sql(p, grid.values(p.name)[1:-1])} + 1"
            if spans[p.name][1:]
            else "NULL"
        )
        for p in predictors
    }
    upper = f"{sql.array((spans[p.name].start for p in predictors), 'int')}[place] + grid_pos"
    binned = with_bin_codes(records, predictors, bins)
    local_effects = (
        compute_per_model(binned, models, "p1", lambda model: model.responses(settings))
        .selectExpr(
            "model", "p1", "posexplode(CAST(_codes AS array<int>)) AS (place, grid_pos)"
        )
        .dropna(subset="grid_pos")
        .groupBy("model", "place", "grid_pos")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"avg(p1[{upper}] - p1[{upper} - 1]) AS local_effect"),
        )
        .withColumn("feature", F.get(F.lit(names(predictors)), "place"))
        .drop("place")
    )
    points = [
        (model, p.name, grid_pos, float(value))
        for model, p in itertools.product(models, predictors)
        for grid_pos, value in enumerate(grid.values(p.name))
    ]
    schema = "model string, feature string, grid_pos int, num_value double"
    window = Window.partitionBy("model", "feature")
    weighted_mid = F.expr("n * (effect - local_effect / 2)")
    mean = F.zeroifnull(
        F.try_divide(F.sum(weighted_mid).over(window), F.sum("n").over(window))
    )
    return (
        create_local_dataframe(records.sparkSession, points, schema)
        .join(local_effects, ["model", "feature", "grid_pos"], "left")
        .fillna({"n": 0})
        .withColumn(
            "effect",
            F.zeroifnull(F.sum("local_effect").over(window.orderBy("grid_pos"))),
        )
        .withColumn("effect", F.col("effect") - mean)
    )

"""Find data slices, defined by one or two predictors, on which a model is miscalibrated."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import squared
from riskglass.operators.histograms import bin_index_sql
from riskglass.operators.ordered import running_totals
from riskglass.operators.quantiles import deciles
from riskglass.predictors import Predictor, names, numeric
from riskglass.sources.folders import checkpoint

# Slices whose errors differ by no more than this share a rank.
RANK_TOLERANCE = 1e-9


def compute_error_slices(
    scored_df: DataFrame, predictors: Sequence[Predictor], min_size: int = 30
) -> DataFrame:
    """Compare observed and expected defaults per slice of at least ``min_size`` labelled records.

    A slice groups records by the bins of one or two predictors. Categorical values are binned by
    level, numeric values by decile, and missing values go in a null bin. ``z`` is observed minus
    expected defaults in standard deviations, and ``rank`` orders slices by descending ``abs(z)``.
    """
    predictors = sorted(predictors, key=lambda predictor: predictor.name)
    records = checkpoint(scored_df.select("label", "p1", *names(predictors)))
    edges = deciles(records, numeric(predictors))

    def build_bin_sql(p: Predictor) -> str:
        if p.categorical:
            return p.level_sql
        return f"if({p.missing_sql}, NULL, string({bin_index_sql(p, edges[p.name][1:-1])}))"

    # The extra index is a sentinel for "no second predictor", giving single-predictor slices.
    pairs = itertools.combinations(range(len(predictors) + 1), 2)
    p1 = F.col("p1")
    label = F.col("label")
    features = sql.array(names(predictors), "string")
    z_score = F.try_divide(F.sum(label) - F.sum(p1), F.sqrt(F.sum(p1 * (1 - p1))))
    slices_df = (
        records.selectExpr(
            "label", "p1", f"array({', '.join(map(build_bin_sql, predictors))}) AS bins"
        )
        .selectExpr("*", sql.rows({"a": str(a), "b": str(b)} for a, b in pairs))
        .groupBy("a", F.expr("bins[a] AS bin_a"), "b", F.expr("get(bins, b) AS bin_b"))
        .agg(
            F.count("*").alias("n"),
            F.sum(label).alias("positives"),
            F.sum(p1).alias("expected"),
            F.avg(squared(p1 - label)).alias("mse"),
            F.zeroifnull(z_score).alias("z"),
        )
        .filter(F.col("n") >= min_size)
        .withColumns({side: F.expr(f"get({features}, {side})") for side in "ab"})
        .withColumnsRenamed({side: f"feature_{side}" for side in "ab"})
    )
    return _with_rank(checkpoint(slices_df), F.abs("z"))


def _with_rank(df: DataFrame, metric: Column) -> DataFrame:
    """Add ``rank``: 1 + the number of rows whose metric is higher by over ``RANK_TOLERANCE``."""
    df = df.withColumns({"_size": metric, "_bar": metric + RANK_TOLERANCE})
    stacked_df = df.selectExpr("stack(2, _size, 1, _bar, 0) AS (_bar, here)")
    counts_df = stacked_df.groupBy("_bar").agg(F.sum("here").alias("here"))
    cumulative_df = running_totals(counts_df, [], [F.desc("_bar")], ["here"])
    ranks_df = cumulative_df.selectExpr("_bar", "running_here - here + 1 AS rank")
    return df.join(ranks_df, "_bar").drop("_size", "_bar")

"""Cross-validation and hyperparameter search for boosted models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import sigmoid
from riskglass.operators.metrics import binary_metrics
from riskglass.operators.scoring import score_models_long
from riskglass.predictors import Predictor
from riskglass.sources.small import create_local_dataframe
from riskglass.training.boosting import Recipe, fit_together, with_validation_fold

SEARCH_SCHEMA = """
    max_depth int, n_fit bigint, n_valid bigint, trees int, valid_logloss double, valid_auc double,
    is_best boolean
"""


def cross_validate(
    df: DataFrame, predictors: Sequence[Predictor], recipe: Recipe, n_folds: int = 5
) -> DataFrame:
    """Assign each labelled row a ``fold`` by id and add its out-of-fold prediction ``p1``.

    Early stopping is disabled, since it would leak a fold's labels into its own scores.
    """
    folds_df = df.withColumn("fold", F.pmod("id", F.lit(n_folds)).cast("int"))
    recipes = [replace(recipe, holdout=fold, patience=None) for fold in range(n_folds)]
    margins = [
        fit.model().margin() for fit in fit_together(folds_df, predictors, recipes)
    ]
    return folds_df.withColumn("p1", sigmoid(F.get(F.array(*margins), "fold")))


def search_depth(
    df: DataFrame,
    predictors: Sequence[Predictor],
    recipe: Recipe,
    depths: Sequence[int],
) -> DataFrame:
    """Fit one model per depth to labelled, pre-split rows and compare them on the "valid" split."""
    depths = sorted(depths)
    recipes = [replace(recipe, max_depth=depth) for depth in depths]
    fits = dict(
        zip(depths, fit_together(with_validation_fold(df), predictors, recipes))
    )
    models = {str(depth): fit.model() for depth, fit in fits.items()}
    scored_df = score_models_long(df.filter(F.col("split_name") == "valid"), models)
    aucs = {
        int(row.model): row.auc
        for row in binary_metrics(scored_df, ["model"]).collect()
    }
    best_depth = min(depths, key=lambda depth: fits[depth].best_loss or 0.0)
    summary = [
        (
            d,
            fit.n_fit,
            fit.n_valid,
            fit.best_size,
            fit.best_loss,
            aucs.get(d),
            d == best_depth,
        )
        for d, fit in fits.items()
    ]
    return create_local_dataframe(df.sparkSession, summary, SEARCH_SCHEMA)

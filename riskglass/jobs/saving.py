"""Save and load models, and continue training them with resumable checkpoints."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import EPSILON
from riskglass.models.trees import TreeModel
from riskglass.operators.reasons import ranked_contributions
from riskglass.predictors import validate_predictors
from riskglass.sources.folders import Folder
from riskglass.sources.saved_models import load_model, save_model
from riskglass.sources.tables import Table, write_tables
from riskglass.training.boosting import Booster, Recipe

LEAF_COLUMNS = ("node_id", "model_name", "tree_no", "prediction", "cover")


def save_and_verify(model: TreeModel, table: Table, records_df: DataFrame) -> DataFrame:
    """Save the node table and verify that the reloaded model gives every record the same score."""
    reloaded_model = load_model(save_model(model, table))
    if num_mismatches := records_df.filter(
        F.abs(reloaded_model.margin() - model.margin()) > EPSILON
    ).count():
        raise RuntimeError(
            f"the saved trees score {num_mismatches} records differently"
        )
    return table.read()


def explain_saved_model(
    model_dir: str, accounts_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Load the model saved in ``model_dir`` and use it to score and explain accounts.

    Columns listed in ``keep`` are passed through to each of an account's output rows.
    """
    model = load_model(Table(Folder(accounts_df.sparkSession, model_dir)))
    validate_predictors(accounts_df, model.predictors)
    return ranked_contributions(accounts_df, model, keep)


def save_tree_tables(model: TreeModel, model_name: str, output: Folder) -> None:
    """Write the model as ``tree_splits`` and ``tree_leaves``, using the credit dataset's schema."""
    nodes_df = model.to_table(output.spark)
    other_columns = nodes_df.drop("node_id").columns
    nodes_df = nodes_df.select(
        "node_id", F.lit(model_name).alias("model_name"), *other_columns
    )
    is_leaf = F.col("split_feature").isNull()
    tables = {
        "tree_splits": nodes_df.filter(~is_leaf).drop("prediction"),
        "tree_leaves": nodes_df.filter(is_leaf).select(*LEAF_COLUMNS),
    }
    write_tables(output, tables)


def continue_training(
    train_df: DataFrame,
    base_model: TreeModel,
    config: Recipe,
    output: Folder,
    model_name: str = "gbm_extended",
) -> TreeModel:
    """Extend a model with ``config.max_trees`` trees trained on all labelled rows, and save it.

    The model is checkpointed to the ``progress`` table after each tree, and a restart resumes from
    there. If there are no training rows, the model is saved unchanged.
    """
    progress_table = Table(output / "progress")
    model = base_model
    fingerprint = {
        "origin": hashlib.sha256(repr(base_model.trees).encode()).hexdigest()
    }
    if progress_table.exists():
        if progress_table.progress() != fingerprint:
            raise ValueError(f"{output.path} holds the continuation of another model")
        model = TreeModel.from_table(progress_table.read(), base_model.predictors)

    remaining_trees = len(base_model.trees) + config.max_trees - len(model.trees)
    if remaining_trees > 0 and not train_df.isEmpty():
        resume_config = replace(config, max_trees=remaining_trees, holdout=None)
        with Booster(
            train_df.withColumn("fold", F.lit(0)),
            model.predictors,
            [resume_config],
            model,
        ) as booster:
            for _ in range(remaining_trees):
                booster.add_trees()
                model = model.extended(booster.fits[0].trees[-1:])
                progress_table.write(model.to_table(output.spark), progress=fingerprint)
    save_tree_tables(model, model_name, output)
    return model

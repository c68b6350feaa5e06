"""Train, evaluate, publish and explain models from account tables or raw CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.jobs.loading import load_csv_folder, load_extracts
from riskglass.models.base import Model
from riskglass.models.rules import SqlRules
from riskglass.models.trees import TreeModel
from riskglass.operators import records
from riskglass.operators.curves import curve_report
from riskglass.operators.flowchart import diagram, flowchart
from riskglass.operators.grids import Grid
from riskglass.operators.importance import model_importance
from riskglass.operators.metrics import performance_report
from riskglass.operators.profile import summarize_columns
from riskglass.operators.reasons import largest
from riskglass.operators.scoring import score, score_models_long, with_prediction
from riskglass.operators.shapley import contribution_table, explain
from riskglass.predictors import (
    Predictor,
    names,
    validate_predictors,
    select_predictors,
)
from riskglass.session import run_concurrently, narrow_rows
from riskglass.sources.book import PREDICTORS_BY_NAME, TARGET, get_account_predictors
from riskglass.sources.csv import read_lines
from riskglass.sources.folders import Folder
from riskglass.sources.saved_models import save_model
from riskglass.sources.small import create_local_dataframe
from riskglass.sources.tables import Table, write_tables
from riskglass.training.boosting import Recipe, fit_boosted
from riskglass.training.logistic import fit_logistic
from riskglass.training.surrogate import fit_surrogates


class TrainingResult(NamedTuple):
    """Fitted models and output tables, keyed by name."""

    models: dict[str, Model]
    tables: dict[str, DataFrame]


def fit_glm(rows: DataFrame, predictors: Sequence[Predictor]) -> Model:
    """Fit a logistic regression model on the "train" split of the labelled rows."""
    return fit_logistic(records.filter_train_split(rows), predictors)


TRAINERS = {"gbm": fit_boosted, "glm": fit_glm}


def train_and_publish(
    historical_df: DataFrame,
    current_df: DataFrame,
    output: Folder,
    model_types: Sequence[str] = tuple(TRAINERS),
    curves_of: Sequence[Predictor] = (),
) -> TrainingResult:
    """Fit models on 70% of the historical accounts, evaluate them and score the current accounts.

    Writes ``split_sizes``; ``metrics``, ``cut_offs`` and ``best_cut_offs`` for the validation and
    test splits; ``<type>_model`` and ``<type>_predictions`` for each model type; and ``curves``
    (partial dependence plus the first account's ICE curve) if ``curves_of`` lists any predictors.
    """
    predictors = get_account_predictors(historical_df)
    validate_predictors(current_df, predictors)
    historical_df = records.with_split(historical_df)
    test_df = current_df.withColumn("split_name", F.lit("test"))
    labelled_df = records.filter_labelled(historical_df, TARGET)
    fit_tasks = [
        partial(TRAINERS[model_type], labelled_df, predictors)
        for model_type in model_types
    ]
    models = dict(zip(model_types, run_concurrently(output.spark, fit_tasks)))

    combined_df = records.union_all([historical_df, test_df])
    holdout_df = records.filter_labelled(combined_df, TARGET).filter(
        F.col("split_name") != "train"
    )
    with narrow_rows(output.spark):
        report = performance_report(
            score_models_long(holdout_df, models), ["model", "split_name"]
        )
    tables = {"split_sizes": records.split_counts(combined_df, TARGET), **report}
    columns = [
        "id",
        records.binary_label(TARGET).alias("label"),
        "margin",
        "predict",
        "p0",
        "p1",
    ]
    for model_type, model in models.items():
        tables[f"{model_type}_predictions"] = with_prediction(
            score(current_df, model)
        ).select(*columns)
        save_model(model, Table(output / f"{model_type}_model"))
    if curves_of:
        tables["curves"] = curve_report(
            current_df, models, Grid.of(current_df, curves_of)
        )
    with narrow_rows(output.spark):
        return TrainingResult(models, write_tables(output, tables))


def explain_boosted(
    accounts_df: DataFrame, model: TreeModel, output: Folder
) -> dict[str, DataFrame]:
    """Generate global and per-account explanations for a boosted model.

    Writes ``importance``, ``surrogate_nodes``, ``surrogate_diagram`` (Graphviz DOT) and each
    account's ``contributions``, checked against its prediction.
    """
    with narrow_rows(output.spark):
        surrogate = fit_surrogates(score(accounts_df, model), model.predictors).tree()
    extra_columns = {
        "label": records.binary_label(TARGET),
        "surrogate_p": SqlRules(surrogate).prediction(),
        "top_reason": largest(F.col("contributions"), model.features)["feature"],
    }
    explained_df = explain(accounts_df, model).withColumns(extra_columns)
    tables = {
        "importance": model_importance(output.spark, model),
        "surrogate_nodes": flowchart(output.spark, surrogate),
        "surrogate_diagram": create_local_dataframe(
            output.spark, [(diagram(surrogate),)], "dot string"
        ),
        "contributions": contribution_table(
            explained_df, model, keep=["id", *extra_columns]
        ),
    }
    with narrow_rows(output.spark):
        return write_tables(output, tables)


def run_workflow(train_dir: str, test_dir: str, output: Folder) -> DataFrame:
    """Run the end-to-end workflow on the train and test CSV folders and write the output tables.

    Returns both models' predictions for each test record, with explanations for the boosted model.
    """
    spark = output.spark
    extracts = {
        "train": read_lines(spark, train_dir),
        "test": read_lines(spark, test_dir),
    }
    train_df, test_df = load_extracts(extracts, output).values()
    models, tables = train_and_publish(
        train_df, test_df, output, curves_of=[PREDICTORS_BY_NAME["pay_0"]]
    )
    explained_df = explain_boosted(test_df, models["gbm"], output)["contributions"]
    combined_df = records.append_rows(
        {"gbm": explained_df, "glm": tables["glm_predictions"]}, "model"
    )
    return combined_df.select(
        "model", "id", "label", "p1", "surrogate_p", "rebuilt_p1", "top_reason"
    )


def train_from_files(
    input_dir: str,
    key: str,
    target: str,
    categorical_columns: Collection[str],
    output: Folder,
    config: Recipe | None = None,
) -> DataFrame:
    """Fit a boosted model on CSV files with an arbitrary schema and return a per-column report.

    The schema is inferred from the files; ``categorical_columns`` lists integer columns to treat
    as categorical. Writes ``records``, ``quarantine``, ``gbm_model`` and the ``columns`` report.
    """
    input_df = load_csv_folder(input_dir, output)
    key_and_target = (key.lower(), target.lower())
    discrete_columns = {name for name, dtype in input_df.dtypes if dtype != "double"}
    predictors = select_predictors(
        input_df,
        key_and_target,
        discrete_columns & set(map(str.lower, categorical_columns)),
    )
    # Train with positional aliases so input column names cannot collide with internal columns.
    aliased_predictors = [replace(p, name=f"x{i}") for i, p in enumerate(predictors)]
    selected_df = input_df.select(
        *map(sql.identifier, [*key_and_target, *names(predictors)])
    )
    labelled_df = records.filter_labelled(
        selected_df.toDF("id", "target", *names(aliased_predictors)), "target"
    )
    model = fit_boosted(
        records.with_split(labelled_df), aliased_predictors, config
    ).renamed(predictors)
    save_model(model, Table(output / "gbm_model"))
    gains_df = model_importance(output.spark, model).select("feature", "share")
    gains_df = gains_df.fillna(0.0).toDF("column_name", "gain_share")
    report_df = summarize_columns(input_df).join(gains_df, "column_name", "left")
    return Table(output / "columns").write(report_df).read()

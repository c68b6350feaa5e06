"""Train models on historical accounts and reported outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.jobs import backtest, modelling, saving
from riskglass.operators import curves
from riskglass.operators.grids import Grid
from riskglass.operators.importance import model_importance
from riskglass.operators.metrics import binary_metrics
from riskglass.operators.records import filter_train_split, union_all
from riskglass.operators.scoring import score
from riskglass.session import narrow_rows
from riskglass.sources.book import PREDICTORS_BY_NAME, CreditBook
from riskglass.sources.folders import checkpoint, resolve_output_folder
from riskglass.sources.saved_models import save_model
from riskglass.sources.tables import Table, write_tables
from riskglass.training import logistic, selection
from riskglass.training.additive import fit_additive
from riskglass.training.boosting import Recipe, fit_boosted, fit_boosted_on_all


def train_gbm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the GBM with early stopping, save it as a node table and verify the saved model."""
    dataset = CreditBook(spark, data_dir)
    model = fit_boosted(dataset.training_rows, dataset.predictors)
    table = Table(resolve_output_folder(spark, output_dir) / "gbm_model")
    return saving.save_and_verify(model, table, dataset.past_accounts)


def train_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unregularised logistic regression model and return its terms."""
    dataset = CreditBook(spark, data_dir)
    return modelling.fit_glm(dataset.training_rows, dataset.predictors).to_table(spark)


def gbm_train_score_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate the GBM, then publish its predictions for the current accounts."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    result = modelling.train_and_publish(
        dataset.past_accounts, dataset.accounts, output, ["gbm"]
    )
    return result.tables["gbm_predictions"].drop("margin")


def glm_train_score_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate the GLM, then publish its predictions and ``pay_0`` response curves."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    result = modelling.train_and_publish(
        dataset.past_accounts,
        dataset.accounts,
        output,
        ["glm"],
        curves_of=[PREDICTORS_BY_NAME["pay_0"]],
    )
    return result.tables["glm_predictions"]


def gbm_train_rank_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the GBM and rank the predictors by split gain (error reduction)."""
    dataset = CreditBook(spark, data_dir)
    model = fit_boosted(dataset.training_rows, dataset.predictors)
    return model_importance(spark, model).drop("n_splits")


def gbm_train_pay_0_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the GBM and return partial dependence and ICE curves for the latest payment status."""
    dataset = CreditBook(spark, data_dir)
    model = fit_boosted(dataset.training_rows, dataset.predictors)
    grid = Grid.of(dataset.accounts, [PREDICTORS_BY_NAME["pay_0"]])
    with narrow_rows(spark):
        report_df = checkpoint(
            curves.curve_report(dataset.accounts, {"gbm": model}, grid)
        )
    response_cols = "mean_response", "stddev_response", "ice_response"
    return report_df.selectExpr(
        "grid_pos", "int(cat_value) AS pay_0", "n", *response_cols
    )


def gbm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a 20-tree GBM for every labelled historical account."""
    dataset = CreditBook(spark, data_dir)
    scored_df = selection.cross_validate(
        dataset.training_rows, dataset.predictors, Recipe(max_trees=20)
    )
    return scored_df.select("id", "label", "fold", "p1")


def gbm_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths to measure the accuracy cost of a shallower, more explainable GBM."""
    dataset = CreditBook(spark, data_dir)
    params = Recipe(max_trees=30)
    return selection.search_depth(
        dataset.training_rows, dataset.predictors, params, depths=(2, 4, 6)
    )


def gbm_resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add ten trees trained on reported outcomes to the stored GBM. Resumable if interrupted."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    train_df = checkpoint(
        dataset.settled_requests.select("request_id", "label", *PREDICTORS_BY_NAME)
    )
    extended_model = saving.continue_training(
        train_df, dataset.gbm, Recipe(max_trees=10), output
    )
    return train_df.select(
        "request_id",
        F.col("label").alias("outcome"),
        dataset.gbm.margin().alias("start_margin"),
        extended_model.margin().alias("margin"),
    )


def monotone_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBM with monotonic constraints and return ICE curves for every account."""
    dataset = CreditBook(spark, data_dir)
    params = Recipe(signs=dataset.expected_signs)
    model = fit_boosted_on_all(dataset.training_rows, dataset.predictors, params)
    grid = Grid.of(
        dataset.accounts, [PREDICTORS_BY_NAME["pay_0"], PREDICTORS_BY_NAME["limit_bal"]]
    )
    return (
        curves.ice_curves(
            score(dataset.spread_accounts, model), {"gbm": model}, grid, ["id", "p1"]
        )
        .withColumn(
            "grid_value", F.coalesce("num_value", F.col("cat_value").cast("double"))
        )
        .dropna(subset="grid_value")
        .select("id", "feature", "grid_pos", "grid_value", "response", "p1")
    )


def glm_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comparable GLM coefficients for three ridge penalties, which stabilise rare levels."""
    dataset = CreditBook(spark, data_dir)
    return logistic.fit_ridge_path(
        dataset.training_rows, dataset.predictors, (0.1, 0.01, 0.001)
    )


def fitted_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the GBM and GLM and report validation and test metrics at every threshold.

    The result is empty unless the training split contains both classes.
    """
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    tables = modelling.train_and_publish(
        dataset.past_accounts, dataset.accounts, output
    ).tables
    summary_df = F.broadcast(tables["metrics"].drop("gini", "rmse"))
    report_df = tables["cut_offs"].join(summary_df, ["model", "split_name"])
    return report_df.filter(F.lit(dataset.can_teach))


def saved_model_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the GBM, then explain every account using only the saved model.

    The result is empty unless the training split contains both classes.
    """
    dataset = CreditBook(spark, data_dir)
    model_folder = resolve_output_folder(spark, output_dir) / "gbm_model"
    model = fit_boosted(dataset.training_rows, dataset.predictors)
    save_model(model, Table(model_folder))
    fitted_scores_df = dataset.accounts.select("id", model.p1().alias("fitted_p1"))
    accounts_df = dataset.spread_accounts.join(fitted_scores_df, "id")
    return saving.explain_saved_model(
        model_folder.path, accounts_df, ["fitted_p1"]
    ).filter(F.lit(dataset.can_teach))


def gam_train_explain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a GAM with one shape function per predictor and return per-account contributions.

    Writes ``metrics`` and ``curves``. The result is empty unless training includes both classes.
    """
    dataset = CreditBook(spark, data_dir)
    model = fit_additive(filter_train_split(dataset.training_rows), dataset.predictors)
    test_df = dataset.labelled_accounts.withColumn("split_name", F.lit("test"))
    scored_holdout_df = model.score(union_all([dataset.validation_rows, test_df]))
    tables = {
        "metrics": binary_metrics(scored_holdout_df, ["split_name"]),
        "curves": model.curves(spark),
    }
    write_tables(resolve_output_folder(spark, output_dir), tables)
    return model.explain(dataset.spread_accounts).filter(F.lit(dataset.can_teach))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's requests with a model trained on data known earlier, and add outcomes."""
    dataset = CreditBook(spark, data_dir)
    outcomes_df = dataset.table("request_outcomes")
    return backtest.replay_retraining(
        dataset.training_rows, dataset.requests, outcomes_df, dataset.predictors
    )

"""Profile predictor domains and measure how well the training data covers the scoring data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskglass.functions.columns import month_of
from riskglass.operators import levels, profile, quantiles
from riskglass.operators.grids import Grid
from riskglass.operators.records import binary_label, repartition_if_small
from riskglass.operators.scoring import score
from riskglass.predictors import numeric
from riskglass.sources.book import (
    PAYMENT_STATUSES,
    PREDICTORS_BY_NAME,
    PREDICTORS,
    TARGET,
    CreditBook,
)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the historical accounts' numeric predictors by data type and summarise each."""
    dataset = CreditBook(spark, data_dir)
    categorical_cols = [
        spec.feature for spec in dataset.specs if spec.kind == "categorical"
    ]
    return profile.numeric_summary(
        dataset.table("credit_train"), exclude=["id", TARGET, *categorical_cols]
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unseen levels and out-of-range values in accounts and requests."""
    dataset = CreditBook(spark, data_dir)
    sources = {"credit_test": dataset.accounts, "score_requests": dataset.requests}
    return profile.check_domain(sources, dataset.past_accounts, PREDICTORS)


def level_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of every categorical predictor in grid order."""
    return levels.ordered_levels(CreditBook(spark, data_dir).accounts, PREDICTORS)


def quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles of every numeric predictor, over all values and distinct values."""
    return quantiles.decile_table(
        CreditBook(spark, data_dir).accounts, numeric(PREDICTORS)
    )


def quantile_grid_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deciles of the full request history in one pass, within 0.1% rank error."""
    raw_requests_df = CreditBook(spark, data_dir).deliveries
    return quantiles.approximate_decile_table(raw_requests_df, numeric(PREDICTORS))


def support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows supporting each grid point of every predictor."""
    dataset = CreditBook(spark, data_dir)
    train_df = dataset.past_accounts.withColumn("label", binary_label(TARGET))
    return profile.support_histogram(train_df, Grid.of(dataset.accounts, PREDICTORS))


def low_support_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's GBM score and its support from similar training rows."""
    dataset = CreditBook(spark, data_dir)
    support_df = profile.with_training_support(
        dataset.accounts, dataset.past_accounts, PREDICTORS, PAYMENT_STATUSES
    )
    scored_df = score(support_df, dataset.gbm)
    return scored_df.select(
        "id", "p1", "weakest_feature", "weakest_support", "history_support"
    )


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric and ordinal predictor correlations, which can distort partial dependence."""
    ordered_predictors = [
        *numeric(PREDICTORS),
        *(PREDICTORS_BY_NAME[status] for status in PAYMENT_STATUSES),
    ]
    return profile.compute_correlations(
        repartition_if_small(CreditBook(spark, data_dir).past_accounts),
        ordered_predictors,
    )


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-predictor drift (PSI) between each month's requests and the training data."""
    dataset = CreditBook(spark, data_dir)
    timestamped_df = dataset.requests.dropna(subset="requested_at")
    with_month_df = timestamped_df.withColumn("month", month_of("requested_at"))
    return profile.compute_psi(
        with_month_df, dataset.past_accounts, PREDICTORS, period="month"
    )

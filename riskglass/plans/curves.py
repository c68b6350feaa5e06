"""Partial dependence (PDP), individual conditional expectation (ICE) and what-if queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions.columns import is_declined
from riskglass.operators import curve_checks, curves, local_effects, what_if
from riskglass.operators.grids import Grid, expand_over_grid
from riskglass.operators.profile import support_histogram
from riskglass.operators.quantiles import deciles
from riskglass.operators.records import binary_label, once_each
from riskglass.operators.scoring import score
from riskglass.predictors import categorical, numeric
from riskglass.sources.book import (
    PAYMENT_STATUSES,
    PREDICTORS_BY_NAME,
    PREDICTORS,
    TARGET,
    CreditBook,
)
from riskglass.sources.folders import checkpoint, resolve_output_folder
from riskglass.sources.tables import Table

LATEST_STATUS = PREDICTORS_BY_NAME["pay_0"]
CREDIT_LINE = PREDICTORS_BY_NAME["limit_bal"]
WORST_STATUS = 8


def ice_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-agnostic ICE input with one row per account and latest payment status level."""
    accounts_df = CreditBook(spark, data_dir).accounts
    expanded_df = expand_over_grid(accounts_df, Grid.of(accounts_df, [LATEST_STATUS]))
    other_cols = accounts_df.drop("id", LATEST_STATUS.name).columns
    return expanded_df.select("id", "grid_pos", *other_cols, LATEST_STATUS.name)


def ice_frame_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-agnostic ICE input for each account at the 11 credit line decile edges."""
    accounts_df = CreditBook(spark, data_dir).accounts
    decile_edges = deciles(accounts_df, [CREDIT_LINE], distinct=True)[CREDIT_LINE.name]
    expanded_df = expand_over_grid(
        accounts_df, Grid.given(spark, {CREDIT_LINE: decile_edges})
    )
    other_cols = accounts_df.drop("id", CREDIT_LINE.name).columns
    return expanded_df.select(
        "id", F.col("grid_pos").alias("decile"), *other_cols, CREDIT_LINE.name
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute partial dependence on every predictor for the GBM and GLM."""
    dataset = CreditBook(spark, data_dir, model_dir)
    grid = Grid.of(dataset.accounts, PREDICTORS)
    return curves.partial_dependence(dataset.spread_accounts, dataset.models, grid)


def partial_dependence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate categorical PDPs for ``gbm_long`` to within 0.01 by sampling the request history."""
    dataset = CreditBook(spark, data_dir)
    grid = Grid.of(dataset.deliveries, categorical(PREDICTORS))
    sample_df = once_each(
        curves.sample_for_error_bound(
            dataset.deliveries, "request_id", grid, error=0.01
        )
    )
    pdp_df = curves.partial_dependence(
        sample_df, {"gbm_long": dataset.tree_model("gbm_long")}, grid
    )
    # Extra digits are not significant for an estimate and vary with summation order.
    response_sql = "round(mean_response, 6) AS mean_response"
    return pdp_df.selectExpr(
        "feature", "grid_pos", "cat_value", response_sql, "n AS n_used"
    )


def partial_dependence_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-way PDP to show how the latest payment status and credit line interact."""
    dataset = CreditBook(spark, data_dir)
    grid = Grid.of(dataset.accounts, [LATEST_STATUS, CREDIT_LINE])
    pdp_df = curves.two_way_dependence(dataset.spread_accounts, dataset.gbm, grid)
    return pdp_df.withColumnsRenamed(
        {"first_pos": "pay_0_pos", "second_pos": "limit_pos"}
    )


def accumulated_local_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' ALE curves for numeric predictors. ALE is robust to correlation."""
    dataset = CreditBook(spark, data_dir)
    grid = Grid.of(dataset.accounts, numeric(PREDICTORS))
    return local_effects.accumulated_local_effects(
        dataset.spread_accounts, dataset.models, grid
    )


def pay_0_curve_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the PDP, first account's ICE curve and training counts by latest payment status."""
    dataset = CreditBook(spark, data_dir, model_dir)
    grid = Grid.of(dataset.accounts, [LATEST_STATUS])
    support_df = support_histogram(
        dataset.past_accounts.withColumn("label", binary_label(TARGET)), grid
    )
    metric_cols = *curves.RESPONSE_COLUMNS, "ice_response", "train_rows"
    return (
        curves.curve_report(dataset.accounts, dataset.models, grid)
        .join(support_df.selectExpr("grid_pos", "n AS train_rows"), "grid_pos")
        .selectExpr("model", "grid_pos", "int(cat_value) AS pay_0", *metric_cols)
    )


def ice_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each account's ICE curves for the latest payment status and the credit line."""
    dataset = CreditBook(spark, data_dir, model_dir)
    grid = Grid.of(dataset.accounts, [LATEST_STATUS, CREDIT_LINE])
    return curves.ice_curves(dataset.spread_accounts, dataset.models, grid)


def ice_on_request(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each valid ticket's ICE curve and write invalid tickets to ``unanswered_tickets``."""
    dataset = CreditBook(spark, data_dir, model_dir)
    tickets_df = dataset.table("explain_tickets")
    matched_df = checkpoint(
        what_if.match_tickets(tickets_df, dataset.accounts, PREDICTORS)
    )
    invalid_df = matched_df.dropna(subset="cause").select(
        "ticket_id", "id", "asked", "cause"
    )
    Table(resolve_output_folder(spark, output_dir) / "unanswered_tickets").write(
        invalid_df
    )
    return what_if.compute_ticket_curves(
        matched_df, dataset.gbm, Grid.of(dataset.accounts, PREDICTORS)
    )


def ice_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICE percentile bands to show how numeric predictor effects vary across accounts."""
    dataset = CreditBook(spark, data_dir)
    grid = Grid.of(dataset.accounts, numeric(PREDICTORS))
    return curve_checks.ice_bands(dataset.spread_accounts, dataset.gbm, grid).drop(
        "cat_value"
    )


def pdp_ice_divergence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how far each account's ICE curves diverge from the PDP, indicating interactions."""
    dataset = CreditBook(spark, data_dir, model_dir)
    grid = Grid.of(dataset.accounts, [LATEST_STATUS, CREDIT_LINE])
    return curve_checks.divergence(dataset.spread_accounts, dataset.gbm, grid)


def monotonicity_check(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Check whether PDP and ICE curves are monotonic in the direction that lenders expect."""
    dataset = CreditBook(spark, data_dir, model_dir)
    grid = Grid.of(
        dataset.accounts, [p for p in PREDICTORS if p.name in dataset.expected_signs]
    )
    return curve_checks.monotonicity(
        dataset.spread_accounts, dataset.models, grid, dataset.expected_signs
    )


def any_scorer_curve_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the GBM/GLM ensemble's ICE curves for PDP divergence and monotonicity violations."""
    dataset = CreditBook(spark, data_dir)
    signs = {spec.feature: spec.expected_sign for spec in dataset.specs}
    grid = Grid.of(
        dataset.accounts, [p for p in PREDICTORS if signs.get(p.name)] or [CREDIT_LINE]
    )

    def score_ensemble(records: DataFrame) -> DataFrame:
        return records.withColumn("p1", (dataset.gbm.p1() + dataset.glm.p1()) / 2)

    return curve_checks.audit_curves(
        dataset.spread_accounts, score_ensemble, grid, signs
    )


def extreme_value_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure both models' sensitivity to missing and extreme inputs, one predictor at a time."""
    dataset = CreditBook(spark, data_dir)
    return what_if.probe_extremes(
        dataset.spread_accounts, dataset.models, dataset.past_accounts, PREDICTORS
    )


def stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk per branch if payments are delayed a month, credit lines are halved, or both."""
    dataset = CreditBook(spark, data_dir)
    status = F.col(LATEST_STATUS.name)
    delay = {
        LATEST_STATUS.name: F.when(status < WORST_STATUS, status + 1).otherwise(status)
    }
    credit_cut = {CREDIT_LINE.name: F.col(CREDIT_LINE.name) / 2}
    scenarios = {
        "base": {},
        "slip": delay,
        "cut": credit_cut,
        "both": delay | credit_cut,
    }
    balance = F.greatest(F.expr(PREDICTORS_BY_NAME["bill_amt1"].number_sql), F.lit(0.0))
    return (
        score(what_if.apply_scenarios(dataset.spread_accounts, scenarios), dataset.gbm)
        .groupBy("scenario", "branch")
        .agg(
            F.count("*").alias("n"),
            F.avg("p1").alias("mean_p1"),
            F.count_if(is_declined()).alias("declined"),
            F.sum(F.col("p1") * balance).alias("balance_at_risk"),
        )
    )


def counterfactual_steps(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find the arrears each declined account would have to clear, in order, to be approved."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return what_if.find_arrears_counterfactuals(
        dataset.spread_accounts, dataset.gbm, PAYMENT_STATUSES
    )

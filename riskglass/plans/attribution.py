"""Feature attribution queries: global importance, Shapley values and reason codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import columns
from riskglass.jobs import publishing
from riskglass.operators import importance, metrics, reasons, shapley
from riskglass.operators.grids import Grid
from riskglass.operators.scoring import score
from riskglass.sources.book import PREDICTORS_BY_NAME, PREDICTORS, CreditBook
from riskglass.sources.folders import resolve_output_folder
from riskglass.sources.tables import Table


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors of each stored tree model by total split gain."""
    dataset = CreditBook(spark, data_dir)
    features = [spec.feature for spec in dataset.specs]
    return importance.gain_importance(
        dataset.table("tree_splits"), features, by=["model_name"]
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors by permutation importance, which is comparable across the GBM and GLM."""
    dataset = CreditBook(spark, data_dir)
    return importance.permutation_importance(
        dataset.labelled_accounts, dataset.models, list(PREDICTORS_BY_NAME)
    )


def shapley_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each account's exact Shapley values and check that they reconstruct its GBM score."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return shapley.contribution_table(
        shapley.explain(dataset.spread_accounts, dataset.gbm), dataset.gbm
    )


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's positive and negative contribution totals and overall margin."""
    contributions = [F.col(shapley.PREFIX + feature) for feature in PREDICTORS_BY_NAME]
    return shapley_contributions(spark, data_dir).select(
        "id",
        "bias",
        columns.row_sum(F.greatest(col, F.lit(0.0)) for col in contributions).alias(
            "raising"
        ),
        columns.row_sum(F.least(col, F.lit(0.0)) for col in contributions).alias(
            "lowering"
        ),
        columns.row_sum(["bias", *contributions]).alias("margin"),
    )


def additivity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Shapley additivity on every account for the ``gbm`` and ``gbm_long`` models."""
    dataset = CreditBook(spark, data_dir)
    models = {"gbm": dataset.gbm, "gbm_long": dataset.tree_model("gbm_long")}
    return shapley.additivity_audit(dataset.spread_accounts, models)


def shapley_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank predictors by Shapley importance, alongside their rank by split gain."""
    dataset = CreditBook(spark, data_dir, model_dir)
    gain_df = importance.model_importance(spark, dataset.gbm)
    shapley_df = importance.shapley_importance(dataset.spread_accounts, dataset.gbm)
    return shapley_df.join(
        gain_df.selectExpr("feature", "rank AS gain_rank"), "feature"
    )


def shapley_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarise each predictor's contributions by categorical level or numeric bin."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return shapley.dependence(
        dataset.spread_accounts, dataset.gbm, Grid.of(dataset.accounts, PREDICTORS)
    )


def shapley_interactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the Shapley interaction strength of predictor pairs in the GBM."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return shapley.interaction_summary(dataset.spread_accounts, dataset.gbm)


def shapley_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Shapley values of the GBM/GLM ensemble for accounts referenced by tickets."""
    dataset = CreditBook(spark, data_dir)
    requested_ids_df = dataset.table("explain_tickets").select("id").distinct()
    return shapley.sample_ensemble_contributions(
        dataset.accounts.join(requested_ids_df, "id"), [dataset.gbm, dataset.glm]
    )


def reason_codes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three predictors that increase each account's GBM risk most, with their values."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return reasons.reason_codes(dataset.spread_accounts, dataset.gbm)


def glm_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three reason codes, derived directly from the GLM."""
    dataset = CreditBook(spark, data_dir)
    return reasons.reason_codes(dataset.spread_accounts, dataset.glm).drop(
        "num_value", "cat_value"
    )


def turn_down_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write an adverse action notice for each account declined at the best validation threshold."""
    dataset = CreditBook(spark, data_dir, model_dir)
    best_threshold_df = metrics.select_best_thresholds(
        metrics.build_threshold_table(score(dataset.validation_rows, dataset.gbm))
    )
    margin, threshold = best_threshold_df.select("score", "p1").first() or (None, None)
    notices_df = reasons.notices(
        dataset.spread_accounts, dataset.gbm, margin, dataset.reason_texts
    ).select(
        "id",
        "p1",
        F.lit(threshold).cast("double").alias("threshold"),
        "n_reasons",
        "notice",
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "notices")
        .write(notices_df)
        .read()
    )


def reason_mix_by_branch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the distribution of top reason codes for declined requests in each branch."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return reasons.reason_mix(dataset.requests, dataset.gbm, by="branch")


def riskiest_per_branch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each branch's ten riskiest accounts with their highest and lowest contributions."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return reasons.riskiest(dataset.accounts, dataset.gbm, by="branch")


def reason_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top GBM and GLM reason codes for accounts that both models decline."""
    dataset = CreditBook(spark, data_dir)
    return reasons.reason_agreement(dataset.spread_accounts, dataset.models)


def score_change_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Identify the main driver of each score change between an account's consecutive requests."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return reasons.score_changes(dataset.requests, dataset.gbm)


def contributions_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a resumable backfill of all requests' contributions by month and return a summary."""
    dataset = CreditBook(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir) / "contributions"
    archive = publishing.backfill_contributions(
        dataset.deliveries, dataset.gbm, output_path
    )
    return publishing.summarise_archive(archive)

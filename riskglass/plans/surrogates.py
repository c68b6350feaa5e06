"""Surrogate trees that approximate a complex model, and per-node statistics for stored trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.models.trees import TreeModel
from riskglass.operators import flowchart
from riskglass.operators.records import append_rows, binary_label
from riskglass.operators.scoring import score
from riskglass.sources.book import PREDICTORS, TARGET, CreditBook
from riskglass.sources.folders import resolve_output_folder
from riskglass.sources.tables import Table
from riskglass.training.surrogate import depth_sweep, fit_surrogates


def surrogate_flowchart(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a depth-3 surrogate to the boosted model's scores and return labelled flowchart nodes."""
    dataset = CreditBook(spark, data_dir, model_dir)
    tree = fit_surrogates(
        score(dataset.spread_accounts, dataset.gbm), PREDICTORS
    ).tree()
    node_columns = "path", "node_type", "node_label", "edge_label", "rule"
    nodes_df = flowchart.flowchart(spark, tree)
    return nodes_df.selectExpr(*node_columns, "bigint(cover) AS n", "value AS mean_p1")


def surrogate_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a surrogate tree to the scores of the bureau's black-box model and write its nodes."""
    dataset = CreditBook(spark, data_dir)
    scored_df = dataset.spread_accounts.join(dataset.bureau_scores, "id")
    fit_result = fit_surrogates(scored_df, PREDICTORS, target="bureau_p", keep=["id"])
    Table(resolve_output_folder(spark, output_dir) / "surrogate_nodes").write(
        fit_result.nodes
    )
    return fit_result.routed


def surrogate_per_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write a separate surrogate of the boosted model for every branch."""
    dataset = CreditBook(spark, data_dir)
    scored_df = score(dataset.spread_accounts, dataset.gbm)
    non_branch_predictors = [
        predictor for predictor in PREDICTORS if predictor.name != "branch"
    ]
    fit_result = fit_surrogates(
        scored_df, non_branch_predictors, by=["branch"], keep=["id"]
    )
    Table(resolve_output_folder(spark, output_dir) / "branch_surrogate_nodes").write(
        fit_result.nodes
    )
    return fit_result.routed


def surrogate_depth_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how surrogate fidelity improves with tree depth, up to depth 6."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return depth_sweep(
        score(dataset.spread_accounts, dataset.gbm), PREDICTORS, max_depth=6
    )


def surrogate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored surrogate's labelled nodes with their account counts and mean scores."""
    dataset = CreditBook(spark, data_dir)
    return flowchart.segments(score(dataset.accounts, dataset.gbm), dataset.surrogate)


def surrogate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's decision path through the stored surrogate and its score residual."""
    dataset = CreditBook(spark, data_dir)
    return flowchart.decision_paths(
        score(dataset.accounts, dataset.gbm), dataset.surrogate
    )


def surrogate_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stored surrogate's fidelity to the boosted model on each source table."""
    dataset = CreditBook(spark, data_dir)
    sources = {
        "credit_train": dataset.past_accounts,
        "credit_test": dataset.accounts,
        "score_requests": dataset.requests,
    }
    return flowchart.fidelity(
        score(append_rows(sources), dataset.gbm), dataset.surrogate, ["source"]
    )


def node_traffic(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the shares of requests and training rows reaching each node of the boosted model."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return flowchart.node_traffic(dataset.requests, dataset.gbm)


def ensemble_flowcharts(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("gbm", "gbm_long"),
    tree_no: int | None = None,
) -> DataFrame:
    """Return flowcharts with account and default statistics for all trees, or only ``tree_no``."""
    dataset = CreditBook(spark, data_dir)

    def build_flowcharts(model: TreeModel) -> DataFrame:
        selected_model = model if tree_no is None else model.tree(tree_no)
        nodes_df = flowchart.ensemble_flowcharts(
            dataset.spread_accounts, selected_model, binary_label(TARGET)
        )
        return (
            nodes_df
            if tree_no is None
            else nodes_df.withColumn("tree_no", F.lit(tree_no))
        )

    flowcharts_df = append_rows(
        {name: build_flowcharts(dataset.tree_model(name)) for name in models},
        "model_name",
    )
    return flowcharts_df.selectExpr("node_id", "* EXCEPT (node_id)")

"""Test gradient-boosted models: tree invariants, held-out accuracy and training constraints."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskglass.jobs.saving import continue_training
from riskglass.models.nodes import splits, walk
from riskglass.models.trees import TreeModel
from riskglass.operators.curves import partial_dependence
from riskglass.operators.grids import Grid
from riskglass.operators.records import with_split
from riskglass.operators.scoring import score
from riskglass.plans import fitting
from riskglass.sources.book import PREDICTORS_BY_NAME, PREDICTORS
from riskglass.sources.tables import Table
from riskglass.training.selection import cross_validate
from tests import brute_force


def collect_margins_and_labels(df, model) -> np.ndarray:
    return np.array(df.select(model.margin(), "label").collect()).T


@pytest.fixture(scope="module")
def trained(spark, medium_dir) -> TreeModel:
    return TreeModel.from_table(fitting.train_gbm(spark, medium_dir), PREDICTORS)


def test_fitted_trees_satisfy_stored_model_invariants(medium, trained):
    n_fit = medium.training_rows.where("split_name = 'train'").count()
    nodes = [entry for tree in trained.trees for entry in walk(tree)]
    assert len({node.node_id for node, _ in nodes}) == len(nodes)
    assert 1 < len(trained.trees) < 150 and max(len(path) for _, path in nodes) == 4
    for tree in trained.trees:
        assert 0.8 <= tree.cover / n_fit <= 0.97
        for split in splits(tree):
            assert (
                split.cover == split.left.cover + split.right.cover and split.gain > 0
            )
    for condition in trained.questions:
        predictor = PREDICTORS[trained.features.index(condition.feature)]
        assert (condition.threshold is None) == predictor.categorical
        assert not set(condition.left_levels) & set(condition.right_levels)


def test_fitted_model_metrics_are_close_to_stored_model(medium, trained):
    def compute_validation_loss(model) -> float:
        return brute_force.log_losses(
            *collect_margins_and_labels(medium.validation_rows, model)
        ).mean()

    margins, labels = collect_margins_and_labels(medium.labelled_accounts, trained)
    stored_auc = brute_force.auc(
        *collect_margins_and_labels(medium.labelled_accounts, medium.gbm)
    )
    assert compute_validation_loss(trained) <= 1.05 * compute_validation_loss(
        medium.gbm
    )
    assert brute_force.auc(margins, labels) >= stored_auc - 0.02
    assert brute_force.sigmoid(margins).mean() == pytest.approx(labels.mean(), abs=0.02)


def test_partial_dependence_for_common_statuses_is_close_to_stored_model(
    medium, trained
):
    grid = Grid.given(medium.spark, {PREDICTORS_BY_NAME["pay_0"]: [-2, -1, 0, 1, 2]})
    pdp_df = partial_dependence(
        medium.accounts, {"new": trained, "stored": medium.gbm}, grid
    )
    diffs_df = pdp_df.groupBy("grid_pos").agg(
        F.expr("max(mean_response) - min(mean_response)")
    )
    assert max(diff for _, diff in diffs_df.collect()) < 0.1


def test_monotone_model_stays_accurate(spark, medium, medium_dir):
    curves = (
        fitting.monotone_gbm(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values("grid_pos")
    )
    diffs = curves.groupby(["id", "feature"]).response.diff().fillna(0)
    assert (diffs * curves.feature.map({"pay_0": 1, "limit_bal": -1}) >= -1e-12).all()
    stored_df = medium.labelled_accounts.select(
        "id", "label", medium.gbm.p1().alias("stored")
    )
    joined = curves.drop_duplicates("id").merge(stored_df.toArrow().to_pandas())
    assert (
        brute_force.auc(joined.p1, joined.label)
        >= brute_force.auc(joined.stored, joined.label) - 0.02
    )


def test_cross_validated_scores_are_accurate(spark, medium, medium_dir):
    scored = fitting.gbm_cross_validation(spark, medium_dir).toArrow()
    baseline, labels = collect_margins_and_labels(medium.training_rows, medium.gbm)
    assert len(scored) == len(labels)
    assert (
        brute_force.auc(scored["p1"], scored["label"])
        >= brute_force.auc(baseline, labels) - 0.02
    )


def test_depth_search_selects_lowest_validation_loss(spark, small, small_dir):
    trials = fitting.gbm_depth_search(spark, small_dir).collect()
    assert [row.max_depth for row in trials] == [2, 4, 6]
    assert [row for row in trials if row.is_best] == [
        min(trials, key=lambda row: row.valid_logloss)
    ]
    stored_loss = brute_force.log_losses(
        *collect_margins_and_labels(small.validation_rows, small.gbm)
    ).mean()
    for row in trials:
        assert 0.9 <= row.valid_logloss / stored_loss <= 1.25
        assert row.n_valid == small.validation_rows.count()
        assert row.n_fit + row.n_valid == small.training_rows.count()
        assert 1 <= row.trees <= 30 and row.valid_auc > 0.75


def test_resumed_training_appends_trees_and_reduces_loss(
    spark, small, small_dir, output
):
    result = fitting.gbm_resume_training(spark, small_dir, output.path).toArrow()
    loss_before, loss_after = (
        brute_force.log_losses(result[margin_col], result["outcome"].to_numpy()).mean()
        for margin_col in ("start_margin", "margin")
    )
    assert loss_after < loss_before
    saved_dfs = [Table(output / name).read() for name in ("tree_splits", "tree_leaves")]
    assert [df.dtypes for df in saved_dfs] == [
        small.table(name).dtypes for name in ("tree_splits", "tree_leaves")
    ]
    trees = TreeModel.from_table(
        saved_dfs[0].unionByName(saved_dfs[1], True), PREDICTORS
    ).trees
    assert trees[:-10] == small.gbm.trees

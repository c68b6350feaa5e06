"""Test jobs that train and then apply a model. The CSV files contain synthetic test data."""

import numpy as np
import pytest
from riskglass.jobs.saving import explain_saved_model
from riskglass.plans import attribution, fitting
from riskglass.sources.book import TARGET
from riskglass.sources.tables import Table
from tests import books, brute_force


def assert_scores_consistent_with_stored_logistic_model(dataset, scores) -> None:
    baseline_df = dataset.labelled_accounts.select(
        "id", "label", dataset.glm.p1().alias("stored")
    )
    merged = (
        baseline_df.toArrow().to_pandas().merge(scores[["id", "p1"]].drop_duplicates())
    )
    assert (
        brute_force.auc(merged.p1, merged.label)
        >= brute_force.auc(merged.stored, merged.label) - 0.02
    )
    assert merged.p1.mean() == pytest.approx(merged.label.mean(), abs=0.03)


def test_published_logistic_scores_are_accurate(spark, medium, medium_dir):
    scores = fitting.glm_train_score_publish(spark, medium_dir).toArrow().to_pandas()
    assert_scores_consistent_with_stored_logistic_model(medium, scores)


def test_gam_effects_reconstruct_scores_and_match_curves(
    spark, medium, medium_dir, output
):
    actual = (
        fitting.gam_train_explain(spark, medium_dir, output.path).toArrow().to_pandas()
    )
    assert_scores_consistent_with_stored_logistic_model(medium, actual)
    margins = actual.intercept + actual.groupby("id").effect.transform("sum")
    assert np.abs(brute_force.sigmoid(margins) - actual.p1).max() < 1e-9
    knots_df = (
        Table(output / "curves").read().where("feature = 'age'").orderBy("grid_pos")
    )
    *curve, (_, missing_effect) = knots_df.select("num_value", "effect").collect()
    ages = actual[actual.feature == "age"].merge(medium.accounts.toArrow().to_pandas())
    expected = np.where(
        ages.age.isna(), missing_effect, np.interp(ages.age, *zip(*curve))
    )
    assert (
        np.allclose(ages.effect, expected)
        and Table(output / "metrics").read().count() == 2
    )


def test_saved_model_reproduces_scores_and_reason_codes(spark, odd_dir, output):
    actual = (
        fitting.saved_model_reasons(spark, odd_dir, output.path).toArrow().to_pandas()
    )
    reconstructed_p1 = brute_force.sigmoid(
        actual.bias + actual.groupby("id").contribution.transform("sum")
    )
    assert (
        np.abs(reconstructed_p1 - actual.p1).max() < 1e-9
        and (actual.p1 == actual.fitted_p1).all()
    )
    codes_df = attribution.reason_codes(
        spark, odd_dir, model_dir=(output / "gbm_model").path
    )
    ranked = actual.dropna()[["id", "feature", "reason_rank"]].itertuples(
        index=False, name=None
    )
    assert (
        sorted(ranked)
        == sorted(codes_df.select("id", "feature", "rank").collect())
        != []
    )


def test_performance_report_matches_published_predictions(spark, odd_dir, output):
    report = fitting.fitted_performance_report(spark, odd_dir, output.path).collect()
    assert (
        sum(row.is_best for row in report)
        == Table(output / "best_cut_offs").read().count()
        == 4
    )
    for model in "gbm", "glm":
        predictions_df = Table(output / f"{model}_predictions").read().dropna()
        p1, labels = np.array(predictions_df.select("p1", "label").collect()).T
        threshold_rows = sorted(row for row in report if row[:2] == (model, "test"))
        assert [row.threshold for row in threshold_rows] == sorted(
            set(p1), reverse=True
        )
        assert max(threshold_rows, key=lambda row: row.f1).is_best
        for row in threshold_rows:
            flagged = labels[p1 >= row.threshold]
            assert (row.tp, row.fp, row.n) == (
                flagged.sum(),
                (1 - flagged).sum(),
                len(labels),
            )
            assert row.auc == pytest.approx(brute_force.auc(p1, labels))


@pytest.mark.parametrize(
    "query, n_rows, always",
    [
        (fitting.gbm_train_rank_predictors, 16, "importance = 0 AND share IS NULL"),
        (fitting.train_glm, 7, "coefficient = 0"),
        (fitting.monthly_retrain_backtest, 182, "n_known = 0 AND p1 IS NULL"),
        (fitting.gbm_cross_validation, 0, "true"),
        (fitting.fitted_performance_report, 0, "true"),
        (fitting.saved_model_reasons, 0, "true"),
        (fitting.gam_train_explain, 0, "true"),
    ],
)
def test_training_jobs_handle_dataset_without_labels(
    spark, tmp_path, query, n_rows, always
):
    tables = books.make_edge_case_tables() | {"request_outcomes": []}
    tables["credit_train"] = [row | {TARGET: None} for row in tables["credit_train"]]
    actual = query(spark, books.write_dataset(tmp_path, tables))
    assert actual.selectExpr(always).collect() == [(True,)] * n_rows

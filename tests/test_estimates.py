"""Test approximate and sampled estimates against exact results."""

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskglass.operators import curves
from riskglass.operators.bootstrap import bootstrap_auc_intervals
from riskglass.operators.grids import Grid
from riskglass.operators.metrics import approximate_metrics
from riskglass.operators.scoring import score_models_long
from riskglass.plans import attribution, profiling
from riskglass.plans.curves import partial_dependence_approx
from riskglass.sources.book import PREDICTORS_BY_NAME, CreditBook
from tests import brute_force
from tests.brute_force import is_missing, collect_rows


@pytest.fixture(params=["medium", "odd"])
def book(request) -> CreditBook:
    return request.getfixturevalue(request.param)


def test_approximate_deciles_are_within_rank_tolerance(spark, book):
    table = book.deliveries.toArrow()
    actual = profiling.quantile_grid_approx(spark, book.folder.path).collect()
    assert len(actual) == 66
    for feature, decile, n, value in actual:
        values = table[feature].to_numpy().astype(float)
        values = values[np.isfinite(values)]
        q = decile / 10
        assert n == len(values)
        assert (values < value).sum() <= (q + 0.001) * n + 1
        assert (values <= value).sum() >= (q - 0.001) * n - 1
        assert value == {0: values.min(), 10: values.max()}.get(decile, value)


def assert_near_exact_metrics(actual, scored_df) -> None:
    margins, p1, labels = np.array(
        scored_df.select("margin", "p1", "label").collect()
    ).T

    def compute_f1(predicted_positive: np.ndarray) -> float:
        return (
            2
            * labels[predicted_positive].sum()
            / (predicted_positive.sum() + labels.sum())
        )

    exact_f1 = compute_f1(p1 >= actual.threshold)
    assert (actual.n, actual.positives) == (len(labels), labels.sum())
    assert actual.auc == pytest.approx(brute_force.auc(margins, labels), abs=0.002)
    assert actual.f1 == pytest.approx(exact_f1, abs=0.005)
    assert exact_f1 >= max(compute_f1(p1 >= threshold) for threshold in set(p1)) - 0.005


def test_narrow_score_range_falls_back_to_exact_metrics(small):
    scaled_df = score_models_long(
        small.labelled_accounts, {"gbm": small.gbm}
    ).selectExpr(
        "model", "label", "margin / 1e5 AS margin", "1 / (1 + exp(-margin / 1e5)) AS p1"
    )
    assert_near_exact_metrics(
        approximate_metrics(scaled_df, ["model"]).first(), scaled_df
    )


def test_sampled_partial_dependence_covers_every_level(spark, odd, odd_dir):
    model = odd.tree_model("gbm_long")
    requests = collect_rows(odd.requests)
    actual = partial_dependence_approx(spark, odd_dir).collect()
    points = [
        (row.feature, PREDICTORS_BY_NAME[row.feature].value_of(row.cat_value))
        for row in actual
    ]
    categoricals = [
        name for name, predictor in PREDICTORS_BY_NAME.items() if predictor.categorical
    ]
    assert set(points) == {
        (name, request[name]) for name in categoricals for request in requests
    }
    for row, (name, value) in zip(actual, points):
        modified = [request | {name: value} for request in requests]
        exact = brute_force.sigmoid(
            [brute_force.margin(model, request) for request in modified]
        )
        assert row.mean_response == pytest.approx(exact.mean(), abs=0.01)
        assert 1 <= row.n_used <= len(requests)


def test_sample_is_small_deterministic_and_within_error_bound(medium):
    grid = Grid.of(medium.requests, [PREDICTORS_BY_NAME["pay_0"]])

    def compute_pdp(df) -> np.ndarray:
        pdp_df = curves.partial_dependence(df, {"gbm": medium.gbm}, grid).orderBy(
            "grid_pos"
        )
        return np.array(pdp_df.select("mean_response", "n").collect()).T

    exact, _ = compute_pdp(medium.requests)
    estimate, repartitioned_estimate = (
        compute_pdp(curves.sample_for_error_bound(df, "request_id", grid, error=0.05))
        for df in (medium.requests, medium.requests.repartition(3))
    )
    assert np.abs(estimate[0] - exact).max() < 0.05 and estimate[1].max() < 4000
    np.testing.assert_allclose(estimate, repartitioned_estimate, rtol=1e-12)


def test_permutation_importance_is_close_to_expected_value(spark, odd, odd_dir):
    records = collect_rows(odd.labelled_accounts)
    labels = np.array([record["label"] for record in records])
    actual = attribution.permutation_importance(spark, odd_dir).collect()
    assert len(actual) == 32
    for name, feature, n, base_logloss, loss_increase in actual:

        def compute_losses(overrides: dict) -> np.ndarray:
            margins = [
                brute_force.margin(odd.models[name], record | overrides)
                for record in records
            ]
            return brute_force.log_losses(margins, labels)

        distinct_values = {repr(record[feature]): record[feature] for record in records}
        losses = {
            key: compute_losses({feature: value})
            for key, value in distinct_values.items()
        }
        deltas = np.array(
            [losses[repr(record[feature])] for record in records]
        ) - compute_losses({})
        assert n == len(records) and base_logloss == pytest.approx(
            compute_losses({}).mean()
        )
        assert (
            abs(loss_increase - deltas.mean()) <= 5 * deltas.std() / math.sqrt(n) + 1e-9
        )


def compute_exact_blend_shapley_values(
    dataset: CreditBook, record: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return blended predictions for all 65,536 predictor subsets and the exact Shapley values."""
    subsets, columns = np.arange(2**16), {}
    for bit, field in enumerate(
        dataset.accounts.select(*PREDICTORS_BY_NAME).limit(0).toArrow().schema
    ):
        null_or_value = pa.array([None, record[field.name]], field.type)
        columns[field.name] = null_or_value.take(subsets >> bit & 1)
    margins = [
        model.sweep_kernel([{}])(pa.record_batch(columns))
        for model in dataset.models.values()
    ]
    blend = brute_force.sigmoid(margins).mean(axis=0).ravel()
    weights = np.array([1 / (16 * math.comb(15, size)) for size in range(16)])
    shapley_values = []
    for bit in range(16):
        without_feature = subsets[subsets >> bit & 1 == 0]
        marginal_contributions = (
            blend[without_feature | 1 << bit] - blend[without_feature]
        )
        shapley_values.append(
            weights[np.bitwise_count(without_feature)] @ marginal_contributions
        )
    return blend, np.array(shapley_values)


def test_sampled_shapley_values_are_close_to_exact_values(spark, small, small_dir):
    estimated = attribution.shapley_any_model(spark, small_dir).collect()
    actual = {(row.id, row.feature): row for row in estimated}
    requested = collect_rows(
        small.accounts.join(small.table("explain_tickets"), "id", "left_semi")
    )
    assert len(actual) == 16 * len(requested)
    errors = []
    for record in requested:
        blend, exact = compute_exact_blend_shapley_values(small, record)
        rows = [actual[record["id"], feature] for feature in PREDICTORS_BY_NAME]
        estimates = np.array([row.contribution for row in rows])
        assert (rows[0].base_p, rows[0].blend_p) == pytest.approx((blend[0], blend[-1]))
        assert estimates.sum() == pytest.approx(blend[-1] - blend[0], abs=1e-9)
        assert all(
            row.contribution == 0 for row in rows if is_missing(record[row.feature])
        )
        errors.append(estimates - exact)
    assert np.sqrt(np.mean(np.square(errors))) <= 0.002 and np.abs(errors).max() <= 0.02


@pytest.mark.parametrize("n, decimals, noise", [(40_000, 9, 0.002), (3000, 0, 0.3)])
def test_bootstrap_handles_similar_or_tied_scores(
    spark, many_partitions, n, decimals, noise
):
    rng = np.random.default_rng(1)
    labels = (rng.random(n) < 0.25).astype(int)
    base_margins = rng.normal(size=n) + labels
    margins = np.round(
        [base_margins, base_margins + noise * rng.normal(size=n)], decimals
    )
    ranks = [
        np.unique(model_margins, return_inverse=True)[1] for model_margins in margins
    ]

    def auc(rank: np.ndarray, weights: np.ndarray) -> float:
        pos = np.bincount(rank, weights * labels)
        neg = np.bincount(rank, weights * (1 - labels))
        return pos @ (neg.cumsum() - neg / 2) / pos.sum() / neg.sum()

    resamples = (np.bincount(rng.integers(n, size=n), minlength=n) for _ in range(600))
    auc_diffs = np.array(
        [auc(ranks[0], weights) - auc(ranks[1], weights) for weights in resamples]
    )
    scored_df = spark.createDataFrame(
        pa.table({"label": labels, "x": margins[0], "y": margins[1]})
    )
    models = {name: SimpleNamespace(margin=partial(F.col, name)) for name in "xy"}
    row = (
        bootstrap_auc_intervals(scored_df, models)
        .filter("measure = 'difference'")
        .first()
    )
    assert row.std_error == pytest.approx(auc_diffs.std(), rel=0.15)
    interval = np.quantile(auc_diffs, [0.025, 0.975])
    assert [row.low, row.high] == pytest.approx(interval, abs=auc_diffs.std() / 2)


def test_bootstrap_returns_nulls_for_single_class(odd):
    actual = bootstrap_auc_intervals(
        odd.labelled_accounts.filter("label = 1"), odd.models
    ).collect()
    assert [row[2:] for row in actual] == [(None,) * 4] * 3 and actual[0].n > 0

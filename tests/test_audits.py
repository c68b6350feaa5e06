"""Test audits of stored models against row-by-row reference implementations."""

import itertools
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from riskglass.models.nodes import walk
from riskglass.operators.grids import Grid
from riskglass.operators.quantiles import deciles
from riskglass.operators.scoring import score
from riskglass.plans import curves, scoring, surrogates
from riskglass.sources.book import PREDICTORS_BY_NAME, PREDICTORS, TARGET
from riskglass.training.calibration import calibrate, fit_isotonic_steps
from tests import books, brute_force
from tests.brute_force import goes_left, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_blend_curve_audit_matches_reference(spark, odd, odd_dir):
    def predict_blend(record: dict) -> float:
        margins = [brute_force.margin(model, record) for model in odd.models.values()]
        return brute_force.sigmoid(margins).mean()

    actual = {
        row[:2]: row[2:]
        for row in curves.any_scorer_curve_audit(spark, odd_dir).collect()
    }
    records = collect_rows(odd.accounts)
    grid = Grid.of(odd.accounts, PREDICTORS)
    for name, sign in books.MONOTONE_SIGNS.items():
        points = [value for value in grid.values(name) if value is not None]
        ice = np.array(
            [[predict_blend(row | {name: x}) for x in points] for row in records]
        )
        pdp_violations = sign * np.diff(ice.mean(axis=0)) < -1e-12
        for row, curve in zip(records, ice):
            diffs = curve - ice.mean(axis=0)
            violations = sign * np.diff(curve) < -1e-12
            max_violation = np.abs(np.diff(curve))[violations].max(initial=0)
            expected = (
                diffs.mean(),
                diffs.std(),
                violations.sum(),
                (violations & ~pdp_violations).sum(),
                max_violation,
            )
            assert actual.pop((row["id"], name)) == pytest.approx(expected, abs=1e-9)
    assert not actual


@pytest.mark.parametrize("name", ["odd", "small"])
def test_calibration_matches_sequential_isotonic_regression(
    spark, request, monkeypatch, name
):
    monkeypatch.setattr("riskglass.training.calibration.FAN_IN", 3)
    dataset = request.getfixturevalue(name)
    labels_by_margin = defaultdict(list)
    steps = []
    model = dataset.tree_model("gbm_long")
    for margin, label in dataset.settled_requests.select(
        model.margin(), "label"
    ).collect():
        labels_by_margin[margin].append(label)
    for margin, labels in sorted(labels_by_margin.items()):
        positives, n = sum(labels), len(labels)
        while steps and Fraction(*steps[-1][1:]) >= Fraction(positives, n):
            margin, prev_positives, prev_n = steps.pop()
            positives = positives + prev_positives
            n = n + prev_n
        steps.append((margin, positives, n))
    actual = {
        row.id: row[2:]
        for row in scoring.calibrate_scores(spark, dataset.folder.path).collect()
    }
    for id, margin in dataset.accounts.select("id", model.margin()).collect():
        step_no = max(1, sum(lower_bound <= margin for lower_bound, _, _ in steps))
        _, positives, n = steps[step_no - 1]
        assert actual.pop(id) == (step_no, positives / n, n)
    assert not actual


def test_calibration_returns_nulls_without_labels(odd):
    steps = fit_isotonic_steps(score(odd.settled_requests.filter("label = 2"), odd.gbm))
    calibrated_df = calibrate(score(odd.accounts, odd.gbm), steps)
    actual = calibrated_df.select("step_no", "calibrated_p", "step_requests").collect()
    assert actual == [(None, None, None)] * odd.accounts.count()


def test_flowchart_node_statistics_match_reference(spark, odd, odd_dir):
    actual = {
        row.node_id: row
        for row in surrogates.ensemble_flowcharts(spark, odd_dir).collect()
    }
    tree_3_rows = {
        row for row in actual.values() if (row.model_name, row.tree_no) == ("gbm", 3)
    }
    assert (
        set(surrogates.ensemble_flowcharts(spark, odd_dir, ["gbm"], 3).collect())
        == tree_3_rows
    )
    records = collect_rows(odd.accounts)
    for tree in odd.gbm.trees + odd.tree_model("gbm_long").trees:
        for node, path in walk(tree):
            subset = records
            for split, left in path:
                subset = [
                    record
                    for record in subset
                    if goes_left(split.question, record) == left
                ]
            labels = [record[TARGET] for record in subset if record[TARGET] in (0, 1)]
            row = actual.pop(node.node_id)
            assert (row.n, row.default_rate) == (
                len(subset),
                np.mean(labels) if labels else None,
            )
            assert row.parent_id == (path[-1].split.node_id if path else None)
    assert not actual


def test_reader_sees_only_current_release_across_reruns(spark, odd, odd_dir, output):
    scores = defaultdict(list)
    for release_no, model in (1, odd.glm), (2, odd.gbm):
        for row in collect_rows(score(odd.requests, model)):
            for access_method in "name", "folder":
                scores[release_no, access_method, row["received_at"].date()].append(
                    row["p1"]
                )
    for _ in range(2):
        actual = scoring.scores_handover(spark, odd_dir, output.path).collect()
        assert len(actual) == len(scores)
        for row in actual:
            p1 = np.array(scores[row[:3]])
            assert row[3:] == pytest.approx(
                (len(p1), len(p1), (p1 >= 0.5).sum(), p1.mean())
            )

"""Test fitted surrogate trees and their flowchart labels and rules."""

import itertools

import numpy as np
import pytest

from riskglass.models.nodes import Leaf
from riskglass.models.rules import SqlRules
from riskglass.operators.scoring import score
from riskglass.plans import surrogates
from riskglass.plans.surrogates_sql import SEGMENTS_WITHOUT_RULES
from riskglass.sources.book import PREDICTORS, CreditBook
from tests.brute_force import is_missing, collect_rows, squared_error
from tests.comparison import assert_same_rows, run_sql

LEAF = Leaf(0, 1.0, 0.25)


def compute_best_split_error(rows: list[dict], predictors) -> float:
    scores, errors = [row["p1"] for row in rows], []
    for predictor in predictors:
        values = [
            None if is_missing(row[predictor.name]) else row[predictor.name]
            for row in rows
        ]
        distinct = sorted(set(values) - {None})
        sizes = range(len(distinct) + 1)
        if predictor.categorical:
            left_sets = [
                left
                for size in sizes
                for left in itertools.combinations(distinct, size)
            ]
        else:
            left_sets = [
                (*distinct[:size], *missing)
                for size in sizes
                for missing in ([], [None])
            ]
        errors += [
            squared_error(scores, [value in left for value in values])
            for left in left_sets
        ]
    return min(errors)


def assert_rule_counts_match_nodes(dataset: CreditBook, nodes: list) -> None:
    count_exprs = ", ".join(
        f"count(*) FILTER (WHERE {n.rule}) AS n{i}" for i, n in enumerate(nodes)
    )
    dataset.accounts.createOrReplaceTempView("credit_test")
    spark_counts = dataset.spark.sql(f"SELECT {count_exprs} FROM credit_test")
    [duckdb_counts] = run_sql(
        f"SELECT {count_exprs} FROM credit_test", dataset.folder.path
    ).to_pylist()
    assert (
        list(spark_counts.first())
        == list(duckdb_counts.values())
        == [node.n for node in nodes]
    )


@pytest.fixture(params=["small", "odd"])
def book(request) -> CreditBook:
    return request.getfixturevalue(request.param)


def test_stored_segments_match_reference_sql(spark, book):
    actual = surrogates.surrogate_segments(spark, book.folder.path)
    expected = run_sql(SEGMENTS_WITHOUT_RULES, book.folder.path)
    assert_same_rows(actual.drop("rule").toArrow(), expected)
    assert_rule_counts_match_nodes(book, actual.collect())


def test_depth_sweep_starts_with_best_split_and_r2_never_decreases(spark, odd, odd_dir):
    actual = sorted(surrogates.surrogate_depth_sweep(spark, odd_dir).collect())
    rows = collect_rows(score(odd.accounts, odd.gbm))
    assert actual[0].rmse ** 2 * len(rows) == pytest.approx(
        compute_best_split_error(rows, PREDICTORS)
    )
    assert [(row.max_depth, row.n) for row in actual] == [
        (d, len(rows)) for d in range(1, 7)
    ]
    for shallow, deep in itertools.pairwise(actual):
        assert (
            shallow.r2 <= deep.r2 <= 1
            and shallow.leaves <= deep.leaves <= 2**deep.max_depth
        )


def test_surrogate_tree_fits_bureau_scores(spark, medium, medium_dir, output):
    actual = (
        surrogates.surrogate_tree(spark, medium_dir, output.path).toArrow().to_pandas()
    )
    assert np.allclose(
        actual.prediction, actual.groupby("leaf_path").bureau_p.transform("mean")
    )
    bureau_df = medium.accounts.join(medium.bureau_scores, "id")
    scores, leaf_ids = zip(
        *bureau_df.select("bureau_p", SqlRules(medium.surrogate).leaf_id()).collect()
    )
    assert len(actual) == len(scores) and "surrogate_nodes" in output.names()
    assert squared_error(actual.bureau_p, actual.leaf_path) <= 1.02 * squared_error(
        scores, leaf_ids
    )

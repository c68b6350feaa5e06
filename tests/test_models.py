"""Test scoring, feature sweeps and explanations against row-by-row reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskglass.functions import columns, sql
from riskglass.models.logistic import LogisticModel
from riskglass.models.lookup import MAX_DEPTH, EnsembleLookup
from riskglass.models.nodes import Leaf, SplitCondition, Split
from riskglass.models.trees import TreeModel
from riskglass.operators.shapley import contribution_table, explain, interaction_summary
from riskglass.plans import attribution
from riskglass.predictors import (
    PredictorSchemaError,
    names,
    validate_predictors,
    select_predictors,
)
from riskglass.sources.book import PREDICTORS_BY_NAME, PREDICTORS
from riskglass.sources.small import SizeLimitError
from tests import books, brute_force
from tests.brute_force import collect_rows

FIVE_PREDICTORS = [
    PREDICTORS_BY_NAME[name]
    for name in ("limit_bal", "age", "pay_0", "bill_amt1", "branch")
]


@settings(max_examples=40, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), depth=st.integers(0, MAX_DEPTH))
def test_lookup_tables_match_brute_force(seed, depth):
    rng = random.Random(seed)
    trees = [
        books.random_tree(rng, depth, FIVE_PREDICTORS),
        books.random_tree(rng, 2, FIVE_PREDICTORS),
    ]
    records = [books.random_record(rng) for _ in range(4)]
    batch = pa.RecordBatch.from_pylist(records)
    lookup = EnsembleLookup(trees)

    actual = zip(
        lookup.staged_margins()(batch),
        lookup.contributions(names(FIVE_PREDICTORS))(batch),
    )
    for record, (staged, contributions) in zip(records, actual):
        exact = brute_force.exact_shapley_values(
            lambda coalition: sum(
                brute_force.predict_tree(tree, record, coalition) for tree in trees
            ),
            names(FIVE_PREDICTORS),
        )
        assert list(contributions) == pytest.approx(list(exact.values()), abs=1e-13)
        assert list(staged) == list(
            np.cumsum([brute_force.predict_tree(t, record) for t in trees])
        )


def test_shapley_interactions_match_brute_force(odd):
    rng = random.Random(8)
    features = names(FIVE_PREDICTORS)
    model = TreeModel(
        [books.random_tree(rng, depth, FIVE_PREDICTORS) for depth in (0, 1, 5)],
        FIVE_PREDICTORS,
    )

    def compute_interaction(record: dict, a: str, b: str) -> float:
        def marginal_contribution(coalition: frozenset) -> float:
            return sum(
                brute_force.predict_tree(tree, record, coalition | {a})
                - brute_force.predict_tree(tree, record, coalition)
                for tree in model.trees
            )

        return brute_force.exact_shapley_values(
            marginal_contribution, [name for name in features if name != a]
        )[b]

    records = collect_rows(odd.accounts)
    actual = interaction_summary(odd.accounts, model).collect()
    assert len(actual) == 10 and max(row.mean_abs for row in actual) > 0.01
    for a, b, mean_abs, max_abs in actual:
        magnitudes = np.abs([compute_interaction(record, a, b) for record in records])
        assert (mean_abs, max_abs) == pytest.approx(
            (magnitudes.mean(), magnitudes.max()), abs=1e-12
        )


def test_strongest_interaction_includes_latest_payment_status(spark, small_dir):
    pairs = (
        attribution.shapley_interactions(spark, small_dir)
        .orderBy(F.desc("mean_abs"))
        .collect()
    )
    assert len(pairs) == 120 and "pay_0" in pairs[0][:2]


@pytest.mark.parametrize("name", ["gbm", "glm"])
def test_sweep_matches_scoring_with_feature_overrides(odd, name):
    model, rng = odd.model(name), random.Random(3)
    overrides = [
        {},
        {"branch": "never seen"},
        {"age": 30.5},
        dict.fromkeys(PREDICTORS_BY_NAME),
    ]
    for size in range(1, 17):
        overrides.append(dict(rng.sample(list(books.random_record(rng).items()), size)))
    for row in collect_rows(odd.accounts.withColumn("margins", model.sweep(overrides))):
        expected = [brute_force.margin(model, row | override) for override in overrides]
        assert row["margins"] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_overrides_reaching_same_leaves_give_identical_margins():
    rng = random.Random(5)

    def make_stump(feature: str) -> Split:
        left = Leaf(0, 1.0, rng.random())
        right = Leaf(0, 1.0, rng.random())
        return Split(0, 2.0, 1.0, SplitCondition(feature, True, 40.0), left, right)

    lookup = EnsembleLookup(
        [make_stump(rng.choice(["age", "limit_bal"])) for _ in range(50)]
    )
    batch = pa.record_batch({"age": [30], "limit_bal": [1e4]})
    margins = lookup.sweep(
        [{"age": 31}, {"limit_bal": 2e4}, {"age": 0, "limit_bal": 50.0}]
    )(batch)
    assert set(margins[0]) == set(lookup.margins()(batch))


def test_models_round_trip_through_tables(spark, odd):
    assert (
        TreeModel.from_table(odd.gbm.to_table(spark), PREDICTORS).trees == odd.gbm.trees
    )
    assert (
        LogisticModel.from_table(odd.glm.to_table(spark), PREDICTORS).terms
        == odd.glm.terms
    )


def test_malformed_unknown_and_oversized_models_are_rejected(spark, odd, monkeypatch):
    nodes_df = odd.gbm.to_table(spark)
    dropped_node_id = odd.gbm.trees[1].left.node_id
    with pytest.raises(ValueError, match="one binary tree"):
        TreeModel.from_table(
            nodes_df.filter(F.col("node_id") != dropped_node_id), PREDICTORS
        )
    with pytest.raises(ValueError, match="unknown predictors"):
        TreeModel.from_table(nodes_df, FIVE_PREDICTORS)
    with pytest.raises(ValueError, match="no trees"):
        odd.tree_model("no such model")
    monkeypatch.setattr("riskglass.models.trees.MAX_NODES", 10)
    with pytest.raises(SizeLimitError):
        TreeModel.from_table(nodes_df, PREDICTORS)


def test_contributions_violating_additivity_fail_the_job(odd):
    mismatched_df = explain(odd.accounts, odd.tree_model("gbm_long"))
    with pytest.raises(Exception, match="do not rebuild"):
        contribution_table(mismatched_df, odd.gbm).collect()


def test_sigmoid_is_numerically_stable_and_row_sum_propagates_nulls(spark):
    df = spark.sql("SELECT -1e300 AS a, 1e300 AS b, 0D AS c, int(NULL) AS d")
    result_df = df.select(
        *map(columns.sigmoid, "abc"), columns.row_sum("abc"), columns.row_sum("cd")
    )
    assert tuple(result_df.first()) == (0.0, 1.0, 0.5, 0.0, None)


def test_literals_round_trip_through_spark_sql(spark):
    values = [
        *books.BRANCHES,
        "${spark.app.name}",
        "\\n\n'",
        0.1,
        -1e-300,
        1e22,
        -7,
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql.literal, values))}").first())
        == values
    )


@pytest.mark.parametrize(
    "change, complaint",
    [
        (lambda df: df.drop("age"), "age is absent"),
        (
            lambda df: df.withColumn("limit_bal", F.lit("high")),
            "limit_bal has unusable",
        ),
        (lambda df: df.withColumn("pay_0", F.lit(2.0)), "pay_0 has unusable"),
    ],
)
def test_invalid_predictor_schemas_are_rejected(odd, change, complaint):
    with pytest.raises(PredictorSchemaError, match=complaint):
        validate_predictors(change(odd.accounts), PREDICTORS)


def test_all_non_excluded_columns_are_treated_as_predictors(odd):
    assert tuple(odd.predictors) == PREDICTORS
    with pytest.raises(PredictorSchemaError, match="requested_at"):
        select_predictors(odd.deliveries, exclude=["id", "request_id"])

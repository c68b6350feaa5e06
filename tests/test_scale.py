"""Test the code paths for large or skewed tables by forcing them on small inputs."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskglass.jobs.review import review_models
from riskglass.operators import curves, joins, shapley
from riskglass.operators.grids import Grid
from riskglass.operators.ordered import SLICE, partition_with_overlap, running_totals
from riskglass.operators.quantiles import DECILES, exact_quantiles
from riskglass.operators.scoring import score
from riskglass.operators.what_if import compute_ticket_curves, match_tickets
from riskglass.plans import attribution, preparation, profiling, scoring
from riskglass.plans import curves as sweeps
from riskglass.sources.book import PREDICTORS_BY_NAME
from riskglass.sources.small import create_local_dataframe
from riskglass.sources.tables import Table
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    run_sql,
    get_reference_sql,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", None]), n, rng.randrange(9)) for n in range(900)
    ]
    df = create_local_dataframe(spark, rows, "key string, n int, amount int")
    for row in running_totals(df, ["key"], [F.desc("n")], ["amount"]).collect():
        group_rows = [(n, amount) for key, n, amount in rows if key == row.key]
        assert row.running_amount == sum(
            amount for n, amount in group_rows if n >= row.n
        )
        assert row.total_amount == sum(amount for _, amount in group_rows)


def test_overlapping_partitions_split_a_group_and_preserve_lag(spark):
    partitioned_df = partition_with_overlap(
        spark.range(1000).selectExpr("7 AS key", "id AS n"), ["key", "n"]
    )
    assert partitioned_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 250
    previous = F.lag("n").over(Window.partitionBy("key", SLICE).orderBy("n"))
    pairs_df = partitioned_df.select(previous.alias("previous"), "n").dropna()
    assert sorted(pairs_df.collect()) == list(itertools.pairwise(range(1000)))


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(900).selectExpr(
        "id AS n", "if(id < 600, 1, nullif(id % 7, 0)) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "10 * id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, "key")
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.n for row in actual) == list(range(900))
    assert all(
        row.value == (10 * row.key if row.key in range(5) else None) for row in actual
    )
    assert len({row.task for row in actual if row.key == 1}) > 4


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    duplicates_df = spark.range(0, 900, numPartitions=30).selectExpr(
        "int(id >= 0) AS key"
    )
    joined_df = joins.salted_join(
        duplicates_df, spark.range(5).selectExpr("int(id) AS key"), "key"
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 900 and max(sizes) <= 300


def test_exact_quantiles_on_clustered_tied_and_extreme_values(spark):
    rng = np.random.default_rng(2)
    series = [
        1.7e9 + rng.random(30_000),
        np.r_[np.zeros(5000), rng.normal(size=5000)],
        np.r_[1 + rng.random(9000) * 1e-13, 1.005],
        np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.0, 1.7e308]),
        np.array([42.0]),
    ]
    rows = [(i, value) for i, values in enumerate(series) for value in values]
    probabilities = [*DECILES, Fraction(1, 3)]
    actual = exact_quantiles(
        create_local_dataframe(spark, rows, "series int, value double"), probabilities
    )
    for i, values in enumerate(series):
        expected = np.quantile(values, np.array(probabilities, float))
        np.testing.assert_allclose(actual[i], expected, rtol=1e-14, atol=1e-300)


@pytest.mark.parametrize(
    "query",
    [
        preparation.encode_categoricals,
        profiling.low_support_records,
        profiling.predictor_correlations,
    ],
)
def test_lookups_too_large_to_broadcast(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 360)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    result = query(spark, odd_dir)
    assert "_salt" in get_query_plan(result)
    assert_same_rows(result.toArrow(), run_sql(get_reference_sql(query), odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        sweeps.partial_dependence,
        sweeps.partial_dependence_two_way,
        sweeps.ice_curves,
        sweeps.ice_frame,
        sweeps.ice_on_request,
        sweeps.pdp_ice_divergence,
        sweeps.monotonicity_check,
        attribution.shapley_dependence,
    ],
)
def test_grids_too_large_to_collect_or_broadcast(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr("riskglass.operators.grids.MAX_LISTED_LEVELS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, odd_dir).toArrow(), run_sql(get_reference_sql(query), odd_dir)
    )


def test_high_cardinality_feature_is_reviewed_and_swept_across_partitions(
    odd, output, monkeypatch
):
    accounts_df = odd.accounts.filter("id < 47").selectExpr(
        "explode(sequence(100 * id, 100 * id + 99)) AS id", "* EXCEPT (id, branch)"
    )
    accounts_df = accounts_df.withColumn("branch", F.col("id").cast("string"))
    review_models(
        accounts_df, odd.past_accounts, {"gbm": odd.gbm}, odd.expected_signs, output
    )
    assert (
        Table(output / "gbm/curves").read().filter("feature = 'branch'").count() == 5000
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    grid = Grid.of(
        accounts_df, [PREDICTORS_BY_NAME["pay_0"], PREDICTORS_BY_NAME["branch"]]
    )
    tickets_df = odd.spark.range(40).selectExpr(
        "id AS ticket_id", "7L AS id", "'branch' AS feature"
    )
    curves_df = compute_ticket_curves(
        match_tickets(tickets_df, accounts_df, odd.gbm.predictors), odd.gbm, grid
    )
    sizes = [
        row["count"]
        for row in curves_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert list(grid.listed) == ["pay_0"] and sum(sizes) == 40 * 5000 > 2 * max(sizes)


def test_sampled_contributions_scale_partition_count_with_evaluations(odd, monkeypatch):
    monkeypatch.setattr(shapley, "EVALUATIONS_PER_TASK", 16)
    contributions_df = shapley.sample_ensemble_contributions(
        odd.accounts, [odd.glm], orders=2
    )
    assert contributions_df.rdd.getNumPartitions() > odd.accounts.count()


def test_custom_scorer_curves_match_model_partial_dependence(odd):
    grid = Grid.of(
        odd.accounts, [PREDICTORS_BY_NAME["branch"], PREDICTORS_BY_NAME["age"]]
    )
    ice_df = curves.ice_curves_from_scorer(
        odd.accounts, lambda df: score(df, odd.gbm), grid
    )
    pdp_df = curves.partial_dependence(odd.accounts, {"gbm": odd.gbm}, grid).drop(
        "model"
    )
    assert_same_rows(curves.average_curves(ice_df).toArrow(), pdp_df.toArrow())


def test_scoring_avoids_shuffle_and_glm_avoids_python_udf(spark, odd_dir):
    gbm_plan, glm_plan = (
        get_query_plan(q(spark, odd_dir))
        for q in (scoring.score_gbm, scoring.score_glm)
    )
    assert "Exchange" not in gbm_plan + glm_plan
    assert gbm_plan.count("ArrowEvalPython") == 1 and "Python" not in glm_plan


def test_top_n_and_deduplication_apply_group_limit_before_shuffle(spark, odd, odd_dir):
    for df in attribution.riskiest_per_branch(spark, odd_dir), odd.requests:
        assert "WindowGroupLimit" in get_query_plan(df).rpartition("Exchange")[2]

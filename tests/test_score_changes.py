"""Test that each request is paired with the previous one before its score change is explained."""

import itertools

import pytest
from pyspark.sql import functions as F

from riskglass.operators import ordered
from riskglass.plans import attribution
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    run_sql,
    get_reference_sql,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_contributions_are_not_shuffled(spark, odd_dir):
    plan = get_query_plan(attribution.score_change_reasons(spark, odd_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.partition("ArrowEvalPython")[0]


@pytest.mark.parametrize("rows, groups", [(0, 1000), (2, 1), (1000, 1000)])
def test_edge_case_score_changes_are_independent_of_large_group_thresholds(
    spark, odd_dir, monkeypatch, rows, groups
):
    monkeypatch.setattr(ordered, "LARGE_GROUP_ROWS", rows)
    monkeypatch.setattr(ordered, "MAX_LARGE_GROUPS", groups)
    query = attribution.score_change_reasons
    assert_same_rows(
        query(spark, odd_dir).toArrow(), run_sql(get_reference_sql(query), odd_dir)
    )


def test_only_large_groups_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "LARGE_GROUP_ROWS", 100)
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 900, 7, id % 2) AS key", "id AS n"
    )
    paired_df = ordered.with_previous_row(skewed_df, "key", ["n"], ["n"])
    actual = paired_df.withColumn("task", F.spark_partition_id()).collect()
    for key, values in {
        7: range(900),
        0: range(900, 1000, 2),
        1: range(901, 1000, 2),
    }.items():
        pairs = sorted((row.previous.n, row.n) for row in actual if row.key == key)
        assert pairs == list(itertools.pairwise(values))
        assert (len({row.task for row in actual if row.key == key}) > 1) == (key == 7)

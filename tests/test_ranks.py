"""Test that ranks are exact with both the value lookup and range partitioning strategies."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskglass.operators import joins
from riskglass.operators.profile import compute_correlations
from riskglass.operators.ranks import with_ranks
from riskglass.predictors import Predictor
from riskglass.sources.small import create_local_dataframe
from tests.comparison import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

COLUMNS = [
    Predictor("bill", "double"),
    Predictor("paid", "double"),
    Predictor("status", "int"),
]
# Large enough to broadcast a column's ranges, but not thousands of distinct amounts.
SMALL_BYTE_LIMIT = 20_000


def accounts(spark):
    """Build accounts with skewed amounts, ties, signed zeros, extreme values, nulls and NaNs."""
    edge_values = [None, math.nan, math.inf, -0.0, 5e-324, 1e100, -1e100, 0.1 + 0.2]
    rows = [
        (
            (
                0.0
                if n % 3 == 0
                else edge_values[n % 8] if n % 5 == 0 else n * 7919 % 2003 - 300.5
            ),
            None if n % 4 == 0 else n * 31 % 4001 / 8,
            None if n % 11 == 0 else n % 7 - 2,
        )
        for n in range(6000)
    ]
    return create_local_dataframe(
        spark, rows + rows[:500], "bill double, paid double, status int"
    )


def test_ranking_shuffles_once_per_amount_column_without_sort_merge_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", SMALL_BYTE_LIMIT)
    ranking_plan = get_query_plan(
        compute_correlations(accounts(spark), COLUMNS)
    ).partition("MapInArrow")[2]
    assert ranking_plan.count("- Exchange") == 2 and "SortMergeJoin" not in ranking_plan


@pytest.mark.parametrize("room", [SMALL_BYTE_LIMIT, joins.BROADCAST_BYTES])
def test_ties_get_average_rank(spark, monkeypatch, room):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    df = accounts(spark).withColumn("bill", F.expr(COLUMNS[0].number_sql))
    actual = with_ranks(df, "rank_").toArrow().to_pandas()
    assert len(actual) == df.count()
    expected = actual[df.columns].rank().add_prefix("rank_")
    pd.testing.assert_frame_equal(actual[expected.columns], expected, check_exact=True)


@pytest.mark.parametrize("common", ["0D", "NULL"])
def test_ranking_spreads_skewed_value_across_partitions(spark, monkeypatch, common):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", SMALL_BYTE_LIMIT)
    monkeypatch.setattr("riskglass.operators.ranks.MAX_ROWS_PER_TASK", 1000)
    df = spark.range(12_000).selectExpr(
        f"if(id % 2 = 0, {common}, id) bill", "id % 99 age"
    )
    partition_counts = (
        with_ranks(df, "rank_").groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 12
        and max(row["count"] for row in partition_counts) < 2000
    )


@pytest.mark.parametrize("kept", ["true", "paid IS NULL", "false"])
def test_edge_case_correlations_match_across_ranking_strategies(
    spark, monkeypatch, kept
):
    df = accounts(spark).where(kept)
    lookup_result = compute_correlations(df, COLUMNS).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", SMALL_BYTE_LIMIT)
    assert len(lookup_result) == 3
    assert_same_rows(compute_correlations(df, COLUMNS).toArrow(), lookup_result)

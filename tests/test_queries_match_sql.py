"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from riskglass.cli import get_query_catalog
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = [
    pytest.param(q, id=name)
    for name, q in get_query_catalog().items()
    if get_reference_sql(q)
]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_typical_data(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(), run_sql(get_reference_sql(query), small_dir)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, odd_dir, many_partitions, query
):
    result_df = query(spark, odd_dir)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_query_plan(result_df)
    expected = run_sql(get_reference_sql(query), odd_dir)
    assert len(expected) > 0
    assert_same_rows(result_df.toArrow(), expected)

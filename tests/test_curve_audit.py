"""Test that the one-row-per-curve audit of short curves matches the general implementation."""

import pytest
from pyspark.sql import functions as F

from riskglass.operators import curve_checks
from riskglass.operators.grids import Grid
from tests.comparison import assert_same_rows, get_query_plan
from tests.made_up import FEW_PREDICTORS, make_labelled_accounts


def audit(accounts_df, values=([1.0, 2.5, 700.0], [0, 1, None, 3])):
    def score_sine(df):
        return df.withColumn(
            "p1", F.expr("pow(sin(nvl(limit_bal, 1) + nvl(pay_0, 9)), 2)")
        )

    grid = Grid.given(accounts_df.sparkSession, dict(zip(FEW_PREDICTORS, values)))
    return curve_checks.audit_curves(
        accounts_df, score_sine, grid, {"limit_bal": -1, "pay_0": 1}
    )


def test_window_is_used_only_for_duplicate_records(spark):
    accounts_df = make_labelled_accounts(spark, 60)
    unique_df = audit(accounts_df)
    duplicated_df = audit(accounts_df.union(accounts_df))
    assert "Window" not in get_query_plan(unique_df) and "Window" in get_query_plan(
        duplicated_df
    )
    assert_same_rows(unique_df.toArrow(), duplicated_df.toArrow())


def test_all_predictors_are_audited_in_one_scan(spark):
    assert (
        get_query_plan(audit(make_labelled_accounts(spark, 60))).count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "values",
    [
        ([1.0], [2]),
        ([1.0], [None, 0, 1, 2]),
        ([], [0, None, 1]),
        ([1.0, 2.0, 3.0, 4.0, 5.0], [0, None, None, 3]),
    ],
)
def test_fast_path_matches_general_path_for_uneven_grids_and_null_id(
    spark, monkeypatch, values
):
    accounts_df = make_labelled_accounts(spark, 60).withColumn(
        "id", F.expr("nullif(id, 5)")
    )
    fast_path_df = audit(accounts_df, values)
    monkeypatch.setattr(curve_checks, "MAX_POINT_COLUMNS", 0)
    assert "Window" not in get_query_plan(fast_path_df)
    assert_same_rows(fast_path_df.toArrow(), audit(accounts_df, values).toArrow())


def test_empty_input_returns_no_rows(spark):
    assert audit(make_labelled_accounts(spark, 0)).count() == 0

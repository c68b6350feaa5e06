"""Test that performance report tables share one computation of the per-threshold counts."""

from pyspark.sql import functions as F

from riskglass.operators.metrics import performance_report
from tests.comparison import get_query_plan
from tests.made_up import make_labelled_accounts


def test_report_tables_do_not_recompute_running_totals(spark):
    scored_df = make_labelled_accounts(spark, 200).withColumn(
        "p1", F.expr("(1 + nvl(pay_0, 4)) / 10")
    )
    report = performance_report(scored_df, ["split_name"])
    assert not any("Window" in get_query_plan(df) for df in report.values())
    assert [df.count() for df in report.values()] == [2, 10, 2]

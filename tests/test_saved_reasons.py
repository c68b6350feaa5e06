"""Test that explaining a saved model preserves passthrough columns without a join."""

from riskglass.jobs.saving import explain_saved_model
from riskglass.sources.saved_models import save_model
from riskglass.sources.tables import Table
from tests.comparison import get_query_plan


def test_passthrough_columns_appear_in_every_explanation_row(odd, output):
    save_model(odd.gbm, Table(output))
    explained_df = explain_saved_model(
        output.path, odd.accounts.withColumn("was", odd.gbm.p1()), ["was"]
    )
    actual = explained_df.collect()
    assert len(actual) == 16 * odd.accounts.count() and all(
        row.was == row.p1 for row in actual
    )
    assert "Join" not in get_query_plan(explained_df)

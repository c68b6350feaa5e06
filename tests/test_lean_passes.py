"""Test boosting optimisations that must not change the fitted trees. All rows are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from riskglass.models.bins import MAX_COMPARED_EDGES, Bins
from riskglass.session import BATCH_BYTES_SETTING, narrow_rows


def test_narrow_rows_are_batched_by_row_count_unless_byte_limit_is_set(spark):
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    def get_batch_sizes(num_rows: int, width: int) -> list[int]:
        df = spark.range(0, num_rows, numPartitions=1).selectExpr(
            f"repeat(id, {width}) AS text"
        )
        return [row.n for row in df.mapInArrow(count_rows, "n long").collect()]

    with narrow_rows(spark):
        assert get_batch_sizes(10, 2**23) == [10]
    assert len(get_batch_sizes(10, 2**23)) > 1
    spark.conf.set(BATCH_BYTES_SETTING, "100")
    try:
        with narrow_rows(spark):
            assert get_batch_sizes(3, 200) == [1, 1, 1]
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.mark.parametrize("edges", [0, 3, MAX_COMPARED_EDGES, 300])
def test_numeric_values_are_assigned_to_left_closed_bins(edges):
    values = pa.array([None, np.nan, np.inf, -np.inf, -1.0, -0.0, 1.5, 2.0, 1e9])
    actual = Bins("a", True, tuple(map(float, range(edges)))).assign(values)
    assert actual.tolist() == [
        0,
        0,
        0,
        0,
        *(1 + min(edges, n) for n in (0, 1, 2, 3, edges)),
    ]

"""Correlations of many column pairs, computed from co-moments pre-aggregated in each partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.models.bins import to_float_array

MOMENT_COLUMNS = (
    "x",
    "y",
    "xx",
    "xy",
    "yx",
    "yy",
    "low_x",
    "low_y",
    "high_x",
    "high_y",
)


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n`` and Pearson ``correlation`` per ``pair`` index, over pairwise complete rows.

    The correlation is null if either column is constant over those rows. Only one row per
    partition and pair is shuffled.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = [_CoMoments() for _ in pairs]
        for batch in batches:
            arrays = {name: to_float_array(batch[name]) for name in columns}
            non_missing = {name: ~np.isnan(values) for name, values in arrays.items()}
            for (a, b), acc in zip(pairs, moments):
                if (mask := non_missing[a] & non_missing[b]).any():
                    acc.add(np.array([arrays[a][mask], arrays[b][mask]]))
        if partials := [
            {"pair": i, **acc.fields()} for i, acc in enumerate(moments) if acc.n
        ]:
            yield pa.RecordBatch.from_pylist(partials)

    def merge_co_moments(a: str, b: str) -> Column:
        return F.expr(f"sum({a}{b} + n * {a} * {b})")

    schema = ", ".join(
        ["pair bigint, n bigint", *(f"{name} double" for name in MOMENT_COLUMNS)]
    )
    n, window = F.col("n"), Window.partitionBy("pair")
    centred = {
        c: F.col(c) - F.sum(n * F.col(c)).over(window) / F.sum(n).over(window)
        for c in "xy"
    }
    both_vary = F.expr("min(low_x) < max(high_x) AND min(low_y) < max(high_y)")
    denominator = F.sqrt(merge_co_moments("x", "x")) * F.sqrt(
        merge_co_moments("y", "y")
    )
    correlation = F.when(
        both_vary, F.try_divide(merge_co_moments("x", "y"), denominator)
    )
    return (
        df.select(*map(sql.identifier, columns))
        .mapInArrow(aggregate_partition, schema)
        .withColumns(centred)
        .groupBy("pair")
        .agg(F.sum(n).alias("n"), correlation.alias("correlation"))
    )


class _CoMoments:
    """Numerically stable accumulator for the means, co-moments and min/max of two columns."""

    def __init__(self):
        self.n = 0
        self.means = np.zeros(2)
        self.products = np.zeros((2, 2))
        self.low = np.full(2, np.inf)
        self.high = np.full(2, -np.inf)

    def add(self, values: np.ndarray) -> None:
        size, means = values.shape[1], values.mean(axis=1)
        centred = values - means[:, None]
        delta = means - self.means
        weight = size / (self.n + size)
        self.products += centred @ centred.T + np.outer(delta, delta) * self.n * weight
        self.means += delta * weight
        self.low = np.minimum(self.low, values.min(axis=1))
        self.high = np.maximum(self.high, values.max(axis=1))
        self.n += size

    def fields(self) -> dict:
        values = [*self.means, *self.products.ravel(), *self.low, *self.high]
        return {"n": self.n, **dict(zip(MOMENT_COLUMNS, values))}

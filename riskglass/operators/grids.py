"""Grids of predictor values at which what-if curves are evaluated."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.models.base import Model, FeatureOverrides
from riskglass.operators.histograms import bin_index_sql, histograms, with_bin_codes
from riskglass.operators.joins import is_broadcastable
from riskglass.operators.levels import level_counts, ordered_levels
from riskglass.operators.quantiles import deciles
from riskglass.predictors import Predictor, Value, categorical, numeric
from riskglass.session import run_concurrently
from riskglass.sources.folders import checkpoint
from riskglass.sources.small import collect_if_small, create_local_dataframe

# Above this cardinality, a predictor's levels stay in a distributed table. Results are unaffected.
MAX_LISTED_LEVELS = 1000
POINT_COLUMNS = ("feature", "grid_pos", "num_value", "cat_value")


class SweepPoint(NamedTuple):
    """A sweep setting, with its index and the number of grid points it represents."""

    number: int
    setting: FeatureOverrides
    points: int


@dataclass(frozen=True)
class Grid:
    """The values to evaluate for a set of predictors, in sweep order.

    ``points`` has one row of ``POINT_COLUMNS`` per value. ``listed`` holds the same values on the
    driver, except for high-cardinality predictors.
    """

    predictors: tuple[Predictor, ...]
    points: DataFrame
    listed: Mapping[str, Sequence[Value]]

    @classmethod
    def given(
        cls, spark: SparkSession, values: Mapping[Predictor, Sequence[Value]]
    ) -> Grid:
        """Build a grid from explicit values, preserving their order."""
        rows = [
            (predictor.name, grid_pos, *_value_fields(predictor, value))
            for predictor, points in values.items()
            for grid_pos, value in enumerate(points)
        ]
        schema = "feature string, grid_pos int, num_value double, cat_value string"
        listed = {predictor.name: list(points) for predictor, points in values.items()}
        return cls(tuple(values), create_local_dataframe(spark, rows, schema), listed)

    @classmethod
    def of(cls, records: DataFrame, predictors: Sequence[Predictor]) -> Grid:
        """Build a grid from the records' ordered levels (including null) or distinct deciles."""

        def try_collect_levels() -> list[Row] | None:
            if not categorical(predictors):
                return []
            return collect_if_small(
                level_counts(records, predictors), MAX_LISTED_LEVELS
            )

        quantiles, levels = run_concurrently(
            records.sparkSession,
            [partial(deciles, records, numeric(predictors)), try_collect_levels],
        )
        values = {p: sorted(set(quantiles[p.name])) for p in numeric(predictors)}
        high_cardinality = []
        if levels is None:
            levels_df = checkpoint(ordered_levels(records, predictors).drop("n"))
            over_limit = levels_df.filter(F.col("grid_pos") == MAX_LISTED_LEVELS)
            high_cardinality = [row.feature for row in over_limit.collect()]
            levels = levels_df.filter(
                ~F.col("feature").isin(high_cardinality)
            ).collect()
        for p in categorical(predictors):
            ordered = p.in_level_order(
                row.cat_value for row in levels if row.feature == p.name
            )
            values[p] = [p.value_of(level) for level in ordered]
        listed_values = {
            p: values[p] for p in predictors if p.name not in high_cardinality
        }
        grid = cls.given(records.sparkSession, listed_values)
        if not high_cardinality:
            return grid
        points = grid.points.unionByName(
            levels_df.filter(F.col("feature").isin(high_cardinality)), True
        )
        return cls(tuple(predictors), points, grid.listed)

    @property
    def is_listed(self) -> bool:
        return len(self.listed) == len(self.predictors)

    @cached_property
    def _is_small(self) -> bool:
        return self.is_listed or is_broadcastable(self.points)

    def values(self, feature: str) -> Sequence[Value]:
        """Return the values of a numeric or other listed predictor, in grid order."""
        return self.listed[feature]

    def spans(self) -> dict[str, range]:
        """Return each predictor's range of setting indices.

        Requires a fully listed grid, which an all-numeric grid always is.
        """
        sizes = {p.name: len(self.values(p.name)) for p in self.predictors}
        ends = itertools.accumulate(sizes.values())
        return {
            name: range(end - size, end)
            for (name, size), end in zip(sizes.items(), ends)
        }

    def fan_out(
        self, df: DataFrame, points: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Join ``df`` to a table of this grid's points on heavily skewed keys.

        The points are broadcast if they are small enough. Otherwise ``df`` is salted and the
        points are replicated for each salt value.
        """
        if self._is_small:
            return df.join(F.broadcast(points), list(join_keys))
        num_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
        salted = df.withColumn(
            "_lane", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
        )
        replicated = points.withColumn(
            "_lane", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
        )
        return salted.join(replicated, [*join_keys, "_lane"]).drop("_lane")

    def settings(
        self, models: Collection[Model]
    ) -> tuple[list[FeatureOverrides], DataFrame]:
        """Return the feature overrides to score, and the grid points with their ``setting`` index.

        For high-cardinality predictors, only levels known to a model need their own setting:
        all others score exactly like a missing value.
        """
        settings: list[FeatureOverrides] = []
        cases, level_rows = [], []
        for predictor in self.predictors:
            name, values, offset = (
                predictor.name,
                self.listed.get(predictor.name),
                len(settings),
            )
            index_sql = f"{offset} + grid_pos"
            if values is None:
                levels = sorted(
                    {level for model in models for level in model.levels(name)}
                )
                level_rows += [
                    (name, level, i) for i, level in enumerate(levels, start=offset + 1)
                ]
                values = [None, *map(predictor.value_of, levels)]
                index_sql = f"coalesce(setting, {offset})"
            cases.append(f"WHEN {sql.literal(name)} THEN {index_sql}")
            settings += [{name: value} for value in values]
        points = self.points
        if not self.is_listed:
            schema = "feature string, cat_value string, setting int"
            level_settings = create_local_dataframe(
                points.sparkSession, level_rows, schema
            )
            points = points.join(level_settings, ["feature", "cat_value"], "left")
        setting_sql = f"CASE feature {' '.join(cases)} END" if cases else "NULL"
        return settings, points.selectExpr(
            *POINT_COLUMNS, f"int({setting_sql}) AS setting"
        )

    def stops(self, models: Collection[Model]) -> dict[str, list[SweepPoint]]:
        """Return the settings used by at least one grid point, grouped by predictor.

        For high-cardinality predictors, the result size is bounded by the models' known levels.
        """
        settings, points = self.settings(models)
        counts = dict.fromkeys(range(len(settings)), 1)
        if not self.is_listed:
            counts = dict(sorted(points.groupBy("setting").count().collect()))
        used = [
            SweepPoint(index, settings[index], count) for index, count in counts.items()
        ]
        return {
            p.name: [pt for pt in used if p.name in pt.setting] for p in self.predictors
        }


def expand_over_grid(records: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each record per grid point, overriding the predictor with that point's value."""
    if grid.is_listed:
        sizes = {feature: len(values) for feature, values in grid.listed.items()}
    else:
        sizes = dict(grid.points.groupBy("feature").count().collect())
    sizes_sql = sql.rows(
        {"feature": sql.literal(f), "_size": str(n)} for f, n in sizes.items()
    )
    exploded = (
        records.selectExpr("*", sizes_sql)
        .filter("_size > 0")
        .selectExpr("*", "explode(sequence(0, _size - 1)) AS grid_pos")
    )
    joined = grid.fan_out(exploded, grid.points, ["feature", "grid_pos"])
    return apply_grid_point(joined, grid.predictors).select(
        *records.columns, *POINT_COLUMNS
    )


def apply_grid_point(df: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """In each row, set the predictor named in ``feature`` to the row's grid point value."""

    def build_override(p: Predictor) -> Column:
        value_sql = (
            f"CAST(cat_value AS {p.data_type})" if p.categorical else "num_value"
        )
        return F.expr(
            f"if(feature = {sql.literal(p.name)}, {value_sql}, {p.column_sql})"
        )

    return df.withColumns(
        {predictor.name: build_override(predictor) for predictor in predictors}
    )


def point_histogram(
    records: DataFrame, grid: Grid, *aggs: Column, keep_empty: bool = True
) -> DataFrame:
    """Compute the record count ``n`` and any extra aggregates per grid point.

    A numeric value maps to the last point at or below it, or to the first point if there is none.
    With ``keep_empty``, the result has exactly the grid's points. Otherwise it has the non-empty
    points, plus a row with ``grid_pos`` -1 for each missing value or level not in the grid.
    """
    bins = {
        p.name: bin_index_sql(p, grid.values(p.name)[1:])
        for p in numeric(grid.predictors)
    }
    counts = histograms(
        with_bin_codes(records, grid.predictors, bins), grid.predictors, *aggs
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("feature", "bin", "cat_value").alias("point")
    bin_index = F.when(F.col("num_value").isNotNull(), F.col("grid_pos"))
    agg_cols = counts.drop("place", "feature", "bin", "cat_value").columns
    return (
        grid.points.withColumn("bin", bin_index)
        .select(join_key, "grid_pos", "num_value")
        .join(
            counts.select(join_key, *agg_cols),
            "point",
            "left" if keep_empty else "right",
        )
        .fillna({"grid_pos": -1, "n": 0})
        .select("point.feature", "grid_pos", "num_value", "point.cat_value", *agg_cols)
    )


def _value_fields(
    predictor: Predictor, value: Value
) -> tuple[float | None, str | None]:
    if value is None:
        return None, None
    return (None, str(value)) if predictor.categorical else (float(value), None)

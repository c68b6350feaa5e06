"""Additive logistic models (GAMs): one shape function per predictor, and no interactions.

A numeric predictor's shape function is piecewise linear between quantile knots and constant beyond
them. It is a sum of ramp basis functions, one per interval, so a ridge penalty on the ramps keeps
it smooth (Eilers and Marx, 1996). The ramps and all categorical levels are fitted jointly: by MLlib
when the feature vectors are small enough to cache, and otherwise by Newton's method, which
minimises the same objective.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import sigmoid
from riskglass.models.base import apply_array_kernel
from riskglass.models.bins import Bins, to_float_array
from riskglass.models.logistic import INTERCEPT, LogisticModel, Term
from riskglass.operators.grids import POINT_COLUMNS, Grid, apply_grid_point
from riskglass.operators.levels import level_counts
from riskglass.operators.quantiles import (
    DECILES,
    exact_quantiles,
    unpivot_numeric_values,
)
from riskglass.predictors import Predictor, categorical, names, numeric
from riskglass.sources.folders import WorkingTable
from riskglass.sources.small import collect_if_small
from riskglass.training.logistic import fit_logistic
from riskglass.training.newton import MAX_NEWTON_TERMS, solve_ridge, sum_over_batches

# The outermost knots lie inside the data range so that outliers do not widen the end intervals.
KNOT_SHARES = (Fraction(1, 50), *DECILES[1:-1], Fraction(49, 50))
# MLlib caches a value and an index for every basis column of every row.
BYTES_PER_PART, MAX_VECTOR_BYTES = 12, 256 * 2**20


@dataclass(frozen=True)
class AdditiveModel:
    """Each predictor's ``knots`` (empty if categorical) and a linear model on the basis columns."""

    knots: Mapping[Predictor, Sequence[float]]
    linear: LogisticModel

    @property
    def intercept(self) -> float:
        return self.linear.bias

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``effects``, an array in predictor order, and the resulting ``margin`` and ``p1``.

        Each effect is in log-odds and has mean 0 over the training data.
        """
        knots = self.knots
        contribution_fns = self.linear.contribution_functions()

        def compute_effects(batch: pa.RecordBatch) -> np.ndarray:
            fn_iter = iter(contribution_fns)
            bases = (
                _compute_basis_values(p, batch[p.name], feature_knots)
                for p, feature_knots in knots.items()
            )
            return np.column_stack(
                [sum(next(fn_iter)(column) for column in basis) for basis in bases]
            )

        return (
            records.withColumn(
                "effects", apply_array_kernel(compute_effects, names(knots), "effects")
            )
            .withColumn(
                "margin",
                F.aggregate("effects", F.lit(self.intercept), lambda acc, x: acc + x),
            )
            .withColumn("p1", sigmoid("margin"))
        )

    def explain(self, records: DataFrame) -> DataFrame:
        """Return one row per record and predictor, with that predictor's effect on the margin."""
        feature_expr = f"{sql.array(names(self.knots), 'string')}[place] AS feature"
        intercept_expr = f"{sql.literal(self.intercept)} AS intercept"
        return (
            self.score(records)
            .selectExpr("id", "p1", "posexplode(effects) AS (place, effect)")
            .selectExpr("id", feature_expr, "effect", intercept_expr, "p1")
        )

    def curves(self, spark: SparkSession) -> DataFrame:
        """Return each predictor's ``effect`` at its knots or levels, then for a missing value."""
        grid_values = {
            p: [
                *map(p.value_of, self.linear.levels(_basis_column_name(i, 0))),
                *knots,
                None,
            ]
            for i, (p, knots) in enumerate(self.knots.items())
        }
        null_columns = {p.name: F.lit(None).cast(p.data_type) for p in self.knots}
        points_df = apply_grid_point(
            Grid.given(spark, grid_values).points.withColumns(null_columns),
            list(self.knots),
        )
        feature_index = (
            f"int(array_position({sql.array(names(self.knots), 'string')}, feature))"
        )
        return self.score(points_df).selectExpr(
            *POINT_COLUMNS, f"element_at(effects, {feature_index}) effect"
        )


def fit_additive(
    df: DataFrame, predictors: Sequence[Predictor], l2_penalty: float = 10.0
) -> AdditiveModel:
    """Fit an additive model to labelled rows. ``l2_penalty`` is relative to the summed log loss."""
    numeric_predictors = numeric(predictors)
    quantiles = (
        exact_quantiles(unpivot_numeric_values(df, numeric_predictors), KNOT_SHARES)
        if numeric_predictors
        else {}
    )
    knots = dict.fromkeys(predictors, ())
    knots |= {
        numeric_predictors[i]: sorted(set(values)) for i, values in quantiles.items()
    }
    basis_columns = [column for basis in _basis_expressions(knots) for column in basis]
    n, positives = df.selectExpr("count(*)", "count_if(label = 1)").first()
    linear = None
    if (
        n * len(basis_columns) * BYTES_PER_PART > MAX_VECTOR_BYTES
        and l2_penalty > 0
        and 0 < positives < n
    ):
        with WorkingTable(
            df.selectExpr("label", *[p.column_sql for p in knots])
        ) as working_table:
            linear = _fit_by_newton(working_table.rows, n, knots, l2_penalty)
    if linear is None:
        design_df = _with_basis_columns(df, knots)
        linear = fit_logistic(
            design_df, basis_columns, l2_penalty / max(1, n), drop_first=False
        )
    return AdditiveModel(knots, linear)


def _fit_by_newton(
    df: DataFrame, n: int, knots: Mapping[Predictor, Sequence[float]], l2_penalty: float
) -> LogisticModel | None:
    """Fit ``fit_logistic``'s terms without materialising the basis; return None if too many."""
    basis_columns = {
        p: list(basis) for p, basis in zip(knots, _basis_expressions(knots))
    }
    numeric_predictors = numeric(knots)
    categorical_predictors = categorical(knots)
    numeric_basis_names = [
        column.name for p in numeric_predictors for column in basis_columns[p]
    ]
    max_levels = MAX_NEWTON_TERMS - len(numeric_basis_names)
    if max_levels < 0:
        return None
    counts = (
        collect_if_small(level_counts(df, categorical_predictors).dropna(), max_levels)
        if categorical_predictors
        else []
    )
    if counts is None:
        return None
    frequencies = {
        p: {r.cat_value: r.n / n for r in counts if r.feature == p.name}
        for p in categorical_predictors
    }
    level_bins = {
        p: Bins(p.name, False, tuple(p.in_level_order(freqs)))
        for p, freqs in frequencies.items()
    }

    def compute_numeric_basis(batch: pa.RecordBatch) -> np.ndarray:
        arrays = [
            v.to_numpy()
            for p in numeric_predictors
            for v in _compute_basis_values(p, batch[p.name], knots[p])
        ]
        return np.array(arrays).reshape(len(numeric_basis_names), len(batch))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = compute_numeric_basis(batch)
        return np.r_[
            np.isfinite(values).sum(axis=1),
            np.nansum(values, 1),
            np.nansum(values**2, 1),
        ]

    finite_counts, sums, sums_of_squares = np.split(
        sum_over_batches(df, compute_moments), 3
    )
    means = sums / np.maximum(finite_counts, 1)
    variances = sums_of_squares / np.maximum(finite_counts, 1) - np.square(means)
    scales = np.where(variances > 0, variances, np.inf) ** -0.5
    terms = [
        Term(name, "numeric", name, None, 0.0, m)
        for name, m in zip(numeric_basis_names, means.tolist())
    ]
    for p, bins in level_bins.items():
        name = basis_columns[p][0].name
        terms += [
            Term(f"{name}.{v}", "level", name, v, 0.0, frequencies[p][v])
            for v in bins.marks
        ]

    def compute_term_values(batch: pa.RecordBatch) -> np.ndarray:
        scaled = (compute_numeric_basis(batch) - means[:, None]) * scales[:, None]
        scaled[np.isnan(scaled)] = 0
        one_hot = [
            b.assign(batch[p.name]) == np.arange(1, b.size)[:, None]
            for p, b in level_bins.items()
        ]
        return np.vstack([scaled, *one_hot])

    [intercept], coefficients = np.split(
        solve_ridge(df, compute_term_values, len(terms), l2_penalty), [1]
    )
    coefficients[: len(numeric_basis_names)] *= scales
    intercept -= coefficients[: len(numeric_basis_names)] @ means
    intercept_term = Term(INTERCEPT, INTERCEPT, INTERCEPT, None, float(intercept), 1.0)
    terms = [
        term._replace(coefficient=value)
        for term, value in zip(terms, coefficients.tolist())
    ]
    return LogisticModel(
        [intercept_term, *terms],
        [column for basis in basis_columns.values() for column in basis],
    )


def _basis_expressions(
    knots: Mapping[Predictor, Sequence[float]],
) -> list[dict[Predictor, str]]:
    """For each predictor, map its basis columns (the linear model's inputs) to SQL expressions."""
    bases = []
    for i, (p, feature_knots) in enumerate(knots.items()):
        if p.categorical:
            bases.append({replace(p, name=_basis_column_name(i, 0)): p.column_sql})
            continue
        exprs = [f"double({p.missing_sql})"]
        for low, high in itertools.pairwise(feature_knots):
            scaled_expr = (
                f"({p.column_sql} - ({sql.literal(low)})) / {sql.literal(high - low)}"
            )
            exprs.append(
                f"if({p.missing_sql}, NULL, least(greatest({scaled_expr}, 0), 1))"
            )
        bases.append(
            {
                Predictor(_basis_column_name(i, j), "double"): expr
                for j, expr in enumerate(exprs)
            }
        )
    return bases


def _compute_basis_values(
    predictor: Predictor, values: pa.Array, knots: Sequence[float]
) -> list[pa.Array]:
    """Compute one predictor's ``_basis_expressions`` for a batch of values, with NaN for null."""
    if predictor.categorical:
        return [values]
    floats = to_float_array(values)
    floats = np.where(np.isfinite(floats), floats, np.nan)
    with np.errstate(over="ignore"):
        ramps = [
            np.clip((floats - low) / (high - low), 0, 1)
            for low, high in itertools.pairwise(knots)
        ]
    return [pa.array(column) for column in (np.isnan(floats).astype(float), *ramps)]


def _basis_column_name(predictor_index: int, part: int) -> str:
    return f"_part_{predictor_index}_{part}"


def _with_basis_columns(
    df: DataFrame, knots: Mapping[Predictor, Sequence[float]]
) -> DataFrame:
    basis_exprs = (
        f"{expr} AS {column.name}"
        for basis in _basis_expressions(knots)
        for column, expr in basis.items()
    )
    return df.selectExpr("*", *basis_exprs)

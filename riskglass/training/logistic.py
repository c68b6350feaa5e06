"""Fit logistic regression models with MLlib and map the coefficients to named terms."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from riskglass.functions import sql
from riskglass.models.logistic import INTERCEPT, MAX_TERMS, LogisticModel, Term
from riskglass.operators.levels import level_counts
from riskglass.predictors import Predictor, categorical, numeric
from riskglass.session import run_concurrently
from riskglass.sources.folders import WorkingTable
from riskglass.sources.small import collect_small, create_local_dataframe

MAX_ITERATIONS = 1000
# With a single class the optimal intercept is infinite. Clipping here gives a loss of about 1e-13.
INTERCEPT_LIMIT = 30.0
VECTOR_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())
# The ``type`` value that marks a serialised vector as sparse.
SPARSE_VECTOR_TYPE = 0


class DesignMatrix(ExitStack):
    """Derives model terms from labelled rows and encodes the rows as feature vectors.

    Numeric predictors are mean-imputed, centred and multiplied by their ``scales`` entry. Non-null
    categorical levels are one-hot encoded; ``drop_first`` omits each predictor's first level.
    The source is read once, into working tables that last until the ``with`` block ends.
    """

    def __init__(
        self, df: DataFrame, predictors: Sequence[Predictor], drop_first: bool
    ):
        super().__init__()
        selected_df = df.selectExpr("label", *[p.column_sql for p in predictors])
        self._rows = self.enter_context(WorkingTable(selected_df)).rows
        self._numbers = numeric(predictors)
        self._coded = categorical(predictors)
        self._places: dict[Predictor, dict[str, int]] = {}
        self.terms: list[Term] = []
        self.scales: list[float] = []

        moments, counts = run_concurrently(
            df.sparkSession, [self._moments, self._level_counts]
        )
        self.n, positives, *numeric_stats = moments
        self.has_both_classes = 0 < (positives or 0) < self.n
        for p, (mean, stddev) in zip(self._numbers, numeric_stats):
            self.terms.append(Term(p.name, "numeric", p.name, None, 0.0, mean))
            self.scales.append(1 / stddev if stddev else 0.0)
        for p in self._coded:
            frequencies = {
                row.cat_value: row.n / self.n for row in counts if row.feature == p.name
            }
            levels = p.in_level_order(frequencies)[drop_first:]
            self._places[p] = {
                level: index for index, level in enumerate(levels, len(self.terms))
            }
            self.terms += [
                Term(f"{p.name}.{v}", "level", p.name, v, 0.0, frequencies[v])
                for v in levels
            ]
            self.scales += [1.0] * len(levels)

    def _moments(self) -> Row:
        moment_exprs = [
            f"array(zeroifnull(avg({x})), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in (predictor.number_sql for predictor in self._numbers)
        ]
        return self._rows.selectExpr("count(*)", "sum(label)", *moment_exprs).first()

    def _level_counts(self) -> list[Row]:
        if not self._coded:
            return []
        return collect_small(
            level_counts(self._rows, self._coded).dropna(), MAX_TERMS, "levels"
        )

    def vectors(self) -> DataFrame:
        """Return ``label`` and sparse ``features``, built with SQL in MLlib's serialised format."""
        scaled_exprs = [
            f"coalesce(({p.number_sql} - ({sql.literal(t.term_mean)})) * {sql.literal(scale)}, 0D)"
            for p, t, scale in zip(self._numbers, self.terms, self.scales)
        ]
        index_exprs = [
            p.lookup_sql(level_indices, "int")
            for p, level_indices in self._places.items()
        ]
        features_expr = f"""named_struct(
            'type', {SPARSE_VECTOR_TYPE}Y, 'size', {len(self.terms)},
            'indices', {sql.array(range(len(scaled_exprs)), "int")} || _places,
            'values', CAST(array({", ".join(scaled_exprs)}) AS array<double>)
                || array_repeat(1D, size(_places)))"""
        encoded_df = self._rows.selectExpr(
            "*",
            f"array_compact(CAST(array({', '.join(index_exprs)}) AS array<int>)) AS _places",
        ).selectExpr("double(label) AS label", f"{features_expr} AS features")
        return self.enter_context(WorkingTable(encoded_df, read_as=VECTOR_SCHEMA)).rows


def fit_logistic(
    df: DataFrame,
    predictors: Sequence[Predictor],
    penalty: float = 0.0,
    drop_first: bool = True,
) -> LogisticModel:
    """Fit a logistic regression to labelled rows.

    Coefficients are on the predictors' original scale, and are 0 if the input is empty.
    With ``drop_first``, each predictor's first level is the reference level and has no term.
    """
    intercept_term = Term(INTERCEPT, INTERCEPT, INTERCEPT, None, 0.0, 1.0)
    with DesignMatrix(df, predictors, drop_first) as design:
        if not design.n:
            return LogisticModel([intercept_term, *design.terms], predictors)
        mllib_model = _solve(design.vectors(), penalty, tolerance=1e-7)
    coefficients = (mllib_model.coefficients.toArray() * design.scales).tolist()
    terms = [
        term._replace(coefficient=value)
        for term, value in zip(design.terms, coefficients)
    ]
    intercept = mllib_model.intercept
    if not design.has_both_classes:
        intercept = min(max(intercept, -INTERCEPT_LIMIT), INTERCEPT_LIMIT)
    intercept -= sum(
        term.coefficient * term.term_mean for term in terms if term.kind == "numeric"
    )
    return LogisticModel(
        [intercept_term._replace(coefficient=intercept), *terms], predictors
    )


def fit_ridge_path(
    df: DataFrame, predictors: Sequence[Predictor], penalties: Sequence[float]
) -> DataFrame:
    """Return the standardised coefficients and minimised objective for each ridge penalty.

    The objective is the mean log loss plus half the penalty times the squared coefficients,
    excluding the intercept. Unless both classes occur, there is no minimum and the result is empty.
    """
    spark = df.sparkSession
    schema = (
        "step int, term string, penalty double, coefficient double, objective double"
    )
    with DesignMatrix(df, predictors, drop_first=False) as design:
        if not design.has_both_classes:
            return create_local_dataframe(spark, [], schema)
        solve = partial(_solve, design.vectors(), tolerance=1e-9)
        solutions = run_concurrently(
            spark, [partial(solve, penalty) for penalty in penalties]
        )
    term_names = [INTERCEPT, *(term.term for term in design.terms)]
    path_rows = []
    for step, (penalty, mllib_model) in enumerate(zip(penalties, solutions), start=1):
        objective = mllib_model.summary.objectiveHistory[-1]
        coefficients = [mllib_model.intercept, *mllib_model.coefficients.toArray()]
        for term, coefficient in zip(term_names, coefficients):
            path_rows.append((step, term, penalty, coefficient, objective))
    return create_local_dataframe(spark, path_rows, schema)


def _solve(
    vectors: DataFrame, penalty: float, tolerance: float
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family="binomial",
        regParam=penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    )
    return estimator.fit(vectors)

"""Logistic regression models and their serialization to a term table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.models.base import Kernel, Model, FeatureOverrides
from riskglass.models.bins import Bins, to_float_array
from riskglass.predictors import Predictor
from riskglass.sources.small import collect_small, create_local_dataframe

# The model is serialized to every task, so its size is checked when it is loaded or fitted.
MAX_TERMS = 100_000
INTERCEPT = "intercept"

TERM_SCHEMA = """
    term string, kind string, feature string, cat_value string, coefficient double, term_mean double
"""


class Term(NamedTuple):
    """The intercept, a numeric predictor or one categorical level, with its training mean."""

    term: str
    kind: str
    feature: str
    cat_value: str | None
    coefficient: float
    term_mean: float


class LogisticModel(Model):
    """A logistic regression whose margin is an intercept plus one effect per predictor.

    Missing numeric values are imputed with the training mean. Null and unseen levels have no effect.
    """

    def __init__(self, terms: Sequence[Term], predictors: Sequence[Predictor]):
        super().__init__(predictors)
        self.terms = tuple(terms)
        self.intercept = math.fsum(
            t.coefficient for t in self.terms if t.kind == INTERCEPT
        )
        if not self.terms:
            raise ValueError("the model has no terms")
        if unknown := {t.feature for t in self.terms if t.kind != INTERCEPT} - set(
            self.features
        ):
            raise ValueError(
                f"the model has terms of unknown predictors: {sorted(unknown)}"
            )

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, predictors: Sequence[Predictor]
    ) -> LogisticModel:
        rows = collect_small(terms_df.select(*Term._fields), MAX_TERMS, "model terms")
        return cls(
            sorted((Term(*row) for row in rows), key=lambda term: term.term), predictors
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, self.terms, TERM_SCHEMA).coalesce(1)

    def margin(self) -> Column:
        effects = map(self._effect_sql, self.predictors)
        return F.expr(" + ".join([sql.literal(self.intercept), *effects]))

    @property
    def bias(self) -> float:
        return self.intercept + math.fsum(map(self._mean_effect, self.features))

    def contributions(self) -> Column:
        """Return an array of each predictor's effect minus its mean training effect."""
        centred_effects = (
            f"{self._effect_sql(predictor)} - ({sql.literal(self._mean_effect(predictor.name))})"
            for predictor in self.predictors
        )
        return F.expr(f"array({', '.join(centred_effects)})")

    def contribution_functions(self) -> list[Callable[[pa.Array], np.ndarray]]:
        """Return one function per predictor that maps its values to its ``contributions`` entry."""

        def build_contribution_fn(feature: str) -> Callable[[pa.Array], np.ndarray]:
            effect_fn = self._effect_function(feature)
            mean = self._mean_effect(feature)
            return lambda values: effect_fn(values) - mean

        return list(map(build_contribution_fn, self.features))

    def sweep_kernel(self, scenarios: Sequence[FeatureOverrides]) -> Kernel:
        effect_fns = {
            feature: self._effect_function(feature) for feature in self.features
        }
        unchanged_mask = np.ones((len(effect_fns), len(scenarios)))
        offsets = np.full(len(scenarios), self.intercept)
        for feature_idx, (feature, effect_fn) in enumerate(effect_fns.items()):
            overridden = [
                i for i, scenario in enumerate(scenarios) if feature in scenario
            ]
            unchanged_mask[feature_idx, overridden] = 0
            offsets[overridden] += effect_fn(
                pa.array([scenarios[i][feature] for i in overridden])
            )

        def kernel(batch: pa.RecordBatch) -> np.ndarray:
            effects = np.column_stack(
                [fn(batch[feature]) for feature, fn in effect_fns.items()]
            )
            return effects @ unchanged_mask + offsets

        return kernel

    def levels(self, feature: str) -> list[str]:
        return list(self._level_coefficients(feature))

    def _terms_of(self, feature: str, *kinds: str) -> list[Term]:
        return [
            term
            for term in self.terms
            if term.feature == feature and term.kind in kinds
        ]

    def _level_coefficients(self, feature: str) -> dict[str, float]:
        coefficients: dict[str, float] = defaultdict(float)
        for term in self._terms_of(feature, "level"):
            if term.cat_value is not None:
                coefficients[term.cat_value] += term.coefficient
        return coefficients

    def _mean_effect(self, feature: str) -> float:
        terms = self._terms_of(feature, "numeric", "level")
        return math.fsum(term.coefficient * term.term_mean for term in terms)

    def _effect_sql(self, predictor: Predictor) -> str:
        parts = [
            f"{sql.literal(t.coefficient)}"
            f" * coalesce({predictor.number_sql}, {sql.literal(t.term_mean)})"
            for t in self._terms_of(predictor.name, "numeric")
        ]
        if level_coefs := self._level_coefficients(predictor.name):
            parts.append(f"coalesce({predictor.lookup_sql(level_coefs, 'double')}, 0D)")
        return f"({' + '.join(parts) or '0D'})"

    def _effect_function(self, feature: str) -> Callable[[pa.Array], np.ndarray]:
        numeric_terms = [
            (t.coefficient, t.term_mean) for t in self._terms_of(feature, "numeric")
        ]
        level_coefs = self._level_coefficients(feature)
        bins = Bins(feature, False, tuple(level_coefs))
        bin_coefs = np.array([0.0, *level_coefs.values()])

        def compute_effect(values: pa.Array) -> np.ndarray:
            total = (
                bin_coefs[bins.assign(values)] if level_coefs else np.zeros(len(values))
            )
            for coefficient, mean in numeric_terms:
                floats = to_float_array(values)
                total += coefficient * np.where(np.isfinite(floats), floats, mean)
            return total

        return compute_effect

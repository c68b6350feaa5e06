"""The model interface, and helpers that wrap NumPy kernels as Arrow UDF columns."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import sigmoid
from riskglass.predictors import Predictor, Value, names

# A what-if scenario: override values keyed by predictor name. None means missing.
FeatureOverrides = Mapping[str, Value]
# Maps a record batch to one scalar or one vector per record.
Kernel = Callable[[pa.RecordBatch], np.ndarray]


class Model(ABC):
    """A binary classifier that scores any batch or streaming DataFrame with its predictors."""

    def __init__(self, predictors: Sequence[Predictor]):
        self.predictors = tuple(predictors)
        self.features = names(predictors)

    @abstractmethod
    def margin(self) -> Column:
        """Return the log-odds of default."""

    def p1(self) -> Column:
        """Return the probability of default."""
        return sigmoid(self.margin())

    @property
    @abstractmethod
    def bias(self) -> float:
        """The expected margin when no feature values are known."""

    @abstractmethod
    def contributions(self) -> Column:
        """Return an array of contributions, in predictor order, that sums to margin minus bias."""

    @abstractmethod
    def sweep_kernel(self, scenarios: Sequence[FeatureOverrides]) -> Kernel:
        """Return a kernel that computes each record's margin under each scenario."""

    def sweep(self, scenarios: Sequence[FeatureOverrides]) -> Column:
        """Return an array of margins, one per scenario, without duplicating the record."""
        return apply_array_kernel(self.sweep_kernel(scenarios), self.features, "sweep")

    def responses(self, scenarios: Sequence[FeatureOverrides]) -> Column:
        """Return an array with the probability of default under each scenario."""
        margin_kernel = self.sweep_kernel(scenarios)
        return apply_array_kernel(
            lambda batch: margins_to_probabilities(margin_kernel(batch)),
            self.features,
            "responses",
        )

    @abstractmethod
    def levels(self, feature: str) -> list[str]:
        """Return the feature's known levels. Unseen levels are treated as missing."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame in its storage schema."""


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def apply_scalar_kernel(kernel: Kernel, features: Sequence[str], name: str) -> Column:
    """Wrap a kernel that returns one scalar per record as a double column."""
    return _apply_arrow_udf(
        lambda batch: pa.array(kernel(batch)), features, "double", name
    )


def apply_array_kernel(kernel: Kernel, features: Sequence[str], name: str) -> Column:
    """Wrap a kernel that returns one vector per record as an array column."""

    def compute_list_array(batch: pa.RecordBatch) -> pa.Array:
        values = kernel(batch)
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())

    return _apply_arrow_udf(compute_list_array, features, "array<double>", name)


def _apply_arrow_udf(
    compute: Callable[[pa.RecordBatch], pa.Array],
    features: Sequence[str],
    return_type: str,
    name: str,
) -> Column:
    def apply(*columns: pa.Array) -> pa.Array:
        return compute(pa.record_batch(list(columns), names=list(features)))

    apply.__name__ = name
    return F.arrow_udf(apply, return_type)(*map(sql.identifier, features))

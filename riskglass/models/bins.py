"""Binning of numeric and categorical predictor values."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskglass.models.nodes import SplitCondition

# Up to this many edges, a linear scan beats binary search by avoiding branch mispredictions.
MAX_COMPARED_EDGES = 100


def to_float_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a float64 NumPy array, with NaN for null."""
    return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


class Bins(NamedTuple):
    """The bins of one feature. Bin 0 holds missing values and unseen levels.

    If ``ordered``, ``marks`` are ascending edges: bin 1 is below the first edge, and each edge
    starts a new bin. Otherwise ``marks`` are categorical levels, with one bin each.
    """

    feature: str
    ordered: bool
    marks: tuple

    @property
    def size(self) -> int:
        return len(self.marks) + 1 + self.ordered

    def assign(self, values: pa.Array) -> np.ndarray:
        if self.ordered:
            floats = to_float_array(values)
            return ((self._edges_passed(floats) + 1) * np.isfinite(floats)).astype(
                np.intp
            )
        if values.null_count == len(values):
            return np.zeros(len(values), np.intp)
        encoded = values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        level_indices = pc.index_in(distinct, pa.array(self.marks, pa.string()))
        return (
            level_indices.take(encoded.indices).fill_null(-1).to_numpy().astype(np.intp)
            + 1
        )

    def _edges_passed(self, values: np.ndarray) -> np.ndarray:
        if len(self.marks) > MAX_COMPARED_EDGES:
            return np.searchsorted(self.marks, values, side="right")
        return (
            np.less_equal.outer(self.marks, values)
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )

    def undecided(self, condition: SplitCondition) -> np.ndarray:
        """Return a mask of the bins that fall back to the split's default direction."""
        known_levels = {*condition.left_levels, *condition.right_levels}
        if self.ordered:
            return np.arange(self.size) == 0
        return np.array([True, *(level not in known_levels for level in self.marks)])

    def go_left(self, condition: SplitCondition) -> np.ndarray:
        """Return a mask of the bins that the split routes to its left child."""
        if self.ordered:
            left_mask = np.array([-np.inf, -np.inf, *self.marks]) < condition.threshold
        else:
            left_levels = set(condition.left_levels)
            left_mask = np.array(
                [False, *(level in left_levels for level in self.marks)]
            )
        return np.where(self.undecided(condition), condition.na_left, left_mask)


def bins_key(condition: SplitCondition) -> tuple[str, bool]:
    return condition.feature, condition.threshold is not None


def build_bins(conditions: Iterable[SplitCondition]) -> dict[tuple[str, bool], Bins]:
    """Build bins from all thresholds and levels in the conditions, keyed by ``bins_key``."""
    marks_by_key: dict[tuple[str, bool], set] = {}
    for condition in conditions:
        marks = marks_by_key.setdefault(bins_key(condition), set())
        if condition.threshold is None:
            marks.update(condition.left_levels, condition.right_levels)
        else:
            marks.add(condition.threshold)
    return {
        key: Bins(*key, tuple(sorted(marks))) for key, marks in marks_by_key.items()
    }

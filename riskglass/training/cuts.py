"""Histogram-based least-squares split finding for tree nodes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from riskglass.models.bins import Bins
from riskglass.models.nodes import SplitCondition

# Targets are rounded to this unit before they are summed, so that both the sums and the
# tie-breaking between equally good splits are independent of row order.
SUM_UNIT = 2.0**-24


class HistogramSplit(NamedTuple):
    """A split of one feature's bins. ``left`` and ``right`` hold each child's summed statistics."""

    feature: int
    na_left: bool
    left_bins: np.ndarray
    right_bins: np.ndarray
    gain: float
    left: np.ndarray
    right: np.ndarray

    def question(self, bins: Bins) -> SplitCondition:
        if bins.ordered:
            return SplitCondition(
                bins.feature, self.na_left, bins.marks[self.right_bins[0] - 2]
            )
        left_levels, right_levels = (
            tuple(bins.marks[bin_index - 1] for bin_index in sorted(child_bins))
            for child_bins in (self.left_bins, self.right_bins)
        )
        return SplitCondition(
            bins.feature, self.na_left, None, left_levels, right_levels
        )


def find_best_split(
    histogram: np.ndarray,
    is_ordered: np.ndarray,
    min_leaf: float = 1,
    split_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> HistogramSplit | None:
    """Return the split that most reduces squared error, or None if no split has positive gain.

    ``histogram[statistic, feature, bin]`` holds the row count, the target sum and any further
    sums. Bin 0, the missing values, is tried on both sides. Categorical levels are sorted by mean
    target, which guarantees that their optimal split is among the candidates (Fisher, 1958).
    ``split_filter`` takes the left and right sums and returns a mask of allowed candidates.
    """
    counts, target_sums = histogram[:2, :, 1:]
    means = np.divide(
        target_sums, counts, out=np.full(counts.shape, np.inf), where=counts > 0
    )
    bin_order = (
        np.argsort(np.where(is_ordered[:, None], 0, means), axis=1, kind="stable") + 1
    )
    sorted_histogram = np.take_along_axis(histogram, bin_order[None], axis=2)
    prefix_sums = sorted_histogram.cumsum(axis=2) - sorted_histogram
    left = np.stack([prefix_sums, prefix_sums + histogram[:, :, :1]], axis=3)
    right = histogram.sum(axis=2)[:, :, None, None] - left

    non_empty = sorted_histogram[0] > 0
    valid = non_empty[:, :, None] & (np.minimum(left[0], right[0]) >= max(min_leaf, 1))
    if split_filter:
        valid &= split_filter(left, right)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[1] / left[0] - right[1] / right[0]
        weight = left[0] * right[0] / (left[0] + right[0])
        gain = np.where(valid, np.square(mean_diff) * weight, 0)
    feature, split_index, missing_in_left = np.unravel_index(gain.argmax(), gain.shape)
    if not gain.max() > 0:
        return None

    left, right = (
        sums[:, feature, split_index, missing_in_left] for sums in (left, right)
    )
    # If the node saw no missing values in training, route them to the larger child when scoring.
    na_left = missing_in_left if histogram[0, feature, 0] else left[0] >= right[0]
    bins = bin_order[feature]
    non_empty = non_empty[feature]
    child_bins = (
        bins[:split_index][non_empty[:split_index]],
        bins[split_index:][non_empty[split_index:]],
    )
    return HistogramSplit(
        int(feature), bool(na_left), *child_bins, float(gain.max()), left, right
    )

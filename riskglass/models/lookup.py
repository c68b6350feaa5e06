"""Tree ensemble evaluation using precomputed lookup tables.

Written as SQL, an ensemble with hundreds of splits generates a method too large for the JVM to
compile, and runs about ten times slower than this. Each tree is divided into *bundles*: subtrees
whose leaves depend on at most eight splits, including ancestors. A record's split outcomes are
packed into a one-byte *code* per bundle, and its margin, Shapley values and what-if margins are
sums of the table entries at those codes. Table sizes depend only on the model.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskglass.models.base import Kernel, FeatureOverrides
from riskglass.models.bins import Bins, build_bins, bins_key
from riskglass.models.nodes import Leaf, Node, Path, Split, PathStep, leaves, splits

MAX_DEPTH = 8
BYTE_VALUES = np.arange(2**MAX_DEPTH, dtype=np.uint8)
BYTE_BITS = np.unpackbits(BYTE_VALUES[None], axis=0, bitorder="little").astype(bool)
# Scenarios are swept in blocks of at least this size, so each lookup reads contiguous values.
MIN_BLOCK_SIZE = 10
# Records are encoded in chunks of about this many bytes, so each chunk stays in the CPU cache.
STRIP_BYTES = 2**17

# Gauss-Legendre points on [0, 1], exact for polynomials of degree below MAX_DEPTH.
_points, _weights = np.polynomial.legendre.leggauss(MAX_DEPTH // 2)
POINTS, WEIGHTS = (_points + 1) / 2, _weights / 2


class SplitBundle(NamedTuple):
    tree: int
    splits: list[Split]
    leaves: list[tuple[Leaf, Path]]

    def takes(self, step: PathStep) -> np.ndarray:
        """Return a mask of the codes whose split outcome matches this path step."""
        bit = next(bit for bit, split in enumerate(self.splits) if split is step.split)
        return BYTE_BITS[bit] == step.went_left

    def predictions(self) -> np.ndarray:
        table = np.zeros(len(BYTE_VALUES))
        for leaf, path in self.leaves:
            table[np.all([self.takes(step) for step in path], axis=0)] = leaf.prediction
        return table

    def shapley_values(self, group_index: Mapping[tuple[str, ...], int]) -> np.ndarray:
        """Compute exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018) per code.

        ``group_index`` maps each predictor or, for interaction indices, each sorted pair to an
        output column. A leaf is weighted by one factor per predictor on its path: ``on_path``
        (0 or 1) if the predictor is known, and the training ``cover_share`` otherwise. The Shapley
        sum over subsets equals an integral over the probability that each other predictor is known
        (Owen, 1972).
        """
        table = np.zeros((len(BYTE_VALUES), len(group_index)))
        for leaf, path in self.leaves:
            features = sorted({step.split.question.feature for step in path})
            on_path = np.ones((len(BYTE_VALUES), len(features)))
            cover_share = np.ones(len(features))
            for step in path:
                feature_idx = features.index(step.split.question.feature)
                on_path[:, feature_idx] *= self.takes(step)
                cover_share[feature_idx] *= step.cover_share
            groups = list(
                itertools.combinations(
                    range(len(features)), len(next(iter(group_index)))
                )
            )
            if groups:
                factors = cover_share + POINTS[:, None, None] * (on_path - cover_share)
                weighted = WEIGHTS[:, None, None] * factors.prod(axis=2, keepdims=True)
                marginal_ratios = ((on_path - cover_share) / factors)[
                    :, :, groups
                ].prod(axis=3)
                columns = [
                    group_index[tuple(features[i] for i in group)] for group in groups
                ]
                table[:, columns] += leaf.prediction * (weighted * marginal_ratios).sum(
                    axis=0
                )
        return table


class BinBitmasks(NamedTuple):
    """The bits that each bin of one predictor sets in each bundle's code."""

    bins: Bins
    bits: np.ndarray
    asked: np.ndarray


class EnsembleLookup:
    """Builds an ensemble's lookup tables and the kernels that read them."""

    def __init__(self, trees: Sequence[Node]):
        self._bundles = [
            bundle for i, root in enumerate(trees) for bundle in _bundles(i, root)
        ]
        self._answers = _build_bitmask_tables(self._bundles)
        self._predictions = _round_for_exact_sum(
            np.array([b.predictions() for b in self._bundles])
        )

    def margins(self) -> Kernel:
        return self._summing(self._predictions)

    def contributions(self, features: Sequence[str]) -> Kernel:
        columns = {(feature,): i for i, feature in enumerate(features)}
        return self._summing(
            np.array([bundle.shapley_values(columns) for bundle in self._bundles])
        )

    def interactions(self, pairs: Sequence[tuple[str, str]]) -> Kernel:
        """Return an interaction kernel. Bundle tables are sparse, so only nonzero pairs are kept."""
        bitmasks = self._answers
        columns = {pair: i for i, pair in enumerate(pairs)}
        tables = []
        for bundle in self._bundles:
            pair_values = bundle.shapley_values(columns).T
            nonzero = np.flatnonzero(pair_values.any(axis=1))
            tables.append((nonzero, pair_values[nonzero]))

        def kernel(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros((len(columns), len(batch)))
            for (nonzero, table), code in zip(
                tables, _encode_batch(bitmasks, len(tables), batch)
            ):
                total[nonzero] += table.take(code, axis=1)
            return total.T

        return kernel

    def staged_margins(self) -> Kernel:
        """Return a kernel that computes the cumulative margin after each tree."""
        bitmasks = self._answers
        predictions = self._predictions
        tree_ends = (
            np.cumsum(np.bincount([bundle.tree for bundle in self._bundles])) - 1
        )

        def kernel(batch: pa.RecordBatch) -> np.ndarray:
            codes = _encode_batch(bitmasks, len(predictions), batch)
            return (
                np.take_along_axis(predictions, codes, axis=1)
                .cumsum(axis=0)[tree_ends]
                .T
            )

        return kernel

    def sweep(self, scenarios: Sequence[FeatureOverrides]) -> Kernel:
        """Return a kernel for per-scenario margins that re-evaluates only the affected bundles."""
        bitmasks = self._answers
        predictions = self._predictions
        override_mask = np.zeros((len(scenarios), len(predictions)), np.uint8)
        override_bits = np.zeros_like(override_mask)
        for table in bitmasks:
            feature = table.bins.feature
            rows = [
                row for row, scenario in enumerate(scenarios) if feature in scenario
            ]
            values = pa.array([scenarios[row][feature] for row in rows])
            override_mask[rows] |= table.asked
            override_bits[rows] |= table.bits[table.bins.assign(values)]
        blocks = list(_iter_blocks(scenarios))

        def kernel(batch: pa.RecordBatch) -> np.ndarray:
            codes = _encode_batch(bitmasks, len(predictions), batch)
            base_margins = _sum_entries(predictions, codes)
            margins = np.empty((len(batch), len(override_mask)))
            for block in blocks:
                block_margins = np.repeat(
                    base_margins[:, None], block.stop - block.start, axis=1
                )
                for bundle in np.flatnonzero(override_mask[block].any(axis=0)):
                    new_codes = (
                        BYTE_VALUES[:, None] & ~override_mask[block, bundle]
                        | override_bits[block, bundle]
                    )
                    delta = (
                        predictions[bundle].take(new_codes)
                        - predictions[bundle][:, None]
                    )
                    block_margins += delta.take(codes[bundle], axis=0)
                margins[:, block] = block_margins
            return margins

        return kernel

    def _summing(self, tables: np.ndarray) -> Kernel:
        bitmasks = self._answers
        return lambda batch: _sum_entries(
            tables, _encode_batch(bitmasks, len(tables), batch)
        )


def _bundles(tree_idx: int, node: Node, path: Path = ()) -> Iterator[SplitBundle]:
    required_splits = [step.split for step in path] + splits(node)
    if len(required_splits) <= MAX_DEPTH:
        yield SplitBundle(tree_idx, required_splits, leaves(node, path))
    elif isinstance(node, Leaf):
        raise ValueError(f"tree {tree_idx + 1} is deeper than {MAX_DEPTH}")
    else:
        yield from _bundles(tree_idx, node.left, (*path, PathStep(node, True)))
        yield from _bundles(tree_idx, node.right, (*path, PathStep(node, False)))


def _build_bitmask_tables(bundles: Sequence[SplitBundle]) -> list[BinBitmasks]:
    num_bundles = len(bundles)
    tables = {
        key: BinBitmasks(
            bins,
            np.zeros((bins.size, num_bundles), np.uint8),
            np.zeros(num_bundles, np.uint8),
        )
        for key, bins in build_bins(
            s.question for b in bundles for s in b.splits
        ).items()
    }
    for column, bundle in enumerate(bundles):
        for bit, split in enumerate(bundle.splits):
            table = tables[bins_key(split.question)]
            table.bits[table.bins.go_left(split.question), column] |= 1 << bit
            table.asked[column] |= 1 << bit
    return list(tables.values())


def _round_for_exact_sum(predictions: np.ndarray) -> np.ndarray:
    """Round off the low-order bits so that sums are exact and equal leaves give equal margins."""
    unit = math.ulp(4 * np.abs(predictions).max(axis=1).sum())
    return np.round(predictions / unit) * unit


def _iter_blocks(scenarios: Sequence[FeatureOverrides]) -> Iterator[slice]:
    start = 0
    for end in range(1, len(scenarios)):
        if (
            end - start >= MIN_BLOCK_SIZE
            and scenarios[end].keys() != scenarios[end - 1].keys()
        ):
            yield slice(start, end)
            start = end
    yield slice(start, len(scenarios))


def _encode_batch(
    bitmasks: Sequence[BinBitmasks], num_bundles: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Encode split outcomes as one byte per bundle and record."""
    codes = np.empty((num_bundles, len(batch)), np.uint8)
    chunk_size = math.ceil(STRIP_BYTES / num_bundles)
    binned = [table.bins.assign(batch[table.bins.feature]) for table in bitmasks]
    for start in range(0, len(batch), chunk_size):
        chunk = np.zeros((min(chunk_size, len(batch) - start), num_bundles), np.uint8)
        for table, bin_indices in zip(bitmasks, binned):
            chunk |= table.bits.take(bin_indices[start : start + chunk_size], axis=0)
        codes[:, start : start + chunk_size] = chunk.T
    return codes


def _sum_entries(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros((codes.shape[1], *tables.shape[2:]))
    for table, code in zip(tables, codes):
        total += table.take(code, axis=0, mode="wrap")
    return total

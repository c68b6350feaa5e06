"""Compute the product of two incidence matrix tiles within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRIP_COLUMNS = 512
# Approximate number of dense matmul multiplications that cost as much as one scatter-add.
DENSE_ADVANTAGE = 256


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Counts are accumulated over column strips. Each strip uses a scatter-add per co-occurrence,
    unless it is dense enough that a matrix multiplication is cheaper.
    """
    counts = np.zeros((len(left), len(right)), np.int32)
    members = np.concatenate([left.flatten(), right.flatten()])
    unique_members, columns = np.unique(members, return_inverse=True)
    columns_by_side = np.split(columns, [len(left.flatten())])
    cooccurrences = np.multiply(
        *[np.bincount(cols, minlength=len(unique_members)) for cols in columns_by_side]
    )
    density_order = np.argsort(-cooccurrences)
    column_rank = np.argsort(density_order)
    left_tile, right_tile = (
        _SparseTile(sets, column_rank[cols])
        for sets, cols in zip((left, right), columns_by_side)
    )
    for start in range(0, np.count_nonzero(cooccurrences), STRIP_COLUMNS):
        n_additions = cooccurrences[density_order[start : start + STRIP_COLUMNS]].sum()
        if n_additions * DENSE_ADVANTAGE > counts.size * STRIP_COLUMNS:
            counts += (left_tile.dense(start) @ right_tile.dense(start).T).astype(
                np.int32
            )
        else:
            _add_cooccurrences(
                counts, *left_tile.strip(start), *right_tile.strip(start)
            )
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            unvisited[frontier], labels[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


class _SparseTile:
    """A tile's nonzero entries in coordinate (COO) format, sorted by column."""

    def __init__(self, sets: pa.ListArray, columns: np.ndarray):
        order = np.argsort(columns)
        self.height = len(sets)
        self.rows = pc.list_parent_indices(sets).to_numpy()[order]
        self.columns = columns[order]

    def strip(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        strip_slice = slice(
            *np.searchsorted(self.columns, [start, start + STRIP_COLUMNS])
        )
        return self.rows[strip_slice], self.columns[strip_slice] - start

    def dense(self, start: int) -> np.ndarray:
        matrix = np.zeros((self.height, STRIP_COLUMNS), np.float32)
        matrix[self.strip(start)] = 1
        return matrix


def _add_cooccurrences(
    counts: np.ndarray,
    left_rows: np.ndarray,
    left_columns: np.ndarray,
    right_rows: np.ndarray,
    right_columns: np.ndarray,
) -> None:
    match_starts = np.searchsorted(right_columns, left_columns, "left")
    match_counts = np.searchsorted(right_columns, left_columns, "right") - match_starts
    offsets = np.cumsum(match_counts) - match_counts
    match_indices = np.repeat(match_starts - offsets, match_counts) + np.arange(
        match_counts.sum()
    )
    flat_indices = (
        np.repeat(left_rows, match_counts) * counts.shape[1] + right_rows[match_indices]
    )
    np.add.at(counts.reshape(-1), flat_indices, np.int32(1))

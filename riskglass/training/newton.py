"""Ridge logistic regression by Newton's method, for many rows and few terms.

MLlib caches every row's feature vector and reads it a hundred times or more. Here tasks recompute
each batch's term values on every pass and return only the sums of the loss and its derivatives.
A fit takes about eight passes, and its memory use is independent of the row count.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskglass.models.base import Kernel, margins_to_probabilities

# Every task holds a Hessian, whose size is quadratic in the number of terms.
MAX_NEWTON_TERMS = 1000
MAX_PASSES, ROWS_AT_ONCE = 100, 4096
# Stop after a step whose predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-11


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that ``batch_fn`` returns for each batch of a non-empty DataFrame."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(offset, ROWS_AT_ONCE)
            for b in batches
            for offset in range(0, len(b), ROWS_AT_ONCE)
        )
        if isinstance(total := sum(map(batch_fn, chunks)), np.ndarray):
            yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = df.mapInArrow(sum_partition, "sums binary").rdd
    return partial_sums.map(lambda row: np.frombuffer(row.sums)).treeReduce(
        operator.add
    )


def solve_ridge(
    df: DataFrame, term_kernel: Kernel, n_terms: int, l2_penalty: float
) -> np.ndarray:
    """Return the intercept and ``n_terms`` coefficients. The input must contain both classes.

    Minimises the summed log loss plus half of ``l2_penalty`` times the squared coefficients.
    ``term_kernel`` returns a batch's values as a matrix with one row per term.
    """
    penalties = np.r_[0, np.full(n_terms, l2_penalty)]
    coefficients = np.zeros(n_terms + 1)
    step = np.zeros(n_terms + 1)
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        candidate = coefficients + step
        sums = sum_over_batches(df, _make_derivatives_kernel(term_kernel, candidate))
        [loss], gradient, hessian = np.split(sums, [1, n_terms + 2])
        objective = loss + penalties @ np.square(candidate) / 2
        if objective > best_objective:
            step /= 2
            continue
        coefficients = candidate
        best_objective = objective
        gradient = gradient + penalties * candidate
        step = -np.linalg.solve(
            hessian.reshape(n_terms + 1, -1) + np.diag(penalties), gradient
        )
        if -gradient @ step < TOLERANCE * best_objective:
            return coefficients + step
    raise RuntimeError(f"the fit has not converged in {MAX_PASSES} passes")


def _make_derivatives_kernel(term_kernel: Kernel, coefficients: np.ndarray) -> Kernel:
    def compute_loss_and_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        values = np.vstack([np.ones(len(batch)), term_kernel(batch)])
        label = batch["label"].to_numpy()
        margin = coefficients @ values
        p1 = margins_to_probabilities(margin)
        loss = np.logaddexp(0, margin * (1 - 2 * label)).sum()
        gradient = values @ (p1 - label)
        values *= np.sqrt(p1 * (1 - p1))
        return np.r_[loss, gradient, (values @ values.T).ravel()]

    return compute_loss_and_derivatives

"""Column expression helpers for probabilities, losses and calendar months."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CUTOFF = 0.5
MIN_PROBABILITY = 1e-15
# Floating-point tolerance: smaller differences are ignored in reason codes, reversals and ordering.
EPSILON = 1e-12
# Total number of months representable with a four-digit year.
MAX_MONTHS = 12 * 10_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sigmoid(margin: Column | str) -> Column:
    """Convert log-odds to a probability. The result is in [0, 1] for any margin."""
    return 1 / (1 + F.exp(-_to_column(margin)))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return functools.reduce(operator.add, map(_to_column, columns))


def is_declined(p1: Column | str = "p1", cutoff: float = CUTOFF) -> Column:
    return _to_column(p1) >= cutoff


def negative_log_prob(probability: Column) -> Column:
    """Return the negative log probability, clipping the input to keep the result finite."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def log_loss(p1: Column | str = "p1", label: Column | str = "label") -> Column:
    """Return the per-row log loss: the negative log probability of the true class."""
    return negative_log_prob(
        F.when(_to_column(label) == 1, _to_column(p1)).otherwise(1 - _to_column(p1))
    )


def squared(value: Column | str) -> Column:
    return _to_column(value) * _to_column(value)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that meet the condition, ignoring nulls."""
    return F.avg(condition.cast("int"))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate function: check whether values differ, avoiding the rounding error of variance."""
    return F.min(value) < F.max(value)


def month_of(timestamp: Column | str) -> Column:
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1), deterministic across task retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)

"""Brute-force reference implementations that evaluate one record at a time."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskglass.models.base import Model
from riskglass.models.nodes import Leaf, Node, SplitCondition
from riskglass.models.trees import TreeModel


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and not math.isfinite(value))


def goes_left(condition: SplitCondition, record: Mapping) -> bool:
    value = record[condition.feature]
    if is_missing(value):
        return condition.na_left
    if condition.threshold is not None:
        return value < condition.threshold
    if str(value) in condition.left_levels + condition.right_levels:
        return str(value) in condition.left_levels
    return condition.na_left


def predict_tree(
    node: Node, record: Mapping, known_features: Collection[str] | None = None
) -> float:
    """Return the prediction, using a cover-weighted average at splits on unknown features."""
    if isinstance(node, Leaf):
        return node.prediction
    if known_features is None or node.question.feature in known_features:
        child = node.left if goes_left(node.question, record) else node.right
        return predict_tree(child, record, known_features)
    children = node.left, node.right
    return (
        sum(
            child.cover * predict_tree(child, record, known_features)
            for child in children
        )
        / node.cover
    )


def term_value(term, record: Mapping) -> float:
    if term.kind == "intercept":
        return 1.0
    value = record[term.feature]
    if term.kind == "numeric":
        return term.term_mean if is_missing(value) else value
    return float(value is not None and str(value) == term.cat_value)


def margin(model: Model, record: Mapping) -> float:
    if isinstance(model, TreeModel):
        return math.fsum(predict_tree(tree, record) for tree in model.trees)
    return math.fsum(
        term.coefficient * term_value(term, record) for term in model.terms
    )


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -np.asarray(margins)))


def log_losses(margins, labels) -> np.ndarray:
    p1 = sigmoid(margins)
    return -np.log(np.maximum(np.where(labels, p1, 1 - p1), 1e-15))


def auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() / 2 + 0.5


def exact_shapley_values(
    value_fn: Callable[[frozenset], float], features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's Shapley-weighted marginal contribution over subsets of the others."""
    n = len(features)
    subsets = [
        frozenset(s)
        for size in range(n + 1)
        for s in itertools.combinations(features, size)
    ]
    subset_values = {subset: value_fn(subset) for subset in subsets}
    return {
        feature: sum(
            (subset_values[subset | {feature}] - subset_values[subset])
            / (n * math.comb(n - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }


def squared_error(values: Sequence[float], groups: Sequence) -> float:
    """Return the residual sum of squares when each group is predicted by its mean."""
    values_by_group: dict = {}
    for value, group in zip(values, groups, strict=True):
        values_by_group.setdefault(group, []).append(value)
    return sum(
        np.var(group_values) * len(group_values)
        for group_values in values_by_group.values()
    )

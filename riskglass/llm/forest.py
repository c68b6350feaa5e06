"""Compile a random forest to one SQL expression so tasks can score rows without a model object."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def fit_forest(
    examples: DataFrame,
    feature_columns: Sequence[str],
    trees: int,
    max_depth: int,
    seed: int = 0,
) -> str:
    """Fit a random forest and return SQL for the fraction of trees that predict ``label`` 1."""
    assembled = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed).fit(
        assembled
    )
    # toDebugString is MLlib's only public view of a tree: a header, then the nodes in preorder.
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_columns)
        for tree in forest.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {trees}"


def _tree_to_sql(lines: Iterator[str], feature_columns: Sequence[str]) -> str:
    line = next(lines).strip()
    if leaf_match := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf_match[1]
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_columns)
    next(lines)
    return f"if({feature_columns[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_columns)})"

"""Tree ensemble models and their serialization to a node table."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession

from riskglass.models.base import (
    Kernel,
    Model,
    FeatureOverrides,
    apply_array_kernel,
    apply_scalar_kernel,
)
from riskglass.models.bins import build_bins
from riskglass.models.lookup import EnsembleLookup
from riskglass.models.nodes import (
    Leaf,
    Node,
    SplitCondition,
    Split,
    expected_value,
    splits,
    walk,
)
from riskglass.predictors import Predictor, names
from riskglass.sources.small import collect_small, create_local_dataframe

# The model is serialized to every task, so its size is checked when it is loaded.
MAX_NODES = 100_000

NODE_SCHEMA = """
    tree_no int, node_id bigint, split_feature string, threshold double,
    left_levels array<string>, right_levels array<string>, na_direction string,
    left_child bigint, right_child bigint, prediction double, cover double, gain double
"""


class TreeModel(Model):
    """A tree ensemble whose margin is the sum of its leaf predictions."""

    def __init__(self, trees: Sequence[Node], predictors: Sequence[Predictor]):
        super().__init__(predictors)
        self.trees = tuple(trees)
        self.questions = [
            split.question for tree in self.trees for split in splits(tree)
        ]
        if not self.trees:
            raise ValueError("the model has no trees")
        if unknown := {condition.feature for condition in self.questions} - set(
            self.features
        ):
            raise ValueError(
                f"the model splits on unknown predictors: {sorted(unknown)}"
            )

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, predictors: Sequence[Predictor]
    ) -> TreeModel:
        """Load one model from a DataFrame that follows ``NODE_SCHEMA``."""
        tree_rows: dict[int, dict[int, Row]] = {}
        for row in collect_small(nodes_df, MAX_NODES, "tree nodes"):
            tree_rows.setdefault(row.tree_no, {})[row.node_id] = row
        return cls(
            [_build_tree(tree_no, tree_rows[tree_no]) for tree_no in sorted(tree_rows)],
            predictors,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (tree_no, *_node_to_fields(node))
            for tree_no, tree in enumerate(self.trees, start=1)
            for node, _ in walk(tree)
        ]
        return create_local_dataframe(spark, rows, NODE_SCHEMA).coalesce(1)

    def extended(self, trees: Sequence[Node]) -> TreeModel:
        """Return a new model with ``trees`` appended, assigning their nodes the next free ids."""
        last_id = max(node.node_id for tree in self.trees for node, _ in walk(tree))
        return TreeModel(
            [*self.trees, *renumber_nodes(trees, last_id + 1)], self.predictors
        )

    def tree(self, tree_no: int) -> TreeModel:
        """Return tree ``tree_no`` (1-based) as a standalone model, for rules or a flowchart."""
        if not 1 <= tree_no <= len(self.trees):
            raise ValueError(f"the model has the trees 1 to {len(self.trees)}")
        return TreeModel([self.trees[tree_no - 1]], self.predictors)

    def renamed(self, predictors: Sequence[Predictor]) -> TreeModel:
        """Return a copy of the model with its features mapped to ``predictors`` by position."""
        name_map = dict(zip(self.features, names(predictors), strict=True))

        def rename(node: Node) -> Node:
            if isinstance(node, Leaf):
                return node
            condition = node.question._replace(feature=name_map[node.question.feature])
            return node._replace(
                question=condition, left=rename(node.left), right=rename(node.right)
            )

        return TreeModel([rename(tree) for tree in self.trees], predictors)

    @cached_property
    def _lookup(self) -> EnsembleLookup:
        return EnsembleLookup(self.trees)

    def margin(self) -> Column:
        return apply_scalar_kernel(self._lookup.margins(), self.features, "margin")

    def staged_margins(self) -> Column:
        """Return an array of the cumulative margin after each tree."""
        return apply_array_kernel(
            self._lookup.staged_margins(), self.features, "staged_margins"
        )

    @property
    def bias(self) -> float:
        return math.fsum(map(expected_value, self.trees))

    def contributions(self) -> Column:
        """Return exact Shapley values. Splits on excluded predictors average children by cover."""
        kernel = self._lookup.contributions(self.features)
        return apply_array_kernel(kernel, self.features, "contributions")

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(itertools.combinations(sorted(self.features), 2))

    def interactions(self) -> Column:
        """Return an array of Shapley interaction indices, in the order of ``pairs``."""
        return apply_array_kernel(
            self._lookup.interactions(self.pairs), self.features, "interactions"
        )

    def sweep_kernel(self, scenarios: Sequence[FeatureOverrides]) -> Kernel:
        return self._lookup.sweep(scenarios)

    def levels(self, feature: str) -> list[str]:
        bins = build_bins(self.questions)
        if (feature, True) in bins:
            raise ValueError(
                f"the model reads {feature} as a number, not by its levels"
            )
        return list(bins[feature, False].marks) if (feature, False) in bins else []


def renumber_nodes(trees: Sequence[Node], first_id: int = 1) -> list[Node]:
    """Return copies of the trees with consecutive node ids assigned in pre-order."""
    ids = itertools.count(first_id)

    def assign_ids(node: Node) -> Node:
        node = node._replace(node_id=next(ids))
        if isinstance(node, Split):
            node = node._replace(
                left=assign_ids(node.left), right=assign_ids(node.right)
            )
        return node

    return [assign_ids(tree) for tree in trees]


def condition_from_row(row: Row) -> SplitCondition:
    """Parse a split condition from a row with the split columns of ``NODE_SCHEMA``."""
    has_threshold = row.threshold is not None and not math.isnan(row.threshold)
    return SplitCondition(
        feature=row.split_feature,
        na_left=row.na_direction == "LEFT",
        threshold=row.threshold if has_threshold else None,
        left_levels=tuple(
            level for level in row.left_levels or () if level is not None
        ),
        right_levels=tuple(
            level for level in row.right_levels or () if level is not None
        ),
    )


def condition_to_fields(condition: SplitCondition) -> dict:
    """Serialize a split condition to the split columns of ``NODE_SCHEMA``."""
    return {
        "split_feature": condition.feature,
        "threshold": condition.threshold,
        "left_levels": list(condition.left_levels),
        "right_levels": list(condition.right_levels),
        "na_direction": "LEFT" if condition.na_left else "RIGHT",
    }


def _node_to_fields(node: Node) -> tuple:
    if isinstance(node, Leaf):
        return node.node_id, *[None] * 7, node.prediction, node.cover, None
    split_fields = condition_to_fields(node.question).values()
    return (
        node.node_id,
        *split_fields,
        node.left.node_id,
        node.right.node_id,
        None,
        node.cover,
        node.gain,
    )


def _build_tree(tree_no: int, rows: dict[int, Row]) -> Node:
    invalid_tree_error = ValueError(
        f"the nodes of tree {tree_no} do not form one binary tree"
    )
    roots = set(rows) - {
        child for r in rows.values() for child in (r.left_child, r.right_child)
    }
    if len(roots) != 1:
        raise invalid_tree_error

    def build_node(node_id: int) -> Node:
        row = rows.pop(node_id, None)
        if row is None:
            raise invalid_tree_error
        if row.split_feature is None:
            return Leaf(node_id, row.cover, row.prediction)
        children = build_node(row.left_child), build_node(row.right_child)
        return Split(node_id, row.cover, row.gain, condition_from_row(row), *children)

    return build_node(roots.pop())

"""SQL generation for a single tree: record routing and per-node decision rules.

The predicates are standard SQL, so the rules are portable to other engines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.models.nodes import Leaf, Node, Path, SplitCondition, PathStep
from riskglass.models.trees import TreeModel


class SqlRules:
    """Translates a single-tree model into SQL expressions."""

    def __init__(self, model: TreeModel):
        if len(model.trees) != 1:
            raise ValueError(f"expected one tree, found {len(model.trees)}")
        self.root = model.trees[0]
        self._predictors = {predictor.name: predictor for predictor in model.predictors}

    def leaf_id(self) -> Column:
        """Return the node id of the leaf that a record reaches."""
        return F.expr(self._route(self.root, lambda leaf: f"bigint({leaf.node_id})"))

    def prediction(self) -> Column:
        return F.expr(
            self._route(self.root, lambda leaf: sql.literal(float(leaf.prediction)))
        )

    def default_steps(self) -> Column:
        """Count the splits on a record's path where its value is missing or its level is unseen."""

        def build_fallback_flag(condition: SplitCondition) -> str:
            return f"int(({self._answer(condition, condition.na_left)}) IS NOT TRUE)"

        return F.expr(self._route(self.root, lambda leaf: "0", build_fallback_flag))

    def rule(self, path: Path) -> str:
        """Return a SQL predicate that matches exactly the records that follow this path."""
        return " AND ".join(map(self._takes, path)) or "TRUE"

    def _route(
        self,
        node: Node,
        leaf_fn: Callable[[Leaf], str],
        default_term_fn: Callable[[SplitCondition], str] | None = None,
    ) -> str:
        if isinstance(node, Leaf):
            return leaf_fn(node)
        condition = node.question
        children = (
            (node.left, node.right) if condition.na_left else (node.right, node.left)
        )
        default_sql, other_sql = (
            self._route(child, leaf_fn, default_term_fn) for child in children
        )
        if default_term_fn:
            default_sql = f"{default_term_fn(condition)} + {default_sql}"
        return f"if({self._answer(condition, not condition.na_left)}, {other_sql}, {default_sql})"

    def _takes(self, step: PathStep) -> str:
        condition = step.split.question
        non_default_sql = self._answer(condition, not condition.na_left)
        return (
            f"(({non_default_sql}) IS NOT TRUE)"
            if step.is_default
            else f"({non_default_sql})"
        )

    def _answer(self, condition: SplitCondition, is_left: bool) -> str:
        """Return the SQL predicate for one branch, excluding records routed there by default."""
        predictor = self._predictors[condition.feature]
        column = predictor.column_sql
        if condition.threshold is not None:
            threshold = sql.literal(float(condition.threshold))
            # NaN sorts above infinity, so it fails both predicates.
            if is_left:
                return f"{column} < {threshold} AND {column} > -{sql.INFINITY}"
            return f"{column} >= {threshold} AND {column} < {sql.INFINITY}"
        values = map(
            predictor.value_of,
            condition.left_levels if is_left else condition.right_levels,
        )
        in_list = ", ".join(sql.literal(value) for value in values if value is not None)
        return f"{column} IN ({in_list})" if in_list else "FALSE"

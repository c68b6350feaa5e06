"""Node types and traversal helpers for binary decision trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class SplitCondition(NamedTuple):
    """The condition that routes a record to the left or right child of a split.

    A numeric split sends values below the threshold left and all others right. A categorical split
    sends each level to the side that lists it. Missing values and unseen levels follow the default
    direction.
    """

    feature: str
    na_left: bool
    threshold: float | None = None
    left_levels: tuple[str, ...] = ()
    right_levels: tuple[str, ...] = ()


class Leaf(NamedTuple):
    node_id: int
    cover: float
    prediction: float


class Split(NamedTuple):
    node_id: int
    cover: float
    gain: float
    question: SplitCondition
    left: Node
    right: Node


Node = Leaf | Split


class PathStep(NamedTuple):
    """An edge from a split to one of its children."""

    split: Split
    went_left: bool

    @property
    def letter(self) -> str:
        return "L" if self.went_left else "R"

    @property
    def is_default(self) -> bool:
        return self.went_left == self.split.question.na_left

    @property
    def cover_share(self) -> float:
        """The fraction of the split's training rows that followed this branch."""
        left = self.split.left.cover
        right = self.split.right.cover
        return (left if self.went_left else right) / (left + right)


Path = tuple[PathStep, ...]


def walk(node: Node, path: Path = ()) -> Iterator[tuple[Node, Path]]:
    """Yield every node with its path in pre-order, left before right."""
    yield node, path
    if isinstance(node, Split):
        yield from walk(node.left, (*path, PathStep(node, True)))
        yield from walk(node.right, (*path, PathStep(node, False)))


def leaves(node: Node, path: Path = ()) -> list[tuple[Leaf, Path]]:
    return [
        (current, steps)
        for current, steps in walk(node, path)
        if isinstance(current, Leaf)
    ]


def splits(node: Node) -> list[Split]:
    return [current for current, _ in walk(node) if isinstance(current, Split)]


def expected_value(node: Node) -> float:
    """Return the subtree's mean leaf prediction, weighted by cover (training rows)."""
    if isinstance(node, Leaf):
        return node.prediction
    left_share = PathStep(node, True).cover_share
    return left_share * expected_value(node.left) + (1 - left_share) * expected_value(
        node.right
    )

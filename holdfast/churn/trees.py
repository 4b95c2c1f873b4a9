"""The stored form of a decision tree, and its evaluation on one batch of rows inside a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.features.encoding import Encoder

TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<feature: string, split_at: double, below: int, above: int,"
    " missing: int, leaf_value: double, cover: bigint>>"
)


class Node(NamedTuple):
    """A split, or a leaf if ``feature`` is None. A tree is a list of nodes, root first.

    ``below``, ``above`` and ``missing`` are the positions of the next node for a value less than
    ``split_at``, any other value, and null. ``cover`` counts the training rows that got here.
    """

    feature: str | None
    split_at: float | None
    below: int | None
    above: int | None
    missing: int | None
    leaf_value: float | None
    cover: int

    @classmethod
    def leaf(cls, value: float, cover: int) -> "Node":
        return cls(None, None, None, None, None, value, cover)

    @property
    def test(self) -> "Test":
        return self.feature, self.split_at, self.missing == self.below


Tree = Sequence[Node]
# What a split asks: its feature, its threshold, and whether nulls go below.
Test = tuple[str, float, bool]


class FeatureBatch:
    """A batch of an encoder's inputs. Trees repeat their tests, so each is evaluated only once."""

    def __init__(self, inputs: pa.StructArray, encoder: Encoder):
        self.size = len(inputs)
        codes, numbers = encoder.design.read(inputs)
        self._numbers = {
            feature.name: x for feature, x in zip(encoder.numbers, numbers)
        }
        self._levels = {
            feature.name: (column, code)
            for column, features in zip(codes, encoder.indicators.values())
            for code, feature in enumerate(features)
        }
        self._outcomes = {}

    def goes_below(self, test: Test) -> np.ndarray:
        """1 for the rows that take the ``below`` branch, else 0."""
        if test not in self._outcomes:
            feature, split_at, nulls_below = test
            level = self._levels.get(feature)
            values = np.equal(*level) if level else self._numbers[feature]
            outcome = ~(values >= split_at) if nulls_below else values < split_at
            self._outcomes[test] = outcome.view(np.uint8)
        return self._outcomes[test]


def predict_margins(trees: Sequence[Tree], batch: FeatureBatch) -> np.ndarray:
    """The sum of the leaf values that each row reaches."""
    total = np.zeros(batch.size)
    for tree in trees:
        values = np.array([node.leaf_value or 0.0 for node in tree])
        total += values.take(
            _find_leaf_indices(tree, 0, batch).astype(np.intp), mode="clip"
        )
    return total


def _find_leaf_indices(tree: Tree, position: int, batch: FeatureBatch) -> np.ndarray:
    """Each row's leaf under a node, chosen by bit arithmetic, which beats branching per row."""
    node = tree[position]
    if node.feature is None:
        return np.uint8(position) if len(tree) <= 256 else np.uint32(position)
    below = _find_leaf_indices(tree, node.below, batch)
    above = _find_leaf_indices(tree, node.above, batch)
    return above ^ (batch.goes_below(node.test) * (below ^ above))

"""Per-task histograms of a tree's rows by node, outcome and bin."""

from collections.abc import Sequence
from itertools import accumulate
from math import prod

import numpy as np

MIN_SHARED_CELLS = 16
MAX_SHARED_CELLS = 4_096


class HistogramBuilder:
    """Groups features into joint histograms so each row needs only one update per group.

    A group has one cell per combination of its features' bins. Grouping is worthwhile as long as
    the cell count does not exceed ``n_rows``, the number of rows per node and outcome.
    """

    def __init__(self, bins: Sequence[int], n_rows: int):
        self.bins, self.groups = bins, []
        max_cells = min(max(n_rows, MIN_SHARED_CELLS), MAX_SHARED_CELLS)
        for feature in sorted(range(len(bins)), key=lambda feature: -bins[feature]):
            for group in self.groups:
                if prod(self._shape([*group, feature])) <= max_cells:
                    group.append(feature)
                    break
            else:
                self.groups.append([feature])
        group_sizes = (prod(self._shape(group)) for group in self.groups)
        *self.firsts, self.width = accumulate(group_sizes, initial=0)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return the cell index within a node's histogram for each row and feature group."""
        columns = codes.T.astype(np.min_scalar_type(2 * self.width), order="C")
        cells = []
        for group, offset in zip(self.groups, self.firsts):
            joint_bin = 0
            for feature in group:
                joint_bin = joint_bin * self.bins[feature] + columns[feature]
            cells.append(joint_bin + offset + columns[len(self.bins)] * self.width)
        return np.column_stack(cells)

    def table(self, n_nodes: int) -> np.ndarray:
        return np.zeros((n_nodes, 2, self.width), np.uint32)

    def add(
        self,
        histogram: np.ndarray,
        node_ids: np.ndarray,
        cells: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each row's weight to its ``cells`` in its node's histogram, in place."""
        node_offsets = node_ids.astype(np.intp) * (2 * self.width)
        for group_cells in cells.T:
            indices = group_cells.astype(np.intp)
            indices += node_offsets
            np.add.at(histogram.ravel(), indices, weights)

    def by_bin(self, histogram: np.ndarray) -> np.ndarray:
        """Return marginal counts by node, outcome and bin, with all features' bins concatenated."""
        n_nodes, counts = len(histogram), {}
        for group, joint in zip(self.groups, np.split(histogram.T, self.firsts[1:])):
            for feature in group[:-1]:
                shape = (
                    self.bins[feature],
                    len(joint) // self.bins[feature],
                    2,
                    n_nodes,
                )
                joint = np.ascontiguousarray(joint).reshape(shape)
                counts[feature], joint = joint.sum(1, joint.dtype), joint.sum(
                    0, joint.dtype
                )
            counts[group[-1]] = joint
        result = np.empty((n_nodes, 2, sum(self.bins)), histogram.dtype)
        return np.concatenate(
            [counts[feature].T for feature in sorted(counts)], axis=2, out=result
        )

    def _shape(self, group: Sequence[int]) -> list[int]:
        return [self.bins[feature] for feature in group]

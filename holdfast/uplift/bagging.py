"""Random forests for a binary label, trained with one Spark aggregation per tree level.

Each task builds histograms by tree, node, label and bin. These are shuffled by tree, and each
tree's splits are selected on the reducer. For a binary label, Gini impurity and variance rank
splits identically, so the same forest serves as both classifier and regressor.

Only the smaller child of each split is counted; the larger child's histogram is derived by
subtraction from the parent's.

Bootstrap weights are derived from each row's hash. Nothing is stored per (row, tree) pair, and
the forest does not depend on how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import exp, factorial

import numpy as np
from pyspark import RDD, StorageLevel

from holdfast.uplift.routing import UNSPLIT, Level, Route, Router, take_clipped
from holdfast.uplift.tallies import HistogramBuilder

# A (rows, columns) matrix of one-byte bin codes, and a per-row hash used for sampling.
Block = tuple[np.ndarray, np.ndarray]

_RANDOM_BITS = 16
# About one in this many rows is in a tree's sample, falls in a smaller child and has a given label.
_ROWS_PER_COUNTED = 12


@dataclass(frozen=True)
class Forest:
    """A fitted forest: each tree's levels and the positive rate of each leaf (``shares``)."""

    bins: Sequence[int]
    trees: list[list[Level]]
    shares: Sequence[np.ndarray]

    @cached_property
    def _routes(self) -> list[Route]:
        return [
            Route(levels, leaf_values, self.bins)
            for levels, leaf_values in zip(self.trees, self.shares)
        ]

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the positive rate of each row's leaf, averaged over all trees."""
        return sum(map(Router(codes, self.bins).follow, self._routes)) / len(self.trees)


@dataclass(frozen=True)
class Bagging:
    """Forest trainer. ``bins`` holds each feature's bin count; the label follows the features."""

    bins: Sequence[int]
    features_per_split: int
    min_leaf_rows: int
    seed: int

    def fit(self, blocks: RDD, trees: int, max_depth: int) -> Forest:
        """Train all trees level by level, each on its own bootstrap sample of the cached rows."""
        fitted_trees, cached_rdds = [[] for _ in range(trees)], []
        try:
            for remaining_levels in reversed(range(max(max_depth, 1))):
                histograms = self._leaf_counts(blocks, fitted_trees, *cached_rdds)
                if remaining_levels:
                    cached_rdds.append(histograms.persist(StorageLevel.MEMORY_AND_DISK))
                levels, leaf_values = self._next_levels(
                    histograms, fitted_trees, max_depth > 0, not remaining_levels
                )
                fitted_trees = [
                    [*tree, level] for tree, level in zip(fitted_trees, levels)
                ]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for histograms in cached_rdds:
                histograms.unpersist()
        return Forest(self.bins, fitted_trees, leaf_values)

    def _leaf_counts(
        self,
        blocks: RDD,
        trees: list[list[Level]],
        parent_histograms: RDD | None = None,
    ) -> RDD:
        """Compute each tree's histogram by leaf, label and bin, reusing the previous level's."""
        last_levels = [levels[-1] for levels in trees if levels]
        num_partitions = blocks.getNumPartitions()

        def derive_child_counts(item: tuple[int, tuple]) -> tuple[int, np.ndarray]:
            tree_id, (smaller_counts, parent_counts) = item
            counts = parent_counts.repeat(last_levels[tree_id].children, axis=0)
            smaller_idx, larger_idx = last_levels[tree_id].sides
            counts[smaller_idx] = smaller_counts
            counts[larger_idx] -= smaller_counts
            return tree_id, _downcast_counts(counts)

        partial_counts = blocks.mapPartitions(
            lambda partition: enumerate(self._count(list(partition), trees))
        )
        totals = partial_counts.reduceByKey(_add_counts, num_partitions)
        if parent_histograms is None:
            return totals
        return totals.join(parent_histograms, num_partitions).map(
            derive_child_counts, preservesPartitioning=True
        )

    def _next_levels(
        self, histograms: RDD, trees: list[list[Level]], can_split: bool, is_last: bool
    ) -> Iterator[tuple]:
        """Return each tree's next level, plus its leaf values if this is the final level."""
        last_levels = [levels[-1] if levels else None for levels in trees]
        depth = len(trees[0])

        def find_splits(item: tuple[int, np.ndarray]) -> tuple[int, tuple]:
            tree_id, histogram = item
            level, leaf_values = self._choose(
                histogram,
                self._random(tree_id, 1 + depth),
                last_levels[tree_id],
                can_split,
            )
            return tree_id, (level, leaf_values if is_last else None)

        splits_by_tree = histograms.map(find_splits).collectAsMap()
        return zip(*(splits_by_tree[tree_id] for tree_id in range(len(trees))))

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_ids])

    def _count(
        self, blocks: list[Block], trees: list[list[Level]]
    ) -> Iterator[np.ndarray]:
        """Yield each tree's bootstrap histogram for its root or its latest splits' smaller children."""
        target_leaves = [levels[-1].sides[0] if levels else [0] for levels in trees]
        num_rows = sum(len(row_hashes) for _, row_hashes in blocks)
        weight_lookup = _poisson_quantiles()
        builder = HistogramBuilder(
            self.bins,
            num_rows // (_ROWS_PER_COUNTED * max(1, *map(len, target_leaves))),
        )
        prepared_blocks = [
            (Router(codes, self.bins), builder.cells(codes), row_hashes)
            for codes, row_hashes in blocks
        ]
        sample_threshold = np.uint64(weight_lookup.searchsorted(1)) << 64 - _RANDOM_BITS
        for tree_id, (levels, leaves) in enumerate(zip(trees, target_leaves)):
            num_slots = len(leaves)
            leaf_slots = np.full(levels[-1].children.sum() if levels else 1, num_slots)
            leaf_slots[leaves] = np.arange(num_slots)
            route = Route(
                levels, leaf_slots.astype(np.min_scalar_type(num_slots)), self.bins
            )
            multiplier = self._random(tree_id, 0).integers(2**64, dtype=np.uint64) | 1
            histogram = builder.table(num_slots)
            for router, cells, row_hashes in prepared_blocks:
                row_slots = router.follow(route)
                row_idx = np.flatnonzero(row_slots < num_slots)
                tree_hashes = take_clipped(row_hashes, row_idx) * multiplier
                sampled_idx = np.flatnonzero(tree_hashes >= sample_threshold)
                row_idx = take_clipped(row_idx, sampled_idx)
                tree_hashes = take_clipped(tree_hashes, sampled_idx)
                weights = take_clipped(
                    weight_lookup, (tree_hashes >> 64 - _RANDOM_BITS).view(np.int64)
                )
                builder.add(
                    histogram,
                    take_clipped(row_slots, row_idx),
                    cells.take(row_idx, axis=0),
                    weights,
                )
            yield _downcast_counts(builder.by_bin(histogram))

    def _choose(
        self,
        histogram: np.ndarray,
        rng: np.random.Generator,
        last_level: Level | None,
        can_split: bool,
    ) -> tuple[Level, np.ndarray]:
        """Return each node's best split over its sampled features, and the child positive rates."""
        random_keys = rng.random((len(histogram), len(self.bins)))
        features = random_keys.argsort(axis=1)[:, : self.features_per_split]
        num_bins = np.take(self.bins, features)
        offsets = num_bins.cumsum().reshape(num_bins.shape) - num_bins
        feature_slot = np.arange(num_bins.size).repeat(num_bins.ravel())
        node_idx = feature_slot // num_bins.shape[1]
        start_idx = offsets.take(feature_slot)
        bin_idx = (np.cumsum(self.bins).take(features) - num_bins - offsets).take(
            feature_slot
        )
        bin_idx += np.arange(len(feature_slot))
        counts = histogram.take(
            (2 * node_idx + np.arange(2)[:, None]) * histogram.shape[2] + bin_idx
        )
        cum_counts = counts.cumsum(axis=1, dtype=float)
        left = cum_counts - (cum_counts - counts).take(start_idx, axis=1)
        right = (
            cum_counts.take(start_idx + num_bins.take(feature_slot) - 1, axis=1)
            - cum_counts
        )
        n_left = left.sum(axis=0)
        n_right = right.sum(axis=0)
        gain = (left[1] * n_right - right[1] * n_left) ** 2 / np.maximum(
            n_left * n_right, 1
        )
        gain *= can_split & (np.minimum(n_left, n_right) >= self.min_leaf_rows)
        if last_level:
            num_children = last_level.children
            gain *= (num_children.repeat(num_children) == 2).take(node_idx)

        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, offsets[:, 0]).take(node_idx)
        )
        best_idx = max_gain_idx[max_gain_idx.searchsorted(offsets[:, 0])]
        is_split = gain[best_idx] > 0
        level = Level(
            features.take(feature_slot[best_idx]).astype(
                np.min_scalar_type(len(self.bins))
            ),
            np.where(is_split, best_idx - start_idx[best_idx], UNSPLIT).astype(
                np.uint8
            ),
            n_right[best_idx] < n_left[best_idx],
        )
        split_counts = np.dstack(
            [left[:, best_idx] + ~is_split * right[:, best_idx], right[:, best_idx]]
        )
        child_counts = split_counts[
            :, np.column_stack([np.ones_like(is_split), is_split])
        ]
        return level, child_counts[1] / np.maximum(child_counts.sum(axis=0), 1)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, to reduce shuffle and cache size."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), copy=False)


def _add_counts(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    upper_bound = int(some.max(initial=0)) + int(others.max(initial=0))
    return np.add(some, others, dtype=np.min_scalar_type(upper_bound))


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table from a hash's leading bits to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
    return cdf.searchsorted(
        (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
    ).astype(np.uint32)

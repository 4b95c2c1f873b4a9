"""Leading one block of binned rows through the trees of a forest, inside a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNSPLIT = 255
# Down to this depth, a bit per row and node costs less than looking up each row's test.
MASKED_LEVELS = 8


class Level(NamedTuple):
    """A test per node: codes beyond ``last_below`` lead to the second child.

    A node that is not split has a single child, which is never split either.
    """

    column: np.ndarray
    last_below: np.ndarray
    second_is_smaller: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        return self.last_below != UNSPLIT

    @property
    def children(self) -> np.ndarray:
        return 1 + self.is_split

    @property
    def first_child(self) -> np.ndarray:
        return self.children.cumsum() - self.children

    @property
    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """The smaller and the larger child of every node that is split."""
        first = self.first_child[self.is_split]
        swapped = self.second_is_smaller[self.is_split]
        return first + swapped, first + ~swapped


class Route:
    """A tree with a value per leaf. Its upper nodes go by their path, which has a bit per turn."""

    def __init__(
        self, levels: Sequence[Level], values: np.ndarray, bins: Sequence[int]
    ):
        ends = np.cumsum(bins)
        node = np.zeros(1, np.intp)
        self.upper = []
        for level in levels[:MASKED_LEVELS]:
            tests = (ends - bins)[level.column] + level.last_below
            self.upper.append(np.minimum(tests, ends[level.column] - 1)[node])
            first = level.first_child[node]
            node = np.concatenate([first, first + level.is_split[node]])
        self.lower = []
        for level in levels[MASKED_LEVELS:]:
            column = level.column[node].astype(np.intp)
            self.lower.append((column, level.last_below[node], level.first_child[node]))
            node = np.arange(level.children.sum())
        self.values = values[node]


class Router:
    """A rows-by-columns matrix of codes, and for every bin a bit mask of the rows beyond it."""

    def __init__(self, codes: np.ndarray, bins: Sequence[int]):
        self.codes = codes
        self.starts = np.arange(len(codes)) * codes.shape[1]
        self.beyond = np.vstack(
            [
                np.packbits(column > np.arange(count, dtype=np.uint8)[:, None], axis=1)
                for column, count in zip(codes.T.copy(), bins)
            ]
        )

    def follow(self, route: Route) -> np.ndarray:
        """The value of each row's leaf."""
        node = self._paths(route.upper).astype(np.intp)
        for column, last_below, first_child in route.lower:
            places = take_clipped(column, node)
            places += self.starts
            goes_above = take_clipped(self.codes, places) > take_clipped(
                last_below, node
            )
            node = take_clipped(first_child, node)
            node += goes_above
        return take_clipped(route.values, node)

    def _paths(self, levels: list[np.ndarray]) -> np.ndarray:
        members = np.empty((1 << len(levels), self.beyond.shape[1]), np.uint8)
        members[0], paths = 255, np.zeros(len(self.codes), np.uint8)
        for tests in levels:
            below = members[: len(tests)]
            above = members[len(tests) : 2 * len(tests)]
            self.beyond.take(tests, axis=0, out=above, mode="clip")
            above &= below
            below ^= above
            paths += np.unpackbits(np.bitwise_or.reduce(above), count=len(paths)) * len(
                tests
            )
        return paths


def take_clipped(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """All places are in range, and clipping them is faster than checking."""
    return values.take(places, mode="clip")

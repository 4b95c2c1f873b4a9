"""Exact Shapley values of a tree ensemble, in log-odds.

The value of a feature coalition is the expected output when splits on those features use the
user's values and all other splits are averaged by cover (Lundberg et al., 2020). This decomposes
into one term per leaf, involving only the features on the leaf's path. Each term depends on the
user only through the split outcomes on that path. Adjacent leaves are therefore grouped, and their
contributions are precomputed for every outcome of the group's few splits. Explaining users then
reduces to a table lookup within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.churn.model import ChurnModel
from holdfast.churn.trees import FeatureBatch, Test, Tree
from holdfast.features.encoding import Encoder
from holdfast.functions.values import typed_literal
from holdfast.operators.arrays import from_matrix
from holdfast.operators.frames import TooLargeError
from holdfast.runtime import repartition_users

SHAP_VALUES = "shap_values"
MAX_SPLITS_PER_GROUP = 7
TOP_N_FEATURES = 20
# Contribution tables are sent to every task and double in size with each extra split on a path.
MAX_CONTRIBUTION_ENTRIES = 32_000_000


class _LeafPath(NamedTuple):
    """A root-to-leaf path. ``shares`` holds each feature's cover fraction along the path."""

    value: float
    turns: tuple[tuple[Test, bool], ...]
    shares: dict[str, float]


class _ContributionTable(NamedTuple):
    """Contributions by feature and outcome mask; bit ``b`` means split ``b`` takes ``below``."""

    tests: list[Test]
    features: list[str]
    credits: np.ndarray


@dataclass(frozen=True)
class Explainer:
    """Attributes a model's scores to its encoded features, sorted by name.

    Features not used in any split get 0. ``names`` includes only as many of them as could appear
    in a top-N ranking. The rest, possibly thousands, are listed in ``idle`` and not stored per row.
    """

    model: ChurnModel
    names: list[str]
    idle: list[str]
    base_value: float
    tables: list[_ContributionTable]

    @classmethod
    def of(cls, model: ChurnModel) -> "Explainer":
        paths = [path for tree in model.trees for path in _paths(tree)]
        leaf_groups = list(_group_leaf_paths(paths))
        if (
            sum(len(splits) << len(splits) for splits, _ in leaf_groups)
            > MAX_CONTRIBUTION_ENTRIES
        ):
            raise TooLargeError("the trees are too deep or too many to tabulate")
        contributions = _compute_leaf_contributions(paths)
        tables = [
            _build_contribution_table(
                splits, [(paths[leaf], contributions[leaf]) for leaf in leaves]
            )
            for splits, leaves in leaf_groups
        ]
        base_value = fsum(path.value * prod(path.shares.values()) for path in paths)
        used = {feature.name for feature in model.split_features}
        unused = sorted({feature.name for feature in model.encoder.features} - used)
        names = sorted([*used, *unused[:TOP_N_FEATURES]])
        return cls(model, names, unused[TOP_N_FEATURES:], base_value, tables)

    def attribute(self, users: DataFrame) -> DataFrame:
        """Add ``shap_values``: an array with one Shapley value for each of ``names``."""
        self.model.check_columns(users)
        names = self.names
        tables = self.tables
        encoder = Encoder(tuple(self.model.split_features))

        @F.arrow_udf("array<double>")
        def shapley(inputs: pa.Array) -> pa.Array:
            return from_matrix(
                _lookup_shap_values(tables, FeatureBatch(inputs, encoder), names)
            )

        # Mark the UDF nondeterministic so Catalyst does not rerun it to check for an empty array.
        shap_values = shapley.asNondeterministic()(encoder.design.inputs())
        return repartition_users(users).withColumn(SHAP_VALUES, shap_values)

    def by_feature(
        self, shap_df: DataFrame, *keep_columns: str, with_idle: bool = False
    ) -> DataFrame:
        """Explode Shapley values into one row per feature, retaining ``keep_columns``."""
        unused_names = self.idle if with_idle else []
        padded = F.concat(SHAP_VALUES, F.array_repeat(F.lit(0.0), len(unused_names)))
        exploded_df = shap_df.select(
            *keep_columns, F.posexplode(padded).alias("place", "shap_value")
        )
        name = F.get(typed_literal(self.names + unused_names, "array<string>"), "place")
        return exploded_df.select(*keep_columns, name.alias("feature"), "shap_value")


def _paths(tree: Tree) -> Iterator[_LeafPath]:
    stack = [(tree[0], (), {})]
    while stack:
        node, decisions, cover_fractions = stack.pop()
        if node.feature is None:
            yield _LeafPath(node.leaf_value, decisions, cover_fractions)
            continue
        for is_below, child in ((True, tree[node.below]), (False, tree[node.above])):
            fraction = cover_fractions.get(node.feature, 1.0) * child.cover / node.cover
            stack.append(
                (
                    child,
                    (*decisions, (node.test, is_below)),
                    cover_fractions | {node.feature: fraction},
                )
            )


def _group_leaf_paths(paths: list[_LeafPath]) -> Iterator[tuple[list[Test], list[int]]]:
    """Yield (splits, leaf indices) for groups of consecutive leaves with few distinct splits."""
    splits, leaves = set(), []
    for leaf, path in enumerate(paths):
        path_splits = {split for split, _ in path.turns}
        if leaves and len(splits | path_splits) > max(
            MAX_SPLITS_PER_GROUP, len(splits)
        ):
            yield sorted(splits), leaves
            splits, leaves = set(), []
        if path_splits:
            splits |= path_splits
            leaves.append(leaf)
    if leaves:
        yield sorted(splits), leaves


def _compute_leaf_contributions(paths: list[_LeafPath]) -> dict[int, np.ndarray]:
    """Compute leaf contributions by feature and mismatch mask, batching leaves by feature count."""
    contributions = {}
    for num_features in {len(path.shares) for path in paths} - {0}:
        leaves = [
            leaf for leaf, path in enumerate(paths) if len(path.shares) == num_features
        ]
        values = np.array([paths[leaf].value for leaf in leaves])
        cover_fractions = np.array(
            [list(paths[leaf].shares.values()) for leaf in leaves]
        )
        contributions.update(
            zip(
                leaves,
                values[:, None, None] * _compute_unit_contributions(cover_fractions),
            )
        )
    return contributions


def _compute_unit_contributions(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute contributions by leaf, feature and mismatch mask for leaves with value 1.

    Bit ``p`` of the mask is set if feature ``p`` violates a split condition on the leaf's path.
    A Shapley value is the integral over t from 0 to 1 of a feature's marginal contribution when
    every other feature is included with probability t (Owen, 1972). The integrand is a polynomial,
    so Gauss-Legendre quadrature is exact.
    """
    num_features = cover_fractions.shape[1]
    follows_path = 1 - (
        np.arange(1 << num_features) >> np.arange(num_features)[:, None] & 1
    )
    marginal_gain = follows_path - cover_fractions[:, :, None]
    integral = 0.0
    for point, weight in zip(*np.polynomial.legendre.leggauss((num_features + 1) // 2)):
        factors = cover_fractions[:, :, None] + marginal_gain * (point + 1) / 2
        integral += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    return marginal_gain * integral


def _build_contribution_table(
    splits: list[Test], leaves: list[tuple[_LeafPath, np.ndarray]]
) -> _ContributionTable:
    outcomes = np.arange(1 << len(splits))
    goes_below = {split: outcomes >> bit & 1 for bit, split in enumerate(splits)}
    totals = {}
    for path, contributions in leaves:
        features, mismatch_mask = list(path.shares), 0
        for split, is_below in path.turns:
            mismatch_mask |= (goes_below[split] ^ is_below) << features.index(split[0])
        for name, contribution in zip(
            features, contributions.take(mismatch_mask, axis=1)
        ):
            totals[name] = totals.get(name, 0.0) + contribution
    return _ContributionTable(splits, list(totals), np.array(list(totals.values())))


def _lookup_shap_values(
    tables: list[_ContributionTable], batch: FeatureBatch, names: list[str]
) -> np.ndarray:
    shap_values = np.zeros((len(names), batch.size))
    totals = dict(zip(names, shap_values))
    for splits, features, contributions in tables:
        outcome = np.zeros(batch.size, np.min_scalar_type(contributions.shape[1] - 1))
        for split in reversed(splits):
            outcome += outcome + batch.goes_below(split)
        outcome = outcome.astype(np.intp)
        for name, contribution in zip(features, contributions):
            totals[name] += contribution.take(outcome, mode="clip")
    return shap_values.T

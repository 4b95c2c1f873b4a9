"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from holdfast.churn.trees import Tree
from holdfast.features.sql import IMPUTE_COVARIATES
from holdfast.uplift.sql import DOUBLY_ROBUST_SCORES
from holdfast.vocabulary import BUCKETS, NUMERIC_COVARIATES, SEGMENT_COLUMNS
from tests.support.compare import index_by_user, run_sql_to_pandas


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the fraction of churner/non-churner pairs ranked correctly, counting ties as half."""
    scores, labels = np.asarray(scores, float), np.asarray(labels)
    negative_scores = scores[labels == 0]
    return float(
        (
            np.mean([np.sign(x - negative_scores).mean() for x in scores[labels == 1]])
            + 1
        )
        / 2
    )


def compute_inactivity_auc(users: pd.DataFrame) -> float:
    """Return the baseline ROC AUC from using days of inactivity as the churn score."""
    return roc_auc(users.inactivity_days.fillna(180), users.is_churn)


def assign_quintile_buckets(scores: pd.Series) -> list[str]:
    sorted_scores = sorted(scores)
    last_index = len(scores) - 1
    return [
        BUCKETS[sum(x > sorted_scores[k * last_index // 5] for k in range(1, 5))]
        for x in scores
    ]


def compute_tree_expectation(
    tree: Tree, values: dict, coalition: set, node_index: int = 0
) -> float:
    """Return the tree's expected output conditioned only on the features in ``coalition``."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in coalition:
        children = (node.below, node.above)
        return (
            sum(
                compute_tree_expectation(tree, values, coalition, c) * tree[c].cover
                for c in children
            )
            / node.cover
        )
    value = values[node.feature]
    if value is None:
        return compute_tree_expectation(tree, values, coalition, node.missing)
    return compute_tree_expectation(
        tree, values, coalition, node.below if value < node.split_at else node.above
    )


def compute_shapley_value(trees: list[Tree], values: dict, feature: str) -> float:
    """Average the feature's marginal contribution over coalitions of each size, then over sizes."""
    other_features = values.keys() - {feature}
    return sum(
        (
            compute_tree_expectation(tree, values, {*coalition, feature})
            - compute_tree_expectation(tree, values, set(coalition))
        )
        / (len(values) * comb(len(other_features), size))
        for size in range(len(values))
        for coalition in combinations(other_features, size)
        for tree in trees
    )


def fit_linear_uplift(
    data_dir: str, scores: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Fit a linear model to doubly robust scores (stratified by default) and bucket the predicted uplift."""
    scores = (
        run_sql_to_pandas(data_dir, DOUBLY_ROBUST_SCORES) if scores is None else scores
    )
    users = index_by_user(scores).join(
        index_by_user(run_sql_to_pandas(data_dir, IMPUTE_COVARIATES))
    )
    covariates = users[[*SEGMENT_COLUMNS, *NUMERIC_COVARIATES]].assign(intercept=1.0)
    design_matrix = pd.get_dummies(covariates, columns=list(SEGMENT_COLUMNS)).to_numpy(
        float
    )
    uplift = (design_matrix * np.linalg.lstsq(design_matrix, users.dr_score)[0]).sum(
        axis=1
    )
    return users.assign(
        uplift=uplift, uplift_bucket=assign_quintile_buckets(uplift)
    ).reset_index()


def compute_markov_conversion_probability(
    paths: pd.DataFrame, removed_channel: str | None = None
) -> float:
    """Return the Markov chain's conversion probability, treating visits to ``removed_channel`` as drop-offs."""
    states = [None, *sorted({channel for path in paths.path for channel in path})]
    transitions, conversions, visits = np.zeros((len(states), len(states))), *np.zeros(
        (2, len(states))
    )
    for path, user_count, converted_count in zip(
        paths.path, paths.users, paths.converted
    ):
        state_indices = [0, *map(states.index, path)]
        visits[state_indices] += user_count
        transitions[state_indices[:-1], state_indices[1:]] += user_count
        conversions[state_indices[-1]] += converted_count
    if removed_channel is not None:
        transitions[:, states.index(removed_channel)] = 0
    conversion_probs = np.zeros(len(states))
    for _ in range(300):
        conversion_probs = (conversions + transitions @ conversion_probs) / visits
    return float(conversion_probs[0])

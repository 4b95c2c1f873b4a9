"""Test queries that fit full-size models against each other and brute force on edge-case data."""

import numpy as np
import pandas as pd
import pytest

from holdfast.churn.queries import holdout_metrics, stratified_split, train_churn_model
from holdfast.explain.queries import permutation_importance
from holdfast.features.encoding import Feature
from holdfast.features.sql import FEATURES_TRAINING
from holdfast.plans.queries import full_refresh
from holdfast.runtime import map_concurrently
from holdfast.uplift.queries import (
    estimate_uplift,
    uplift_nuisance_models,
    uplift_refutation,
)
from holdfast.vocabulary import HIGH_RISK_BUCKETS
from tests.support import brute_force
from tests.support.compare import index_by_user, run_sql

QUERIES = (
    train_churn_model,
    holdout_metrics,
    stratified_split,
    estimate_uplift,
    uplift_nuisance_models,
    uplift_refutation,
    full_refresh,
)


@pytest.fixture(scope="module")
def results(spark, awkward_dir) -> dict:
    def run_query(query) -> pd.DataFrame:
        return query(spark, awkward_dir).toArrow().to_pandas()

    return dict(zip(QUERIES, map_concurrently(spark, run_query, QUERIES)))


def test_holdout_metrics_match_trained_model_test_split(results):
    users = index_by_user(results[train_churn_model])
    metrics = results[holdout_metrics].iloc[0]
    assert users.split[users.split != "unlabelled"].equals(
        index_by_user(results[stratified_split]).split
    )
    test_users = users[users.split == "test"]
    assert metrics.test_users == len(test_users)
    assert metrics.roc_auc == pytest.approx(
        brute_force.roc_auc(test_users.churn_proba, test_users.is_churn)
    )


def test_estimated_uplift_matches_least_squares_fit_of_forest_scores(
    results, awkward_dir
):
    expected = index_by_user(
        brute_force.fit_linear_uplift(awkward_dir, results[uplift_nuisance_models])
    )
    effects = index_by_user(results[estimate_uplift])
    assert np.isfinite(effects.uplift).all() and len(effects) > len(expected)
    assert effects.uplift[expected.index].tolist() == pytest.approx(
        list(expected.uplift), abs=1e-7
    )


def test_refutation_baseline_matches_published_estimate(results):
    refits = results[uplift_refutation]
    scores = results[uplift_nuisance_models]
    assert len(refits) == 4 and set(refits.users) == {len(scores)}
    assert refits.original_uplift.to_numpy() == pytest.approx(scores.dr_score.mean())


def test_full_refresh_matches_individual_jobs(results):
    summary = results[full_refresh].iloc[0]
    scores = results[train_churn_model]
    assert summary.avg_churn_risk == pytest.approx(scores.churn_proba.mean())
    assert (
        summary.high_risk_customers == scores.risk_bucket.isin(HIGH_RISK_BUCKETS).sum()
    )
    assert summary.avg_uplift == pytest.approx(results[estimate_uplift].uplift.mean())


def test_permutation_importance_is_consistent_with_local_permutations(spark, awkward):
    labelled_sql = (
        f"SELECT * FROM ({FEATURES_TRAINING}) WHERE is_churn IN (0, 1) ORDER BY user_id"
    )
    users = run_sql(awkward.folder, labelled_sql).to_pylist()
    rng = np.random.default_rng(0)

    def get_feature_value(feature: Feature, user: dict) -> float | None:
        raw_value = user[feature.column]
        return raw_value == feature.level if feature.is_indicator else raw_value

    def predict_margin(user: dict) -> float:
        values = {
            feature.name: get_feature_value(feature, user)
            for feature in awkward.model.split_features
        }
        return sum(
            brute_force.compute_tree_expectation(tree, values, values.keys())
            for tree in awkward.model.trees
        )

    def compute_permuted_auc(column: str) -> float:
        permuted_users = (users[index] for index in rng.permutation(len(users)))
        margins = [
            predict_margin(user | {column: other[column]})
            for user, other in zip(users, permuted_users)
        ]
        return brute_force.roc_auc(margins, [user["is_churn"] for user in users])

    for column, baseline_auc, auc_drop in permutation_importance(
        spark, awkward.folder
    ).collect():
        assert baseline_auc == pytest.approx(compute_permuted_auc("user_id"))
        permuted_aucs = np.array([compute_permuted_auc(column) for _ in range(40)])
        assert baseline_auc - auc_drop == pytest.approx(
            permuted_aucs.mean(), abs=4 * permuted_aucs.std() + 1e-12
        )

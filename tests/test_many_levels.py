"""Test that model fitting keeps every level of a high-cardinality categorical column."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from holdfast.features.labels import is_labelled
from holdfast.runtime import materialize
from holdfast.uplift.effects import publish_effects, stratified_effects
from holdfast.uplift.forests import ForestSettings
from holdfast.vocabulary import NUMERIC_COVARIATES, SEGMENT_COLUMNS
from tests.support.compare import index_by_user


@pytest.fixture(scope="module")
def training(medium):
    """Return four copies of each labelled user, three with a synthetic URL as their channel."""
    replicated_df = medium.training.filter(is_labelled()).selectExpr(
        "*", "explode(sequence(0, 3)) n"
    )
    channel = F.expr(
        "if(n = 0, acq_channel, 'https://link.test/' || (user_id * 4 + n) % 20011)"
    )
    overrides = {"user_id": F.expr("user_id * 5 + n"), "acq_channel": channel}
    training_df = materialize(replicated_df.withColumns(overrides).drop("n"))
    assert training_df.select("acq_channel").distinct().count() > 5_000
    return training_df


def test_linear_uplift_residuals_are_orthogonal_to_features(training):
    feature_cols = (*SEGMENT_COLUMNS, *NUMERIC_COVARIATES)
    users = index_by_user(
        stratified_effects(training, keep=("dr_score", *feature_cols))
    )
    residuals = users.dr_score - users.uplift
    for column in SEGMENT_COLUMNS:
        assert residuals.groupby(users[column], dropna=False).mean().abs().max() < 1e-7
    for column in NUMERIC_COVARIATES:
        assert abs((residuals * users[column]).mean()) < 1e-8 * users[column].std()


def test_forests_estimate_finite_uplift_for_every_user(training, table):
    effects = index_by_user(publish_effects(training, table, ForestSettings(trees=5)))
    assert len(effects) == training.count() and np.isfinite(effects.uplift).all()

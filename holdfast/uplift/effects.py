"""Per-user uplift: a linear fit of doubly robust scores on the covariates (Kennedy, 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.features.encoding import (
    Encoder,
    compute_column_means,
    fill_nulls,
    fill_with_means,
)
from holdfast.operators.buckets import with_buckets
from holdfast.operators.regression import fitted_value
from holdfast.runtime import run_concurrently
from holdfast.sources.tables import Table
from holdfast.uplift.forests import ForestSettings, forest_scores
from holdfast.uplift.strata import stratified_scores
from holdfast.uplift.study import study_users
from holdfast.vocabulary import NUMERIC_COVARIATES


def publish_effects(
    training_df: DataFrame,
    target: Table,
    settings: ForestSettings = ForestSettings(),
    numeric_cols: Sequence[str] = NUMERIC_COVARIATES,
) -> DataFrame:
    """Train forests on labelled users and overwrite ``target`` with all users' uplift and bucket.

    ``training_df`` is the snapshot with ``is_churn``, stored or materialized. Exclude post-treatment
    variables (columns affected by the promotion) from ``numeric_cols``.
    """
    users = fill_with_means(training_df, numeric_cols)
    study_df = study_users(users)
    encoder = Encoder.fit(study_df, numeric_cols)
    scores = forest_scores(study_df, encoder, settings)
    return target.replace(_linear_effects(scores, encoder, users)).read()


def stratified_effects(training_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return labelled users' uplift and bucket from stratified scores, plus the ``keep`` columns."""
    scores, means = run_concurrently(
        training_df.sparkSession,
        lambda: stratified_scores(study_users(training_df)),
        lambda: compute_column_means(training_df, NUMERIC_COVARIATES),
    )
    study_df = fill_nulls(scores, means)
    return _linear_effects(
        study_df, Encoder.fit(study_df, NUMERIC_COVARIATES), study_df, keep
    )


def _linear_effects(
    scores: DataFrame, encoder: Encoder, users: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    uplift = fitted_value(scores, encoder.design, "dr_score").alias("uplift")
    return with_buckets(
        users.select("user_id", *keep, uplift), "uplift", "uplift_bucket"
    )

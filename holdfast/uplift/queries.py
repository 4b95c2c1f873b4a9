"""Predefined promotion uplift queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.encoding import (
    Encoder,
    compute_column_means,
    fill_nulls,
    fill_with_means,
)
from holdfast.features.labels import with_labels
from holdfast.plans.datasets import Datasets
from holdfast.sources import published
from holdfast.sources.raw import RawData
from holdfast.sources.tables import Table
from holdfast.uplift.diagnostics import (
    compute_covariate_balance,
    bootstrap_interval,
    effects_by_segment,
    gain_curve,
)
from holdfast.uplift.effects import publish_effects, stratified_effects
from holdfast.uplift.forests import forest_scores
from holdfast.uplift.holdback import holdback_lift
from holdfast.uplift.promotions import orders_by_promo_type, retention_by_promo_type
from holdfast.uplift.refutation import refute
from holdfast.uplift.study import SCORE_COLUMNS, study_users, with_outcomes
from holdfast.vocabulary import NUMERIC_COVARIATES


def uplift_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's features, label, churn risk, treatment and outcome."""
    datasets = Datasets(spark, data_dir)
    return with_outcomes(
        datasets.model.score(with_labels(datasets.snapshot, datasets.labels))
    )


def estimate_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's estimated retention uplift from promotions, with buckets."""
    target = Table.scratch(spark, published.UPLIFT_EFFECTS)
    return publish_effects(Datasets(spark, data_dir).training, target)


def uplift_nuisance_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the propensity and outcome forests' predictions for each labelled user."""
    return forest_scores(*_encoded_study(spark, data_dir)).select(*SCORE_COLUMNS)


def uplift_refutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate mean uplift with a placebo treatment and with random and hidden confounders."""
    return refute(*_encoded_study(spark, data_dir))


def doubly_robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's doubly robust score, stratified by plan and inactivity."""
    return Datasets(spark, data_dir).effect_scores().select(*SCORE_COLUMNS)


def linear_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deterministic uplift on the stratified scores and bucket each labelled user."""
    return stratified_effects(Datasets(spark, data_dir).training)


def segment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and adjusted effects of promotions, overall and per segment."""
    return effects_by_segment(Datasets(spark, data_dir).effect_scores())


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far treated and untreated users differ in each covariate, with and without weights."""
    datasets = Datasets(spark, data_dir)
    means = compute_column_means(datasets.training, NUMERIC_COVARIATES)
    return compute_covariate_balance(fill_nulls(datasets.effect_scores(), means))


def uplift_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental customers retained when targeting the highest uplift deciles first."""
    training_df = Datasets(spark, data_dir).training
    return gain_curve(stratified_effects(training_df, keep=("treatment", "retained")))


def uplift_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's mean uplift with a 95% bootstrap confidence interval."""
    return bootstrap_interval(Datasets(spark, data_dir).effect_scores())


def promo_type_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention per promotion type with that of unexposed users on the same plans."""
    raw = RawData(spark, data_dir)
    return retention_by_promo_type(raw.users, raw.campaigns, raw.labels)


def promo_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sends, reach and orders attributed within seven days, per promotion type."""
    raw = RawData(spark, data_dir)
    return orders_by_promo_type(raw.orders, raw.campaigns)


def promo_holdback_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion type's seven-day lift over its holdback group."""
    raw = RawData(spark, data_dir)
    return holdback_lift(raw.events, raw.orders, raw.campaigns)


def _encoded_study(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Encoder]:
    study_df = study_users(
        fill_with_means(Datasets(spark, data_dir).training, NUMERIC_COVARIATES)
    )
    return study_df, Encoder.fit(study_df, NUMERIC_COVARIATES)

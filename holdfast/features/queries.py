"""Predefined clean-layer queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features import snapshot
from holdfast.features.encoding import encode_long, fill_with_means, publish_features
from holdfast.features.facts import (
    build_order_day_facts,
    aggregate_recent_facts,
    compute_rolling_activity,
    build_user_day_facts,
    build_user_dimension,
)
from holdfast.features.incremental import update_facts_incrementally
from holdfast.features.labels import (
    derive_labels,
    is_labelled,
    derive_forward_labels,
    publish_labels,
    with_labels,
)
from holdfast.operators.frames import register_temp_view
from holdfast.plans.datasets import Datasets
from holdfast.runtime import materialize
from holdfast.sources import published
from holdfast.sources.raw import RawData
from holdfast.sources.tables import CsvTable, Table
from holdfast.vocabulary import (
    FIRST_INCREMENTAL_LOAD,
    FORWARD_DATES,
    HISTORY_DATES,
    NUMERIC_COVARIATES,
    SEGMENT_COLUMNS,
    SNAPSHOT_DATE,
)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension and register it as the ``dim_users`` view."""
    return register_temp_view(
        build_user_dimension(RawData(spark, data_dir).users), published.DIM_USERS
    )


def fact_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily event counts and engagement per user and register ``fact_user_day``."""
    return register_temp_view(
        build_user_day_facts(RawData(spark, data_dir).events), published.FACT_USER_DAY
    )


def fact_orders_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders and revenue per user and register ``fact_orders_day``."""
    return register_temp_view(
        build_order_day_facts(RawData(spark, data_dir).orders),
        published.FACT_ORDERS_DAY,
    )


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day activity per user ID in events, including unknown users; null if inactive."""
    return aggregate_recent_facts(
        build_user_day_facts(RawData(spark, data_dir).events), SNAPSHOT_DATE
    )


def order_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90-day revenue and the last order date per user ID in orders."""
    orders = snapshot.with_snapshot_date(RawData(spark, data_dir).orders, SNAPSHOT_DATE)
    return orders.groupBy("user_id").agg(*snapshot.order_aggs())


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event dates per user ID in events."""
    return (
        RawData(spark, data_dir)
        .events.groupBy("user_id")
        .agg(*snapshot.activity_span_aggs())
    )


def campaign_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotions and discounts per user ID in campaigns."""
    return (
        RawData(spark, data_dir)
        .campaigns.groupBy("user_id")
        .agg(*snapshot.campaign_aggs())
    )


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-user features for the snapshot date and return the stored rows."""
    target = Table.scratch(spark, published.CUSTOMER_SNAPSHOT)
    return snapshot.publish_snapshot(
        RawData(spark, data_dir).activity, SNAPSHOT_DATE, target
    )


def features_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to the stored snapshot and register it as the ``features_training`` view."""
    labels = RawData(spark, data_dir).labels
    return register_temp_view(
        with_labels(customer_snapshot(spark, data_dir), labels), "features_training"
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time snapshots 30 days apart, each excluding data after its date."""
    target = Table.scratch(spark, "snapshot_history")
    return snapshot.backfill_history(
        RawData(spark, data_dir).activity, HISTORY_DATES, target
    )


def rolling_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day activity features for each day a user was active."""
    return compute_rolling_activity(RawData(spark, data_dir).events)


def merge_late_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the daily user facts from history, then merge each incremental load."""
    target = Table.scratch(spark, published.FACT_USER_DAY)
    return update_facts_incrementally(
        RawData(spark, data_dir).events, FIRST_INCREMENTAL_LOAD, target
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write inactivity-based churn labels as CSV and return them with their supporting columns."""
    raw = RawData(spark, data_dir)
    labels = derive_labels(raw.users, raw.events, SNAPSHOT_DATE)
    return publish_labels(labels, CsvTable.scratch(spark, "churn_labels"))


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive forward-looking churn labels for users active as of each of two past dates."""
    raw = RawData(spark, data_dir)
    return derive_forward_labels(raw.users, raw.events, FORWARD_DATES)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on labelled users, then encode all users in long format."""
    training = Datasets(spark, data_dir).training
    encoder = publish_features(
        training.filter(is_labelled()), Table.scratch(spark, "encoder")
    )
    return encode_long(training, encoder)


def impute_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift model's covariates with missing numeric values mean-imputed."""
    columns = ("user_id", *SEGMENT_COLUMNS, *NUMERIC_COVARIATES)
    covariates = materialize(Datasets(spark, data_dir).snapshot.select(*columns))
    return fill_with_means(covariates, NUMERIC_COVARIATES)

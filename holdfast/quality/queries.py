"""Predefined data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.features.labels import derive_labels, is_labelled, select_labelled_users
from holdfast.features.snapshot import build_history
from holdfast.plans.datasets import Datasets
from holdfast.quality.accounts import find_heavy_hitters, reconcile_labels
from holdfast.quality.checks import check_raw_data
from holdfast.quality.profiles import (
    compute_correlations,
    compute_drift,
    profile_by_class,
)
from holdfast.sources.raw import RawData
from holdfast.sources.tables import Table
from holdfast.vocabulary import HISTORY_DATES, SNAPSHOT_DATE


def raw_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows that fail validation and return failure counts by table and check."""
    return check_raw_data(RawData(spark, data_dir), Table.scratch(spark, "failed_rows"))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied churn labels with labels derived from the inactivity rule."""
    raw = RawData(spark, data_dir)
    return reconcile_labels(
        raw.labels, derive_labels(raw.users, raw.events, SNAPSHOT_DATE)
    )


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or automated accounts, defined as those with at least 0.1% of all events."""
    return find_heavy_hitters(RawData(spark, data_dir).events)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each numeric feature for churned and for retained users."""
    return profile_by_class(Datasets(spark, data_dir).training.filter(is_labelled()))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric features and the label to detect redundancy and target leakage."""
    datasets = Datasets(spark, data_dir)
    return compute_correlations(
        select_labelled_users(datasets.snapshot, datasets.labels)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each numeric feature over the last 90 days."""
    dates = (HISTORY_DATES[0], HISTORY_DATES[-1])
    return compute_drift(
        build_history(RawData(spark, data_dir).activity, dates), *dates
    )

"""Predefined training, scoring and evaluation queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from holdfast.churn.evaluation import (
    compute_calibration,
    compute_confusion_matrix,
    compute_segment_metrics,
)
from holdfast.churn.model import ChurnModel
from holdfast.churn.promotion import run_champion_challenger
from holdfast.churn.scoring import (
    score_churn_risk,
    compute_bucket_migration,
    publish_bucket_edges,
    publish_predictions,
    score_snapshot,
)
from holdfast.churn.split import with_stratified_split
from holdfast.churn.training import train_and_publish
from holdfast.features.labels import is_labelled, select_labelled_users
from holdfast.features.snapshot import build_history
from holdfast.operators.ranking import ranking_metrics, threshold_table
from holdfast.plans.datasets import Datasets
from holdfast.runtime import materialize
from holdfast.sources import published
from holdfast.sources.tables import Table, Warehouse
from holdfast.vocabulary import (
    FORWARD_DATES,
    HAZARD_TEST_START_DATE,
    HAZARD_WEEKS,
    HISTORY_DATES,
)

# Maximum rank error of an approximate bucket edge, as a fraction of all users.
EDGE_RELATIVE_ERROR = 0.0002


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled users into 'train' and 'test', holding out exactly 20% of each class."""
    data = Datasets(spark, data_dir)
    return with_stratified_split(
        materialize(select_labelled_users(data.users.select("user_id"), data.labels))
    )


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the production model. Return each user's split, score and bucket."""
    return train_and_publish(
        Datasets(spark, data_dir).training, Warehouse.scratch(spark)
    ).scores


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model and return its saved holdout metrics as a single row."""
    return train_and_publish(
        Datasets(spark, data_dir).training, Warehouse.scratch(spark)
    ).metrics


def nightly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's churn probability and risk bucket using the deployed model."""
    data = Datasets(spark, data_dir)
    return score_snapshot(
        data.snapshot, data.model, Table.scratch(spark, published.PREDICTIONS)
    )


def approx_risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the nightly scores using single-pass approximate quantiles."""
    data = Datasets(spark, data_dir)
    return score_churn_risk(data.snapshot, data.model, rank_error=EDGE_RELATIVE_ERROR)


def risk_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk bucket edges with the cumulative user count at each edge."""
    data = Datasets(spark, data_dir)
    return publish_bucket_edges(
        data.model.score(data.snapshot), Table.scratch(spark, "risk_bucket_edges")
    )


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between risk buckets over the last 30 days."""
    data = Datasets(spark, data_dir)
    dates = HISTORY_DATES[-2:]
    return compute_bucket_migration(
        build_history(data.activity, dates), data.model, *dates
    )


def deployed_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, average precision, F1 and confusion counts for the deployed model."""
    scored = Datasets(spark, data_dir).labelled_scores()
    return ranking_metrics(scored, "churn_proba", "is_churn").drop("churners")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's 2x2 confusion matrix."""
    return compute_confusion_matrix(Datasets(spark, data_dir).labelled_scores())


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's ROC and precision-recall curves for threshold selection."""
    return threshold_table(
        Datasets(spark, data_dir).labelled_scores(), "churn_proba", "is_churn"
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's predictions with observed churn in ten probability bins."""
    return compute_calibration(Datasets(spark, data_dir).labelled_scores())


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model for each region, plan and acquisition channel."""
    return compute_segment_metrics(Datasets(spark, data_dir).labelled_scores())


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and return each user's score from the champion, the challenger and the winner."""
    data = Datasets(spark, data_dir)
    return run_champion_challenger(data.training, data.model, Warehouse.scratch(spark))

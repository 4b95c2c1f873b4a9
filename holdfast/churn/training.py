"""Training job: fit a model on labelled features and publish it with its metrics and scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.churn.binning import MAX_BINS
from holdfast.churn.boosting import PRODUCTION, BoostingSettings, TrainingSet
from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import score_churn_risk, publish_predictions
from holdfast.churn.split import with_stratified_split
from holdfast.operators.ranking import CONFUSION_COUNTS, ranking_metrics
from holdfast.runtime import run_concurrently
from holdfast.sources import published
from holdfast.sources.tables import Warehouse
from holdfast.vocabulary import NUMERIC_FEATURES


@dataclass(frozen=True)
class TrainingRun:
    """Outputs of a training run. ``scores`` holds each user's label, split, score and bucket."""

    model: ChurnModel
    scores: DataFrame
    metrics: DataFrame


def train_and_publish(
    training: DataFrame,
    warehouse: Warehouse,
    settings: BoostingSettings = PRODUCTION,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    max_bins: int = MAX_BINS,
) -> TrainingRun:
    """Train on 80% of labelled users, evaluate on the holdout set and score all users.

    ``training`` is the stored or materialized snapshot with ``is_churn``. The test set is not used
    to fit the encoder, bins or trees. Exclude columns that leak the label from ``numeric``.
    """
    users = with_stratified_split(training, seed=settings.seed)
    train = TrainingSet.prepare(
        users.filter("split = 'train'"), numeric=numeric, max_bins=max_bins
    )
    model = train.fit(settings)
    model.save(warehouse.table(published.CHURN_MODEL))
    scores = score_churn_risk(users, model, keep=("is_churn", "split"))
    metrics_table = warehouse.table(published.HOLDOUT_METRICS)
    run_concurrently(
        warehouse.spark,
        lambda: metrics_table.replace(_compute_holdout_metrics(scores, train.users)),
        lambda: publish_predictions(scores, warehouse.table(published.PREDICTIONS)),
    )
    return TrainingRun(model, scores, metrics_table.read())


def _compute_holdout_metrics(scores: DataFrame, train_size: int) -> DataFrame:
    test_scores = scores.filter(F.col("split") == "test")
    return ranking_metrics(test_scores, "churn_proba", "is_churn").select(
        F.lit(train_size).cast("long").alias("train_users"),
        F.col("users").alias("test_users"),
        F.col("churners").alias("test_churners"),
        "roc_auc",
        "average_precision",
        "f1",
        *CONFUSION_COUNTS,
    )

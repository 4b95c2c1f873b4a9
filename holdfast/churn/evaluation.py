"""Churn model evaluation: calibration, confusion matrix and ranking metrics by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.segments import explode_segments
from holdfast.functions.values import log_loss
from holdfast.operators.frames import add_placeholder_rows
from holdfast.operators.ranking import (
    CONFUSION_COUNTS,
    DEFAULT_THRESHOLD,
    ranking_metrics,
)


def compute_calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-width probability bins."""
    proba = F.col("churn_proba")
    label = F.col("is_churn")
    bin_index = F.least(F.floor(proba * num_bins), F.lit(num_bins - 1)).cast("int")
    return scored.groupBy(bin_index.alias("band")).agg(
        F.count("*").alias("users"),
        F.sum(label).alias("churners"),
        F.avg(proba).alias("mean_proba"),
        F.avg(label).alias("churn_rate"),
        F.avg(F.pow(proba - label, 2)).alias("brier"),
        F.avg(log_loss(proba, label)).alias("log_loss"),
    )


def compute_confusion_matrix(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count users by true label (rows) and predicted label (columns)."""
    predicted_churn = F.col("churn_proba") >= threshold
    return (
        add_placeholder_rows(scored, "is_churn int", [(0,), (1,)])
        .groupBy("is_churn")
        .agg(
            F.count_if(~predicted_churn).alias("predicted_to_stay"),
            F.count_if(predicted_churn).alias("predicted_to_churn"),
        )
    )


def compute_segment_metrics(scored: DataFrame) -> DataFrame:
    """Compute ranking metrics for each region, plan and acquisition channel."""
    exploded = scored.select(explode_segments(), "churn_proba", "is_churn")
    metrics = ranking_metrics(
        exploded, "churn_proba", "is_churn", by=("dimension", "segment")
    )
    return metrics.drop(*CONFUSION_COUNTS)

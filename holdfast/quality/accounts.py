"""Account audits: reconcile labels with observed behaviour and detect shared user IDs."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import get_parallelism

HEAVY_HITTER_SHARE = 0.001


def reconcile_labels(
    supplied_labels: DataFrame, derived_labels: DataFrame
) -> DataFrame:
    """Count user IDs by supplied and derived label status, including unmatched IDs."""

    def with_status(output_col: str, labels: DataFrame) -> DataFrame:
        label = F.col("is_churn")
        status = (
            F.when(label == 1, "churned")
            .when(label == 0, "retained")
            .otherwise("unusable")
        )
        return labels.withColumn(output_col, status).drop("is_churn")

    return (
        with_status("supplied", supplied_labels)
        .join(with_status("derived", derived_labels), "user_id", "full")
        .fillna({"supplied": "absent", "derived": "unknown_user"})
        .groupBy("supplied", "derived")
        .agg(
            F.count("*").alias("users"),
            F.avg("inactive_days").alias("avg_inactive_days"),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find user IDs with at least ``min_share`` of all events in one pass, shuffling only sketches.

    Counts are never underestimated, and overestimated by at most 0.35 * ``min_share`` of events.
    """
    max_items_tracked = ceil(10 / min_share)
    task_group = F.spark_partition_id() % ceil(
        get_parallelism(events.sparkSession) ** 0.5
    )
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS sketch"
    )
    combined_sketch = F.expr(
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    )
    sketch_df = (
        events.filter("user_id IS NOT NULL")
        .withColumn("task_group", task_group)
        .groupBy("task_group")
        .agg(partial_sketch, F.count("*").alias("events"))
        # Spark cannot combine zero sketches; grouping by a constant skips this on empty input.
        .groupBy(F.lit("all"))
        .agg(combined_sketch, F.sum("events").alias("total"))
    )
    return (
        sketch_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))", "total"
        )
        .toDF("user_id", "estimated_events", "total_events")
        .filter(F.col("estimated_events") / F.col("total_events") >= min_share)
    )

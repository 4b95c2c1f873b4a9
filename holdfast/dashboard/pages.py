"""Datasets for the overview, churn explorer and causal impact pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.explain.drivers import DRIVER_COLUMNS, with_top_drivers
from holdfast.explain.shapley import Explainer
from holdfast.functions.segments import is_high_risk
from holdfast.functions.values import sum_or_zero
from holdfast.operators.frames import add_placeholder_rows
from holdfast.operators.ranking import with_rank
from holdfast.uplift.study import in_arm
from holdfast.vocabulary import BUCKETS, SEGMENT_COLUMNS

TARGETS_PER_REGION = 100


def build_bucket_overview(risk_scores: DataFrame) -> DataFrame:
    """Summarize customers, risk and revenue for all five risk buckets, including empty ones."""
    bucket_order = F.array_position(F.lit(list(BUCKETS)), F.col("risk_bucket")).cast(
        "int"
    )
    buckets = (
        add_placeholder_rows(risk_scores, "risk_bucket string", zip(BUCKETS))
        .groupBy("risk_bucket")
        .agg(
            bucket_order.alias("bucket_order"),
            F.count("user_id").alias("customers"),
            F.min("churn_proba").alias("min_risk"),
            F.avg("churn_proba").alias("avg_risk"),
            F.max("churn_proba").alias("max_risk"),
            sum_or_zero("rev90").alias("revenue_90d"),
            sum_or_zero(F.col("rev90") * F.col("churn_proba")).alias("revenue_at_risk"),
        )
    )
    bucket_rows = F.collect_list(F.struct(*buckets.columns))
    return (
        buckets.agg(bucket_rows.alias("buckets"), F.sum("revenue_90d").alias("total"))
        .select(F.inline("buckets"), "total")
        .select(
            *buckets.columns,
            F.try_divide("revenue_90d", "total").alias("revenue_share"),
        )
    )


def build_explorer_table(risk_scores: DataFrame, explainer: Explainer) -> DataFrame:
    """Return each customer's key features, score, overall rank and top drivers."""
    ranked = with_rank(risk_scores, "churn_proba", "user_id", "risk_rank")
    return with_top_drivers(explainer.attribute(ranked), explainer).select(
        "user_id",
        *SEGMENT_COLUMNS,
        "inactivity_days",
        "rev90",
        "churn_proba",
        "risk_bucket",
        is_high_risk().alias("high_risk"),
        "risk_rank",
        *DRIVER_COLUMNS,
    )


def summarize_uplift_by_bucket(effects: DataFrame) -> DataFrame:
    """Summarize estimated uplift and observed treatment and control retention per uplift bucket."""
    return effects.groupBy("uplift_bucket").agg(
        F.count("*").alias("customers"),
        F.min("uplift").alias("min_uplift"),
        F.avg("uplift").alias("avg_uplift"),
        F.max("uplift").alias("max_uplift"),
        F.sum("treatment").alias("treated"),
        F.avg(in_arm(1, "retained")).alias("treated_retention"),
        F.avg(in_arm(0, "retained")).alias("control_retention"),
    )


def build_risk_uplift_matrix(customers: DataFrame) -> DataFrame:
    """Aggregate by risk and uplift bucket to show where promotions are needed and effective."""
    return customers.groupBy("risk_bucket", "uplift_bucket").agg(
        F.count("*").alias("customers"),
        F.avg("churn_proba").alias("avg_churn_risk"),
        F.avg("uplift").alias("avg_uplift"),
        F.sum("rev90").alias("revenue_90d"),
    )


def select_top_targets(
    customers: DataFrame, top_n: int = TARGETS_PER_REGION
) -> DataFrame:
    """Select each region's top high-risk customers by expected revenue saved by a promotion.

    Spark applies the rank limit in each task before the shuffle, so region skew is no bottleneck.
    """
    region_window = Window.partitionBy("region").orderBy(
        F.desc("expected_gain"), "user_id"
    )
    rank = F.row_number().over(region_window).alias("target_rank")
    return (
        customers.filter(is_high_risk() & (F.col("uplift") > 0) & (F.col("rev90") > 0))
        .withColumn("expected_gain", F.col("uplift") * F.col("rev90"))
        .select(
            "user_id", "region", rank, "churn_proba", "uplift", "rev90", "expected_gain"
        )
        .filter(F.col("target_rank") <= top_n)
    )

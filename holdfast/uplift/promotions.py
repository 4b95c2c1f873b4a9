"""Performance by promotion type: retention versus unexposed users, and attributed orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.features.labels import select_labelled_users
from holdfast.functions.times import interval
from holdfast.functions.values import sum_or_zero
from holdfast.operators.frames import union_all, filter_not_null
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.runtime import materialize
from holdfast.vocabulary import PROMOTION_WINDOW


def retention_by_promo_type(
    users: DataFrame, campaigns: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compare retention per promotion type with that of never-exposed users on the same plan."""
    exposures = campaigns.select(
        "user_id", "promo_type", F.lit(True).alias("exposed")
    ).distinct()
    cohort_rates = (
        select_labelled_users(users, labels)
        .join(exposures, "user_id", "left")
        .groupBy("plan_at_signup", "exposed", "promo_type")
        .agg(F.count("*").alias("users"), F.avg(1 - F.col("is_churn")).alias("rate"))
    )
    plan_window = Window.partitionBy("plan_at_signup")
    control_rate = F.max(F.when(F.col("exposed").isNull(), F.col("rate"))).over(
        plan_window
    )
    matched_count = F.when(F.col("control_rate").isNotNull(), F.col("users"))
    return (
        cohort_rates.withColumn("control_rate", control_rate)
        .filter("exposed")
        .groupBy("promo_type")
        .agg(
            F.sum("users").alias("exposed"),
            sum_or_zero(matched_count).alias("compared"),
            (F.sum(matched_count * F.col("rate")) / F.sum(matched_count)).alias(
                "retention"
            ),
            (F.sum(matched_count * F.col("control_rate")) / F.sum(matched_count)).alias(
                "expected_retention"
            ),
        )
        .withColumn("uplift", F.col("retention") - F.col("expected_retention"))
    )


def orders_by_promo_type(
    orders: DataFrame, campaigns: DataFrame, window: timedelta = PROMOTION_WINDOW
) -> DataFrame:
    """Aggregate orders by promotion type, using last-touch attribution within ``window``.

    Each user's promotions and orders are unioned in time order and the latest promotion is
    forward-filled, so each order matches at most one promotion.
    """
    sends = filter_not_null(campaigns, "user_id", "campaign_time")
    promotions = sends.groupBy("user_id", F.col("campaign_time").alias("time")).agg(
        F.min("promo_type").alias("promo_type"), F.lit(False).alias("is_order")
    )
    order_totals = (
        filter_not_null(orders, "user_id", "order_time")
        .groupBy("user_id", F.col("order_time").alias("time"))
        .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("revenue"))
        .withColumn("is_order", F.lit(True))
    )
    promo_struct = F.when(~F.col("is_order"), F.struct("time", "promo_type"))
    timeline_df = materialize(union_all([promotions, order_totals]))
    attributed_orders = (
        with_preceding_aggregates(
            timeline_df,
            ["user_id"],
            ["time", "is_order"],
            latest={"offer": promo_struct},
        )
        .filter(
            F.col("is_order")
            & (F.col("time") <= F.col("offer.time") + interval(window))
        )
        .select("offer.promo_type", "user_id", "orders", "revenue")
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("sends", "orders", "revenue")
    ]
    total_sends, total_orders, total_revenue = sum_exprs
    return (
        union_all(
            [
                sends.select("promo_type", "user_id", F.lit(1).alias("sends")),
                attributed_orders,
            ]
        )
        .groupBy("promo_type", "user_id")
        .agg(*sum_exprs)
        .groupBy("promo_type")
        .agg(
            total_sends,
            F.count("*").alias("reached_users"),
            total_orders,
            F.count_if(F.col("orders") > 0).alias("buyers"),
            total_revenue,
        )
    )

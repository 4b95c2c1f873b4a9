"""Exact daily metrics for the trend chart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import day_of
from holdfast.functions.values import sum_or_zero
from holdfast.operators.frames import union_all, filter_not_null
from holdfast.operators.trailing import current_day_value, aggregate_trailing_days


def compute_daily_trend(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily active users, events, orders and revenue, plus trailing 7-day revenue."""
    activity = (
        filter_not_null(events, "event_time")
        .groupBy(day_of("event_time").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("*").alias("events"),
        )
    )
    sales = (
        filter_not_null(orders, "order_time")
        .groupBy(day_of("order_time").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("revenue"))
    )
    daily = union_all([activity, sales])
    current_day_aggs = [
        sum_or_zero(current_day_value(name)).alias(name) for name in daily.columns[1:]
    ]
    return aggregate_trailing_days(
        daily, 6, *current_day_aggs, sum_or_zero("revenue").alias("revenue_7d")
    )

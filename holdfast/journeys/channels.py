"""Channel transitions and conversion paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import filter_not_null
from holdfast.operators.ordered import Slicing, with_preceding_aggregates
from holdfast.operators.skew import with_share


def select_channel_touches(events: DataFrame) -> DataFrame:
    """Select the user, time and channel of events where all three are non-null."""
    columns = ("user_id", "event_time", "channel")
    return filter_not_null(events, *columns).select(*columns)


def transitions(events: DataFrame) -> DataFrame:
    """Count transitions between each user's consecutive touches. Duplicate touches count once."""
    touches = select_channel_touches(events)
    sort_columns = ("event_time", "channel")
    sliced = Slicing.plan(touches, ["user_id"], sort_columns).apply(touches)
    lag_columns = {"from_time": F.col("event_time"), "from_channel": F.col("channel")}
    transition_counts = (
        with_preceding_aggregates(sliced, ["user_id"], sort_columns, latest=lag_columns)
        .filter("from_time != event_time OR from_channel != channel")
        .groupBy("from_channel", F.col("channel").alias("to_channel"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return with_share(transition_counts, "from_channel", "transitions", "share")


def aggregate_conversion_paths(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count users and conversions for each path from ``build_user_paths``."""
    return (
        build_user_paths(events, orders)
        .groupBy("path")
        .agg(F.count("*").alias("users"), F.count("first_order").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("users"))
    )


def build_user_paths(events: DataFrame, orders: DataFrame) -> DataFrame:
    """List each user's distinct channels up to their first order, sorted by first touch.

    Events are pre-aggregated to one row per user and channel before the join and ``collect_list``.
    """
    first_touches = (
        select_channel_touches(events)
        .groupBy("user_id", "channel")
        .agg(F.min("event_time").alias("first_use"))
    )
    first_orders = orders.groupBy("user_id").agg(
        F.min("order_time").alias("first_order")
    )
    path = F.sort_array(F.collect_list(F.struct("first_use", "channel")))["channel"]
    return (
        first_touches.join(first_orders, "user_id", "left")
        .filter("first_order IS NULL OR first_use <= first_order")
        .groupBy("user_id", "first_order")
        .agg(path.alias("path"))
    )

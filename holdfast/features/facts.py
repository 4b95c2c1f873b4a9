"""The user dimension and the daily fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal, day_of
from holdfast.operators.frames import filter_not_null
from holdfast.vocabulary import (
    ACTIVITY_LOOKBACK_DAYS,
    DAILY_COUNTS,
    EVENT_TYPES,
    RECENT_COUNTS,
    SEGMENT_COLUMNS,
)


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Return all users with ``signup_date`` cast to a date and segment columns unchanged."""
    return users.select(
        "user_id", day_of("signup_date").alias("signup_date"), *SEGMENT_COLUMNS
    )


def event_type_counts(event_types: Sequence[str] = EVENT_TYPES) -> list[Column]:
    """Return one count aggregate per event type, using an exact match on ``event_type``."""
    count_cols = dict(zip(EVENT_TYPES, DAILY_COUNTS))
    return [
        F.count_if(F.col("event_type") == event_type).alias(count_cols[event_type])
        for event_type in event_types
    ]


def build_user_day_facts(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate event counts by type, total event value and ``extra_aggs`` per user and day.

    Null grouping keys are retained, so no events are dropped.
    """
    return events.groupBy("user_id", day_of("event_time").alias("day")).agg(
        *event_type_counts(),
        F.sum("event_value").alias("engagement_score"),
        *extra_aggs,
    )


def user_day_merge_aggs() -> list[Column]:
    """Return expressions that merge partial aggregates for the same user and day."""
    return [F.sum(name).alias(name) for name in (*DAILY_COUNTS, "engagement_score")]


def build_order_day_facts(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per user and day, including refunds."""
    return orders.groupBy("user_id", day_of("order_time").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("order_amount").alias("revenue")
    )


def aggregate_recent_facts(daily_facts: DataFrame, as_of: date) -> DataFrame:
    """Sum each user's daily facts from 30 days before ``as_of`` onward; null if there are none."""
    is_recent = F.col("day") >= F.date_sub(date_literal(as_of), ACTIVITY_LOOKBACK_DAYS)
    col_pairs = zip((*DAILY_COUNTS, "engagement_score"), (*RECENT_COUNTS, "eng30"))
    return daily_facts.groupBy("user_id").agg(
        *[
            F.sum(F.when(is_recent, F.col(daily_col))).alias(name)
            for daily_col, name in col_pairs
        ]
    )


def compute_rolling_activity(events: DataFrame) -> DataFrame:
    """Compute the snapshot's activity features as of each day a user was active.

    The window runs over daily facts, so even a hot key has at most one row per calendar day.
    """
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    lookback_window = user_window.rangeBetween(-ACTIVITY_LOOKBACK_DAYS, 0)
    daily_facts = build_user_day_facts(filter_not_null(events, "user_id", "event_time"))
    col_pairs = zip(DAILY_COUNTS, RECENT_COUNTS)
    return daily_facts.withColumn("day_number", F.unix_date("day")).select(
        "user_id",
        "day",
        *[
            F.sum(daily_col).over(lookback_window).alias(name)
            for daily_col, name in col_pairs
        ],
        F.coalesce(F.sum("engagement_score").over(lookback_window), F.lit(0.0)).alias(
            "eng30"
        ),
        F.datediff("day", F.lag("day").over(user_window)).alias("days_since_previous"),
    )

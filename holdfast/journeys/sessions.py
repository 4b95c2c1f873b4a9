"""Event sessionization.

Events in the same half-hour time bucket always belong to the same session, so they are
pre-aggregated into one fragment. Only fragments are sorted, and even a shared account has at most
48 per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import interval, period_number
from holdfast.operators.frames import filter_not_null
from holdfast.vocabulary import SESSION_GAP

SESSION_START = "visit_start"


def build_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends when inactivity exceeds ``gap``."""
    entry_key = F.struct("event_time", F.col("channel").isNull(), "channel")
    fragments = build_session_fragments(
        events,
        gap,
        F.sum("event_value").alias("engagement"),
        F.min(entry_key).alias("entry"),
    )
    return merge_session_fragments(
        with_session_start(fragments, gap),
        F.sum("engagement").alias("engagement"),
        F.min("entry")["channel"].alias("entry_channel"),
    )


def build_session_fragments(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate events into one session fragment per user and time bucket of length ``gap``."""
    return (
        filter_not_null(events, "user_id", "event_time")
        .groupBy("user_id", period_number(F.col("event_time"), gap).alias("period"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
            *extra_aggs,
        )
        .drop("period")
    )


def with_session_start(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Add the start time of the session each fragment belongs to. Fragments may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        F.col("session_start") > max_prior_end + interval(gap)
    )
    marked_df = fragments.withColumn(
        SESSION_START, F.when(is_new_session, F.col("session_start"))
    )
    return marked_df.withColumn(SESSION_START, F.max(SESSION_START).over(user_window))


def merge_session_fragments(fragments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate fragments into one row per session."""
    by_session = fragments.groupBy(
        "user_id", F.col(SESSION_START).alias("session_start")
    )
    return by_session.agg(
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("checkouts").alias("checkouts"),
        *extra_aggs,
    )

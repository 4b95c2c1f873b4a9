"""Streaming aggregations of user activity: daily facts, funnel windows and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.features.facts import event_type_counts, build_user_day_facts
from holdfast.features.incremental import FACT_KEYS, MAX_PERIODS, week_partition
from holdfast.functions.times import interval, week_number
from holdfast.journeys.sessions import (
    SESSION_START,
    build_session_fragments,
    merge_session_fragments,
    with_session_start,
)
from holdfast.operators.frames import collect_at_most, union_all
from holdfast.runtime import materialize
from holdfast.streaming.sink import Sink
from holdfast.vocabulary import FUNNEL_STAGES, SESSION_GAP

_SESSION_KEYS = ("user_id", "session_start")


def keep_daily_facts(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that upserts the latest totals per user and day."""
    return sink.upsert(
        build_user_day_facts(events), FACT_KEYS, partition=week_partition()
    )


def start_funnel_windows_stream(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain funnel counts per channel over 24-hour windows that slide every six hours."""
    counts = (
        events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy(F.window("event_time", "24 hours", "6 hours"), "channel")
        .agg(*event_type_counts(FUNNEL_STAGES))
    )
    windows = counts.select(
        F.col("window.start").alias("window_start"),
        *counts.columns[1:],
        F.try_divide("checkouts", "views").alias("checkout_rate"),
    )
    return sink.upsert(windows, ("window_start", "channel"))


def keep_sessions(
    events: DataFrame, sink: Sink, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain one row per session. A late event may extend a stored session or merge two.

    Spark's session windows need a watermark to emit output, so the sink table holds the state:
    each batch's fragments are merged with the same user's stored sessions within ``gap``.
    Sessions are partitioned by start week. The table metadata tracks each partition's latest end
    week, so a batch scans only the partitions that overlap its own weeks.
    """
    start = F.col("session_start")
    end = F.col("session_end")

    def collect_week_ranges(sessions: DataFrame, margin: timedelta) -> list:
        first = week_number(start - interval(margin))
        last = week_number(end + interval(margin))
        return collect_at_most(
            sessions.groupBy(first).agg(F.max(last)), MAX_PERIODS, "weeks"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments = materialize(
            build_session_fragments(batch_df, gap).withColumn("fresh", F.lit(True))
        )
        end_weeks = dict(sink.table.notes().get("runs_into", []))
        if end_weeks:
            ranges = collect_week_ranges(fragments, gap)
            weeks = {
                w
                for w, last in end_weeks.items()
                for lo, hi in ranges
                if w <= hi and lo <= last
            }
            stored_sessions = sink.table.read_matching(
                fragments.select("user_id").distinct(), weeks
            )
            fragments = union_all(
                [fragments, stored_sessions.withColumn("fresh", F.lit(False))]
            )
        sessionized = materialize(with_session_start(fragments, gap))
        updates = merge_session_fragments(
            sessionized, F.bool_or("fresh").alias("fresh")
        ).filter("fresh")
        superseded = sessionized.filter(
            f"NOT fresh AND session_start != {SESSION_START}"
        )
        for start_week, end_week in collect_week_ranges(updates, timedelta()):
            end_weeks[start_week] = max(end_week, end_weeks.get(start_week, end_week))
        sink.table.upsert(
            updates.drop("fresh"),
            _SESSION_KEYS,
            superseded.select(*_SESSION_KEYS),
            week_number(start),
            batch=batch_id,
            runs_into=sorted(end_weeks.items()),
        )

    return sink.start(events, merge_batch, "append")

"""Multi-touch attribution of order revenue to the channels touched before each order.

A range join of orders to touches would pair all of a shared account's activity within a month.
Instead, a sweep line adds two markers per order to the user's timeline, where its attribution
window opens and closes, and computes running totals. The cost scales with events plus orders.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import interval
from holdfast.functions.values import to_fixed_point, value_or_null, sum_or_zero
from holdfast.journeys.channels import select_channel_touches
from holdfast.operators.frames import union_all, filter_not_null
from holdfast.operators.ordered import COPIES_COL, Slicing, with_preceding_aggregates
from holdfast.runtime import materialize
from holdfast.vocabulary import ATTRIBUTION_WINDOW

# On timestamp ties, windows open first and close last, so both bounds are inclusive.
_OPEN, _TOUCH, _CLOSE = range(3)
_SORT_COLUMNS = ("event_time", "phase", "channel")
_ATTRIBUTION_COLUMNS = (
    "orders_touched",
    "first_touch_revenue",
    "last_touch_revenue",
    "linear_revenue",
)


def attribute_revenue_by_channel(
    events: DataFrame, orders: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per channel.

    Orders with no touches are attributed to the null channel.
    """
    timeline = materialize(
        _compact_timeline(_build_cumulative_timeline(events, orders, window))
    )
    credits = union_all([_attribute_revenue(timeline), _attribute_orders(timeline)])
    return credits.groupBy("channel").agg(
        *[sum_or_zero(name).alias(name) for name in _ATTRIBUTION_COLUMNS]
    )


def _value_in_phase(phase: int, value: Column | str) -> Column:
    return value_or_null(F.col("phase") == phase, value)


def _build_cumulative_timeline(
    events: DataFrame, orders: DataFrame, window: timedelta
) -> DataFrame:
    """Combine window markers and touches, with running totals over each user's preceding rows."""
    window_bounds = F.create_map(
        F.lit(_OPEN),
        F.col("order_time") - interval(window),
        F.lit(_CLOSE),
        "order_time",
    )
    markers = (
        filter_not_null(orders, "user_id", "order_time", "order_amount")
        .groupBy("user_id", "order_time")
        .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("amount"))
        .select("*", F.explode(window_bounds).alias("phase", "event_time"))
    )
    touches = select_channel_touches(events).withColumn("phase", F.lit(_TOUCH))
    timeline = union_all([touches, materialize(markers)])
    return with_preceding_aggregates(
        Slicing.plan(timeline, ["user_id"], _SORT_COLUMNS).apply(timeline),
        ["user_id"],
        _SORT_COLUMNS,
        totals={
            "touches_before": _value_in_phase(_TOUCH, COPIES_COL),
            "opened": _value_in_phase(_OPEN, "orders"),
            "closed": _value_in_phase(_CLOSE, "orders"),
        },
        latest={"previous_channel": F.col("channel")},
    )


def _compact_timeline(timeline: DataFrame) -> DataFrame:
    """Drop touches outside all windows and merge same-channel touches between adjacent markers.

    The sweep has already co-located these rows. The output scales with orders, not with events.
    """
    is_marker = F.col("phase") != _TOUCH
    marker_columns = {
        name: value_or_null(is_marker, name)
        for name in ("touches_before", "previous_channel")
    }
    filtered = timeline.filter(is_marker | F.expr("opened > closed")).withColumns(
        marker_columns
    )
    return filtered.groupBy(filtered.drop("event_time", COPIES_COL).columns).agg(
        F.min("event_time").alias("event_time"), F.sum(COPIES_COL).alias(COPIES_COL)
    )


def _attribute_revenue(timeline: DataFrame) -> DataFrame:
    """Attribute revenue in a reverse sweep that sums revenue per touch over all open windows."""
    is_touch = F.col("phase") == _TOUCH
    amount = F.col("amount")
    touch_count = F.col("touches")
    order_window = Window.partitionBy("user_id", "order_time")
    touches_in_window = F.max("touches_before").over(order_window) - F.min(
        "touches_before"
    ).over(order_window)
    markers = timeline.filter(~is_touch).withColumn("touches", touches_in_window)
    revenue_per_touch = F.try_divide(amount, touch_count)
    with_rates = with_preceding_aggregates(
        union_all([timeline.filter(is_touch), markers]),
        ["user_id"],
        _SORT_COLUMNS,
        totals={
            "rate": to_fixed_point(
                F.coalesce(
                    _value_in_phase(_CLOSE, revenue_per_touch),
                    _value_in_phase(_OPEN, -revenue_per_touch),
                )
            )
        },
        latest={"next_channel": F.col("channel")},
        backwards=True,
    )
    boundary_channel = F.coalesce(
        _value_in_phase(_OPEN, "next_channel"),
        _value_in_phase(_CLOSE, "previous_channel"),
    )
    unattributed_revenue = _value_in_phase(_CLOSE, F.when(touch_count == 0, amount))
    attributed_revenue = _value_in_phase(
        _TOUCH, F.col("rate").cast("double") * F.col(COPIES_COL)
    )
    return with_rates.select(
        F.coalesce("channel", F.when(touch_count > 0, boundary_channel)).alias(
            "channel"
        ),
        _value_in_phase(_CLOSE, F.when(touch_count == 0, F.col("orders"))).alias(
            "orders_touched"
        ),
        _value_in_phase(_OPEN, amount).alias("first_touch_revenue"),
        _value_in_phase(_CLOSE, amount).alias("last_touch_revenue"),
        F.coalesce(attributed_revenue, unattributed_revenue).alias("linear_revenue"),
    )


def _attribute_orders(timeline: DataFrame) -> DataFrame:
    """For each touch, count the orders in range that its channel's previous touch did not cover."""
    touches = with_preceding_aggregates(
        timeline.filter(F.col("phase") == _TOUCH),
        ["user_id", "channel"],
        ["event_time"],
        latest={"reached": F.col("opened")},
    )
    newly_touched_orders = F.col("opened") - F.greatest("closed", "reached")
    return touches.select("channel", newly_touched_orders.alias("orders_touched"))

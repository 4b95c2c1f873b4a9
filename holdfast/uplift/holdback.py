"""Promotion lift in a holdback experiment: treatment (sent) versus control (held back)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import interval
from holdfast.functions.values import to_fixed_point
from holdfast.operators.frames import union_all, filter_not_null
from holdfast.operators.ordered import COPIES_COL, Slicing, with_preceding_aggregates
from holdfast.runtime import materialize
from holdfast.uplift.study import in_arm
from holdfast.vocabulary import PROMOTION_WINDOW

# On timestamp ties, window starts sort first and window ends last, so both bounds are inclusive.
_OPEN, _ACTION, _CLOSE = -1, 0, 1
_ORDER_COLUMNS = ("time", "phase")
_PROMOTION_KEYS = ("user_id", "campaign_time", "promo_type", "treatment")
_METRIC_COLUMNS = ("events", "orders", "revenue")
_OUTCOMES_EXPR = """stack(3,
    'active', double(events > 0), 'ordered', double(orders > 0), 'revenue', double(revenue)
) AS (outcome, value)"""


def holdback_lift(
    events: DataFrame,
    orders: DataFrame,
    campaigns: DataFrame,
    window: timedelta = PROMOTION_WINDOW,
) -> DataFrame:
    """Compute the lift in activity, conversion and revenue within ``window`` per promotion type."""

    def variance_of_mean(arm: int) -> Column:
        return F.try_divide(
            F.var_samp(in_arm(arm, "value")), F.count(in_arm(arm, "value"))
        )

    return (
        _totals_in_windows(events, orders, campaigns, window)
        .selectExpr("promo_type", "treatment", _OUTCOMES_EXPR)
        .groupBy("promo_type", "outcome")
        .agg(
            F.count(in_arm(1, "value")).alias("sent"),
            F.count(in_arm(0, "value")).alias("held_back"),
            F.avg(in_arm(1, "value")).alias("sent_mean"),
            F.avg(in_arm(0, "value")).alias("held_mean"),
            (F.avg(in_arm(1, "value")) - F.avg(in_arm(0, "value"))).alias("lift"),
            F.sqrt(variance_of_mean(1) + variance_of_mean(0)).alias("std_error"),
        )
    )


def _totals_in_windows(
    events: DataFrame, orders: DataFrame, campaigns: DataFrame, window: timedelta
) -> DataFrame:
    """Aggregate events, orders and revenue in the window after each distinct promotion.

    Each total is the difference between the user's running totals at the window's end and start,
    which avoids a range join.
    """
    start = F.col("campaign_time")
    window_bounds = F.create_map(
        F.lit(_OPEN), start, F.lit(_CLOSE), start + interval(window)
    )
    promotions = filter_not_null(campaigns, "user_id", "campaign_time").filter(
        "treatment IN (0, 1)"
    )
    boundaries = promotions.select(*_PROMOTION_KEYS).distinct()
    boundaries = boundaries.select("*", F.explode(window_bounds).alias("phase", "time"))
    order_totals = (
        filter_not_null(orders, "user_id", "order_time")
        .groupBy("user_id", F.col("order_time").alias("time"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(to_fixed_point("order_amount")).alias("revenue"),
        )
    )
    valid_events = filter_not_null(
        events.selectExpr("user_id", "event_time AS time"), "user_id", "time"
    )
    boundaries_and_orders = materialize(union_all([boundaries, order_totals]))
    timeline_df = union_all([valid_events, boundaries_and_orders]).fillna(
        {"phase": _ACTION}
    )
    metrics = {
        "events": F.when(
            F.col("orders").isNull() & (F.col("phase") == _ACTION), F.col(COPIES_COL)
        ),
        "orders": F.col("orders"),
        "revenue": F.col("revenue"),
    }
    sliced_df = Slicing.plan(timeline_df, ["user_id"], _ORDER_COLUMNS).apply(
        timeline_df
    )
    running_totals = with_preceding_aggregates(
        sliced_df, ["user_id"], _ORDER_COLUMNS, metrics
    )
    delta_exprs = [
        F.expr(f"sum(if(phase = {_CLOSE}, {name}, -{name})) AS {name}")
        for name in _METRIC_COLUMNS
    ]
    return (
        running_totals.filter(F.col("phase") != _ACTION)
        .groupBy(*_PROMOTION_KEYS)
        .agg(*delta_exprs)
    )

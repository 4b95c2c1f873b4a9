"""The per-user feature snapshot that all models read.

Each activity table is scanned once and aggregated to one row per user before joining. Map-side
aggregation limits the skew from shared accounts, and all joins use the same partitioning.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.facts import (
    build_order_day_facts,
    build_user_day_facts,
    build_user_dimension,
)
from holdfast.functions.times import date_literal, day_of, explode_dates
from holdfast.operators.frames import register_temp_view
from holdfast.runtime import run_concurrently
from holdfast.sources import published
from holdfast.sources.raw import Activity
from holdfast.sources.tables import Table, Warehouse
from holdfast.vocabulary import (
    ACTIVITY_LOOKBACK_DAYS,
    EVENT_TYPES,
    NUMERIC_FEATURES,
    RECENT_COUNTS,
    REVENUE_LOOKBACK_DAYS,
    SEGMENT_COLUMNS,
)

AS_OF = "snapshot_date"


def activity_span_aggs() -> list[Column]:
    """Return aggregates for the first and last event dates."""
    return _parse_expressions(
        "date(min(event_time)) AS first_event_day",
        "date(max(event_time)) AS last_event_day",
    )


def event_aggs() -> list[Column]:
    """Return aggregates for 30-day event counts and total value, and first and last event dates.

    The input must have a ``snapshot_date`` column.
    """
    is_recent = _build_lookback_predicate("event_time", ACTIVITY_LOOKBACK_DAYS)
    count_exprs = [
        f"count_if({is_recent} AND event_type = '{event_type}') AS {name}"
        for event_type, name in zip(EVENT_TYPES, RECENT_COUNTS)
    ]
    return [
        *_parse_expressions(
            *count_exprs, f"sum(if({is_recent}, event_value, NULL)) AS eng30"
        ),
        *activity_span_aggs(),
    ]


def order_aggs() -> list[Column]:
    """Return aggregates for 90-day revenue and the last order date across all history.

    The input must have a ``snapshot_date`` column.
    """
    return _parse_expressions(
        f"sum(if({_build_lookback_predicate('order_time', REVENUE_LOOKBACK_DAYS)}, order_amount, NULL)) AS rev90",
        "date(max(order_time)) AS last_order_day",
    )


def campaign_aggs(count_col: str = "*") -> list[Column]:
    """Return exposure and discount count aggregates, regardless of time or treatment flag.

    If the input includes non-campaign rows, ``count_col`` must be non-null only for campaign rows.
    """
    return _parse_expressions(
        f"count({count_col}) AS campaign_exposures",
        "count_if(promo_type = 'discount') AS discount_hits",
    )


def to_features(totals: DataFrame, *keep: str) -> DataFrame:
    """Derive the snapshot columns from user dimensions, aggregates and ``snapshot_date``.

    Without activity, counts and sums default to 0 and the three date differences remain null.
    """
    datediff_cols = {
        "days_since_order": "last_order_day",
        "tenure_days": "first_event_day",
        "inactivity_days": "last_event_day",
    }
    exprs = {name: f"coalesce({name}, 0)" for name in NUMERIC_FEATURES}
    exprs |= {
        name: f"datediff({AS_OF}, {date_col})"
        for name, date_col in datediff_cols.items()
    }
    features = [f"{expr} AS {name}" for name, expr in exprs.items()]
    return totals.selectExpr(
        *keep, "user_id", "signup_date", *SEGMENT_COLUMNS, *features
    )


def with_snapshot_date(df: DataFrame, snapshot_date: date) -> DataFrame:
    """Add the ``snapshot_date`` column, the reference date for aggregates and features."""
    return df.withColumn(AS_OF, date_literal(snapshot_date))


def build_snapshot(activity: Activity, snapshot_date: date) -> DataFrame:
    """Build one row per user from all loaded data, including rows after the snapshot date."""
    users, events, orders = (
        with_snapshot_date(df, snapshot_date)
        for df in (
            build_user_dimension(activity.users),
            activity.events,
            activity.orders,
        )
    )
    return to_features(
        _join_totals(Activity(users, events, orders, activity.campaigns), "user_id")
    )


def build_history(activity: Activity, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time snapshots in a single scan, each excluding data after its date."""
    as_of = F.col(AS_OF)

    def explode_snapshot_dates(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn(AS_OF, explode_dates(dates)).filter(condition)

    def select_point_in_time(df: DataFrame, time_col: str) -> DataFrame:
        cutoff = F.date_add(date_literal(max(dates)), 1).cast("timestamp_ntz")
        return explode_snapshot_dates(
            df.filter(F.col(time_col) < cutoff), day_of(time_col) <= as_of
        )

    signup = F.col("signup_date")
    users = explode_snapshot_dates(
        build_user_dimension(activity.users), signup.isNull() | (signup <= as_of)
    )
    activity_as_of = Activity(
        users,
        select_point_in_time(activity.events, "event_time"),
        select_point_in_time(activity.orders, "order_time"),
        select_point_in_time(activity.campaigns, "campaign_time"),
    )
    return to_features(_join_totals(activity_as_of, "user_id", AS_OF), AS_OF)


def build_clean_views(activity: Activity) -> dict[str, DataFrame]:
    """Return the user dimension and the two daily fact tables, keyed by table name."""
    return {
        published.DIM_USERS: build_user_dimension(activity.users),
        published.FACT_USER_DAY: build_user_day_facts(activity.events),
        published.FACT_ORDERS_DAY: build_order_day_facts(activity.orders),
    }


def publish_snapshot(
    activity: Activity, snapshot_date: date, target: Table
) -> DataFrame:
    """Overwrite and return the snapshot, registering it and the clean views as temp views."""
    for name, view in build_clean_views(activity).items():
        register_temp_view(view, name)
    target.replace(
        build_snapshot(activity, snapshot_date), snapshot_date=snapshot_date.isoformat()
    )
    return register_temp_view(target.read(), published.CUSTOMER_SNAPSHOT)


def publish_clean_layer(
    activity: Activity, snapshot_date: date, warehouse: Warehouse
) -> DataFrame:
    """Write the snapshot and the clean views as warehouse tables, and return the snapshot."""
    target = warehouse.table(published.CUSTOMER_SNAPSHOT)
    views = build_clean_views(activity)
    snapshot, *_ = run_concurrently(
        warehouse.spark,
        lambda: publish_snapshot(activity, snapshot_date, target),
        *[partial(warehouse.table(name).replace, df) for name, df in views.items()],
    )
    return snapshot


def backfill_history(
    activity: Activity,
    dates: Sequence[date],
    target: Table,
    rebuild: bool = False,
    dates_per_scan: int = 4,
) -> DataFrame:
    """Backfill missing dates in a history table partitioned by ``snapshot_date``.

    Dates are committed in batches, so an interrupted run resumes with the remaining dates. With
    ``rebuild``, all requested dates are recomputed. Other partitions are left unchanged.
    """
    completed_dates = set(target.notes().get("built", []))
    pending_dates = sorted(
        day for day in set(dates) if rebuild or day.isoformat() not in completed_dates
    )
    for start in range(0, len(pending_dates), dates_per_scan):
        batch_dates = pending_dates[start : start + dates_per_scan]
        completed_dates.update(day.isoformat() for day in batch_dates)
        snapshots = build_history(activity, batch_dates)
        target.replace_partitions(
            snapshots, AS_OF, batch_dates, built=sorted(completed_dates)
        )
    return target.read()


def _parse_expressions(*expressions: str) -> list[Column]:
    return list(map(F.expr, expressions))


def _build_lookback_predicate(time_col: str, days: int) -> str:
    """Build a predicate starting at midnight ``days`` before the snapshot, with no upper bound."""
    return f"{time_col} >= CAST(date_sub({AS_OF}, {days}) AS timestamp_ntz)"


def _join_totals(activity: Activity, *keys: str) -> DataFrame:
    return (
        activity.users.join(
            activity.events.groupBy(*keys).agg(*event_aggs()), [*keys], "left"
        )
        .join(activity.orders.groupBy(*keys).agg(*order_aggs()), [*keys], "left")
        .join(activity.campaigns.groupBy(*keys).agg(*campaign_aggs()), [*keys], "left")
    )

"""Streaming per-customer tables: the feature snapshot, churn scores and inactivity alerts.

Each stream is aggregated to one row per user before joining the user table, so high-volume shared
accounts do not skew the join.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.churn.model import ChurnModel
from holdfast.features.facts import build_user_dimension
from holdfast.features.labels import is_churn_eligible
from holdfast.features.snapshot import (
    campaign_aggs,
    with_snapshot_date,
    event_aggs,
    order_aggs,
    to_features,
)
from holdfast.functions.times import date_literal, day_of
from holdfast.operators.frames import union_all, filter_not_null
from holdfast.runtime import materialize
from holdfast.sources.raw import Activity
from holdfast.sources.tables import Table
from holdfast.streaming.sink import Sink
from holdfast.vocabulary import CHURN_INACTIVITY_DAYS

_KEYS = ("user_id",)


def start_snapshot_stream(
    activity: Activity, snapshot_date: date, sink: Sink
) -> StreamingQuery:
    """Maintain the feature snapshot. Users are static; the other three inputs are streams."""
    promotions = activity.campaigns.withColumn("is_promotion", F.lit(True))
    df = with_snapshot_date(
        union_all([activity.events, activity.orders, promotions]), snapshot_date
    )
    totals = _aggregate_by_user(
        df, *event_aggs(), *order_aggs(), *campaign_aggs("is_promotion")
    )
    users = with_snapshot_date(build_user_dimension(activity.users), snapshot_date)
    return _start_user_totals_stream(users, totals, to_features, sink)


def start_scores_stream(
    activity: Activity, snapshot_date: date, model: ChurnModel, sink: Sink
) -> StreamingQuery:
    """Rescore users as their events arrive. Only ``activity.events`` is a stream."""
    orders = _aggregate_by_user(
        with_snapshot_date(activity.orders, snapshot_date), *order_aggs()
    )
    users = materialize(
        with_snapshot_date(build_user_dimension(activity.users), snapshot_date)
        .join(orders, "user_id", "left")
        .join(
            _aggregate_by_user(activity.campaigns, *campaign_aggs()), "user_id", "left"
        )
    )

    def score(df: DataFrame) -> DataFrame:
        return model.score(to_features(df)).select(
            "user_id", "inactivity_days", "churn_proba"
        )

    totals = _aggregate_by_user(
        with_snapshot_date(activity.events, snapshot_date), *event_aggs()
    )
    return _start_user_totals_stream(users, totals, score, sink)


def start_alerts_stream(
    users: DataFrame,
    events: DataFrame,
    as_of: date,
    sink: Sink,
    inactivity_days: int = CHURN_INACTIVITY_DAYS,
) -> StreamingQuery:
    """Maintain each user's list of inactivity alerts. Read them with ``current_alerts``.

    The state is each user's set of active dates, bounded by the number of calendar days. Alerts
    are recomputed from it on every update, so a late event can retract or correct an alert.
    """
    as_of_date = date_literal(as_of)
    event_date = day_of("event_time")
    active_days = F.sort_array(F.collect_set(event_date)).alias("days")
    active_days_by_user = _aggregate_by_user(
        events.filter(event_date <= as_of_date), active_days
    )

    def build_inactivity_gap(last_active: Column, index: Column) -> Column:
        return F.struct(
            last_active.alias("last_active"),
            F.date_add(last_active, inactivity_days).alias("alert_date"),
            F.get("days", index + 1).alias("returned_on"),
        )

    alerts = F.filter(
        F.transform("days", build_inactivity_gap),
        lambda gap: gap.alert_date <= F.coalesce(gap.returned_on, as_of_date),
    )
    eligible_users = users.filter(is_churn_eligible()).select("user_id")
    return sink.upsert(
        active_days_by_user.select("user_id", alerts.alias("alerts")),
        _KEYS,
        lambda batch_df: batch_df.join(eligible_users, "user_id", "semi"),
    )


def current_alerts(table: Table) -> DataFrame:
    """Return one row per inactivity alert, with its last active, alert and return dates."""
    return table.read().select("user_id", F.inline("alerts"))


def _aggregate_by_user(df: DataFrame, *aggs: Column) -> DataFrame:
    return filter_not_null(df, "user_id").groupBy("user_id").agg(*aggs)


def _start_user_totals_stream(
    users: DataFrame,
    totals: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: Sink,
) -> StreamingQuery:
    """Initialize a new table with a no-activity row per user, then upsert as totals change."""
    if not sink.table.exists():
        null_totals = {
            field.name: F.lit(None).cast(field.dataType) for field in totals.schema[1:]
        }
        sink.table.upsert(transform(users.withColumns(null_totals)), _KEYS)
    return sink.upsert(
        totals, _KEYS, lambda batch_df: transform(users.join(batch_df, "user_id"))
    )

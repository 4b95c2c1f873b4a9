"""Churn labels, either supplied by the account system or derived from inactivity."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal, day_of, explode_dates
from holdfast.runtime import materialize
from holdfast.sources import published
from holdfast.sources.tables import CsvTable, Warehouse
from holdfast.vocabulary import (
    CHURN_INACTIVITY_DAYS,
    CHURN_EXEMPT_PLAN,
    DEFAULT_INACTIVITY_DAYS,
)


def is_labelled() -> Column:
    """Return whether ``is_churn`` is a valid training label (0 or 1)."""
    return F.col("is_churn").isin(0, 1)


def is_churn_eligible(exempt_plan: str = CHURN_EXEMPT_PLAN) -> Column:
    """Return whether the churn rule applies: true unless the signup plan equals ``exempt_plan``."""
    return ~F.col("plan_at_signup").eqNullSafe(exempt_plan)


def with_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the supplied ``is_churn`` label on ``user_id``, keeping unlabelled users."""
    return users.join(labels.select("user_id", "is_churn"), "user_id", "left")


def build_training_set(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Join labels to the published snapshot and materialize it for reuse across training passes."""
    return materialize(with_labels(warehouse.read(published.CUSTOMER_SNAPSHOT), labels))


def select_labelled_users(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to users and keep only the rows with a valid label."""
    return with_labels(users, labels).filter(is_labelled())


def derive_labels(
    users: DataFrame,
    events: DataFrame,
    as_of: date,
    threshold_days: int = CHURN_INACTIVITY_DAYS,
    exempt_plan: str = CHURN_EXEMPT_PLAN,
) -> DataFrame:
    """Label non-exempt users as churned after ``threshold_days`` of inactivity."""
    last_events = events.groupBy("user_id").agg(
        F.max("event_time").alias("last_event_time")
    )
    days_since_last_event = F.datediff(date_literal(as_of), day_of("last_event_time"))
    inactive_days = F.coalesce(days_since_last_event, F.lit(DEFAULT_INACTIVITY_DAYS))
    return users.join(last_events, "user_id", "left").select(
        "user_id",
        "last_event_time",
        inactive_days.alias("inactive_days"),
        ((inactive_days >= threshold_days) & is_churn_eligible(exempt_plan))
        .cast("int")
        .alias("is_churn"),
    )


def publish_labels(labels: DataFrame, target: CsvTable) -> DataFrame:
    """Write ``user_id`` and ``is_churn`` as CSV, and return the labels with all their columns."""
    labels = materialize(labels)
    target.replace(labels.select("user_id", "is_churn"))
    return labels


def derive_forward_labels(
    users: DataFrame,
    events: DataFrame,
    dates: Sequence[date],
    threshold_days: int = CHURN_INACTIVITY_DAYS,
    exempt_plan: str = CHURN_EXEMPT_PLAN,
) -> DataFrame:
    """Label whether users still active as of each date churn over the next ``threshold_days``.

    The outcome window is strictly after ``as_of``, preventing label leakage into its features.
    """
    horizon = timedelta(days=threshold_days)
    day, as_of = F.col("day"), F.col("as_of")
    in_date_range = day.between(
        date_literal(min(dates) - horizon), date_literal(max(dates) + horizon)
    )
    nearest_activity = (
        events.select("user_id", day_of("event_time").alias("day"))
        .filter(in_date_range)
        .withColumn("as_of", explode_dates(dates))
        .filter(F.datediff(day, as_of).between(1 - threshold_days, threshold_days))
        .groupBy("user_id", "as_of")
        .agg(
            F.max(F.when(day <= as_of, day)).alias("last_active"),
            F.min(F.when(day > as_of, day)).alias("next_active"),
        )
    )
    signed_up = F.col("signup_date").isNull() | (day_of("signup_date") <= as_of)
    will_churn = (F.col("next_active").isNull() & is_churn_eligible(exempt_plan)).cast(
        "int"
    )
    return (
        nearest_activity.join(users, "user_id")
        .filter(F.col("last_active").isNotNull() & signed_up)
        .select(
            as_of,
            "user_id",
            "last_active",
            "next_active",
            will_churn.alias("will_churn"),
        )
    )

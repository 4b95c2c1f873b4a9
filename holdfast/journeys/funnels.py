"""The purchase funnel: view, search, cart and checkout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import sum_or_zero
from holdfast.operators.frames import filter_not_null, add_placeholder_rows
from holdfast.operators.skew import Salting
from holdfast.sources.tables import Table
from holdfast.vocabulary import FUNNEL_STAGES

STAGE_TIME_COLUMNS = ("view_time", "search_time", "cart_time", "checkout_time")


def compute_stage_totals(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and users at each stage, per plan and overall, ignoring event order."""
    user_counts = (
        events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("user_id")
        .agg(
            *[
                F.count_if(F.col("event_type") == stage).alias(stage)
                for stage in FUNNEL_STAGES
            ]
        )
    )
    rollup_rows = users.join(user_counts, "user_id", "left").selectExpr(
        "stack(2, false, plan_at_signup, true, NULL) AS (is_total, plan_at_signup)",
        *FUNNEL_STAGES
    )
    totals = (
        add_placeholder_rows(rollup_rows, "is_total boolean", [(True,)])
        .groupBy("is_total", "plan_at_signup")
        .agg(
            F.array(*map(sum_or_zero, FUNNEL_STAGES)).alias("events"),
            F.array(*[F.count_if(F.col(stage) > 0) for stage in FUNNEL_STAGES]).alias(
                "users"
            ),
        )
    )
    stage_index = F.col("place")
    stage_users = F.get("users", "place")
    exploded_stages = F.posexplode(F.lit(list(FUNNEL_STAGES))).alias("place", "stage")
    return totals.select("*", exploded_stages).select(
        "is_total",
        "plan_at_signup",
        (stage_index + 1).alias("stage_no"),
        "stage",
        F.get("events", stage_index).alias("events"),
        stage_users.alias("users"),
        F.try_divide(stage_users, F.get("users", stage_index - 1)).alias("step_rate"),
        F.try_divide(stage_users, F.get("users", 0)).alias("overall_rate"),
    )


def compute_stage_times(events: DataFrame) -> DataFrame:
    """Return when each user first reached each stage after completing the earlier ones in order.

    Events are scanned once into a narrow table partitioned by event type. Each step joins one row
    per user to the events of one type and keeps the earliest match. The join key is salted to
    spread the events of skewed shared accounts across many tasks.
    """
    funnel_events = filter_not_null(events, "user_id", "event_time")
    funnel_events = funnel_events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
    funnel_events = funnel_events.select("user_id", "event_time", "event_type")
    partitioned_events = (
        Table.scratch(events.sparkSession, "funnel")
        .replace(funnel_events, "event_type")
        .read()
    )
    salting = Salting.plan(partitioned_events, "user_id")

    def select_stage_events(stage: str) -> DataFrame:
        return partitioned_events.filter(F.col("event_type") == stage).select(
            "user_id", "event_time"
        )

    def min_event_time(name: str) -> Column:
        return F.min("event_time").alias(name)

    progress = (
        select_stage_events(FUNNEL_STAGES[0])
        .groupBy("user_id")
        .agg(min_event_time(STAGE_TIME_COLUMNS[0]))
    )
    for stage, previous, name in zip(
        FUNNEL_STAGES[1:], STAGE_TIME_COLUMNS, STAGE_TIME_COLUMNS[1:]
    ):
        eligible_time = F.when(
            F.col("event_time") >= F.col(previous), F.col("event_time")
        )
        progress = (
            salting.replicate(progress)
            .join(
                salting.scatter(select_stage_events(stage)), salting.join_keys, "left"
            )
            .withColumn("event_time", eligible_time)
            .groupBy(*progress.columns)
            .agg(min_event_time(name))
        )
    stage_reached = sum(
        F.col(name).isNotNull().cast("int") for name in STAGE_TIME_COLUMNS
    )
    return progress.withColumn("stage_reached", stage_reached)

"""Customer lifetime analysis: retention by signup cohort and survival by plan."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.features.snapshot import activity_span_aggs
from holdfast.functions.times import date_literal, day_of, week_of
from holdfast.operators.frames import filter_not_null
from holdfast.vocabulary import CHURN_INACTIVITY_DAYS


def compute_weekly_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort active in its signup week and in each later week."""
    cohort_users = filter_not_null(users, "signup_date").select(
        "user_id", week_of("signup_date").alias("cohort_week")
    )
    cohort_sizes = cohort_users.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = events.select(
        "user_id", week_of("event_time").alias("week")
    ).distinct()
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.join(cohort_users, "user_id")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def compute_survival_by_plan(
    users: DataFrame,
    events: DataFrame,
    as_of: date,
    inactivity_days: int = CHURN_INACTIVITY_DAYS,
) -> DataFrame:
    """Compute the Kaplan-Meier curve for each plan, treating active users as censored.

    The windows run over one row per plan and lifetime in days, so the date range bounds their size.
    """
    as_of_date = date_literal(as_of)
    spans = (
        events.filter(day_of("event_time") <= as_of_date)
        .groupBy("user_id")
        .agg(*activity_span_aggs())
    )
    is_churned = F.datediff(as_of_date, "last_event_day") >= inactivity_days
    end_date = F.when(is_churned, F.col("last_event_day")).otherwise(as_of_date)
    lifetimes = (
        spans.join(users, "user_id")
        .groupBy(
            "plan_at_signup",
            F.datediff(end_date, "first_event_day").alias("lifetime_days"),
        )
        .agg(
            F.count_if(is_churned).alias("churned"),
            F.count_if(~is_churned).alias("censored"),
        )
    )
    plan_window = Window.partitionBy("plan_at_signup")
    at_risk = F.sum(F.expr("churned + censored")).over(
        plan_window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(F.expr("1 - churned / at_risk")).over(
        plan_window.orderBy("lifetime_days")
    )
    return lifetimes.select(
        "plan_at_signup",
        "lifetime_days",
        at_risk.alias("at_risk"),
        "churned",
        "censored",
    ).withColumn("survival", survival)

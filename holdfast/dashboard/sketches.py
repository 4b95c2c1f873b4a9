"""Approximate metrics from fixed-size, mergeable sketches that avoid a per-user shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import day_of, month_of
from holdfast.functions.values import double_array_literal
from holdfast.operators.frames import filter_not_null
from holdfast.operators.skew import skew_safe_left_join, get_num_splits
from holdfast.operators.trailing import current_day_value, aggregate_trailing_days
from holdfast.vocabulary import ACTIVITY_LOOKBACK_DAYS, FUNNEL_STAGES

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_500
PERCENTILES = (1, 25, 50, 75, 99)


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per day."""
    valid_events = filter_not_null(_limit_partitions(events), "user_id", "event_time")
    return valid_events.groupBy(day_of("event_time").alias("day")).agg(
        _build_user_sketch()
    )


def active_users(
    sketches: DataFrame, lookback_days: int = ACTIVITY_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate daily and trailing-month active users using only the daily sketches."""
    return aggregate_trailing_days(
        sketches.withColumn("users", F.hll_sketch_estimate("sketch")),
        lookback_days,
        F.max(current_day_value("users")).alias("daily_users"),
        _estimate_distinct_users().alias("monthly_users"),
    )


def estimate_funnel_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate users per funnel stage by channel and month, with totals."""
    stage_sketches = (
        filter_not_null(_limit_partitions(events), "user_id", "event_time")
        .filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .withColumns({"stage": F.col("event_type"), "month": month_of("event_time")})
        .groupBy("stage", "channel", "month")
        .agg(F.count("*").alias("events"), _build_user_sketch())
    )
    grouping_sets = [
        ["stage", "channel", "month"],
        ["stage", "channel"],
        ["stage", "month"],
        ["stage"],
    ]
    return (
        stage_sketches.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.sum("events").alias("events"),
            _estimate_distinct_users().alias("users"),
        )
        .select("stage", "grouping_id", "channel", "month", "events", "users")
    )


def estimate_value_quantiles(
    users: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Estimate monthly percentiles of event values by type and order amounts by signup plan."""

    def select_measure(
        df: DataFrame, value_col: str, category_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(value_col).alias("measure"),
            F.col(category_col).alias("category"),
            month_of(time_col).alias("month"),
            F.col(value_col).alias("value"),
        )

    valid_events = filter_not_null(
        _limit_partitions(events), "event_time", "event_value"
    )
    plans = users.select("user_id", "plan_at_signup")
    orders_with_plan = skew_safe_left_join(
        filter_not_null(orders, "order_time", "order_amount"), plans, "user_id"
    )
    fractions = double_array_literal(percent / 100 for percent in PERCENTILES)
    quantiles = F.percentile_approx("value", fractions, QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    return (
        select_measure(valid_events, "event_value", "event_type", "event_time")
        .union(
            select_measure(
                orders_with_plan, "order_amount", "plan_at_signup", "order_time"
            )
        )
        .groupBy("measure", "category", "month")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select("*", F.explode(percentile_map).alias("percent", "quantile"))
        .select("measure", "category", "month", "percent", "row_count", "quantile")
    )


def _limit_partitions(events: DataFrame) -> DataFrame:
    """Cap the partition count, since one task merges all of a group's per-partition sketches."""
    return events.coalesce(get_num_splits(events))


def _build_user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))

"""Row-level validation of the raw events, orders and promotions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import day_of
from holdfast.functions.values import is_true, sum_or_zero
from holdfast.operators.frames import union_all, add_placeholder_rows
from holdfast.operators.skew import skew_safe_left_join
from holdfast.runtime import map_concurrently
from holdfast.sources.raw import RawData
from holdfast.sources.schemas import ACTIVITY_FEEDS, USERS, Feed
from holdfast.sources.tables import Table
from holdfast.vocabulary import CHANNELS, EVENT_TYPES, PROMO_TYPES

EXPECTED_VALUES = {
    "channel": CHANNELS,
    "event_type": EVENT_TYPES,
    "promo_type": PROMO_TYPES,
}
DUPLICATE_CHECK = "surplus_copies"


def check_raw_data(raw: RawData, failures_table: Table) -> DataFrame:
    """Write the rows that fail validation and return failure counts by table and check.

    Each written row lists its failed ``checks`` and the number of ``copies`` it represents. This
    is 1 except for duplicates, where all extra copies of a record are collapsed into one row.
    """
    raw.check_schemas((USERS, *ACTIVITY_FEEDS))
    accounts = raw.users.select("user_id", "signup_date", F.lit(True).alias("known"))

    def validate_feed(feed: Feed) -> tuple[DataFrame, tuple[str, int]]:
        df = raw.read(feed)
        failures = union_all(
            [_find_invalid_rows(df, accounts, feed), _find_duplicate_rows(df, feed)]
        )
        tagged_failures = failures.select(
            F.lit(feed.table_name).alias("table_name"), "*"
        )
        return tagged_failures, (feed.table_name, df.count())

    failures, row_counts = zip(
        *map_concurrently(raw.spark, validate_feed, ACTIVITY_FEEDS)
    )
    stored_failures = failures_table.replace(union_all(failures)).read()
    failure_counts = [
        sum_or_zero(F.when(F.array_contains("checks", name), F.col("copies"))).alias(
            name
        )
        for name in (*_row_checks(ACTIVITY_FEEDS[0]), DUPLICATE_CHECK)
    ]
    return (
        add_placeholder_rows(
            stored_failures, "table_name string, row_count bigint", row_counts
        )
        .groupBy("table_name")
        .agg(F.max("row_count").alias("row_count"), *failure_counts)
    )


def _row_checks(feed: Feed) -> dict[str, Column]:
    """Return each check's failure condition. Comparisons with null do not count as failures."""
    event_date = day_of(feed.time_column)
    load_date = F.col("load_date")
    category_violations = [
        ~is_true(F.col(name).isin(*values))
        for name, values in EXPECTED_VALUES.items()
        if name in feed.columns
    ]
    return {
        "null_user": F.col("user_id").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("known").isNull(),
        "null_time": event_date.isNull(),
        "before_signup": event_date < day_of("signup_date"),
        "future_time": event_date > load_date,
        "late": F.datediff(load_date, event_date) > 1,
        "null_value": F.col(feed.value_column).isNull(),
        "bad_category": reduce(or_, category_violations, F.lit(False)),
    }


def _find_invalid_rows(df: DataFrame, accounts: DataFrame, feed: Feed) -> DataFrame:
    checks = _row_checks(feed)
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        skew_safe_left_join(df, accounts, "user_id")
        .filter(reduce(or_, checks.values()))
        .select(failed_checks.alias("checks"), F.lit(1).alias("copies"), *df.columns)
    )


def _find_duplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    duplicate_counts = df.groupBy(*feed.columns).agg((F.count("*") - 1).alias("copies"))
    return duplicate_counts.filter("copies > 0").withColumn(
        "checks", F.lit([DUPLICATE_CHECK])
    )

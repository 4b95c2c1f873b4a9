"""Per-user timelines of events, orders and promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import union_all, filter_not_null
from holdfast.operators.ordered import COPIES_COL, Slicing, with_preceding_aggregates
from holdfast.operators.skew import repeat_rows

_SORT_COLUMNS = ("touch_time", "source", "kind", "channel", "amount")


def build_timeline(
    events: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return each user's timestamped rows with a step number and the previous step's timestamp."""

    def select_touches(df: DataFrame, source: str, **column_mapping: str) -> DataFrame:
        aliased_cols = [
            F.col(column).alias(name) for name, column in column_mapping.items()
        ]
        return df.select("user_id", F.lit(source).alias("source"), *aliased_cols)

    event_cols = {"kind": "event_type", "channel": "channel", "amount": "event_value"}
    source_dfs = [
        select_touches(events, "event", touch_time="event_time", **event_cols),
        select_touches(orders, "order", touch_time="order_time", amount="order_amount"),
        select_touches(
            campaigns, "campaign", touch_time="campaign_time", kind="promo_type"
        ),
    ]
    touches = filter_not_null(union_all(source_dfs), "user_id", "touch_time")
    slicing = Slicing.plan(touches, ["user_id"], _SORT_COLUMNS)
    steps = with_preceding_aggregates(
        slicing.apply(touches),
        ["user_id"],
        _SORT_COLUMNS,
        totals={"steps_before": F.col(COPIES_COL)},
        latest={"previous_time": F.col("touch_time")},
    )
    if slicing.heavy_ties:
        steps = repeat_rows(steps, COPIES_COL, "copy")
    copy_index = F.col("copy") if slicing.heavy_ties else F.lit(0)
    previous_time = F.when(copy_index > 0, F.col("touch_time")).otherwise(
        F.col("previous_time")
    )
    step = F.col("steps_before") + copy_index + 1
    return steps.select(
        "user_id",
        step.alias("step"),
        *_SORT_COLUMNS,
        previous_time.alias("previous_time")
    )

"""Streaming joins: orders with recent promotions, and support tickets with high-risk customers."""

from collections.abc import Sequence
from datetime import timedelta
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.segments import is_high_risk
from holdfast.functions.times import interval, period_number
from holdfast.operators.frames import filter_not_null
from holdfast.operators.skew import Salting, get_num_splits
from holdfast.runtime import materialize, get_parallelism
from holdfast.sources.files import Journal
from holdfast.streaming.sink import Sink
from holdfast.vocabulary import PROMOTION_WINDOW


def match_promotions(
    orders: DataFrame,
    campaigns: DataFrame,
    sink: Sink,
    hot_buyer_ids: Sequence[int] = (),
    hot_recipient_ids: Sequence[int] = (),
    window: timedelta = PROMOTION_WINDOW,
) -> StreamingQuery:
    """Join each order to its user's promotions in the preceding ``window`` and append the matches.

    The join key includes a time bucket, so only rows close in time are compared. The orders of
    ``hot_buyer_ids`` and the promotions of ``hot_recipient_ids`` are salted to reduce skew. The
    join state depends on the salting layout, so the first run persists it and later runs reuse it.
    """
    journal = Journal(sink.table.folder, "layout")
    if not journal.last()["number"]:
        hot_keys = {
            "order_salt": list(hot_buyer_ids),
            "offer_salt": list(hot_recipient_ids),
        }
        journal.add(hot=hot_keys, salts=isqrt(get_num_splits(orders)))
    layout = journal.last()
    order_salting, promo_salting = (
        Salting("user_id", user_ids, layout["salts"], salt_col)
        for salt_col, user_ids in layout["hot"].items()
    )

    order_time = F.col("order_time")
    campaign_time = F.col("campaign_time")
    first_period = period_number(campaign_time, window)
    bucketed_orders = filter_not_null(orders, "user_id", "order_time").withColumn(
        "period", period_number(order_time, window)
    )
    bucketed_promos = filter_not_null(
        campaigns.drop("treatment"), "user_id", "campaign_time"
    ).withColumn("period", F.explode(F.array(first_period, first_period + 1)))
    matched_df = (
        promo_salting.replicate(order_salting.scatter(bucketed_orders))
        .join(
            order_salting.replicate(promo_salting.scatter(bucketed_promos)),
            ["user_id", "period", *layout["hot"]],
        )
        .filter(order_time.between(campaign_time, campaign_time + interval(window)))
    )
    return sink.append(
        matched_df.select(
            "user_id", campaign_time, "promo_type", order_time, "order_amount"
        )
    )


def flag_tickets(
    events: DataFrame, risk: DataFrame, sink: Sink, hot_user_ids: Sequence[int] = ()
) -> StreamingQuery:
    """Append the support tickets of customers rated high risk in the static ``risk`` table."""
    salting = Salting(
        "user_id", list(hot_user_ids), get_parallelism(events.sparkSession)
    )
    risk_cols = ("plan_at_signup", "churn_proba", "risk_bucket")
    high_risk_df = materialize(
        salting.replicate(risk.filter(is_high_risk()).select("user_id", *risk_cols))
    )
    tickets = salting.scatter(events.filter(F.col("event_type") == "support_ticket"))
    flagged_df = tickets.join(high_risk_df, salting.join_keys)
    return sink.append(
        flagged_df.select("user_id", "event_time", "channel", *risk_cols)
    )

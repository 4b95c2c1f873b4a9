"""DuckDB reference queries that tests compare with each streaming job's final output."""

from holdfast.churn.sql import CUSTOMER_RISK, build_scoring_sql
from holdfast.features.sql import CUSTOMER_SNAPSHOT, FACT_USER_DAY
from holdfast.ingest.sql import build_delivered_records_sql
from holdfast.journeys.sql import USER_SESSIONS
from holdfast.sources.schemas import EVENTS

STREAM_FACT_USER_DAY = FACT_USER_DAY

STREAM_CUSTOMER_SNAPSHOT = CUSTOMER_SNAPSHOT

STREAM_SESSIONS = f"SELECT * EXCLUDE (engagement, entry_channel) FROM ({USER_SESSIONS})"

STREAM_CHURN_SCORES = f"""
SELECT user_id, inactivity_days, churn_proba FROM ({build_scoring_sql(CUSTOMER_SNAPSHOT)})
"""

STREAM_LANDING_EVENTS = f"""
SELECT file_id, {", ".join(EVENTS.columns)} FROM ({build_delivered_records_sql(EVENTS)}) WHERE accepted
"""

STREAM_FUNNEL_WINDOWS = """
SELECT time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(back) AS window_start, channel,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (event_type = 'checkout') AS checkouts,
    checkouts / nullif(views, 0) AS checkout_rate
FROM raw_events, range(0, 24, 6) offsets(back)
WHERE event_time IS NOT NULL AND event_type IN ('view', 'search', 'add_to_cart', 'checkout')
GROUP BY window_start, channel
"""

STREAM_CHURN_ALERTS = """
SELECT user_id, last_active, last_active + 45 AS alert_date,
    lead(last_active) OVER (PARTITION BY user_id ORDER BY last_active) AS returned_on
FROM (
    SELECT DISTINCT user_id, event_time::DATE AS last_active
    FROM raw_users JOIN raw_events USING (user_id)
    WHERE plan_at_signup IS DISTINCT FROM 'enterprise' AND event_time::DATE <= DATE '2024-06-29'
) QUALIFY coalesce(returned_on, DATE '2024-06-29') - last_active >= 45
"""

STREAM_PROMO_ORDERS = """
SELECT user_id, campaign_time, promo_type, order_time, order_amount
FROM raw_campaigns JOIN raw_orders USING (user_id)
WHERE order_time BETWEEN campaign_time AND campaign_time + INTERVAL 168 HOURS
"""

STREAM_HIGH_RISK_TICKETS = f"""
SELECT user_id, event_time, channel, plan_at_signup, churn_proba, risk_bucket
FROM raw_events JOIN ({CUSTOMER_RISK}) USING (user_id)
WHERE event_type = 'support_ticket' AND risk_bucket IN ('High', 'Very High')
"""

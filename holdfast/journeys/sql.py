"""What the journey queries return, stated in DuckDB SQL. The tests compare the two."""

_DATED_EVENTS = (
    "SELECT * FROM raw_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
)
_TOUCHES = f"SELECT user_id, event_time, channel FROM ({_DATED_EVENTS}) WHERE channel IS NOT NULL"

CUSTOMER_TIMELINE = """
WITH touches AS (
    SELECT user_id, event_time AS touch_time, 'event' AS source, event_type AS kind, channel,
        event_value AS amount FROM raw_events
    UNION ALL SELECT user_id, order_time, 'order', NULL, NULL, order_amount FROM raw_orders
    UNION ALL SELECT user_id, campaign_time, 'campaign', promo_type, NULL, NULL FROM raw_campaigns
)
SELECT user_id, row_number() OVER steps AS step, touch_time, source, kind, channel, amount,
    lag(touch_time) OVER steps AS previous_time
FROM touches WHERE user_id IS NOT NULL AND touch_time IS NOT NULL
WINDOW steps AS (PARTITION BY user_id
    ORDER BY touch_time, source, kind NULLS FIRST, channel NULLS FIRST, amount NULLS FIRST)
"""

USER_SESSIONS = f"""
WITH pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM ({_DATED_EVENTS})
), visits AS (
    SELECT *, max(event_time) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
    FROM pauses
)
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS events,
    count(*) FILTER (event_type = 'checkout') AS checkouts, sum(event_value) AS engagement,
    min(channel) FILTER (event_time = session_start) AS entry_channel
FROM visits GROUP BY ALL
"""

FUNNEL_OVERVIEW = """
WITH stages AS (
    SELECT * FROM (VALUES (1, 'view'), (2, 'search'), (3, 'add_to_cart'), (4, 'checkout'))
        stages(stage_no, stage),
        (SELECT DISTINCT false AS is_total, plan_at_signup FROM raw_users UNION SELECT true, NULL)
), actions AS (
    SELECT grouping(plan_at_signup) = 1 AS everyone, plan_at_signup AS plan, event_type,
        count(*) AS events, count(DISTINCT user_id) AS users
    FROM raw_users JOIN raw_events USING (user_id) GROUP BY event_type, ROLLUP (plan_at_signup)
), counted AS (
    SELECT is_total, plan_at_signup, stage_no, stage,
        coalesce(events, 0) AS events, coalesce(users, 0) AS users
    FROM stages LEFT JOIN actions
        ON is_total = everyone AND stage = event_type AND plan_at_signup IS NOT DISTINCT FROM plan
)
SELECT *, users / nullif(lag(users) OVER funnel, 0) AS step_rate,
    users / nullif(first(users) OVER funnel, 0) AS overall_rate
FROM counted WINDOW funnel AS (PARTITION BY is_total, plan_at_signup ORDER BY stage_no)
"""

_NEXT_STAGE = """(
    SELECT min(event_time) FROM raw_events later
    WHERE later.user_id = sofar.user_id AND event_type = '{}' AND event_time >= {}
)"""

ORDERED_FUNNEL = f"""
WITH viewed AS (
    SELECT user_id, min(event_time) AS view_time FROM ({_DATED_EVENTS})
    WHERE event_type = 'view' GROUP BY user_id
), searched AS (
    SELECT *, {_NEXT_STAGE.format("search", "view_time")} AS search_time FROM viewed sofar
), carted AS (
    SELECT *, {_NEXT_STAGE.format("add_to_cart", "search_time")} AS cart_time FROM searched sofar
), bought AS (
    SELECT *, {_NEXT_STAGE.format("checkout", "cart_time")} AS checkout_time FROM carted sofar
)
SELECT *, list_count([view_time, search_time, cart_time, checkout_time])::INT AS stage_reached
FROM bought
"""

CHANNEL_TRANSITIONS = f"""
WITH moves AS (
    SELECT user_id, channel AS to_channel,
        lag(channel) OVER (PARTITION BY user_id ORDER BY event_time, channel) AS from_channel
    FROM (SELECT DISTINCT * FROM ({_TOUCHES}))
)
SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM moves WHERE from_channel IS NOT NULL GROUP BY from_channel, to_channel
"""

CHANNEL_PATHS = f"""
WITH first_uses AS (
    SELECT user_id, first_order, channel, min(event_time) AS first_use
    FROM ({_TOUCHES})
    LEFT JOIN (SELECT user_id, min(order_time) AS first_order FROM raw_orders GROUP BY user_id)
        USING (user_id)
    WHERE first_order IS NULL OR event_time <= first_order GROUP BY ALL
), journeys AS (
    SELECT user_id, first_order, list(channel ORDER BY first_use, channel) AS path
    FROM first_uses GROUP BY user_id, first_order
)
SELECT path, count(*) AS users, count(first_order) AS converted,
    converted / users AS conversion_rate
FROM journeys GROUP BY path
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH sales AS (
    SELECT row_number() OVER () AS order_no, * FROM raw_orders
    WHERE user_id IS NOT NULL AND order_time IS NOT NULL AND order_amount IS NOT NULL
), paired AS (
    SELECT order_no, order_amount, channel, count(*) OVER (PARTITION BY order_no) AS parts,
        row_number() OVER (PARTITION BY order_no ORDER BY event_time, channel) AS part
    FROM sales LEFT JOIN ({_TOUCHES}) touches ON sales.user_id = touches.user_id
        AND event_time BETWEEN order_time - INTERVAL 720 HOURS AND order_time
)
SELECT channel, count(DISTINCT order_no) AS orders_touched,
    sum(if(part = 1, order_amount, 0)) AS first_touch_revenue,
    sum(if(part = parts, order_amount, 0)) AS last_touch_revenue,
    sum(order_amount / parts) AS linear_revenue
FROM paired GROUP BY channel
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT user_id, date_trunc('week', signup_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM raw_users
)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN raw_events USING (user_id) WHERE event_time::DATE >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
"""

SURVIVAL_CURVE = """
WITH lives AS (
    SELECT plan_at_signup, DATE '2024-06-29' - max(event_time)::DATE >= 45 AS ended,
        (if(ended, max(event_time)::DATE, DATE '2024-06-29') - min(event_time)::DATE)::INT
            AS lifetime_days
    FROM raw_users JOIN raw_events USING (user_id) WHERE event_time::DATE <= DATE '2024-06-29'
    GROUP BY user_id, plan_at_signup
), steps AS (
    SELECT plan_at_signup, lifetime_days,
        (sum(count(*)) OVER (PARTITION BY plan_at_signup ORDER BY lifetime_days DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (ended) AS churned, count(*) FILTER (NOT ended) AS censored
    FROM lives GROUP BY plan_at_signup, lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_at_signup ORDER BY lifetime_days)
    AS survival
FROM steps
"""

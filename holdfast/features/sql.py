"""What the clean layer's queries return, stated in DuckDB SQL. The tests compare the two."""

from holdfast.vocabulary import NUMERIC_COVARIATES, NUMERIC_FEATURES

DIM_USERS = """
SELECT user_id, signup_date::DATE AS signup_date, region, plan_at_signup, acq_channel FROM raw_users
"""

MERGE_LATE_FACTS = """
SELECT user_id, event_time::DATE AS day,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (event_type = 'checkout') AS checkouts,
    count(*) FILTER (event_type = 'subscription_renewal') AS renewals,
    count(*) FILTER (event_type = 'support_ticket') AS support_tickets,
    sum(event_value) AS engagement_score,
    max(load_date) AS last_load_date
FROM raw_events GROUP BY ALL
"""

FACT_USER_DAY = f"SELECT * EXCLUDE (last_load_date) FROM ({MERGE_LATE_FACTS})"

FACT_ORDERS_DAY = """
SELECT user_id, order_time::DATE AS day, count(*) AS orders, sum(order_amount) AS revenue
FROM raw_orders GROUP BY ALL
"""

# The seven activity features over the rows for which ``recent`` holds.
_ACTIVITY_FEATURES = """
    count(*) FILTER (recent AND event_type = 'view') AS v30,
    count(*) FILTER (recent AND event_type = 'search') AS s30,
    count(*) FILTER (recent AND event_type = 'add_to_cart') AS atc30,
    count(*) FILTER (recent AND event_type = 'checkout') AS co30,
    count(*) FILTER (recent AND event_type = 'subscription_renewal') AS ren30,
    count(*) FILTER (recent AND event_type = 'support_ticket') AS sup30,
    sum(event_value) FILTER (recent) AS eng30
"""

RECENT_ACTIVITY = f"""
SELECT * EXCLUDE (active_id) FROM (SELECT DISTINCT user_id FROM raw_events)
LEFT JOIN (
    SELECT user_id AS active_id, {_ACTIVITY_FEATURES}
    FROM (SELECT *, event_time::DATE >= DATE '2024-06-29' - 30 AS recent FROM raw_events)
    WHERE recent GROUP BY user_id
) ON user_id IS NOT DISTINCT FROM active_id
"""

ORDER_RECENCY = """
SELECT user_id,
    sum(order_amount) FILTER (order_time::DATE >= DATE '2024-06-29' - 90) AS rev90,
    max(order_time::DATE) AS last_order_day
FROM raw_orders GROUP BY user_id
"""

ACTIVITY_SPAN = """
SELECT user_id, min(event_time::DATE) AS first_event_day, max(event_time::DATE) AS last_event_day
FROM raw_events GROUP BY user_id
"""

CAMPAIGN_EXPOSURE = """
SELECT user_id, count(*) AS campaign_exposures,
    count(*) FILTER (promo_type = 'discount') AS discount_hits
FROM raw_campaigns GROUP BY user_id
"""

# Features per user and date. ``known`` says which of a user's rows a date may use.
SNAPSHOT_TEMPLATE = f"""
WITH accounts AS (
    SELECT unnest({{dates}}::DATE[]) AS snapshot_date, user_id, signup_date::DATE AS signup_date,
        region, plan_at_signup, acq_channel
    FROM {{prefix}}users
), history AS (
    SELECT user_id, event_time::DATE AS day, 'event' AS origin, event_type, event_value
    FROM {{prefix}}events
    UNION ALL BY NAME
    SELECT user_id, order_time::DATE AS day, 'order' AS origin, order_amount FROM {{prefix}}orders
    UNION ALL BY NAME
    SELECT user_id, campaign_time::DATE AS day, 'campaign' AS origin, promo_type
    FROM {{prefix}}campaigns
), usable AS (
    SELECT accounts.*, history.* EXCLUDE (user_id), day >= snapshot_date - 30 AS recent
    FROM accounts LEFT JOIN history ON accounts.user_id = history.user_id AND {{known}}
)
SELECT * REPLACE (coalesce(eng30, 0) AS eng30) FROM (
    SELECT snapshot_date, user_id, signup_date, region, plan_at_signup, acq_channel,
        {_ACTIVITY_FEATURES},
        coalesce(sum(order_amount) FILTER (day >= snapshot_date - 90), 0) AS rev90,
        (min(snapshot_date - day) FILTER (origin = 'order'))::INT AS days_since_order,
        (max(snapshot_date - day) FILTER (origin = 'event'))::INT AS tenure_days,
        (min(snapshot_date - day) FILTER (origin = 'event'))::INT AS inactivity_days,
        count(*) FILTER (origin = 'campaign') AS campaign_exposures,
        count(*) FILTER (promo_type = 'discount') AS discount_hits
    FROM usable GROUP BY ALL
)
"""

CUSTOMER_SNAPSHOT = f"""
SELECT * EXCLUDE (snapshot_date)
FROM ({SNAPSHOT_TEMPLATE.format(prefix="raw_", dates=["2024-06-29"], known="true")})
"""

_HISTORY = SNAPSHOT_TEMPLATE.format(
    prefix="raw_",
    dates=["2024-03-31", "2024-04-30", "2024-05-30", "2024-06-29"],
    known="day <= snapshot_date",
)

SNAPSHOT_BACKFILL = f"""
SELECT * FROM ({_HISTORY}) WHERE signup_date IS NULL OR signup_date <= snapshot_date
"""

FEATURES_TRAINING = (
    f"SELECT * FROM ({CUSTOMER_SNAPSHOT}) LEFT JOIN raw_labels USING (user_id)"
)

# Select-list items that turn the numeric features into one row each.
NUMERIC_CELLS = f"""
    unnest({list(NUMERIC_FEATURES)}) AS feature,
    unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
"""

ROLLING_USER_FEATURES = f"""
WITH dated AS (
    SELECT *, event_time::DATE AS day FROM raw_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), seen AS (
    SELECT user_id, active.day, event_type, event_value, true AS recent
    FROM (SELECT DISTINCT user_id, day FROM dated) active JOIN dated USING (user_id)
    WHERE dated.day BETWEEN active.day - 30 AND active.day
)
SELECT * REPLACE (coalesce(eng30, 0) AS eng30),
    (day - lag(day) OVER (PARTITION BY user_id ORDER BY day))::INT AS days_since_previous
FROM (SELECT user_id, day, {_ACTIVITY_FEATURES} FROM seen GROUP BY ALL)
"""

CHURN_LABELS = """
SELECT user_id, max(event_time) AS last_event_time,
    coalesce(DATE '2024-06-29' - last_event_time::DATE, 180)::INT AS inactive_days,
    (inactive_days >= 45 AND plan_at_signup IS DISTINCT FROM 'enterprise')::INT AS is_churn
FROM raw_users LEFT JOIN raw_events USING (user_id) GROUP BY user_id, plan_at_signup
"""

FORWARD_LABELS = """
WITH dated AS (
    SELECT *, event_time::DATE AS day, unnest(['2024-03-31', '2024-05-15']::DATE[]) AS as_of
    FROM raw_users JOIN raw_events USING (user_id)
)
SELECT as_of, user_id,
    max(day) FILTER (day BETWEEN as_of - 44 AND as_of) AS last_active,
    min(day) FILTER (day BETWEEN as_of + 1 AND as_of + 45) AS next_active,
    (next_active IS NULL AND plan_at_signup IS DISTINCT FROM 'enterprise')::INT AS will_churn
FROM dated WHERE signup_date IS NULL OR signup_date::DATE <= as_of
GROUP BY as_of, user_id, plan_at_signup HAVING last_active IS NOT NULL
"""

ENCODE_FEATURES = f"""
WITH training AS MATERIALIZED ({FEATURES_TRAINING}),
levels AS (
    SELECT user_id, is_churn, unnest([0, 1, 2]) AS place,
        unnest(['cat__region_' || region, 'cat__plan_at_signup_' || plan_at_signup,
            'cat__acq_channel_' || acq_channel]) AS feature, 1.0::DOUBLE AS value
    FROM training
), cells AS (
    SELECT * FROM levels WHERE feature IS NOT NULL
    UNION ALL SELECT user_id, is_churn, unnest(range(3, 16)), {NUMERIC_CELLS} FROM training
), fitted AS (
    SELECT feature, place, (row_number() OVER (ORDER BY place, feature) - 1)::INT AS position,
        avg(value) FILTER (is_churn IN (0, 1)) AS mean,
        coalesce(nullif(stddev_pop(value) FILTER (is_churn IN (0, 1)), 0), 1) AS deviation
    FROM cells WHERE place >= 3 OR is_churn IN (0, 1) GROUP BY feature, place
)
SELECT user_id, position, if(place < 3, '', 'num__') || feature AS feature,
    if(place < 3, 1, (value - mean) / deviation) AS value
FROM cells JOIN fitted USING (feature, place)
"""

IMPUTE_COVARIATES = f"""
SELECT user_id, region, plan_at_signup, acq_channel,
    {", ".join(f"coalesce({name}, avg({name}) OVER ()) AS {name}" for name in NUMERIC_COVARIATES)}
FROM ({CUSTOMER_SNAPSHOT})
"""

"""What the counting-based uplift queries return, in DuckDB SQL. The tests compare the two."""

from holdfast.churn.sql import build_scoring_sql
from holdfast.features.sql import FEATURES_TRAINING, IMPUTE_COVARIATES
from holdfast.vocabulary import NUMERIC_COVARIATES

UPLIFT_INPUT = f"""
SELECT *, (campaign_exposures > 0)::INT AS treatment,
    if(is_churn IN (0, 1), 1 - is_churn, NULL) AS retained
FROM ({build_scoring_sql(FEATURES_TRAINING)})
"""

DOUBLY_ROBUST_SCORES = f"""
WITH study AS (
    SELECT user_id, abs(user_id % 2)::INT AS fold, (campaign_exposures > 0)::INT AS treatment,
        1 - is_churn AS retained, plan_at_signup, coalesce(inactivity_days >= 45, true) AS dormant
    FROM ({FEATURES_TRAINING}) WHERE is_churn IN (0, 1)
), rated AS (
    SELECT user_id, fold, treatment, retained,
        (count(*) FILTER (treatment = 1) OVER peers + 1) / (count(*) OVER peers + 2) AS propensity,
        (count(*) FILTER (treatment = 1 AND retained = 1) OVER peers + 1)
            / (count(*) FILTER (treatment = 1) OVER peers + 2) AS retain_treated,
        (count(*) FILTER (treatment = 0 AND retained = 1) OVER peers + 1)
            / (count(*) FILTER (treatment = 0) OVER peers + 2) AS retain_control
    FROM study
    WINDOW peers AS (PARTITION BY plan_at_signup, dormant ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT *, retain_treated - retain_control + treatment * (retained - retain_treated) / propensity
    - (1 - treatment) * (retained - retain_control) / (1 - propensity) AS dr_score
FROM rated
"""

SEGMENT_UPLIFT = f"""
SELECT CASE grouping(region, plan_at_signup, acq_channel)
        WHEN 3 THEN 'region' WHEN 5 THEN 'plan_at_signup' WHEN 6 THEN 'acq_channel' ELSE 'all'
    END AS dimension,
    coalesce(region, plan_at_signup, acq_channel) AS segment,
    count(*) FILTER (treatment = 1) AS treated, count(*) FILTER (treatment = 0) AS control,
    avg(retained) FILTER (treatment = 1) - avg(retained) FILTER (treatment = 0) AS raw_gap,
    avg(dr_score) AS avg_uplift, stddev_samp(dr_score) / sqrt(count(*)) AS std_error
FROM ({DOUBLY_ROBUST_SCORES}) JOIN raw_users USING (user_id)
GROUP BY GROUPING SETS (region, plan_at_signup, acq_channel, ())
"""

COVARIATE_BALANCE = f"""
WITH cells AS (
    SELECT treatment = 1 AS treated, 1 / if(treatment = 1, propensity, 1 - propensity) AS weight,
        unnest({list(NUMERIC_COVARIATES)}) AS covariate,
        unnest([{", ".join(NUMERIC_COVARIATES)}]) AS x
    FROM ({DOUBLY_ROBUST_SCORES}) JOIN ({IMPUTE_COVARIATES}) USING (user_id)
), arms AS (
    SELECT covariate, avg(x) FILTER (treated) AS treated_mean,
        avg(x) FILTER (NOT treated) AS control_mean,
        sum(weight * x) FILTER (treated) / sum(weight) FILTER (treated)
            - sum(weight * x) FILTER (NOT treated) / sum(weight) FILTER (NOT treated) AS gap,
        nullif(sqrt((var_pop(x) FILTER (treated) + var_pop(x) FILTER (NOT treated)) / 2), 0) AS s
    FROM cells GROUP BY covariate
)
SELECT covariate, treated_mean, control_mean,
    (treated_mean - control_mean) / s AS raw_difference, gap / s AS weighted_difference
FROM (SELECT unnest({list(NUMERIC_COVARIATES)}) AS covariate) LEFT JOIN arms USING (covariate)
"""

PROMO_TYPE_UPLIFT = """
WITH study AS (
    SELECT user_id, plan_at_signup, 1 - is_churn AS retained
    FROM raw_users JOIN raw_labels USING (user_id) WHERE is_churn IN (0, 1)
), controls AS (
    SELECT plan_at_signup AS plan, avg(retained) AS rate
    FROM study ANTI JOIN raw_campaigns USING (user_id) GROUP BY plan
)
SELECT promo_type, count(*) AS exposed, count(rate) AS compared,
    avg(retained) FILTER (rate IS NOT NULL) AS retention, avg(rate) AS expected_retention,
    retention - expected_retention AS uplift
FROM study JOIN (SELECT DISTINCT user_id, promo_type FROM raw_campaigns) USING (user_id)
LEFT JOIN controls ON plan_at_signup IS NOT DISTINCT FROM plan
GROUP BY promo_type
"""

PROMO_CONVERSION = """
WITH sent AS (
    SELECT promo_type, count(*) AS sends, count(DISTINCT user_id) AS reached_users
    FROM raw_campaigns WHERE user_id IS NOT NULL AND campaign_time IS NOT NULL GROUP BY promo_type
), credited AS (
    SELECT promo_type AS winner, user_id, order_amount
    FROM (SELECT row_number() OVER () AS order_no, * FROM raw_orders)
    JOIN raw_campaigns USING (user_id)
    WHERE order_time BETWEEN campaign_time AND campaign_time + INTERVAL 168 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY order_no ORDER BY campaign_time DESC, promo_type NULLS LAST) = 1
)
SELECT promo_type, sends, reached_users, count(user_id) AS orders,
    count(DISTINCT user_id) AS buyers, coalesce(sum(order_amount), 0) AS revenue
FROM sent LEFT JOIN credited ON promo_type IS NOT DISTINCT FROM winner GROUP BY ALL
"""

PROMO_HOLDBACK_LIFT = """
WITH promotions AS (
    SELECT DISTINCT user_id, campaign_time AS opens, campaign_time + INTERVAL 168 HOUR AS closes,
        promo_type, treatment
    FROM raw_campaigns
    WHERE user_id IS NOT NULL AND campaign_time IS NOT NULL AND treatment IN (0, 1)),
measured AS (
    SELECT promo_type, treatment,
        (SELECT count(*) > 0 FROM raw_events e
            WHERE e.user_id = p.user_id AND event_time BETWEEN opens AND closes)::DOUBLE AS active,
        (SELECT count(*) > 0 FROM raw_orders o
            WHERE o.user_id = p.user_id AND order_time BETWEEN opens AND closes)::DOUBLE AS ordered,
        (SELECT coalesce(sum(order_amount), 0) FROM raw_orders o
            WHERE o.user_id = p.user_id AND order_time BETWEEN opens AND closes) AS revenue
    FROM promotions p)
SELECT promo_type, outcome,
    count(*) FILTER (treatment = 1) AS sent, count(*) FILTER (treatment = 0) AS held_back,
    avg(x) FILTER (treatment = 1) AS sent_mean, avg(x) FILTER (treatment = 0) AS held_mean,
    sent_mean - held_mean AS lift,
    sqrt(var_samp(x) FILTER (treatment = 1) / sent
        + var_samp(x) FILTER (treatment = 0) / held_back) AS std_error
FROM measured UNPIVOT (x FOR outcome IN (active, ordered, revenue))
GROUP BY promo_type, outcome
"""

"""DuckDB reference queries used by the tests to verify the exact dashboard datasets."""

from holdfast.churn.sql import CUSTOMER_RISK
from holdfast.explain.sql import EXPLAIN_TOP_DRIVERS
from holdfast.uplift.sql import DOUBLY_ROBUST_SCORES

_CUSTOMERS = f"SELECT *, risk_bucket IN ('High', 'Very High') AS high_risk FROM ({CUSTOMER_RISK})"

# A least-squares fit with an intercept preserves the mean, so mean uplift equals the mean score.
DASHBOARD_KPIS = f"""
SELECT count(DISTINCT user_id) AS customers, avg(churn_proba) AS avg_churn_risk,
    count(DISTINCT user_id) FILTER (high_risk) AS high_risk_customers, sum(rev90) AS revenue_90d,
    high_risk_customers * 0.1::DOUBLE AS expected_saves,
    (SELECT avg(dr_score) FROM ({DOUBLY_ROBUST_SCORES})) AS avg_uplift
FROM ({_CUSTOMERS})
"""

KPI_CUBE = f"""
SELECT grouping(region, plan_at_signup, acq_channel, risk_bucket)::INT AS "grouping_id",
    region, plan_at_signup, acq_channel, risk_bucket, count(DISTINCT user_id) AS customers,
    avg(churn_proba) AS avg_churn_risk, count(*) FILTER (high_risk) AS high_risk_customers,
    sum(rev90) AS revenue_90d
FROM ({_CUSTOMERS})
GROUP BY CUBE (region, plan_at_signup, acq_channel, risk_bucket) HAVING customers > 0
"""

CHURN_RATE_BY_SEGMENT = """
SELECT (3 - grouping(region) - grouping(plan_at_signup) - grouping(acq_channel))::INT AS depth,
    region, plan_at_signup, acq_channel, count(*) AS customers,
    count(*) FILTER (is_churn IN (0, 1)) AS labelled, count(*) FILTER (is_churn = 1) AS churners,
    churners / nullif(labelled, 0) AS churn_rate
FROM raw_users LEFT JOIN raw_labels USING (user_id)
GROUP BY ROLLUP (region, plan_at_signup, acq_channel) HAVING customers > 0
"""

RISK_BUCKET_OVERVIEW = f"""
SELECT *, revenue_90d / nullif(sum(revenue_90d) OVER (), 0) AS revenue_share FROM (
    SELECT risk_bucket, bucket_order, count(user_id) AS customers, min(churn_proba) AS min_risk,
        avg(churn_proba) AS avg_risk, max(churn_proba) AS max_risk,
        coalesce(sum(rev90), 0) AS revenue_90d,
        coalesce(sum(rev90 * churn_proba), 0) AS revenue_at_risk
    FROM (VALUES ('Very Low', 1), ('Low', 2), ('Medium', 3), ('High', 4), ('Very High', 5))
        buckets(risk_bucket, bucket_order)
    LEFT JOIN ({_CUSTOMERS}) USING (risk_bucket) GROUP BY ALL
)
"""

CHURN_EXPLORER = f"""
SELECT user_id, region, plan_at_signup, acq_channel, inactivity_days, rev90, churn_proba,
    risk_bucket, high_risk, rank() OVER (ORDER BY churn_proba DESC) AS risk_rank,
    top1_feature, top2_feature, top3_feature
FROM ({_CUSTOMERS}) JOIN ({EXPLAIN_TOP_DRIVERS}) USING (user_id)
"""

WHATIF_GRID = f"""
SELECT region, plan_at_signup, acq_channel, churn_reduction,
    count(*) FILTER (high_risk) AS high_risk_customers,
    high_risk_customers * churn_reduction AS expected_saves,
    coalesce(sum(rev90) FILTER (high_risk), 0) * churn_reduction AS revenue_saved
FROM ({_CUSTOMERS}), whatif_rates GROUP BY region, plan_at_signup, acq_channel, churn_reduction
"""

WHATIF_SCENARIO_SAVES = f"""
WITH choices AS (
    SELECT scenario_id, list_distinct(coalesce(COLUMNS(* EXCLUDE (scenario_id)), []))
    FROM whatif_scenarios
)
SELECT scenario_id, count(user_id) AS customers, count(*) FILTER (high_risk) AS high_risk_customers,
    if(len(reductions) = 1, reductions[1], 0) AS churn_reduction,
    high_risk_customers * churn_reduction AS expected_saves
FROM choices LEFT JOIN ({_CUSTOMERS})
    ON (len(regions) = 0 OR list_contains(regions, region))
    AND (len(plans) = 0 OR list_contains(plans, plan_at_signup))
    AND (len(acq_channels) = 0 OR list_contains(acq_channels, acq_channel))
GROUP BY scenario_id, reductions
"""

DAILY_KPI_TREND = """
WITH dated AS (
    SELECT event_time::DATE AS day, user_id, true AS is_event FROM raw_events
    UNION ALL BY NAME
    SELECT order_time::DATE AS day, order_amount, true AS is_order FROM raw_orders
)
SELECT day, count(DISTINCT user_id) AS active_users, count(is_event) AS events,
    count(is_order) AS orders, coalesce(sum(order_amount), 0) AS revenue,
    sum(revenue) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d
FROM dated WHERE day IS NOT NULL GROUP BY day
"""

"""DuckDB reference queries used by the tests to verify the served model's explanations."""

from holdfast.churn.sql import (
    LEFT_BRANCH_CONDITION,
    NIGHTLY_SCORE,
    TREE_NODES,
    build_scoring_sql,
)
from holdfast.features.sql import CUSTOMER_SNAPSHOT

# Compute the Shapley weighted sum over coalitions per leaf. Subsets of path features are bitmasks.
SHAPLEY_VALUES = f"""
WITH RECURSIVE customers AS MATERIALIZED ({CUSTOMER_SNAPSHOT}),
tree_nodes AS MATERIALIZED (SELECT row_number() OVER () AS node_id, * FROM ({TREE_NODES})),
turns AS (
    SELECT node_id AS leaf, node.leaf_value AS worth, tree_id, place, node,
        NULL::BOOLEAN AS went_below, 1::DOUBLE AS share
    FROM tree_nodes WHERE node.feature IS NULL
    UNION ALL
    SELECT leaf, worth, parent.tree_id, parent.place, parent.node,
        parent.node.below = child.place, child.node.cover / parent.node.cover
    FROM turns child JOIN tree_nodes parent
        ON parent.tree_id = child.tree_id AND child.place IN (parent.node.below, parent.node.above)
), players AS MATERIALIZED (
    SELECT leaf, worth, node.feature AS feature, product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY node.feature) - 1) AS flag,
        (count(*) OVER (PARTITION BY leaf))::INT AS size
    FROM turns WHERE node.feature IS NOT NULL GROUP BY leaf, worth, node.feature
), coalitions AS (
    SELECT leaf, coalition, bit_count(coalition)::INT AS members,
        product(if(coalition & flag > 0, 1, share)) AS averaged
    FROM (SELECT *, unnest(range(1 << size)) AS coalition FROM players) GROUP BY leaf, coalition
), patterns AS MATERIALIZED (
    SELECT user_id, turns.leaf, bit_or(if({LEFT_BRANCH_CONDITION} = went_below, 0, flag)) AS strays
    FROM turns JOIN players ON turns.leaf = players.leaf AND node.feature = feature, customers
    GROUP BY user_id, turns.leaf
), credits AS (
    SELECT leaf, strays, feature,
        sum(worth * averaged * (if(strays & flag = 0, 1 / share, 0) - 1)
            * factorial(members) * factorial(size - members - 1) / factorial(size)) AS credit
    FROM (SELECT DISTINCT leaf, strays FROM patterns)
    JOIN players USING (leaf) JOIN coalitions USING (leaf)
    WHERE coalition & (strays | flag) = 0 GROUP BY leaf, strays, feature
), base AS (
    SELECT sum(expected) AS base_value
    FROM (SELECT worth * product(share) AS expected FROM turns GROUP BY leaf, worth)
)
SELECT * FROM (
    SELECT user_id, feature, sum(credit) AS shap_value
    FROM patterns JOIN credits USING (leaf, strays) GROUP BY user_id, feature
), base
"""

_RANKED_VALUES = f"""
SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY round(abs(shap_value), 12) DESC, feature) AS strength
FROM ({SHAPLEY_VALUES})
"""

EXPLAIN_TOP_DRIVERS = f"""
SELECT user_id, max(feature) FILTER (strength = 1) AS top1_feature,
    max(feature) FILTER (strength = 2) AS top2_feature,
    max(feature) FILTER (strength = 3) AS top3_feature
FROM raw_users LEFT JOIN ({_RANKED_VALUES}) USING (user_id) GROUP BY user_id
"""

EXPLAIN_GLOBAL_IMPORTANCE = f"""
SELECT feature,
    (row_number() OVER (ORDER BY avg(abs(shap_value)) DESC, feature))::INT AS importance_rank,
    avg(abs(shap_value)) AS abs_mean_shap
FROM ({SHAPLEY_VALUES}) GROUP BY feature QUALIFY importance_rank <= 20
"""

DRIVERS_BY_RISK_BUCKET = f"""
SELECT risk_bucket, feature, count(*) AS users, avg(shap_value) AS mean_shap,
    avg(abs(shap_value)) AS abs_mean_shap, count(*) FILTER (strength = 1) AS top_driver_users
FROM ({_RANKED_VALUES}) JOIN ({NIGHTLY_SCORE}) USING (user_id) GROUP BY ALL
"""

_FEATURE_OVERRIDE_ROWS = f"""
SELECT * EXCLUDE (churn_proba) REPLACE (
        if(feature = 'inactivity_days', set_to, inactivity_days) AS inactivity_days,
        if(feature = 'sup30', set_to, sup30) AS sup30,
        if(feature = 'campaign_exposures', set_to, campaign_exposures) AS campaign_exposures),
    churn_proba AS actual
FROM ({build_scoring_sql(CUSTOMER_SNAPSHOT)}), (
    SELECT 'inactivity_days' AS feature, unnest([0, 15, 30, 45, 60, 90]) AS set_to
    UNION ALL SELECT 'sup30', unnest([0, 1, 2, 4])
    UNION ALL SELECT 'campaign_exposures', unnest([0, 1, 2]))
"""

RISK_RESPONSE_CURVES = f"""
SELECT feature, set_to, plan_at_signup, count(*) AS customers, avg(churn_proba) AS avg_risk,
    avg(actual) AS actual_avg_risk, count(*) FILTER (churn_proba >= 0.5) AS predicted_churners
FROM ({build_scoring_sql(_FEATURE_OVERRIDE_ROWS)}) GROUP BY ALL
"""

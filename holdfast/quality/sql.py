"""What the data quality queries return, stated in DuckDB SQL. The tests compare the two."""

from holdfast.features.sql import (
    CHURN_LABELS,
    FEATURES_TRAINING,
    NUMERIC_CELLS,
    SNAPSHOT_BACKFILL,
)
from holdfast.sources.schemas import CAMPAIGNS, EVENTS, ORDERS, Feed
from holdfast.vocabulary import CHANNELS, EVENT_TYPES, NUMERIC_FEATURES, PROMO_TYPES


def _failure_counts_sql(feed: Feed, expected_categories: str) -> str:
    day = f"{feed.time_column}::DATE"
    return f"""
    SELECT '{feed.table_name}' AS table_name, count(*) AS row_count,
        count(*) FILTER (checked.user_id IS NULL) AS null_user,
        count(checked.user_id) - count(raw_users.user_id) AS unknown_user,
        count(*) FILTER ({day} IS NULL) AS null_time,
        count(*) FILTER ({day} < signup_date::DATE) AS before_signup,
        count(*) FILTER ({day} > load_date) AS future_time,
        count(*) FILTER (load_date > {day} + 1) AS late,
        count(*) FILTER ({feed.value_column} IS NULL) AS null_value,
        count(*) FILTER (({expected_categories}) IS NOT TRUE) AS bad_category,
        count(*) - count(DISTINCT ({", ".join(f"checked.{name}" for name in feed.columns)}))
            AS surplus_copies
    FROM {feed.table_name} checked LEFT JOIN raw_users ON checked.user_id = raw_users.user_id
    """


RAW_DATA_CHECKS = f"""
{_failure_counts_sql(EVENTS, f"channel IN {CHANNELS} AND event_type IN {EVENT_TYPES}")}
UNION ALL {_failure_counts_sql(ORDERS, "true")}
UNION ALL {_failure_counts_sql(CAMPAIGNS, f"promo_type IN {PROMO_TYPES}")}
"""

LABEL_AUDIT = f"""
SELECT CASE WHEN given.user_id IS NULL THEN 'absent' WHEN given.is_churn = 1 THEN 'churned'
        WHEN given.is_churn = 0 THEN 'retained' ELSE 'unusable' END AS supplied,
    CASE ruled.is_churn WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' ELSE 'unknown_user' END
        AS derived,
    count(*) AS users, avg(inactive_days) AS avg_inactive_days
FROM raw_labels given FULL JOIN ({CHURN_LABELS}) ruled ON given.user_id = ruled.user_id
GROUP BY ALL
"""

_LABELLED_FEATURE_VALUES = f"""
SELECT user_id, is_churn, {NUMERIC_CELLS} FROM ({FEATURES_TRAINING}) WHERE is_churn IN (0, 1)
"""

FEATURE_PROFILE = f"""
SELECT feature, is_churn, count(*) AS users, count(*) - count(value) AS "nulls", avg(value) AS mean,
    stddev_pop(value) AS std_dev, min(value) AS minimum, median(value) AS median,
    max(value) AS maximum
FROM ({_LABELLED_FEATURE_VALUES}) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH numbers AS MATERIALIZED ({_LABELLED_FEATURE_VALUES}), cells AS (
    SELECT user_id, feature, value FROM numbers WHERE value IS NOT NULL
    UNION SELECT user_id, 'is_churn', is_churn FROM numbers
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS users,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
            corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (user_id) GROUP BY ALL
), names AS (SELECT unnest({[*NUMERIC_FEATURES, "is_churn"]}))
SELECT feature_a, feature_b, coalesce(users, 0) AS users, correlation
FROM names a(feature_a) JOIN names b(feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)
"""

FEATURE_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT snapshot_date = '2024-03-31' AS earlier, feature, round(value, 3) AS value
    FROM (SELECT snapshot_date, {NUMERIC_CELLS} FROM ({SNAPSHOT_BACKFILL}))
    WHERE snapshot_date IN ('2024-03-31', '2024-06-29')
), quintiles AS (
    SELECT feature, [sorted[k * (len(sorted) - 1) // 5 + 1] FOR k IN [1, 2, 3, 4]] AS edges
    FROM (
        SELECT feature, list_sort(list(value)) AS sorted FROM cells
        WHERE earlier AND value IS NOT NULL GROUP BY feature)
), binned AS (
    SELECT *, if(value IS NULL, 5, coalesce(len([e FOR e IN edges IF e < value]), 0)) AS own_bin
    FROM cells LEFT JOIN quintiles USING (feature)
), shares AS (
    SELECT feature,
        (count(*) FILTER (earlier AND own_bin = bin) + 1) / (count(*) FILTER (earlier) + 6) AS was,
        (count(*) FILTER (NOT earlier AND own_bin = bin) + 1)
            / (count(*) FILTER (NOT earlier) + 6) AS now,
        avg(value) FILTER (earlier) AS mean_before, avg(value) FILTER (NOT earlier) AS mean_after,
        count(*) FILTER (earlier AND value IS NULL) AS nulls_before,
        count(*) FILTER (NOT earlier AND value IS NULL) AS nulls_after
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature, bin FROM range(6) bins(bin))
    LEFT JOIN binned USING (feature) GROUP BY feature, bin
)
SELECT feature, sum((now - was) * ln(now / was)) AS psi, max(COLUMNS('_(before|after)$'))
FROM shares GROUP BY feature
"""

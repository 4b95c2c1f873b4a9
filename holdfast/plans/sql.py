"""What the nightly job publishes, stated in DuckDB SQL. The tests compare the two."""

from holdfast.churn.sql import build_risk_scores_sql
from holdfast.features.sql import SNAPSHOT_TEMPLATE
from holdfast.ingest.sql import MERGE_DELIVERED_USERS, build_delivered_records_sql
from holdfast.sources.schemas import ACTIVITY_FEEDS, Feed


def _current_feed_cte(feed: Feed) -> str:
    columns = ", ".join(feed.columns)
    return f"""
    current_{feed.name} AS (
        SELECT {columns} FROM {feed.table_name}
        UNION ALL SELECT {columns} FROM ({build_delivered_records_sql(feed)}) WHERE accepted
    )
    """


NIGHTLY_REFRESH = f"""
WITH current_users AS ({MERGE_DELIVERED_USERS}), {", ".join(map(_current_feed_cte, ACTIVITY_FEEDS))}
SELECT user_id, plan_at_signup, v30, rev90, inactivity_days, campaign_exposures, churn_proba,
    risk_bucket
FROM ({build_risk_scores_sql(SNAPSHOT_TEMPLATE.format(prefix="current_", dates=["2024-07-04"], known="true"))})
"""

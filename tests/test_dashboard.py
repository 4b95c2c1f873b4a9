"""Tests for dashboard datasets built from uplift estimates or sketches."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from holdfast.churn.sql import CUSTOMER_RISK
from holdfast.dashboard import queries
from holdfast.dashboard.measures import compute_headline_measures
from holdfast.dashboard.sketches import PERCENTILES, active_users, daily_user_sketches
from holdfast.operators.frames import create_small_dataframe
from holdfast.sources import published
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql

CUSTOMERS_SQL = f"({CUSTOMER_RISK}) LEFT JOIN fit USING (user_id)"
# Reference SQL for each dashboard query. Expects a ``fit`` table with per-user uplift.
UPLIFT_SQL_BY_QUERY = {
    queries.uplift_by_bucket: """
        SELECT uplift_bucket, count(*) AS customers, min(uplift) AS min_uplift,
            avg(uplift) AS avg_uplift, max(uplift) AS max_uplift,
            count(*) FILTER (treatment = 1) AS treated,
            avg(retained) FILTER (treatment = 1) AS treated_retention,
            avg(retained) FILTER (treatment = 0) AS control_retention
        FROM fit GROUP BY ALL
    """,
    queries.risk_uplift_matrix: f"""
        SELECT risk_bucket, uplift_bucket, count(*) AS customers,
            avg(churn_proba) AS avg_churn_risk, avg(uplift) AS avg_uplift, sum(rev90) AS revenue_90d
        FROM {CUSTOMERS_SQL} GROUP BY ALL
    """,
    queries.kpis_by_segment: f"""
        SELECT region, plan_at_signup, acq_channel, count(*) AS customers,
            avg(churn_proba) AS avg_churn_risk,
            count(*) FILTER (risk_bucket LIKE '%High') AS high_risk_customers,
            sum(rev90) AS revenue_90d, high_risk_customers / 10 AS expected_saves,
            avg(uplift) AS avg_uplift
        FROM {CUSTOMERS_SQL} GROUP BY region, plan_at_signup, acq_channel
    """,
    queries.retention_targets: f"""
        SELECT user_id, region, (row_number() OVER by_gain)::INT AS target_rank, churn_proba,
            uplift, rev90, uplift * rev90 AS expected_gain
        FROM {CUSTOMERS_SQL} WHERE risk_bucket LIKE '%High' AND uplift > 0 AND rev90 > 0
        WINDOW by_gain AS (PARTITION BY region ORDER BY uplift * rev90 DESC, user_id)
        QUALIFY target_rank <= 100
    """,
}
DATED_EVENTS_SQL = "(SELECT *, event_time::DATE AS day FROM raw_events WHERE user_id NOTNULL AND day NOTNULL)"


def index_rows_by_key(table, num_key_columns: int) -> dict:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


@pytest.mark.parametrize("page", UPLIFT_SQL_BY_QUERY)
def test_uplift_pages_match_reference_fit(spark, data_dir, page):
    columns = ["user_id", "treatment", "retained", "uplift", "uplift_bucket"]
    reference_fit = brute_force.fit_linear_uplift(data_dir)[columns]
    assert_same_rows(
        page(spark, data_dir),
        run_sql(data_dir, UPLIFT_SQL_BY_QUERY[page], fit=reference_fit),
        1e-6,
    )


def test_headline_measures_apply_slicers_and_grouping(spark, warehouse):
    tables = {
        published.DIM_USERS: ("region string", [(1, "EU"), (2, "EU"), (3, None)]),
        published.CUSTOMER_SNAPSHOT: ("rev90 double", [(1, 10.0), (2, -4.0), (3, 1.0)]),
        published.PREDICTIONS: (
            "churn_proba double, risk_bucket string",
            [(1, 0.75, "High"), (2, 0.25, "Low"), (3, 1.0, "Very High")],
        ),
        published.UPLIFT_EFFECTS: ("uplift double", [(1, 0.125)]),
    }
    for name, (fields, rows) in tables.items():
        warehouse.table(name).replace(
            create_small_dataframe(spark, rows, f"user_id bigint, {fields}")
        )
    sliced = compute_headline_measures(warehouse, slicer=F.col("region") == "EU")
    assert sliced.collect() == [(2, 0.5, 1, 6.0, 0.0, 0.125)]
    by_region = set(compute_headline_measures(warehouse, 0.5, by=["region"]).collect())
    assert by_region == {
        ("EU", 2, 0.5, 1, 6.0, 0.5, 0.125),
        (None, 1, 1.0, 1, 1.0, 0.5, None),
    }


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT today, count(DISTINCT user_id) FILTER (day = today), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM {DATED_EVENTS_SQL})
        JOIN {DATED_EVENTS_SQL} ON day BETWEEN today - 30 AND today GROUP BY today
    """
    expected = index_rows_by_key(run_sql(data_dir, exact_sql), 1)
    actual = index_rows_by_key(
        queries.approx_active_users(spark, data_dir).toArrow(), 1
    )
    assert actual == {
        day: pytest.approx(counts, rel=0.05, abs=2) for day, counts in expected.items()
    }


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    time_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 3))"
    events = spark.range(900_000).selectExpr(
        "id div 2 AS user_id", f"{time_expr} AS event_time"
    )
    sketches = daily_user_sketches(events)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    assert max(active_users(sketches).collect())[1:] == pytest.approx(
        (300_000, 450_000), rel=0.03
    )


def test_funnel_reach_has_exact_event_counts_and_approximate_user_counts(
    spark, data_dir
):
    exact_sql = f"""
        SELECT event_type, grouping(channel, month), channel, month,
            count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM {DATED_EVENTS_SQL})
        WHERE event_type IN ('view', 'search', 'add_to_cart', 'checkout')
        GROUP BY event_type, CUBE (channel, month)
    """
    assert index_rows_by_key(
        queries.approx_funnel_reach(spark, data_dir).toArrow(), 4
    ) == {
        group: (event_count, pytest.approx(user_count, rel=0.05, abs=2))
        for group, (event_count, user_count) in index_rows_by_key(
            run_sql(data_dir, exact_sql), 4
        ).items()
    }


def test_value_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_values_sql = """
        SELECT measure, category, date_trunc('month', time)::DATE, list(value ORDER BY value) FROM (
            SELECT 'event_value', event_type, event_time, event_value FROM raw_events UNION ALL
            SELECT 'order_amount', plan_at_signup, order_time, order_amount
            FROM raw_orders LEFT JOIN raw_users USING (user_id)
        ) measured(measure, category, time, value) WHERE time NOTNULL AND value NOTNULL GROUP BY ALL
    """
    groups = index_rows_by_key(run_sql(data_dir, sorted_values_sql), 3)
    actual = index_rows_by_key(
        queries.approx_value_quantiles(spark, data_dir).toArrow(), 4
    )
    assert actual.keys() == {
        (*group, percentile) for group in groups for percentile in PERCENTILES
    }
    for (*group, percentile), (count, quantile) in actual.items():
        (values,) = groups[tuple(group)]
        ranks = range(
            bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
        )
        assert count == len(values)
        assert any(
            abs(rank - percentile * count / 100) <= 0.002 * count + 1 for rank in ranks
        )

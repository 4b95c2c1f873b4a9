"""Small hand-computed test cases for reports that are otherwise only checked against SQL."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from holdfast.churn.scoring import compute_bucket_migration
from holdfast.dashboard.measures import build_measure_cube
from holdfast.dashboard.whatif import compute_scenario_saves
from holdfast.features.labels import derive_forward_labels
from holdfast.journeys.queries import cohort_retention, ordered_funnel, survival_curve
from holdfast.operators.frames import create_small_dataframe
from holdfast.quality.profiles import compute_drift
from holdfast.sources.raw import RawData
from holdfast.uplift.diagnostics import compute_covariate_balance
from holdfast.uplift.queries import promo_conversion, promo_holdback_lift
from holdfast.vocabulary import NUMERIC_FEATURES
from tests.support.awkward import write_raw_tables
from tests.support.models import build_churn_model, build_stump

THEN, NOW = date(2024, 1, 1), date(2024, 2, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset: int) -> datetime:
    """Return midnight ``offset`` days after Monday, 2024-01-01. The snapshot date is day 180."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def risk(spark):
    rows = [
        ("EU", "pro", "paid", "High", 0.75, 10.0),
        ("EU", "free", "paid", "Low", 0.25, 5.0),
        (None, "pro", "paid", "Very High", 0.5, 1.0),
    ]
    string_fields = (
        "region string, plan_at_signup string, acq_channel string, risk_bucket string"
    )
    return create_small_dataframe(
        spark, rows, f"{string_fields}, churn_proba double, rev90 double"
    )


def test_ordered_funnel_ignores_out_of_order_steps(spark, tmp_path):
    steps_by_user = {
        1: [
            (0, "search"),
            (1, "view"),
            (2, "checkout"),
            (3, "search"),
            (3, "add_to_cart"),
        ],
        2: [(0, "view"), (1, "checkout")],
        3: [(0, "search")],
    }
    events = [
        (user, day(n), "web", event_type)
        for user, steps in steps_by_user.items()
        for n, event_type in steps
    ]
    assert sorted(
        ordered_funnel(spark, write_raw_tables(tmp_path, events=events)).collect()
    ) == [
        (1, day(1), day(3), day(3), None, 3),
        (2, day(0), None, None, None, 1),
    ]


def test_order_is_attributed_to_latest_promotion_within_seven_days(spark, tmp_path):
    campaigns = [
        (1, day(0), "push"),
        (1, day(2), "discount"),
        *[(2, day(0), "push")] * 2,
    ]
    orders = [
        (1, day(1), 1.0),
        (1, day(2), 2.0),
        (1, day(9), 4.0),
        (1, day(9) + ONE_MICROSECOND, 8.0),
    ]
    actual = promo_conversion(
        spark, write_raw_tables(tmp_path, campaigns=campaigns, orders=orders)
    )
    assert sorted(actual.collect()) == [
        ("discount", 1, 1, 2, 1, 6.0),
        ("push", 3, 2, 1, 1, 1.0),
    ]


def test_holdback_lift_compares_treatment_and_control_groups(spark, tmp_path):
    campaigns = [(user, day(1), "push", int(user < 3)) for user in (1, 1, 2, 3, 4)]
    orders = [
        (1, day(0), 1e16),
        (1, day(1), 1.0),
        (1, day(8), 5.0),
        (3, day(8) + ONE_MICROSECOND, 9.0),
    ]
    raw_dir = write_raw_tables(
        tmp_path, campaigns=campaigns, orders=orders, events=[(4, day(3))] * 2
    )
    assert {
        row.outcome: row[2:] for row in promo_holdback_lift(spark, raw_dir).collect()
    } == {
        "active": (2, 2, 0.0, 0.5, -0.5, 0.5),
        "ordered": (2, 2, 0.5, 0.0, 0.5, 0.5),
        "revenue": (2, 2, 3.0, 0.0, 3.0, 3.0),
    }


def test_survival_curve_drops_on_churn_and_censors_active_users(spark, tmp_path):
    spans = {1: (0, 10), 2: (160, 170), 3: (105, 135), 4: (100, 136)}
    events = [(user, day(n)) for user, span in spans.items() for n in span]
    raw_dir = write_raw_tables(
        tmp_path, users=[(user, None, None, "pro") for user in spans], events=events
    )
    assert sorted(row[1:] for row in survival_curve(spark, raw_dir).collect()) == [
        (10, 4, 1, 0, 0.75),
        (20, 3, 0, 1, 0.75),
        (30, 2, 1, 0, 0.375),
        (80, 1, 0, 1, 0.375),
    ]


def test_cohorts_start_on_monday_and_count_distinct_users_per_week(spark, tmp_path):
    users = [(1, day(7)), (2, day(13)), (3, day(14)), (4, None)]
    events = [
        (1, day(6)),
        (1, day(7)),
        (1, day(8)),
        (2, day(7)),
        (2, day(21)),
        (4, day(7)),
    ]
    raw_dir = write_raw_tables(tmp_path, users=users, events=events)
    assert sorted(cohort_retention(spark, raw_dir).collect()) == [
        (day(7).date(), 0, 2, 2, 1.0),
        (day(7).date(), 2, 2, 1, 0.5),
    ]


def test_forward_labels_use_45_day_lookback_and_lookahead(spark, tmp_path):
    active_days = {1: (56, 145), 2: (100, 146), 3: (55, 101), 4: (100,)}
    events = [(user, day(n)) for user, days in active_days.items() for n in days]
    users = [(1,), (2,), (3,), (4, None, None, "enterprise")]
    raw = RawData(spark, write_raw_tables(tmp_path, users=users, events=events))
    labels = derive_forward_labels(raw.users, raw.events, [day(100).date()])
    assert dict(labels.select("user_id", "will_churn").collect()) == {1: 0, 2: 1, 4: 0}


def test_drift_computes_smoothed_psi_over_baseline_quintiles(spark):
    rows = [(THEN, value) for value in range(1, 7)] + [
        (NOW, value) for value in (1, 9, 9, None)
    ]
    history = create_small_dataframe(spark, rows, "snapshot_date date, v30 bigint")
    history = history.withColumns({name: F.lit(0) for name in NUMERIC_FEATURES[1:]})
    proportions = zip(
        (n / 12 for n in (3, 2, 2, 2, 2, 1)), (n / 10 for n in (2, 1, 1, 1, 3, 2))
    )
    psi = sum(
        (current - baseline) * log(current / baseline)
        for baseline, current in proportions
    )
    actual = compute_drift(history, THEN, NOW).filter("feature = 'v30'").first()
    assert actual[1:] == pytest.approx((psi, 3.5, 19 / 3, 0, 1))


def test_bucket_migration_uses_baseline_edges(spark):
    baseline = [(user, THEN, int(user > 2)) for user in range(5)]
    current = [
        (0, NOW, 0),
        (1, NOW, 1),
        (2, NOW, 1),
        (3, NOW, 0),
        (4, NOW, 1),
        (5, NOW, 1),
    ]
    history = create_small_dataframe(
        spark, baseline + current, "user_id bigint, snapshot_date date, sup30 int"
    )
    transitions = compute_bucket_migration(
        history, build_churn_model(build_stump("sup30", 0.5, 1.0)), THEN, NOW
    )
    assert {row[:2]: row.customers for row in transitions.collect()} == {
        ("Very Low", "Very Low"): 1,
        ("Very Low", "High"): 2,
        ("High", "Very Low"): 1,
        ("High", "High"): 1,
        ("New", "High"): 1,
    }


def test_weighting_by_true_propensity_balances_covariates(spark):
    rows = [(1, 0.75, 1)] * 3 + [(0, 0.75, 1), (1, 0.25, 0)] + [(0, 0.25, 0)] * 3
    scores = create_small_dataframe(
        spark, rows, "treatment int, propensity double, v30 int"
    )
    assert compute_covariate_balance(scores, ["v30"]).first()[1:] == pytest.approx(
        (0.75, 0.25, 2 / sqrt(3), 0)
    )


def test_scenario_applies_reduction_only_when_single_value_is_selected(spark, risk):
    rows = [
        (1, None, [], [None], [0.5, 0.5]),
        (2, ["EU", "EU", "Mars"], None, None, [0.25, None]),
        (3, None, ["pro"], None, [0.25, 0.5]),
        (4, ["Mars"], None, None, [0.5]),
    ]
    filter_fields = (
        "regions array<string>, plans array<string>, acq_channels array<string>"
    )
    scenarios = create_small_dataframe(
        spark, rows, f"scenario_id bigint, {filter_fields}, reductions array<double>"
    )
    assert sorted(compute_scenario_saves(risk, scenarios).collect()) == [
        (1, 3, 2, 0.5, 1.0),
        (2, 2, 1, 0.25, 0.25),
        (3, 2, 2, 0.0, 0.0),
        (4, 0, 0, 0.5, 0.0),
    ]


def test_cube_distinguishes_null_region_from_grand_total(risk):
    cells = build_measure_cube(risk).filter("grouping_id IN (7, 15)").collect()
    assert {row[:2]: row[5:] for row in cells} == {
        (7, "EU"): (2, 0.5, 1, 15.0),
        (7, None): (1, 0.5, 1, 1.0),
        (15, None): (3, 0.5, 2, 16.0),
    }

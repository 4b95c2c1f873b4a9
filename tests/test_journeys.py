"""Test journey analyses against hand-computed cases and Markov attribution against a direct solver."""

from datetime import datetime, timedelta

import pytest

from holdfast.journeys import queries
from holdfast.journeys.markov import MAX_HUBS, compute_removal_effects
from holdfast.journeys.sql import CHANNEL_PATHS
from holdfast.operators.frames import create_small_dataframe
from tests.support.awkward import write_raw_tables
from tests.support.brute_force import compute_markov_conversion_probability
from tests.support.compare import run_sql_to_pandas

NOON = datetime(2024, 6, 1, 12)
PATH_SCHEMA = "path array<string>, users bigint, converted bigint"


def assert_removal_effects_match_reference(effects, paths):
    base_prob = compute_markov_conversion_probability(paths)
    assert base_prob == pytest.approx(paths.converted.sum() / paths.users.sum())
    removal_probs = {
        channel: compute_markov_conversion_probability(paths, channel)
        for channel in set(paths.path.explode())
    }
    total_drop = sum(base_prob - prob for prob in removal_probs.values())
    assert {row.channel: row[1:] for row in effects.collect()} == {
        channel: pytest.approx(
            (base_prob, prob, 1 - prob / base_prob, (base_prob - prob) / total_drop),
            abs=1e-11,
        )
        for channel, prob in removal_probs.items()
    }


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tmp_path):
    at_timeout = NOON + timedelta(minutes=30)
    past_timeout = at_timeout + timedelta(minutes=30, microseconds=1)
    events = [
        (1, NOON, None),
        (1, NOON, "web"),
        (1, at_timeout, "app", "checkout", 2.0),
        (1, past_timeout),
    ]
    sessions = queries.user_sessions(spark, write_raw_tables(tmp_path, events=events))
    assert sorted(sessions.collect()) == [
        (1, NOON, at_timeout, 3, 1, 2.0, "web"),
        (1, past_timeout, past_timeout, 1, 0, None, None),
    ]


def test_order_revenue_is_attributed_to_touches_in_lookback_window(spark, tmp_path):
    window_start = NOON - timedelta(days=30)
    events = [
        (1, window_start - timedelta(microseconds=1), "too early"),
        (1, window_start, "email"),
        *[(1, NOON, "web")] * 2,
        (1, NOON + timedelta(microseconds=1), "too late"),
    ]
    folder = write_raw_tables(
        tmp_path, events=events, orders=[(1, NOON, 90.0), (2, NOON, -5.0)]
    )
    assert set(queries.multi_touch_attribution(spark, folder).collect()) == {
        ("email", 1, 90.0, 0.0, 30.0),
        ("web", 1, 0.0, 90.0, 60.0),
        (None, 1, -5.0, -5.0, -5.0),
    }


@pytest.mark.parametrize("huge", [1e12, 1e16])
def test_large_order_causes_no_precision_loss_in_small_order_attribution(
    spark, tmp_path, huge
):
    events = [(1, NOON, "email"), (1, NOON + timedelta(days=20), "web")]
    orders = [
        (1, NOON + timedelta(days=10), 0.07),
        (1, NOON + timedelta(days=35), huge),
    ]
    folder = write_raw_tables(tmp_path, events=events, orders=orders)
    attribution = queries.multi_touch_attribution(spark, folder).select(
        "channel", "linear_revenue"
    )
    assert dict(attribution.collect()) == {"email": 0.07, "web": huge}


def test_ordered_funnel_scans_events_once(spark, awkward_dir, stored_plans):
    funnel = queries.ordered_funnel(spark, awkward_dir)
    assert [plan.count("FileScan") for plan in stored_plans] == [1]
    assert not any("raw_events" in path for path in funnel.inputFiles())


def test_journey_weights_minimize_regularized_loss(spark, medium_dir, empty_dir):
    paths = queries.journey_churn_effects(spark, medium_dir).toArrow().to_pandas()
    labels_sql = "SELECT is_churn FROM raw_users JOIN raw_labels USING (user_id) WHERE is_churn >= 0"
    labels = run_sql_to_pandas(medium_dir, labels_sql).is_churn
    assert (paths.users.sum(), paths.churners.sum()) == (len(labels), labels.sum())
    assert paths.path.map(tuple).is_unique and paths.path.map(len).min() == 0
    assert (paths.churners - paths.expected_churners - paths.weight).abs().max() < 1e-6
    assert queries.journey_churn_effects(spark, empty_dir).isEmpty()


def test_removal_effects_match_solving_chain_per_channel(spark, data_dir):
    effects = queries.markov_attribution(spark, data_dir)
    assert_removal_effects_match_reference(
        effects, run_sql_to_pandas(data_dir, CHANNEL_PATHS)
    )


def test_removal_effects_stay_exact_with_more_channels_than_hubs(spark):
    link_paths = [
        (["web", f"link {n}", "app"][n % 2 :], 3 + n % 4, n % 3)
        for n in range(MAX_HUBS + 50)
    ]
    other_paths = [(["web", "a", "b"], 1, 1), (["app", "web"], 900, 300), (["c"], 1, 0)]
    paths = create_small_dataframe(spark, link_paths + other_paths, PATH_SCHEMA)
    assert_removal_effects_match_reference(
        compute_removal_effects(paths), paths.toPandas()
    )


def test_removal_effects_handle_cycles_among_non_hub_channels(spark):
    cyclic_paths = [
        (["a", "b", "web"], 1, 1),
        (["b", "a"], 1, 0),
        (["web", "a"], 80, 30),
    ]
    paths = create_small_dataframe(
        spark, [*cyclic_paths, (["b"], 90, 5), (["web"], 500, 9)], PATH_SCHEMA
    )
    assert_removal_effects_match_reference(
        compute_removal_effects(paths, max_hubs=1), paths.toPandas()
    )


def test_long_chain_of_non_hub_channels_takes_logarithmic_iterations(
    spark, stored_plans
):
    chain = [f"link {n}" for n in range(120)]
    rows = [(chain, 2, 1), (["web", *chain], 1, 1), (["web"], 9, 1)]
    paths = create_small_dataframe(spark, rows, PATH_SCHEMA)
    assert_removal_effects_match_reference(
        compute_removal_effects(paths, max_hubs=1), paths.toPandas()
    )
    assert sum("sum(going" in plan for plan in stored_plans) == 7


def test_single_use_channels_collapsed_into_one_state_all_get_credit(spark):
    single_use_channels = [f"link {n}" for n in range(5_000)]
    paths = create_small_dataframe(
        spark, [(["web", *single_use_channels], 1, 1), (["web"], 3, 1)], PATH_SCHEMA
    )
    effects = dict(
        compute_removal_effects(paths).select("channel", "removal_effect").collect()
    )
    assert effects == pytest.approx(
        {"web": 1.0} | dict.fromkeys(single_use_channels, 0.5)
    )


def test_removal_effects_are_null_without_conversions(spark):
    paths = create_small_dataframe(spark, [(["web"], 3, 0)], PATH_SCHEMA)
    assert compute_removal_effects(paths).collect() == [("web", 0.0, 0.0, None, None)]

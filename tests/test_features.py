"""Tests for the clean layer: window boundaries, persisted results, restarts and query plans."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from holdfast.features import queries, sql
from holdfast.features.encoding import (
    Encoder,
    Feature,
    encode_long,
    fill_with_means,
    publish_features,
)
from holdfast.features.incremental import merge_load, update_facts_incrementally
from holdfast.features.labels import derive_labels, publish_labels
from holdfast.features.snapshot import backfill_history, build_snapshot
from holdfast.operators.frames import create_small_dataframe
from holdfast.sources.raw import RawData
from holdfast.sources.tables import CsvTable
from holdfast.vocabulary import HISTORY_DATES, SNAPSHOT_DATE
from tests.support.awkward import write_raw_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import stopped_at_publish
from tests.support.plans import get_physical_plan


def test_snapshot_windows_include_start_date_and_have_no_upper_bound(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        users=[(1,), (2,)],
        events=[
            (1, datetime(2024, 5, 29, 23, 59, 59), "web", "view", 1.0),
            (1, datetime(2024, 5, 30), "web", "view", 2.0),
            (1, datetime(2024, 7, 2), "web", "View", 4.0),
            (1, None, "web", "view", 8.0),
        ],
        orders=[
            (1, datetime(2024, 3, 30, 23, 59), 10.0),
            (1, datetime(2024, 3, 31), -5.0),
        ],
        campaigns=[(1, None, "discount", 0), (1, None, None, None)],
    )
    active, inactive = sorted(
        build_snapshot(RawData(spark, raw_dir).activity, SNAPSHOT_DATE).collect()
    )
    assert active[5:] == (1, 0, 0, 0, 0, 0, 6.0, -5.0, 90, 31, -3, 2, 1)
    assert inactive[5:] == (0, 0, 0, 0, 0, 0, 0.0, 0.0, None, None, None, 0, 0)


def test_snapshot_scans_each_table_once_and_prunes_columns(awkward):
    plan = get_physical_plan(
        build_snapshot(awkward.activity, SNAPSHOT_DATE), "formatted"
    )
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 4
    assert not any(
        name in "".join(scans) for name in (",channel", "load_date", "treatment")
    )
    assert plan.count("hashpartitioning(user_id") <= 4


def test_clean_layer_is_registered_as_sql_views(spark, awkward_dir):
    queries.features_training(spark, awkward_dir)
    for view in ("dim_users", "fact_user_day", "fact_orders_day", "features_training"):
        assert_same_rows(
            spark.table(view), run_sql(awkward_dir, getattr(sql, view.upper()))
        )


def test_labels_respect_parameters_and_are_written_as_csv(spark, tmp_path):
    users = [(1, None, None, "pro"), (2, None, None, "free"), (3,), (4,)]
    events = [
        (user, datetime(2024, 1, day, 23)) for user, day in ((1, 1), (2, 1), (3, 2))
    ]
    raw = RawData(spark, write_raw_tables(tmp_path, users=users, events=events))
    target = CsvTable(spark, str(tmp_path / "labels"))
    publish_labels(
        derive_labels(raw.users, raw.events, date(2024, 1, 11), 10, "pro"), target
    )
    assert sorted(target.read().collect()) == [(1, 0), (2, 1), (3, 0), (4, 1)]


def test_backfill_resumes_missing_dates_and_rebuilds_only_on_request(awkward, table):
    with stopped_at_publish("table", skip=1):
        backfill_history(awkward.activity, HISTORY_DATES, table, dates_per_scan=2)
    committed_dirs = set(table.current_folders())
    history = backfill_history(awkward.activity, HISTORY_DATES, table)
    assert len(committed_dirs) == 2 and committed_dirs < set(table.current_folders())
    assert_same_rows(history, run_sql(awkward.folder, sql.SNAPSHOT_BACKFILL))

    activity_without_users = replace(awkward.activity, users=awkward.users.limit(0))
    rebuilt = backfill_history(
        activity_without_users, HISTORY_DATES[:1], table, rebuild=True
    )
    assert_same_rows(
        rebuilt, history.filter(F.col("snapshot_date") > HISTORY_DATES[0]).toArrow()
    )


def test_incremental_loads_are_idempotent_on_restart_and_replay(awkward, table):
    with stopped_at_publish("table", skip=2):
        update_facts_incrementally(awkward.events, date(2024, 6, 27), table)
    assert table.notes()["applied"] == ["2024-06-27"]
    pending_events = awkward.events.filter("load_date > DATE '2024-06-27'")
    facts = update_facts_incrementally(pending_events, date(2024, 6, 27), table)
    assert_same_rows(facts, run_sql(awkward.folder, sql.MERGE_LATE_FACTS))

    version = table.version()
    for day in (26, 28):
        merge_load(awkward.events, date(2024, 6, day), table)
    assert table.version() == version


def test_incremental_load_writes_only_changed_rows(spark, table, tmp_path):
    events = [
        (user, datetime(2024, month, 1), "web", "view", None, date(2024, 6, day))
        for user, month, day in ((1, 1, 1), (1, 2, 1), (2, 2, 1), (1, 2, 2))
    ]
    raw = RawData(spark, write_raw_tables(tmp_path, events=events))
    update_facts_incrementally(raw.events, date(2024, 6, 2), table)
    *base_dirs, delta_dir = table.current_folders()
    written = spark.read.parquet(delta_dir).select("user_id", "day", "views").collect()
    assert len(base_dirs) == 2 and written == [(1, date(2024, 2, 1), 2)]


def test_encoder_handles_constant_null_and_unseen_values_and_round_trips(spark, table):
    schema = "user_id bigint, region string, same double, blank double"
    train_df = create_small_dataframe(
        spark, [(n, "ba"[n % 2], 0.1, None) for n in range(7)], schema
    )
    encoder = Encoder.fit(train_df, ["same", "blank"], ["region"])
    assert [feature.name for feature in encoder.features[:2]] == [
        "cat__region_a",
        "cat__region_b",
    ]
    assert encoder.features[2].deviation == 1.0
    assert encoder.features[3] == Feature("blank", mean=None)

    unseen_df = create_small_dataframe(spark, [(9, "unseen", None, 4.0)], schema)
    stored_features = publish_features(train_df, table, ["same", "blank"], ["region"])
    values = sorted(encode_long(unseen_df, stored_features).collect())
    assert values == [(9, 2, "num__same", None), (9, 3, "num__blank", None)]
    assert Encoder.of(stored_features) == encoder


def test_encoding_supports_high_cardinality_categories(spark, table):
    region_expr = "if(id % 3 = 0, '0', lpad(id, 5, '0')) AS region"
    users = spark.range(6_000).selectExpr("id AS user_id", region_expr, "1 AS v30")
    stored_features = publish_features(users, table, ["v30"], ["region"])
    indicators = (
        encode_long(users, stored_features)
        .filter("value = 1")
        .select("user_id", "position")
    )
    assert dict(indicators.collect()) == {
        n: n - n // 3 if n % 3 else 0 for n in range(6_000)
    }
    assert len(Encoder.of(stored_features).features) == 4_002


def test_mean_imputation_leaves_all_null_column_unchanged(spark):
    df = create_small_dataframe(
        spark, [(1, None), (None, None), (4, None)], "a int, b int"
    )
    assert fill_with_means(df, ["a", "b"]).collect() == [
        (1.0, None),
        (2.5, None),
        (4.0, None),
    ]

"""Test that streams recover from failures around commits and update stored results with late data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from holdfast.operators.frames import create_small_dataframe
from holdfast.sources import tables
from holdfast.sources.schemas import EVENTS
from holdfast.streaming import sql
from holdfast.streaming.activity import keep_daily_facts, keep_sessions
from holdfast.streaming.customers import current_alerts, start_alerts_stream
from holdfast.streaming.inputs import file_stream
from holdfast.streaming.live import LiveTables
from holdfast.streaming.loading import start_ingestion_stream
from holdfast.streaming.sink import Sink
from holdfast.vocabulary import SNAPSHOT_DATE
from tests.support.awkward import write_raw_parquet_file
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import stopped_at_publish

FINAL_TABLES = {
    LiveTables.facts: sql.STREAM_FACT_USER_DAY,
    LiveTables.funnel: sql.STREAM_FUNNEL_WINDOWS,
    LiveTables.sessions: sql.STREAM_SESSIONS,
    LiveTables.snapshot: sql.STREAM_CUSTOMER_SNAPSHOT,
    LiveTables.scores: sql.STREAM_CHURN_SCORES,
    LiveTables.alerts: sql.STREAM_CHURN_ALERTS,
    LiveTables.promotions: sql.STREAM_PROMO_ORDERS,
    LiveTables.tickets: sql.STREAM_HIGH_RISK_TICKETS,
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes an events file to a folder and returns a stream over it."""
    folder = tmp_path / "events"
    folder.mkdir()

    def add_file(*rows):
        write_raw_parquet_file(
            folder / f"{len(list(folder.iterdir()))}.parquet", EVENTS, rows
        )
        return file_stream(spark, str(folder), EVENTS, files_per_batch=1)

    return add_file


@pytest.mark.parametrize("start", FINAL_TABLES)
def test_stream_writes_exactly_once_despite_failures_before_and_after_commit(
    awkward, table, start
):
    live_tables = LiveTables(awkward, SNAPSHOT_DATE)
    sink = Sink(table)
    with stopped_at_publish("table", skip=1):
        start(live_tables, sink).awaitTermination()
    with stopped_at_publish("table", after=True):
        start(live_tables, sink).awaitTermination()
    start(live_tables, sink).awaitTermination()
    actual = current_alerts(table) if start is LiveTables.alerts else table.read()
    assert_same_rows(actual, run_sql(awkward.folder, FINAL_TABLES[start]))


def test_failure_between_rejected_and_accepted_commits_creates_no_duplicates(
    awkward, warehouse
):
    accepted = warehouse.table("accepted")
    rejected = warehouse.table("rejected")
    stream_args = (awkward.landing().location, EVENTS, Sink(accepted), rejected, 10)
    with stopped_at_publish("rejected", after=True):
        start_ingestion_stream(*stream_args).awaitTermination()
    start_ingestion_stream(*stream_args).awaitTermination()
    assert_same_rows(
        accepted.read(), run_sql(awkward.folder, sql.STREAM_LANDING_EVENTS)
    )
    rejected_keys = rejected.read().select("file_id", "line").collect()
    assert len(rejected_keys) == len(set(rejected_keys)) > 0


def test_late_events_merge_sessions_and_update_start_time(arrive, table):
    def ingest_and_get_session_starts(*minutes: int) -> list:
        events = arrive(*[(1, datetime(2024, 6, 1, 12, minute)) for minute in minutes])
        keep_sessions(events, Sink(table)).awaitTermination()
        return sorted(row[1].minute for row in table.read().collect())

    assert ingest_and_get_session_starts(10, 50) == [10, 50]
    assert ingest_and_get_session_starts(25) == [10]
    assert ingest_and_get_session_starts(5) == [5]
    assert table.read().first()[2:] == (datetime(2024, 6, 1, 12, 50), 4, 0)


def test_new_event_extends_session_spanning_multiple_weeks(arrive, table):
    times = [datetime(2024, 6, 1) + n * timedelta(minutes=30) for n in range(1_000)]
    for batch_times in (times[:-1], times[-1:]):
        keep_sessions(
            arrive(*[(1, time) for time in batch_times]), Sink(table)
        ).awaitTermination()
    assert table.read().collect() == [(1, times[0], times[-1], 1_000, 0)]


@pytest.mark.parametrize("keep", [keep_daily_facts, keep_sessions])
def test_micro_batch_does_not_read_or_rewrite_other_week_partitions(
    arrive, table, monkeypatch, keep
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 1)
    history = arrive((1, datetime(2024, 1, 1)), (1, datetime(2024, 6, 1)))
    keep(history, Sink(table)).awaitTermination()
    january_folder, june_folder = table.current_folders()
    # January's files are corrupted on purpose: opening them would fail the stream.
    original_contents = {
        path: path.read_bytes() for path in Path(january_folder).glob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    keep(arrive((1, datetime(2024, 6, 1, 0, 5))), Sink(table)).awaitTermination()
    for path, content in original_contents.items():
        path.write_bytes(content)
    unchanged_folder, compacted_folder = table.current_folders()
    assert (unchanged_folder, table.read().count()) == (
        january_folder,
        2,
    ) and compacted_folder != june_folder


def test_stream_rejects_plain_file_names_to_avoid_missing_later_deliveries(
    spark, warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "events.csv").write_text(",".join(EVENTS.columns))
    targets = (Sink(warehouse.table("accepted")), warehouse.table("rejected"))
    with pytest.raises(Exception, match="badly named delivery: events.csv"):
        start_ingestion_stream(
            f"{tmp_path}/landing", EVENTS, *targets, 10
        ).awaitTermination()


def test_late_event_retracts_invalidated_alert(spark, arrive, table):
    users = create_small_dataframe(
        spark, [(1, None)], "user_id bigint, plan_at_signup string"
    )

    def ingest_and_get_alerts(event_time: datetime) -> list:
        start_alerts_stream(
            users, arrive((1, event_time)), date(2024, 3, 1), Sink(table)
        ).awaitTermination()
        return current_alerts(table).collect()

    inactivity_alert = (1, date(2024, 1, 1), date(2024, 2, 15))
    assert ingest_and_get_alerts(datetime(2024, 1, 1)) == [(*inactivity_alert, None)]
    assert ingest_and_get_alerts(datetime(2024, 2, 15)) == [
        (*inactivity_alert, date(2024, 2, 15))
    ]
    assert ingest_and_get_alerts(datetime(2024, 1, 2)) == []


def test_processing_time_trigger_keeps_running_and_ingests_new_files(arrive, table):
    view_event = (1, datetime(2024, 6, 1), "web", "view")
    query = keep_daily_facts(arrive(view_event), Sink(table, every="1 second"))
    try:
        query.processAllAvailable()
        arrive(view_event)
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().select("views").collect() == [(2,)]

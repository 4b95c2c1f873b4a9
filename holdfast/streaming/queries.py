"""Queries that replay stored history through a streaming job and return its output table."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.raw import RawData
from holdfast.sources.schemas import EVENTS
from holdfast.sources.tables import Table
from holdfast.streaming.customers import current_alerts
from holdfast.streaming.inputs import REPLAY_BATCHES
from holdfast.streaming.live import LiveTables
from holdfast.streaming.loading import start_ingestion_stream
from holdfast.streaming.sink import Sink
from holdfast.vocabulary import SNAPSHOT_DATE


def stream_fact_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily user fact table from the event stream."""
    return _replay_to_table(LiveTables.facts, spark, data_dir).read()


def stream_funnel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts per channel from the event stream over a one-day sliding window."""
    return _replay_to_table(LiveTables.funnel, spark, data_dir).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user, merging sessions that a late event connects."""
    return _replay_to_table(LiveTables.sessions, spark, data_dir).read()


def stream_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature snapshot from the event, order and promotion streams."""
    return _replay_to_table(LiveTables.snapshot, spark, data_dir).read()


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn probability, updated incrementally from the event stream."""
    return _replay_to_table(LiveTables.scores, spark, data_dir).read()


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inactivity period of 45 days or more, with its reactivation date if any."""
    return current_alerts(_replay_to_table(LiveTables.alerts, spark, data_dir))


def stream_promo_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to their user's promotions in the prior seven days with a stream-stream join."""
    return _replay_to_table(LiveTables.promotions, spark, data_dir).read()


def stream_high_risk_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event stream to support tickets from high-risk customers."""
    return _replay_to_table(LiveTables.tickets, spark, data_dir).read()


def stream_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events from CSV files in the landing folder, processing each file exactly once."""
    landing = LandingFolder.scratch(spark, [EVENTS])
    num_files = landing.restore(RawData(spark, data_dir).table("landing_files"))
    files_per_batch = max(ceil(num_files / REPLAY_BATCHES), 1)
    accepted = Table.scratch(spark, EVENTS.table_name)
    rejected = Table.scratch(spark, published.REJECTED_RECORDS)
    start_ingestion_stream(
        landing.location, EVENTS, Sink(accepted), rejected, files_per_batch
    ).awaitTermination()
    return accepted.read()


def _replay_to_table(
    start_query: Callable[[LiveTables, Sink], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Table:
    """Replay all stored history through a streaming query into a new scratch table."""
    table = Table.scratch(spark, f"live_{start_query.__name__}")
    start_query(
        LiveTables(RawData(spark, data_dir), SNAPSHOT_DATE), Sink(table)
    ).awaitTermination()
    return table

"""Entry points for streaming jobs over raw tables that continuously receive Parquet files."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import score_churn_risk
from holdfast.features.snapshot import build_snapshot
from holdfast.operators.skew import find_hot_keys
from holdfast.runtime import map_concurrently, run_concurrently
from holdfast.sources.files import Journal
from holdfast.sources.raw import Activity, RawData
from holdfast.sources.schemas import ACTIVITY_FEEDS, CAMPAIGNS, EVENTS, ORDERS, Feed
from holdfast.streaming.activity import (
    keep_daily_facts,
    start_funnel_windows_stream,
    keep_sessions,
)
from holdfast.streaming.customers import (
    start_alerts_stream,
    start_scores_stream,
    start_snapshot_stream,
)
from holdfast.streaming.inputs import file_stream, replay
from holdfast.streaming.matching import flag_tickets, match_promotions
from holdfast.streaming.sink import Sink


@dataclass(frozen=True)
class LiveTables:
    """Starts streaming queries, with one method per output table.

    Without ``files_per_batch``, the current raw data is replayed in a few micro-batches.
    ``model`` is the churn model's path, which defaults to a location alongside the raw tables.
    """

    raw: RawData
    as_of: date
    files_per_batch: int | None = None
    model: str = ""

    def facts(self, sink: Sink) -> StreamingQuery:
        return keep_daily_facts(self._stream(sink, EVENTS), sink)

    def funnel(self, sink: Sink) -> StreamingQuery:
        return start_funnel_windows_stream(self._stream(sink, EVENTS), sink)

    def sessions(self, sink: Sink) -> StreamingQuery:
        return keep_sessions(self._stream(sink, EVENTS), sink)

    def snapshot(self, sink: Sink) -> StreamingQuery:
        streams = map_concurrently(
            self.raw.spark, partial(self._stream, sink), ACTIVITY_FEEDS
        )
        return start_snapshot_stream(
            Activity(self.raw.users, *streams), self.as_of, sink
        )

    def scores(self, sink: Sink) -> StreamingQuery:
        activity = replace(self.raw.activity, events=self._stream(sink, EVENTS))
        return start_scores_stream(activity, self.as_of, self._saved_model(), sink)

    def alerts(self, sink: Sink) -> StreamingQuery:
        return start_alerts_stream(
            self.raw.users, self._stream(sink, EVENTS), self.as_of, sink
        )

    def promotions(self, sink: Sink) -> StreamingQuery:
        orders, campaigns, order_hot_keys, campaign_hot_keys = run_concurrently(
            self.raw.spark,
            lambda: self._stream(sink, ORDERS),
            lambda: self._stream(sink, CAMPAIGNS),
            lambda: find_hot_keys(self.raw.orders, "user_id"),
            lambda: find_hot_keys(self.raw.campaigns, "user_id"),
        )
        return match_promotions(
            orders, campaigns, sink, order_hot_keys, campaign_hot_keys
        )

    def tickets(self, sink: Sink) -> StreamingQuery:
        snapshot = build_snapshot(self.raw.activity, self.as_of)
        events, risk_scores, event_hot_keys = run_concurrently(
            self.raw.spark,
            lambda: self._stream(sink, EVENTS),
            lambda: score_churn_risk(
                snapshot, self._saved_model(), keep=["plan_at_signup"]
            ),
            lambda: find_hot_keys(self.raw.events, "user_id"),
        )
        return flag_tickets(events, risk_scores, sink, event_hot_keys)

    def _stream(self, sink: Sink, feed: Feed) -> DataFrame:
        if self.files_per_batch is None:
            return replay(self.raw, feed, sink.table.folder.uri(f"replay_{feed.name}"))
        source_dir = self.raw.path(feed.table_name)
        source_journal = Journal(sink.table.folder, f"source_{feed.name}")
        if not source_journal.last()["number"]:
            source_journal.add(folder=source_dir)
        if (saved_dir := source_journal.last()["folder"]) != source_dir:
            raise ValueError(
                f"this table follows {saved_dir}, but {feed.table_name} was loaded again or moved,"
                " and its rows would count twice; stream into a new table"
            )
        return file_stream(self.raw.spark, source_dir, feed, self.files_per_batch)

    def _saved_model(self) -> ChurnModel:
        return ChurnModel.open(
            self.raw.spark, self.model or self.raw.path("model_trees")
        )

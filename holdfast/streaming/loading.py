"""Streaming ingestion of CSV files from the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.ingest.deliveries import Deliveries
from holdfast.operators.frames import create_small_dataframe
from holdfast.sources.landing import LandingFolder
from holdfast.sources.schemas import Feed
from holdfast.sources.tables import Table
from holdfast.streaming.sink import Sink, is_new_batch


def start_ingestion_stream(
    landing_dir: str,
    feed: Feed,
    sink: Sink,
    rejected_table: Table,
    files_per_batch: int,
) -> StreamingQuery:
    """Append each new file's valid records to the sink and malformed ones to ``rejected_table``."""
    spark = sink.table.spark
    if not sink.table.exists():
        sink.table.replace(
            create_small_dataframe(spark, [], f"file_id bigint, {feed.record.toDDL()}")
        )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries.parse(lines)
        if is_new_batch(rejected_table, batch_id):
            rejected_table.append(deliveries.rejected([feed]), batch=batch_id)
        sink.table.append(
            deliveries.accepted(feed).select("file_id", *feed.columns), batch=batch_id
        )

    lines = LandingFolder(spark, landing_dir, [feed]).line_stream(files_per_batch)
    return sink.start(lines, load_batch, "append")

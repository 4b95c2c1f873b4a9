"""Streaming sources for the raw tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.raw import RawData
from holdfast.sources.schemas import Feed
from holdfast.sources.tables import Table

REPLAY_BATCHES = 3


def file_stream(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream records from existing and newly arriving Parquet files in a directory."""
    reader = spark.readStream.schema(feed.record).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(path)).select(*feed.columns)


def replay(raw: RawData, feed: Feed, staging_location: str) -> DataFrame:
    """Replay a stored table as a stream of a few micro-batches.

    The file source reads whole files, so a table with too few is first staged as smaller files.
    The staging copy is written only once, so that a restarted stream sees the same files.
    """
    df = raw.read(feed).select(*feed.columns)
    path = raw.path(feed.table_name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        rows_per_file = ceil(df.count() / REPLAY_BATCHES)
        staging_table = Table(
            raw.spark, staging_location, maxRecordsPerFile=str(rows_per_file)
        )
        if not staging_table.exists():
            staging_table.replace(df)
        df, (path,) = staging_table.read(), staging_table.current_folders()
    return file_stream(
        raw.spark, path, feed, max(len(df.inputFiles()) // REPLAY_BATCHES, 1)
    )

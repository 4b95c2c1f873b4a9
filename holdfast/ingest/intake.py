"""Incremental nightly ingestion that processes each delivered file exactly once.

A ledger tracks ingested files so that they are never parsed again. New files are validated into a
staging table, and each target table records the last staging version that it has committed.
An interrupted run recovers from the staging table, even if the landing folder has changed since.
"""

from functools import partial

from pyspark.sql import DataFrame

from holdfast.ingest.deliveries import Deliveries
from holdfast.ingest.users import merge_users
from holdfast.runtime import run_concurrently
from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.raw import Activity, RawData
from holdfast.sources.schemas import ACTIVITY_FEEDS, USERS, Feed
from holdfast.sources.tables import Table, Warehouse

NIGHTLY_FEEDS = (USERS, *ACTIVITY_FEEDS)


def ingest_new_files(
    raw: RawData, landing_folder: str, warehouse: Warehouse
) -> Activity:
    """Ingest new files and return the raw tables combined with all records ingested so far."""
    landing = LandingFolder(raw.spark, landing_folder, NIGHTLY_FEEDS)
    staging = warehouse.table(published.LATEST_DELIVERIES)
    ledger = warehouse.table(published.DELIVERED_FILES)
    _commit_staged_records(staging, raw, warehouse)
    new_files = landing.files()
    if ledger.exists():
        new_files = new_files.join(ledger.read(), ["file_name", "file_id"], "anti")
    # Safe to collect: Spark already lists the whole folder on the driver.
    file_names = [name for (name,) in new_files.select("file_name").collect()]
    if file_names or not staging.exists():
        Deliveries.parse(landing.lines(file_names), staging)
        _commit_staged_records(staging, raw, warehouse)

    def read_with_delivered(feed: Feed) -> DataFrame:
        delivered = _get_delivered_table(warehouse, feed).read()
        return (
            raw.read(feed).select(*feed.columns).union(delivered.select(*feed.columns))
        )

    users = warehouse.read(published.CURRENT_USERS).select(*USERS.columns)
    return Activity(users, *map(read_with_delivered, ACTIVITY_FEEDS))


def _get_delivered_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"delivered_{feed.name}")


def _commit_staged_records(staging: Table, raw: RawData, warehouse: Warehouse) -> None:
    """Write staged records to the tables that lack them, then record their files in the ledger."""
    staging_version = staging.version().number
    ledger = warehouse.table(published.DELIVERED_FILES)

    def is_stale(table: Table) -> bool:
        return table.notes().get("intake", 0) < staging_version

    def append_if_stale(table: Table, df: DataFrame) -> None:
        if is_stale(table):
            table.append(df, intake=staging_version)

    if is_stale(ledger):
        deliveries = Deliveries(staging.read())
        rejected = deliveries.rejected(NIGHTLY_FEEDS)
        run_concurrently(
            raw.spark,
            partial(merge_users, raw.users, deliveries, warehouse),
            partial(
                append_if_stale, warehouse.table(published.REJECTED_RECORDS), rejected
            ),
            *[
                partial(
                    append_if_stale,
                    _get_delivered_table(warehouse, feed),
                    deliveries.accepted(feed).drop("text"),
                )
                for feed in ACTIVITY_FEEDS
            ],
        )
        append_if_stale(ledger, deliveries.files())

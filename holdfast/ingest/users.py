"""Upserts and change detection for the user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ingest.deliveries import REJECT_COLUMNS, Deliveries, append_new_files
from holdfast.operators.frames import union_all
from holdfast.sources import published
from holdfast.sources.schemas import USERS
from holdfast.sources.tables import Warehouse

_ATTRIBUTES = USERS.columns[1:]


def merge_users(
    initial: DataFrame, deliveries: Deliveries, warehouse: Warehouse
) -> DataFrame:
    """Upsert delivered records into the user table, seeding it from ``initial`` if it is missing.

    The latest delivered record replaces the whole row. Each row stores its delivery time, file and
    line, so replayed or out-of-order files cannot restore an older version.
    """
    table = warehouse.table(published.CURRENT_USERS)
    if not table.exists():
        table.replace(initial.select(*USERS.columns))

    records = deliveries.accepted(USERS)
    null_key_records = records.filter("user_id IS NULL").withColumn(
        "reason", F.lit("no user_id")
    )
    quarantined = deliveries.rejected([USERS]).union(
        null_key_records.select(*REJECT_COLUMNS)
    )
    append_new_files(quarantined, warehouse.table(published.QUARANTINED_USERS))

    origin = F.struct("delivered_at", "file_id", "line").alias("origin")
    updates = records.filter("user_id IS NOT NULL").select(*USERS.columns, origin)
    latest = (
        union_all([table.read(), updates])
        .groupBy("user_id")
        .agg(F.max(F.struct("origin", *_ATTRIBUTES)).alias("latest"))
    )
    return (
        table.replace(latest.select("user_id", "latest.*"))
        .read()
        .select(*USERS.columns)
    )


def with_change_type(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Mark each user as 'inserted', 'updated' or 'unchanged' relative to ``previous``."""
    before = previous.select("user_id", F.struct(*_ATTRIBUTES).alias("before"))
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return current.join(before, "user_id", "left").select(
        *current.columns, change_type.alias("change")
    )

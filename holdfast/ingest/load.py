"""Full load of a landing folder into the five typed raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import day_of
from holdfast.functions.values import sum_or_zero
from holdfast.ingest.deliveries import Deliveries
from holdfast.operators.frames import union_all
from holdfast.runtime import map_concurrently
from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.schemas import Feed
from holdfast.sources.tables import Warehouse


def load_deliveries(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw tables and the rejected records, and return a load report.

    Every table is fully overwritten, so rerunning after a failure creates no duplicates. Events,
    orders and promotions are partitioned by ``load_date``.
    """
    deliveries = Deliveries.read(landing)
    outputs = {
        feed.table_name: _select_raw_rows(deliveries, feed) for feed in landing.feeds
    }
    outputs[published.REJECTED_RECORDS] = deliveries.rejected(landing.feeds)
    outputs[published.DELIVERED_FILES] = deliveries.files()

    def publish(name: str) -> DataFrame:
        partition_by = "load_date" if "load_date" in outputs[name].columns else None
        return warehouse.table(name).replace(outputs[name], partition_by).read()

    *tables, rejected, files = map_concurrently(warehouse.spark, publish, outputs)
    return _build_load_report(
        files, rejected, list(map(_select_report_columns, tables, landing.feeds))
    )


def _select_raw_rows(deliveries: Deliveries, feed: Feed) -> DataFrame:
    records = deliveries.accepted(feed).withColumn("load_date", day_of("delivered_at"))
    return records.select(*feed.table_schema.fieldNames())


def _select_report_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's records onto the common schema used by the load report."""
    return records.selectExpr(
        f"'{feed.name}' AS target_table",
        "user_id",
        " + ".join(f"int({name} IS NULL)" for name in feed.columns) + " AS null_fields",
        f"CAST({feed.time_column or 'NULL'} AS timestamp_ntz) AS time",
        f"CAST({feed.value_column or 'NULL'} AS double) AS value",
    )


def _build_load_report(
    files: DataFrame, rejected: DataFrame, loaded_dfs: list[DataFrame]
) -> DataFrame:
    audit_dfs = [
        files.select("target_table", "file_id"),
        rejected.select("target_table", "reason"),
    ]
    return (
        union_all([*loaded_dfs, *audit_dfs])
        .groupBy("target_table")
        .agg(
            F.count("file_id").alias("files"),
            F.count("null_fields").alias("loaded"),
            F.count("reason").alias("rejected"),
            F.count_distinct("user_id").alias("users"),
            sum_or_zero("null_fields").alias("null_fields"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("value").alias("value_sum"),
        )
    )

"""Export the raw tables as CSV that round-trips losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import value_or_null, sum_or_zero
from holdfast.operators.frames import union_all, add_placeholder_rows
from holdfast.runtime import map_concurrently
from holdfast.sources.raw import RawData
from holdfast.sources.schemas import FEEDS, Feed
from holdfast.sources.tables import CsvTable, Warehouse


def export_tables(raw: RawData, target: Warehouse) -> list[CsvTable]:
    """Export each raw table as CSV, overwriting any previous export."""

    def export_feed(feed: Feed) -> CsvTable:
        table = CsvTable(raw.spark, target.path(feed.table_name))
        return table.replace(raw.read(feed).select(*feed.columns))

    return map_concurrently(raw.spark, export_feed, FEEDS)


def profile_exported_tables(tables: list[CsvTable]) -> DataFrame:
    """Count the rows, nulls and distinct values of each exported column, with a full shuffle."""
    unpivoted = union_all(
        _unpivot_columns(table.read(), feed) for table, feed in zip(tables, FEEDS)
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    columns = [(feed.table_name, name) for feed in FEEDS for name in feed.columns]
    return (
        add_placeholder_rows(
            value_counts, "table_name string, column_name string", columns
        )
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(value_or_null(~F.col("filled"), "count")).alias("null_count"),
            F.count_if("filled").alias("distinct_count"),
        )
    )


def _unpivot_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per cell in a single scan, with one value column per data type."""
    distinct_types = sorted({dtype for _, dtype in df.dtypes})

    def build_struct_expr(name: str, dtype: str) -> str:
        value_exprs = ", ".join(
            f"CAST({name if t == dtype else 'NULL'} AS {t}) AS as_{t}"
            for t in distinct_types
        )
        return f"struct('{name}' AS column_name, {name} IS NOT NULL AS filled, {value_exprs})"

    struct_exprs = ", ".join(
        build_struct_expr(name, dtype) for name, dtype in df.dtypes
    )
    return df.selectExpr(
        f"'{feed.table_name}' AS table_name", f"inline(array({struct_exprs}))"
    )

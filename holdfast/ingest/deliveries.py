"""Parse delivered CSV files into typed records, each accepted or rejected with a reason."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.csv_text import unquote_field, split_fields, parse_typed_value
from holdfast.functions.values import typed_literal
from holdfast.operators.frames import broadcast_if_small
from holdfast.runtime import materialize
from holdfast.sources.landing import LandingFolder, parse_file_name
from holdfast.sources.schemas import FEEDS, Feed
from holdfast.sources.tables import Table

FILE_COLUMNS = ("target_table", "file_id", "delivered_at")
REJECT_COLUMNS = ("target_table", "file_id", "line", "reason", "text")


@dataclass(frozen=True)
class Deliveries:
    """Lines from delivered files, validated once and staged in a table partitioned by ``outcome``.

    ``outcome`` is the feed name for an accepted record, 'rejected', or 'header' for line 1.
    """

    lines: DataFrame

    @classmethod
    def read(cls, landing: LandingFolder) -> "Deliveries":
        return cls.parse(landing.lines())

    @classmethod
    def parse(
        cls, lines: DataFrame, staging_table: Table | None = None
    ) -> "Deliveries":
        """Validate and stage lines from a landing folder. They must be in their original order."""
        staging_table = staging_table or Table.scratch(lines.sparkSession, "deliveries")
        enriched = _with_header_metadata(lines).filter("line = 1 OR text != ''")
        return cls(
            staging_table.replace(
                _validate_records(_parse_lines(enriched)), partition_by="outcome"
            ).read()
        )

    def files(self) -> DataFrame:
        return self.lines.filter("outcome = 'header'").select(
            *FILE_COLUMNS, "file_name"
        )

    def accepted(self, feed: Feed) -> DataFrame:
        """Return a feed's valid records with their source file and line number."""
        records = self.lines.filter(F.col("outcome") == feed.name)
        return records.select(*FILE_COLUMNS, "line", "text", *feed.columns)

    def rejected(self, feeds: Sequence[Feed]) -> DataFrame:
        feed_filter = F.col("target_table").isin([feed.name for feed in feeds])
        return (
            self.lines.filter("outcome = 'rejected'")
            .filter(feed_filter)
            .select(*REJECT_COLUMNS)
        )


def append_new_files(records: DataFrame, target: Table) -> DataFrame:
    """Append records from files not yet loaded into the table, and return all its rows."""
    file_keys = ["target_table", "file_id"]
    if target.exists():
        loaded_files = target.read().select(*file_keys).distinct()
        new_files = materialize(
            records.select(*file_keys).distinct().join(loaded_files, file_keys, "anti")
        )
        if new_files.isEmpty():
            return target.read()
        records = records.join(broadcast_if_small(new_files), file_keys, "semi").select(
            records.columns
        )
    return target.append(records).read()


def _with_header_metadata(lines: DataFrame) -> DataFrame:
    """Add line numbers and header metadata without shuffling a whole file into one partition.

    ``positions`` holds the header index of each feed column, and ``lacking`` names the first
    expected column missing from the header.
    """
    indexed_lines = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    header_fields = F.coalesce(
        split_fields(F.first("first_text").over(file_window)), F.array()
    )
    line_offset = F.sum("lines").over(file_window) - F.col("lines")
    columns_by_feed = typed_literal(
        {feed.name: feed.columns for feed in FEEDS}, "map<string, array<string>>"
    )
    block_metadata = (
        indexed_lines.groupBy("file_name", "file_size", "modified_at", "block")
        .agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("text", "serial").alias("first_text"),
        )
        .withColumns(parse_file_name())
        .withColumn(
            "header",
            F.transform(header_fields, lambda name: F.lower(unquote_field(name))),
        )
        .withColumn("shift", line_offset + 1 - F.col("first_serial"))
        .withColumn("expected", columns_by_feed[F.col("target_table")])
        .selectExpr(
            "file_name",
            "block",
            "shift",
            *FILE_COLUMNS,
            "size(header) AS width",
            "transform(expected, name -> int(array_position(header, name)) - 1) AS positions",
            "get(array_except(expected, header), 0) AS lacking",
        )
    )
    enriched = indexed_lines.join(
        broadcast_if_small(block_metadata), ["file_name", "block"]
    )
    return enriched.selectExpr("*", "serial + shift AS line")


def _parse_lines(lines: DataFrame) -> DataFrame:
    parse_error = F.expr("""CASE WHEN fields IS NULL THEN 'broken quoting'
            WHEN size(fields) != width THEN 'wrong number of fields'
            ELSE 'header lacks ' || lacking END AS fault""")
    max_columns = max(len(feed.columns) for feed in FEEDS)
    values = [
        unquote_field(F.expr(f"get(fields, get(positions, {i}))"))
        for i in range(max_columns)
    ]
    return lines.withColumn("fields", split_fields(F.col("text"))).select(
        *FILE_COLUMNS,
        "file_name",
        "line",
        "text",
        parse_error,
        F.array(*values).alias("values"),
    )


def _validate_records(lines: DataFrame) -> DataFrame:
    """Add typed columns for all feeds, the first validation error as ``reason``, and ``outcome``.

    Raw text is kept only for records that may be quarantined, due to an error or null ``user_id``.
    """
    types = {field.name: field.dataType for feed in FEEDS for field in feed.record}
    when_clauses = dict.fromkeys(types, "")
    for feed in FEEDS:
        for index, name in enumerate(feed.columns):
            when_clauses[name] += f" WHEN '{feed.name}' THEN values[{index}]"
    text_cols = {
        f"{name}_text": F.expr(f"CASE target_table {when_clauses[name]} END")
        for name in types
    }
    typed_cols = {
        name: parse_typed_value(F.col(f"{name}_text"), dtype)
        for name, dtype in types.items()
    }
    cast_errors = (
        f"if({c}_text IS NOT NULL AND {c} IS NULL, 'unreadable {c}', NULL)"
        for c in types
    )
    return (
        lines.withColumns(text_cols)
        .withColumns(typed_cols)
        .withColumn("reason", F.expr(f"coalesce(fault, {', '.join(cast_errors)})"))
        .selectExpr(
            *FILE_COLUMNS,
            "if(line = 1, file_name, NULL) AS file_name",
            "line",
            "if(reason IS NOT NULL OR user_id IS NULL, text, NULL) AS text",
            "reason",
            *types,
            "if(line = 1, 'header', if(reason IS NULL, target_table, 'rejected')) AS outcome",
        )
    )

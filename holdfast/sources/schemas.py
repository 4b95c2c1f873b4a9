"""Explicit schemas for the input tables. Schema inference is not used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A record type delivered by the source systems."""

    name: str
    record: StructType
    time_column: str | None = None
    value_column: str | None = None
    has_load_date: bool = False

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.record.fieldNames()

    @property
    def table_schema(self) -> StructType:
        """The record schema, plus the nightly ``load_date`` column if the table has one."""
        audit_fields = (
            [StructField("load_date", DateType())] if self.has_load_date else []
        )
        return StructType(self.record.fields + audit_fields)


USERS = Feed(
    "users",
    struct_of(
        user_id=LongType(),
        signup_date=TimestampNTZType(),
        region=StringType(),
        plan_at_signup=StringType(),
        acq_channel=StringType(),
    ),
    time_column="signup_date",
)
EVENTS = Feed(
    "events",
    struct_of(
        user_id=LongType(),
        event_time=TimestampNTZType(),
        channel=StringType(),
        event_type=StringType(),
        event_value=DoubleType(),
    ),
    time_column="event_time",
    value_column="event_value",
    has_load_date=True,
)
ORDERS = Feed(
    "orders",
    struct_of(
        user_id=LongType(), order_time=TimestampNTZType(), order_amount=DoubleType()
    ),
    time_column="order_time",
    value_column="order_amount",
    has_load_date=True,
)
CAMPAIGNS = Feed(
    "campaigns",
    struct_of(
        user_id=LongType(),
        campaign_time=TimestampNTZType(),
        promo_type=StringType(),
        treatment=IntegerType(),
    ),
    time_column="campaign_time",
    value_column="treatment",
    has_load_date=True,
)
LABELS = Feed(
    "labels",
    struct_of(user_id=LongType(), is_churn=IntegerType()),
    value_column="is_churn",
)
FEEDS = (USERS, EVENTS, ORDERS, CAMPAIGNS, LABELS)
ACTIVITY_FEEDS = (EVENTS, ORDERS, CAMPAIGNS)


def require_schema(df: DataFrame, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")

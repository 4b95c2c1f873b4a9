"""Column expressions for strict CSV parsing.

Spark's CSV reader applies one column order to all files and tolerates stray quotes and malformed
numbers. Deliveries require per-file headers and strict validation instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted string format for each data type.
_INTEGER = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _INTEGER + r"(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field without trimming whitespace; null if the result is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``; null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type.simpleString()]}\z")
    if isinstance(data_type, DoubleType):
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)

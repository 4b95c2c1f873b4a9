"""DataFrame reshaping helpers and size checks for collects and broadcasts."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 16 * 1024 * 1024


class TooLargeError(ValueError):
    """Raised when data that must stay small, such as a model or settings, exceeds its limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising rather than truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"expected at most {limit:,} {description}, found more")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it fits the row and byte limits, else leave it for a shuffle join."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_placeholder_rows(
    df: DataFrame, key_schema: str, groups: Iterable[Sequence]
) -> DataFrame:
    """Add a row of nulls for each group that a report must show even if it has no rows."""
    return union_all(
        [df, create_small_dataframe(df.sparkSession, groups, key_schema).coalesce(1)]
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``feature`` and a double ``value``."""
    structs = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS value)" for name in columns
    )
    return df.selectExpr(*keep, f"inline(array({structs}))")


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null join keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(lambda acc, name: acc.where(F.col(name).isNotNull()), columns, df)

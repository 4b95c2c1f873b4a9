"""Rolling aggregates over calendar days that avoid a single-partition window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAG_COL = "_lag"


def aggregate_trailing_days(
    daily_df: DataFrame, lookback_days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each ``day`` in the input together with the preceding ``lookback_days`` days."""
    return (
        daily_df.withColumn(
            _LAG_COL, F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("day", _LAG_COL).alias("day"))
        .agg(*aggregates, F.min(_LAG_COL).alias(_LAG_COL))
        .filter(F.col(_LAG_COL) == 0)
        .drop(_LAG_COL)
    )


def current_day_value(col_name: str) -> Column:
    """Return the column on current-day rows, else null. Use inside ``aggregate_trailing_days``."""
    return F.when(F.col(_LAG_COL) == 0, F.col(col_name))

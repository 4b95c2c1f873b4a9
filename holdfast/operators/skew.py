"""Data skew handling: detect hot keys and distribute their rows across tasks.

Sampling only affects partitioning. Every row is processed, and results do not depend on which rows
are sampled.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import materialize, get_parallelism
from holdfast.vocabulary import SEED

SALT_COL = "_salt"
MAX_SPLITS = 16_384
SAMPLES_PER_SPLIT = 32
COPIES_PER_TASK = 100_000


def get_num_splits(df: DataFrame) -> int:
    """Return the number of splits to divide work into: a few per task, for load balancing."""
    return min(4 * get_parallelism(df.sparkSession), MAX_SPLITS)


def sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Return a uniform sample whose expected size scales with parallelism, not data volume."""
    sample_size = SAMPLES_PER_SPLIT * get_num_splits(df)
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), SEED)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys estimated to exceed one split. Their number is bounded by the split count."""
    key_counts = Counter(
        row[0] for row in sample_for_partitioning(df.select(key)).collect()
    )
    return sorted(
        value
        for value in key_counts.keys() - {None}
        if key_counts[value] > SAMPLES_PER_SPLIT
    )


@dataclass(frozen=True)
class Salting:
    """Key salting for a skewed many-to-one join on ``join_keys``.

    Rows with a hot key are spread across all salts; only those keys' lookup rows are replicated.
    """

    key: str
    hot: list
    salts: int
    column: str = SALT_COL

    @classmethod
    def plan(cls, skewed_df: DataFrame, key: str) -> "Salting":
        return cls(key, find_hot_keys(skewed_df, key), get_num_splits(skewed_df))

    @property
    def join_keys(self) -> list[str]:
        return [self.key, self.column]

    def scatter(self, skewed_df: DataFrame) -> DataFrame:
        """Salt the skewed side by row content and partition ID, so even duplicates are spread."""
        needs_salt = F.col(self.key).isNull() | F.col(self.key).isin(self.hot)
        row_hash = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
        salt = F.when(
            needs_salt, F.pmod(row_hash, F.lit(self.salts)).cast("int")
        ).otherwise(0)
        return skewed_df.withColumn(self.column, salt)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        max_salt = F.when(F.col(self.key).isin(self.hot), self.salts - 1).otherwise(0)
        return lookup_df.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), max_salt))
        )


def skew_safe_left_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left-join a possibly skewed table to a lookup table with one row per key, using salting."""
    salting = Salting.plan(skewed_df, key)
    return (
        salting.scatter(skewed_df)
        .join(salting.replicate(lookup_df), salting.join_keys, "left")
        .drop(SALT_COL)
    )


def with_share(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Add each row's share of its key's total. Avoids a window, which runs each key in one task."""
    materialized_df = materialize(df)
    totals = materialized_df.groupBy(key).agg(F.sum(value_col).alias(output_col))
    return skew_safe_left_join(materialized_df, totals, key).withColumn(
        output_col, F.col(value_col) / F.col(output_col)
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0, splitting large counts across tasks."""
    last_index = F.col(count_col) - 1
    chunk_start = F.col("_first_copy")
    return (
        df.withColumn(
            "_first_copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(per_task)))
        )
        .repartition(get_parallelism(df.sparkSession), *df.columns, chunk_start)
        .withColumn(
            index_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + per_task - 1, last_index))
            ),
        )
        .drop("_first_copy")
    )

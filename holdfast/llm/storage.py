"""Intermediate tables in shared scratch storage, which survive executor loss.

Unlike checkpoints, they are columnar, so each step reads only the columns it needs.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import new_scratch_location, session_defaults

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are never read again once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A single row can be several megabytes, so check page sizes starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``location`` must not exist yet."""
    spark = df.sparkSession
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new table in shared scratch storage and read it back."""
    return write_table(df, new_scratch_location(df.sparkSession, label))


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory in shared scratch storage and delete it on exit."""
    location = new_scratch_location(spark, label)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames as temporary tables, deleted on exit."""
    step_counter = count()
    with working_folder(spark, label) as temp_dir:
        yield lambda df: write_table(df, f"{temp_dir}/step-{next(step_counter)}")

"""Spark session setup, shared storage, parallelism and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import holdfast

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(holdfast)

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000

# These settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "holdfast") -> SparkSession.Builder:
    """Return a SparkSession builder configured with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/holdfast/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage, allowing for scale-out except in local mode."""
    cores = spark.sparkContext.defaultParallelism
    if _is_single_machine(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_fit_parallelism(
    spark: SparkSession, rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the task count for an iterative fit, where task overhead recurs on every iteration.

    Each iteration runs as one wave of tasks on the available cores, unless that would exceed
    ``MAX_ROWS_PER_TASK``.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = ceil(rows / (cores * MAX_ROWS_PER_TASK))
    return max(2, min(cores * waves, rows // min_rows))


def repartition_users(users: DataFrame) -> DataFrame:
    """Repartition by ``user_id`` so that CPU-intensive work uses all cores, even on small data."""
    return users.repartition(get_parallelism(users.sparkSession), "user_id")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run different jobs concurrently and return their results in the order given."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"

"""Arrow/NumPy conversions and distributed aggregation of array statistics."""

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

Batches = Iterator[pa.RecordBatch]
Summary = TypeVar("Summary")

FAN_IN = 24
_PARTIAL_SCHEMA = StructType().add("total", BinaryType())


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a (rows, width) matrix; nulls become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Concatenate batches so that all but the last have at least ``min_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    partitions: int,
    fan_in: int = FAN_IN,
) -> np.ndarray | None:
    """Sum a fixed-size statistic over all record batches, or return None for empty input."""
    return reduce_batches(df, statistic, add, partitions, fan_in)


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    combine: Callable[[Summary, Summary], Summary],
    partitions: int,
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Tree-reduce the summaries of all record batches, or return None for empty input.

    Each of the DataFrame's ``partitions`` yields one partial result. These are merged on the
    executors, ``fan_in`` at a time, so the number per process does not grow with cluster size.
    """

    def merge_partials(partials: pa.RecordBatch | pa.Table) -> Summary:
        return reduce(
            combine, (pickle.loads(total.as_buffer()) for total in partials["total"])
        )

    def compute_partials(
        input_df: DataFrame, func: Callable[[pa.RecordBatch], Summary]
    ) -> DataFrame:
        def reduce_partition(batches: Batches) -> Batches:
            summaries = (func(batch) for batch in batches if batch.num_rows)
            if (first := next(summaries, None)) is not None:
                yield pa.record_batch(
                    {"total": [pickle.dumps(reduce(combine, summaries, first))]}
                )

        return input_df.mapInArrow(reduce_partition, _PARTIAL_SCHEMA)

    partials = compute_partials(df, summarize)
    while partitions > fan_in:
        partitions = ceil(partitions / fan_in)
        partials = compute_partials(partials.repartition(partitions), merge_partials)
    totals = partials.toArrow()
    return merge_partials(totals) if totals.num_rows else None

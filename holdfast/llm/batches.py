"""Helpers for running NumPy code over Arrow batches with a fixed target size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.operators.arrays import Batches
from holdfast.runtime import get_parallelism

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to array-likes."""
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to batches that hold about ``batch_bytes`` in their ``text`` column."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema_ddl,
    )


def rebatch_by_text_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Rebatch rows by ``text`` size in bytes. A text is never split, even if it is oversized."""
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], batch_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[int, Batches], Iterable[Columns]],
    schema_ddl: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Group by a non-null integer key and stream each group to ``func``, sorted by ``order_by``.

    Keys are assigned to partitions round-robin, so sequential shard ids spread evenly over tasks.
    """
    n_partitions = get_parallelism(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, F.pmod(key_col, F.lit(n_partitions)).cast("int")
    )

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, end in pairwise(find_run_offsets(keys)):
                yield int(keys[start]), batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    return map_partitions(
        partitioned_df.sortWithinPartitions(key_col, *order_by),
        process_partition,
        schema_ddl,
    )


def iter_rows(batches: Iterable[pa.RecordBatch], *column_names: str) -> Iterator[tuple]:
    """Yield the selected columns of each row as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in column_names))


def rows_to_columns(rows: Sequence[Sequence], *column_names: str) -> dict[str, list]:
    """Transpose rows into named columns. The inverse of ``iter_rows``."""
    return {
        name: [row[position] for row in rows]
        for position, name in enumerate(column_names)
    }


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array with no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``get_binary_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_byte_planes(values: np.ndarray) -> bytes:
    """Pack integers as byte planes. The high planes of small values are zero and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_byte_planes(packed: bytes | pa.Buffer, dtype: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(planes), axis=1).view(dtype).ravel()

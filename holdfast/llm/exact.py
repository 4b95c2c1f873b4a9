"""Exact text deduplication using a sharded cuckoo-filter index."""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.values import sum_or_zero
from holdfast.llm.batches import (
    Columns,
    rows_to_columns,
    map_groups,
    map_partitions,
    iter_rows,
    rebatch_by_text_size,
)
from holdfast.llm.cuckoo import CuckooFilter
from holdfast.llm.documents import (
    select_hashed_texts,
    select_documents_by_key,
    select_texts,
)
from holdfast.llm.storage import write_scratch_table, working_folder, write_table
from holdfast.operators.arrays import Batches
from holdfast.operators.frames import create_small_dataframe, union_all
from holdfast.operators.skew import skew_safe_left_join, repeat_rows

SHARD_BYTES = 8 << 20
# Per-entry memory overhead in a task, excluding the text.
ENTRY_BYTES = 400

_ENTRY_COLUMNS = ("text_sha256", "text", "keep_id", "group_size")
_ENTRY_SCHEMA = "text_sha256 string, text binary, keep_id long, group_size long"
_INDEX_SCHEMA = f"shard long, cuckoo_filter binary, {_ENTRY_SCHEMA}"


class _ShardOperation(IntEnum):
    """Operations that a row can apply to its shard, in processing order."""

    LOAD_FILTER = 0
    LOAD_ENTRY = 1
    INSERT = 2
    DELETE = 3


@dataclass(frozen=True)
class DigestIndex:
    """Index of the distinct texts seen so far, sharded by SHA-256 digest.

    Each shard stores a cuckoo filter of its digests and one entry per digest, including the text.
    A filter miss means the digest is new; a hit is verified against the stored digest and text. On
    overflow, the filter is rebuilt at twice the size from the shard's stored digests. The shard
    count doubles when shards exceed ``shard_bytes``. Each update writes a new version to a new
    location, so a failed job leaves the previous version intact.
    """

    rows: DataFrame
    shard_bytes: int = SHARD_BYTES

    @classmethod
    def empty(
        cls, spark: SparkSession, shard_bytes: int = SHARD_BYTES
    ) -> "DigestIndex":
        return cls(
            create_small_dataframe(spark, [], f"{_INDEX_SCHEMA}, shards long"),
            shard_bytes,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, shard_bytes: int = SHARD_BYTES
    ) -> "DigestIndex":
        return cls(spark.read.parquet(location), shard_bytes)

    def entries(self) -> DataFrame:
        """Return each indexed ``text`` with its digest, largest document id and row count."""
        entries_df = self.rows.filter(F.col("text_sha256").isNotNull()).select(
            *_ENTRY_COLUMNS
        )
        return entries_df.withColumn("text", F.col("text").cast("string"))

    def insert(self, docs: DataFrame, location: str) -> "DigestIndex":
        """Upsert documents, merging identical texts into one entry."""
        return self._changed(docs, _ShardOperation.INSERT, location)

    def delete(self, docs: DataFrame, location: str) -> "DigestIndex":
        """Remove the documents' texts from the index, so they count as new if reinserted.

        Texts that are not in the index are ignored.
        """
        return self._changed(docs, _ShardOperation.DELETE, location)

    def _changed(
        self, docs: DataFrame, operation: _ShardOperation, location: str
    ) -> "DigestIndex":
        texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
        total_size = sum_or_zero(F.octet_length("text").cast("long") + ENTRY_BYTES)
        n_bytes, prev_n_shards = (
            union_all([self.rows, texts]).agg(total_size, F.max("shards")).first()
        )
        n_shards = max(
            prev_n_shards or 1, 1 << (n_bytes // self.shard_bytes).bit_length()
        )

        is_entry = F.col("text_sha256").isNotNull()
        load_op = F.when(is_entry, _ShardOperation.LOAD_ENTRY.value).otherwise(
            _ShardOperation.LOAD_FILTER.value
        )
        state = self.rows.filter(is_entry | (F.col("shards") == n_shards)).withColumn(
            "step", load_op
        )
        changes = map_partitions(
            texts.withColumn("text_sha256", _digest()),
            _preaggregate_duplicates,
            _ENTRY_SCHEMA,
        )
        shard = F.when(is_entry, F.pmod(F.xxhash64("text_sha256"), F.lit(n_shards)))
        operations_df = union_all(
            [state, changes.withColumn("step", F.lit(operation.value))]
        )
        operations_df = operations_df.withColumn(
            "shard", F.coalesce(shard, "shard")
        ).drop("shards")
        index_df = map_groups(
            operations_df, "shard", _update_shard, _INDEX_SCHEMA, ["step"]
        )
        index_df = index_df.withColumn("shards", F.lit(n_shards).cast("long"))
        return DigestIndex(write_table(index_df, location), self.shard_bytes)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts and flag the row with the largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``text_hash``. Null text is treated as empty. Exactly one row per group is
    kept, even if that row is duplicated. A null id is kept only if all ids in its group are null.
    """
    spark = docs.sparkSession
    with working_folder(spark, "exact") as work_dir:
        groups = (
            DigestIndex.empty(spark)
            .insert(docs, f"{work_dir}/index")
            .entries()
            .drop("text")
        )
        members = (
            select_hashed_texts(docs).groupBy("doc_id", "text_hash", _digest()).count()
        )
        members = skew_safe_left_join(
            write_table(members, f"{work_dir}/members"), groups, "text_sha256"
        )
        flagged_df = repeat_rows(members, "count", "repeat").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND repeat = 0 AS kept",
            "text_sha256",
            "text_hash",
        )
        return write_scratch_table(flagged_df, "exact-duplicates")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``exact_duplicates`` flags as kept."""
    return select_documents_by_key(docs, exact_duplicates(docs).filter("kept"))


def _digest() -> Column:
    return F.sha2("text", 256).alias("text_sha256")


def _merge_entries(entry: tuple, other: tuple) -> tuple:
    """Merge two entries with the same digest, raising ``ValueError`` if their texts differ."""
    (digest, text, keep_id, size), (_, other_text, other_id, other_size) = entry, other
    if text != other_text:
        raise ValueError(
            f"two texts have the digest {digest}; the index may be damaged"
        )
    if keep_id is None or (other_id is not None and other_id > keep_id):
        keep_id = other_id
    return digest, text, keep_id, size + other_size


def _preaggregate_duplicates(batches: Batches) -> Iterator[Columns]:
    """Merge duplicates before the shuffle, buffering frequent texts to emit them once per task."""
    buffer = {}
    for batch in rebatch_by_text_size(batches):
        duplicate_digests = set()
        for digest, text, doc_id in iter_rows([batch], "text_sha256", "text", "doc_id"):
            entry = (digest, text, doc_id, 1)
            if digest in buffer:
                duplicate_digests.add(digest)
                entry = _merge_entries(buffer[digest], entry)
            buffer[digest] = entry
        yield rows_to_columns(
            [buffer.pop(digest) for digest in buffer.keys() - duplicate_digests],
            *_ENTRY_COLUMNS,
        )
    yield rows_to_columns(list(buffer.values()), *_ENTRY_COLUMNS)


def _update_shard(shard: int, batches: Batches) -> Iterator[Columns]:
    cuckoo, entries = None, {}
    for operation, filter_bytes, *entry in iter_rows(
        batches, "step", "cuckoo_filter", *_ENTRY_COLUMNS
    ):
        digest = entry[0]
        if operation == _ShardOperation.LOAD_FILTER:
            cuckoo = CuckooFilter(filter_bytes)
        elif operation == _ShardOperation.LOAD_ENTRY:
            entries[digest] = entry
        else:
            cuckoo = _apply_operation(
                operation, entry, cuckoo or CuckooFilter.of(entries), entries
            )
    rows = [
        (shard, (cuckoo or CuckooFilter.of(entries)).to_bytes(), None, None, None, None)
    ]
    rows += [(shard, None, *entry) for entry in entries.values()]
    yield rows_to_columns(rows, "shard", "cuckoo_filter", *_ENTRY_COLUMNS)


def _apply_operation(
    operation: int, entry: tuple, cuckoo: CuckooFilter, entries: dict
) -> CuckooFilter:
    """Upsert or delete an entry and return the filter, which is rebuilt on overflow."""
    digest = entry[0]
    existing_entry = entries.get(digest) if digest in cuckoo else None
    if existing_entry:
        entries[digest] = _merge_entries(existing_entry, entry)
        if operation == _ShardOperation.DELETE:
            cuckoo.remove(digest)
            del entries[digest]
    elif operation == _ShardOperation.INSERT:
        entries[digest] = entry
        if not cuckoo.add(digest):
            return CuckooFilter.of(entries, 2 * cuckoo.buckets)
    return cuckoo

"""Count the word n-grams in a corpus and join the counts back to each occurrence.

In SQL this would explode the n-grams, aggregate them into a count table and join the two. The plan
here is the same, but each Spark row holds a packed array of n-grams, since one row per n-gram would
take several times the size of the corpus:

1. Documents are materialized once as blocks of word hashes.
2. Each block explodes its n-grams, pre-aggregates their counts, and hash-partitions them.
   A frequent n-gram is therefore shuffled only once per block, which avoids partition skew.
3. Each partition sums the partial counts into its shard of the count table, joins that to the
   n-grams it received, and shuffles the totals back to the source blocks.

Text is tokenized on ASCII whitespace, and only A-Z are lowercased. N-grams are identified by
64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import sum_or_zero
from holdfast.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    rows_to_columns,
    map_groups,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    pack_byte_planes,
    iter_rows,
    find_run_offsets,
    unpack_byte_planes,
)
from holdfast.llm.documents import select_hashed_texts
from holdfast.llm.storage import Store
from holdfast.operators.arrays import Batches
from holdfast.operators.frames import union_all

WORDS_PER_PARTITION = 1 << 20

_BLOCKS = (
    "doc_ids array<long>, text_hashes array<long>, lengths array<long>, n_words long,"
    " vocabulary binary, codes binary"
)
_EXPLODED = "part int, block long, keys binary, occurrences binary"
_JOINED = "part int, block long, counts binary"


class NGrams(NamedTuple):
    """N-gram spec. With ``short_texts``, a text under ``width`` words counts as one n-gram."""

    width: int
    short_texts: bool = False


class Occurrences(NamedTuple):
    """A block's n-gram occurrences in text order, joined to their counts."""

    ends: np.ndarray  # Index of the n-gram's last word in the block
    keys: np.ndarray
    in_corpus: np.ndarray
    in_document: np.ndarray
    is_first: np.ndarray  # True for the n-gram's first occurrence in its document


@dataclass(frozen=True)
class Block:
    """A batch of documents with their word hashes concatenated into one array."""

    number: int
    doc_ids: pa.Array
    text_hashes: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_idx: int) -> "Block":
        vocabulary = np.frombuffer(batch["vocabulary"][row_idx].as_py(), np.uint64)
        return cls(
            batch["block"][row_idx].as_py(),
            batch["doc_ids"][row_idx].values,
            batch["text_hashes"][row_idx].values,
            batch["lengths"][row_idx].values.to_numpy(),
            vocabulary[
                unpack_byte_planes(batch["codes"][row_idx].as_buffer(), np.int32)
            ],
        )

    @cached_property
    def documents(self) -> np.ndarray:
        """The block-local document index of each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its document."""
        return (
            np.arange(len(self.words))
            - lengths_to_offsets(self.lengths)[self.documents]
        )

    def explode(self, grams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the end index and hash of each n-gram."""
        keys = np.zeros_like(self.words)
        has_previous = self.positions > 0
        for _ in range(grams.width):
            keys = mix64(np.roll(keys, 1) * has_previous + self.words)
        is_complete = self.positions >= grams.width - 1
        if grams.short_texts:
            is_complete |= self.positions == self.lengths[self.documents] - 1
        return np.flatnonzero(is_complete), keys[is_complete]


@dataclass(frozen=True)
class Corpus:
    """Materialized document blocks and their total word count."""

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame, store: Store) -> "Corpus":
        blocks = map_texts(select_hashed_texts(docs), _to_block, _BLOCKS)
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        return cls(blocks, blocks.agg(sum_or_zero("n_words")).first()[0])

    def join_counts(
        self,
        ngram_specs: Sequence[NGrams],
        summarize: Callable[[Block, Iterator[Occurrences]], Columns],
        columns: str,
        store: Store,
        reference: "Corpus | None" = None,
    ) -> DataFrame:
        """Join the n-gram counts for each spec to each block and apply ``summarize``.

        Counts come from ``reference``, which defaults to this corpus. Specs are processed
        sequentially so that only one spec's shuffle data is on disk at a time.
        """
        n_words = self.n_words + (reference.n_words if reference else 0)
        parts = max(1, ceil(n_words / WORDS_PER_PARTITION))
        schema = ddl_to_arrow_schema(columns)

        def count_ngrams(grams: NGrams) -> DataFrame:
            exploded_dfs = [
                self._exploded(grams, parts, adds=reference is None, asks=True)
            ]
            if reference:
                exploded_dfs.append(
                    reference._exploded(grams, parts, adds=True, asks=False)
                )
            return store(
                map_groups(union_all(exploded_dfs), "part", _count_and_join, _JOINED)
            )

        def summarize_block(blocks: pa.Table, counts: pa.Table) -> pa.Table:
            block = Block.read(blocks, 0)
            occurrences = (
                _build_occurrences(
                    block, grams, parts, counts.filter(pc.equal(counts["kind"], i))
                )
                for i, grams in enumerate(ngram_specs)
            )
            return pa.Table.from_pydict(summarize(block, occurrences), schema)

        counts = union_all(
            count_ngrams(grams).withColumn("kind", F.lit(i))
            for i, grams in enumerate(ngram_specs)
        )
        cogrouped = self.blocks.groupBy("block").cogroup(counts.groupBy("block"))
        return cogrouped.applyInArrow(summarize_block, columns)

    def _exploded(self, grams: NGrams, parts: int, adds: bool, asks: bool) -> DataFrame:
        exploded_df = map_partitions(
            self.blocks, partial(_explode_ngrams, grams, parts), _EXPLODED
        )
        return exploded_df.withColumns({"adds": F.lit(adds), "asks": F.lit(asks)})


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_block(batch: pa.RecordBatch) -> Columns:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "text_hashes": [batch["text_hash"].to_numpy()],
        "lengths": [lengths],
        "n_words": [lengths.sum()],
        "vocabulary": [
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).tobytes()
        ],
        "codes": [pack_byte_planes(encoded.indices.to_numpy()[is_word])],
    }


def _order_by_partition(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``keys`` by partition, and the sorted partition IDs."""
    part = (keys % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _explode_ngrams(grams: NGrams, parts: int, batches: Batches) -> Iterator[Columns]:
    for block in (
        Block.read(batch, i) for batch in batches for i in range(batch.num_rows)
    ):
        codes, keys = pd.factorize(block.explode(grams)[1])
        order, part = _order_by_partition(keys, parts)
        keys, counts = keys[order], np.bincount(codes).astype(np.int32)[order]
        rows = [
            (
                part[start],
                block.number,
                keys[start:end].tobytes(),
                pack_byte_planes(counts[start:end]),
            )
            for start, end in pairwise(find_run_offsets(part))
        ]
        yield rows_to_columns(rows, "part", "block", "keys", "occurrences")


def _count_and_join(part: int, batches: Batches) -> Iterator[Columns]:
    block_ids, keys, packed_counts, count_flags, lookup_flags = zip(
        *iter_rows(batches, "block", "keys", "occurrences", "adds", "asks")
    )
    partial_counts = [
        unpack_byte_planes(packed, np.int32) * flag
        for packed, flag in zip(packed_counts, count_flags)
    ]
    codes, _ = pd.factorize(np.frombuffer(b"".join(keys), np.uint64))
    count_table = np.bincount(codes, np.concatenate(partial_counts)).astype(np.int64)
    spans = pairwise(lengths_to_offsets([len(values) for values in partial_counts]))
    rows = [
        (part, block_id, pack_byte_planes(count_table[codes[start:end]]))
        for block_id, needs_lookup, (start, end) in zip(block_ids, lookup_flags, spans)
        if needs_lookup
    ]
    yield rows_to_columns(rows, "part", "block", "counts")


def _build_occurrences(
    block: Block, grams: NGrams, parts: int, joined_counts: pa.Table
) -> Occurrences:
    ends, keys = block.explode(grams)
    codes, unique_keys = pd.factorize(keys)
    counts = np.zeros(len(unique_keys), np.int64)
    if len(unique_keys):
        packed = sorted(iter_rows(joined_counts.to_batches(), "part", "counts"))
        order, _ = _order_by_partition(unique_keys, parts)
        counts[order] = np.concatenate(
            [unpack_byte_planes(values, np.int64) for _, values in packed]
        )
    doc_ngram_codes, _ = pd.factorize(block.documents[ends] * len(unique_keys) + codes)
    is_first = np.diff(np.maximum.accumulate(doc_ngram_codes), prepend=-1) > 0
    return Occurrences(
        ends,
        keys,
        counts[codes],
        np.bincount(doc_ngram_codes)[doc_ngram_codes],
        is_first,
    )

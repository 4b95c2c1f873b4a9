"""Hash-based deduplication of lines, paragraphs and sentences across a corpus."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, rows_to_columns, map_texts, iter_rows
from holdfast.llm.documents import (
    SENTENCE_PATTERN,
    document_key,
    select_hashed_texts,
    sanitize_text,
)


class DedupUnit(NamedTuple):
    """A unit of deduplication: a ``pattern`` match of at least ``min_chars`` after normalisation.

    Shorter matches, such as headings and closing braces, repeat naturally and are kept. With
    ``in_context``, a run of them is removed if it repeats together with an adjacent long unit.
    """

    pattern: re.Pattern
    min_chars: int
    in_context: bool = False


# Each unit includes its trailing whitespace, so removing it leaves no gap.
PARAGRAPHS = DedupUnit(re.compile(r"(?:[^\S\n]*+\S[^\n]*+\n?)++\s*+|\s++"), 20)
LINES = DedupUnit(re.compile(r"[^\n]++\n?"), 20)
SENTENCES = DedupUnit(
    re.compile(SENTENCE_PATTERN.pattern + r"[^\S\n]*+"), 30, in_context=True
)

_ORDER_COLUMNS = ("rank", "doc_id", "text_hash")
_OCCURRENCES_SCHEMA = "rank double, doc_id long, text_hash long, digest binary, start int, end int, is_beaten boolean"
_CLEANED_SCHEMA = (
    "doc_id long, text string, removed array<struct<start: int, end: int>>,"
    " n_removed int, removed_chars long"
)


def remove_duplicate_spans(
    docs: DataFrame,
    units: Sequence[DedupUnit] = (LINES, SENTENCES),
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate units across the corpus, keeping the first occurrence of each.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace. By default
    sentences are hashed as well as lines, to catch passages pasted into the middle of a line.
    Occurrences are sorted ascending by ``rank`` (a numeric expression over the columns of
    ``docs``), then ``doc_id``, both with nulls last, and then by offset in the text.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed`` spans as
    character offsets in the original text (0-based, end-exclusive, merged if adjacent or
    overlapping), ``n_removed`` and ``removed_chars``. Null text becomes an empty string. Rows with
    the same id and text are treated as one document and get the same result.
    """
    ranked_df = docs.select(
        (F.lit(0) if rank is None else rank).cast("double").alias("rank"),
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    occurrences_df = map_texts(
        ranked_df, partial(_hash_units, units), _OCCURRENCES_SCHEMA
    )

    # Salt the duplicates already found within a batch to avoid skew. They need no further ranking,
    # so a hot digest's unsalted window partition gets at most one row per batch.
    salt = F.when(F.col("is_beaten"), F.xxhash64("doc_id", "text_hash", "start"))
    sort_keys = [*map(F.asc_nulls_last, _ORDER_COLUMNS), "start"]
    digest_window = Window.partitionBy("digest", salt).orderBy(*sort_keys)
    join_key = document_key(F.col("text_hash")).alias("key")
    duplicates_df = (
        occurrences_df.withColumn("place", F.rank().over(digest_window))
        .filter("is_beaten OR place > 1")
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans"))
    )
    joined_df = (
        select_hashed_texts(docs)
        .select("doc_id", "text", join_key)
        .join(duplicates_df, "key", "left")
    )
    return map_texts(joined_df.drop("key"), _remove_spans, _CLEANED_SCHEMA)


def _stretches(text: str, unit: DedupUnit) -> Iterator[tuple[bool, bytes, int, int]]:
    """Yield ``(is_long, normalized, start, end)`` for each long unit or run of short units."""
    short_run, start, end = [], 0, 0
    for match in unit.pattern.finditer(text):
        normalized = " ".join(
            unicodedata.normalize("NFKC", match[0]).casefold().split()
        )
        if normalized and len(normalized) >= unit.min_chars:
            if short_run:
                yield False, " ".join(short_run).encode(), start, end
                short_run = []
            yield True, normalized.encode(), *match.span()
        elif normalized and unit.in_context:
            start = start if short_run else match.start()
            end = match.end()
            short_run.append(normalized)
    if short_run:
        yield False, " ".join(short_run).encode(), start, end


def _iter_unit_digests(
    text: str, units: Sequence[DedupUnit]
) -> Iterator[tuple[bytes, int, int]]:
    for unit_index, unit in enumerate(units):
        segments = list(_stretches(text, unit))
        for index, (is_long, normalized, start, end) in enumerate(segments):
            if is_long:
                yield xxhash.xxh3_128_digest(normalized, unit_index), start, end
                continue
            # Normalised text contains no newlines, so a pair cannot be mistaken for a single unit.
            for first, second in pairwise(segments[max(index - 1, 0) : index + 2]):
                yield xxhash.xxh3_128_digest(
                    first[1] + b"\n" + second[1], unit_index
                ), start, end


def _hash_units(units: Sequence[DedupUnit], batch: pa.RecordBatch) -> Columns:
    batch = batch.sort_by([(name, "ascending") for name in _ORDER_COLUMNS])
    rows = []
    seen_doc_keys = set()
    seen_digests = set()
    for row_index, (*doc_key, text) in enumerate(
        iter_rows([batch], "doc_id", "text_hash", "text")
    ):
        if tuple(doc_key) in seen_doc_keys:
            continue
        seen_doc_keys.add(tuple(doc_key))
        for digest, start, end in _iter_unit_digests(text, units):
            rows.append((row_index, digest, start, end, digest in seen_digests))
            seen_digests.add(digest)
    columns = rows_to_columns(rows, "row", "digest", "start", "end", "is_beaten")
    row_indices = pa.array(columns.pop("row"), pa.int64())
    return columns | {name: batch[name].take(row_indices) for name in _ORDER_COLUMNS}


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    rows = []
    for doc_id, text, spans in iter_rows([batch], "doc_id", "text", "spans"):
        merged = []
        for start, end in spans or ():
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        bounds = [0, *(offset for span in merged for offset in span), len(text)]
        cleaned_text = "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        rows.append(
            (doc_id, cleaned_text, merged, len(merged), len(text) - len(cleaned_text))
        )
    return rows_to_columns(
        rows, "doc_id", "text", "removed", "n_removed", "removed_chars"
    )

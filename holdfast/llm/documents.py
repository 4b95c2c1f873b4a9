"""Helpers for the document schema that the operators expect: ``doc_id`` and ``text``.

Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored
and may have any name. Ids may be null or duplicated, so results are joined back to their rows on a
composite key of the id and the text hash.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sentence ends at the end of a line, or at whitespace after terminal punctuation.
SENTENCE_PATTERN = re.compile(r"(?=\S)[^.!?\n]*+(?:[.!?]++(?=\S)[^.!?\n]*+)*+[.!?]*+")


def sanitize_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the sanitized, non-null ``text`` and its ``text_hash``."""
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def document_key(text_hash: Column) -> Column:
    """Build a null-safe composite join key from the document id and text hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and ``text_hash`` pair in ``keys_df``.

    Rows with the same key are deduplicated using the other columns as a tiebreaker.
    """
    key_col = make_unique_column_name(docs, "key")
    rank_col = make_unique_column_name(docs, "place")
    tiebreaker_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*tiebreaker_cols))
    )
    return (
        docs.withColumn(key_col, document_key(F.xxhash64(sanitize_text())))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(
            keys_df.select(document_key(F.col("text_hash")).alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )

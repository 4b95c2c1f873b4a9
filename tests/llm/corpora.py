"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key place rank count size copies shard block score kept keep_id text_hash text_sha256 step"
    " component_id n_shingles weight toxic seed sample host path rule shape template a.b"
).split()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts with sequential IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA).repartition(
        3
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS])


LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "One", "b"),
    (5, "the same row comes twice, word for word", "b"),
    (5, "the same row comes twice, word for word", "b"),
    (6, "this id has two different texts", "b"),
    (6, "and here is the other one of them", None),
    (None, "a row that has no id at all", "c"),
    (None, None, None),
    (-7, "Ünïcödé ▁ 漢字 🙂\x00\r\n  two\u00a0blanks <|endoftext|> ", "é"),
    (1 << 62, LONG_TEXT, "c"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(
            spark, EDGE_CASE_ROWS, f"{DOCUMENT_SCHEMA}, source string"
        )
    )


def get_sorted_ids(rows: DataFrame | list) -> list:
    """Return sorted IDs, nulls last, from a DataFrame's ``doc_id`` or each row's first field."""
    rows = rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )

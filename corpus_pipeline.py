"""Pipeline that turns raw documents into a cleaned, mixed and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last return rows unmodified and preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.exact import drop_exact_duplicates
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.lattice import PieceModel
from holdfast.llm.mixing import mix_sources
from holdfast.llm.pieces import sample_segmentations
from holdfast.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    tokenizer_file,
    toxicity_model,
)
from holdfast.llm.storage import write_scratch_table
from holdfast.llm.toxicity import drop_toxic
from holdfast.sources.raw import RawData


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null text is treated as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, including null and empty text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, ... for up to three epochs. Drop rows with no words."""
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two SentencePiece encodings per row (one if empty), identical for repeated rows."""
    return sample_segmentations(docs, PieceModel.load(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    docs = RawData(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

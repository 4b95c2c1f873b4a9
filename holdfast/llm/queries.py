"""Queries that run each operator with production settings on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.backoff import backoff_scores
from holdfast.llm.exact import exact_duplicates
from holdfast.llm.jaccard import jaccard_join
from holdfast.llm.lattice import PieceModel
from holdfast.llm.mixing import plan_mix
from holdfast.llm.pieces import sample_segmentations
from holdfast.llm.repeats import remove_duplicate_spans
from holdfast.llm.search import quantize, top_inner_products
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from holdfast.llm.urls import Rule, filter_urls
from holdfast.runtime import new_scratch_location
from holdfast.sources.raw import RawData

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on ``labels``, excluding the holdout set."""
    labels = RawData(spark, sf_dir).table("labels")
    return train_toxicity(_read_documents(spark, sf_dir), labels.filter(~is_held_out()))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's group and link count at Jaccard >= 0.9 on 3-word shingles."""
    return jaccard_join(_read_documents(spark, sf_dir), width=3, threshold=0.9).drop(
        "text_hash"
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and sentences, returning each document's text and removed spans."""
    return remove_duplicate_spans(_read_documents(spark, sf_dir))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, each with a round-trip check."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    return sample_segmentations(_read_documents(spark, sf_dir), model)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member to keep."""
    return exact_duplicates(_read_documents(spark, sf_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scores = score_toxicity(
        _read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    held_out = is_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "offending")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each id divisible by 20."""
    vectors = quantize(RawData(spark, sf_dir).table("embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model of all other documents (leave-one-out)."""
    return backoff_scores(_read_documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to the URL templates they label."""
    return filter_urls(RawData(spark, sf_dir).table("pages"), URL_RULES)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    location = new_scratch_location(spark, "token-files")
    write_token_files(
        _read_documents(spark, sf_dir), tokenizer_file(BYTE_TOKENIZER), location, END_ID
    )
    contents = read_token_files(spark, location, packed=True)
    return contents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    return plan_mix(
        _read_documents(spark, sf_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RawData(spark, sf_dir).table("documents")

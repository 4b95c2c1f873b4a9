"""Document scoring with a stupid-backoff n-gram model (Brants et al., EMNLP 2007)."""

from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns
from holdfast.llm.ngrams import Block, Corpus, NGrams, Occurrences
from holdfast.llm.storage import write_scratch_table, working_tables

_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, matches array<long>"


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    training: DataFrame | None = None,
) -> DataFrame:
    """Score how well the n-gram counts of a corpus predict each document.

    A word's score is the count of the longest known n-gram that ends with it, divided by the count
    of that n-gram without its last word, times ``backoff`` for each context word dropped. For a
    unigram the denominator is the total word count, and an out-of-vocabulary word backs off once
    more, to a count of 1. The shorter context at the start of a text incurs no penalty.

    Counts come from every row of ``training``. If it is omitted, scoring is leave-one-out over
    ``docs``: a row's own counts are excluded, but duplicate texts and rows still contribute.

    Returns one row per input row, including null ids: ``doc_id``, ``n_words``, ``log_score`` (the
    sum of natural log scores), ``matches`` (word counts by longest matched n-gram length, from 0
    to ``order``) and ``perplexity``. A text with no words scores 0 and has null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    with working_tables(docs.sparkSession, "backoff") as store:
        corpus = Corpus.of(docs, store)
        train_corpus = None if training is None else Corpus.of(training, store)
        score_fn = partial(
            _score_block,
            order,
            backoff,
            (train_corpus or corpus).n_words,
            train_corpus is None,
        )
        ngram_specs = [NGrams(n) for n in range(1, order + 1)]
        scores = write_scratch_table(
            corpus.join_counts(
                ngram_specs, score_fn, _SCORES_SCHEMA, store, train_corpus
            ),
            "backoff-scores",
        )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _score_block(
    order: int,
    backoff: float,
    n_words: int,
    leave_out_own: bool,
    block: Block,
    joined: Iterator[Occurrences],
) -> Columns:
    context_counts = np.maximum(
        n_words - leave_out_own * block.lengths[block.documents], 1
    )
    ratio = 1 / context_counts
    matched_order = np.zeros(len(context_counts), np.int64)
    for n, ngrams in enumerate(joined, 1):
        counts = np.zeros(len(context_counts), np.int64)
        counts[ngrams.ends] = ngrams.in_corpus - leave_out_own * ngrams.in_document
        is_known = counts > 0
        ratio[is_known], matched_order[is_known] = (
            counts[is_known] / np.maximum(context_counts, counts)[is_known],
            n,
        )
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(block.positions + 1, order) - matched_order
    n_docs = len(block.lengths)
    matches = np.bincount(
        block.documents * (order + 1) + matched_order, minlength=n_docs * (order + 1)
    )
    return {
        "doc_id": block.doc_ids,
        "n_words": block.lengths,
        "log_score": np.bincount(
            block.documents, np.log(ratio) + backoff_steps * log(backoff), n_docs
        ),
        "matches": list(matches.reshape(n_docs, order + 1)),
    }

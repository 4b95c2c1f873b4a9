"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

from collections import Counter
from math import log

import pytest

from holdfast.llm import ngrams
from holdfast.llm.backoff import backoff_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_sorted_ids, generate_text

TEXTS = [generate_text(seed, seed % 40, vocabulary=12 + seed) for seed in range(90)]


def log_score(text: str, corpus: list[str], order: int) -> float:
    counts = Counter()
    for words in (tuple(doc.split()) for doc in corpus):
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))
        counts[()] += len(words)

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tuple(text.split())
    return sum(
        log(score(words[max(0, i + 1 - order) : i + 1])) for i in range(len(words))
    )


def scores(*args, **kwargs) -> list[float]:
    scores_df = backoff_scores(*args, **kwargs).sort("doc_id")
    return [row.log_score for row in scores_df.collect()]


def test_leave_one_out_scores_match_reference_across_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ngrams, "WORDS_PER_PARTITION", 5)
    expected = [
        log_score(text, TEXTS[:i] + TEXTS[i + 1 :], 4) for i, text in enumerate(TEXTS)
    ]
    assert scores(documents(spark, TEXTS), order=4) == pytest.approx(expected)


def test_uses_only_training_corpus_counts_when_provided(spark):
    expected = [log_score(text, TEXTS[30:], 3) for text in TEXTS[:40]]
    actual = scores(documents(spark, TEXTS[:40]), training=documents(spark, TEXTS[30:]))
    assert actual == pytest.approx(expected)


def test_matches_hand_computed_example(spark):
    training_df = documents(spark, ["a b c", "A b d"])
    [row] = backoff_scores(
        documents(spark, ["a b c a z"]), training=training_df
    ).collect()
    expected = [2 / 6, 2 / 2, 1 / 2, 0.4**2 * 2 / 6, 0.4**3 / 6]
    assert row.log_score == pytest.approx(sum(map(log, expected)))
    assert (row.n_words, row.matches) == (5, [1, 2, 1, 1])


def test_handles_edge_cases_and_empty_input(odd, nothing):
    rows = backoff_scores(odd).collect()
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    assert {(row.log_score, row.perplexity) for row in rows if not row.n_words} == {
        (0.0, None)
    }
    assert all(row.perplexity >= 1 for row in rows if row.n_words)
    assert backoff_scores(nothing).isEmpty()

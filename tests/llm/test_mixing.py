"""Tests for source mixing targets and pivotal rounding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from holdfast.llm.mixing import mix_sources, pivotal_rounding, plan_mix
from holdfast.operators.frames import create_small_dataframe
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, get_sorted_ids


def create_corpus(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, f"{DOCUMENT_SCHEMA}, source string"
    )


def get_mix_targets(*args, **kwargs) -> dict:
    return {row.source: row.target for row in plan_mix(*args, **kwargs).collect()}


def test_pivotal_rounding_preserves_total_and_expected_values():
    sizes = np.array([50, 20, 7, 7, 3, 1, 0])
    probabilities = np.array([0.3, 0.9, 0.5, 0, 1, 0.2, 0])
    outcomes = []
    for random_draws in np.random.default_rng(0).random((20_000, 7)):
        amounts, pivot = pivotal_rounding(
            sizes.tolist(), (sizes * probabilities).tolist(), random_draws
        )
        assert all(amounts[i] in (0, sizes[i]) for i in range(7) if i != pivot)
        outcomes.append(amounts)
    np.testing.assert_allclose(np.sum(outcomes, axis=1), sizes @ probabilities)
    np.testing.assert_allclose(
        np.mean(outcomes, axis=0), sizes * probabilities, rtol=0.05
    )


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order the weights are Z 1, a 2, b 3, é 1 and null 2. Source b is capped first, then a.
    docs = create_corpus(
        spark, {"b": [10], "a": [90], None: [300], "é": [200], "Z": [400]}
    )
    expected = {"b": 30, "a": 270, "Z": 175, "é": 175, None: 350}
    assert get_mix_targets(docs, (1, 2, 3)) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = create_corpus(spark, {"a": [10], None: [20], "left out": [900]})
    targets = get_mix_targets(docs, {"a": 0.5, None: 0.25}, max_epochs=2)
    assert targets == {"a": 20, None: 40, "left out": 0}


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"hot": 900, "b": 300, "c": 500, "d": 3}
    sizes = {
        name: [rng.randrange(60) for _ in range(count)]
        for name, count in counts.items()
    }
    docs = create_corpus(spark, sizes)
    rows = sorted(plan_mix(docs, (1, 2, 3), fan_in=8).collect())
    assert rows == sorted(plan_mix(docs.repartition(5), (1, 2, 3), fan_in=8).collect())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for source_rows in rows_by_source.values():
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 30


def test_edge_case_rows_are_replicated_as_planned(odd, nothing):
    plan = plan_mix(odd, (1, 2, 3)).collect()
    mixed_df = mix_sources(odd, (1, 2, 3))
    assert get_sorted_ids(plan) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(0 <= row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert mixed_df.columns == odd.columns
    assert Counter(get_sorted_ids(mixed_df)) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert mix_sources(nothing, (1, 2, 3)).isEmpty()

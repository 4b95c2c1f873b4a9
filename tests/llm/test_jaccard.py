"""Tests for the Jaccard join, inverted index and connected components against brute force."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard
from holdfast.llm.batches import ddl_to_arrow_schema
from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex, merge_skip
from holdfast.llm.jaccard import drop_near_duplicates, jaccard_join, near_duplicates
from holdfast.operators.frames import create_small_dataframe
from holdfast.runtime import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_sorted_ids, generate_text


def brute_force_jaccard_components(texts, width, threshold):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    sets = [extract_shingles(text) for text in texts]
    component_ids, link_counts = list(range(len(sets))), Counter()
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            link_counts.update([a, b])
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(sets[i]), component_ids[i], link_counts[i]) for i in range(len(sets))
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(40)}"]
    return " ".join(words)


@given(st.lists(st.sets(st.integers(0, 30), min_size=1), max_size=9), st.integers(1, 9))
@settings(database=None, deadline=None)
def test_merge_skip_finds_all_values_meeting_threshold(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert list(merge_skip([sorted(values) for values in sets], threshold)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_inverted_index_overlap_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    membership = rng.random((rng.integers(2, 90), 60)) < rng.random(60) ** (
        seed % 3 + 0.2
    )
    index = InvertedIndex([np.flatnonzero(row) for row in membership])
    for query in rng.random((20, 60)) < 0.7:
        overlaps = (membership & query).sum(axis=1)
        min_overlaps = np.maximum(1, overlaps + rng.integers(-2, 3, len(membership)))
        actual = index.search(np.append(np.flatnonzero(query), 99), min_overlaps)
        assert actual.tolist() == np.flatnonzero(overlaps >= min_overlaps).tolist()


@pytest.mark.parametrize(
    ("width", "threshold", "shard"), [(3, 0.9, 9_000), (5, 0.8, 1 << 18), (1, 0.5, 900)]
)
def test_link_counts_and_components_match_brute_force(spark, width, threshold, shard):
    rng = random.Random(width)
    texts = [
        apply_random_edits(rng, generate_text(0, 120), rng.randrange(4))
        for _ in range(120)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(10, 50)
    ]
    texts += [generate_text(seed, seed % 9, vocabulary=4) for seed in range(60)]
    texts += [None, "", "ONE two", "one\tTWO\n", "É", "é", generate_text(7, 300)]
    rng.shuffle(texts)
    df = jaccard_join(documents(spark, texts), width, threshold, shard).drop(
        "text_hash"
    )
    assert sorted(map(tuple, df.collect())) == brute_force_jaccard_components(
        texts, width, threshold
    )


@pytest.mark.parametrize(
    ("width", "threshold", "shard"), [(3, 0.9, 2_500), (5, 0.8, 900)]
)
def test_near_duplicate_components_match_brute_force(spark, width, threshold, shard):
    rng = random.Random(width)
    bases = [generate_text(0, 120)]
    for _ in range(24):
        bases.append(apply_random_edits(rng, bases[-1], 1))
    # Dense clusters connected only by a sparse chain, plus randomly edited variants.
    texts = bases + [f"{base} end{n}" for base in bases[::4] for n in range(25)]
    texts += [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(1, 6))
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        generate_text(7, 300),
        generate_text(7, 300),
        generate_text(8, 90),
        generate_text(8, 90) + " more",
    ]
    rng.shuffle(texts)
    df = near_duplicates(documents(spark, texts), width, threshold, shard).drop(
        "text_hash"
    )
    expected = [
        row[:3] for row in brute_force_jaccard_components(texts, width, threshold)
    ]
    assert sorted(map(tuple, df.collect())) == expected


def test_single_link_merges_large_clusters_and_one_cluster_scales_linearly(
    spark, monkeypatch
):
    words = [f"w{n}" for n in range(112)]
    original_search = jaccard._search
    calls = []
    bases = [" ".join(words[:100]), " ".join(words[11:111])]
    texts = bases + [f"{bases[n % 2]} a{n} b{n}" for n in range(600)]

    def search_spy(shards_df, routes_df, similarity):
        calls.append((shards_df.count(), routes_df.count()))
        return original_search(shards_df, routes_df, similarity)

    df = near_duplicates(documents(spark, texts), width=1, shard_shingles=3_500)
    assert {row.component_id for row in df.collect()} == {0}

    monkeypatch.setattr(jaccard, "_search", search_spy)
    df = near_duplicates(documents(spark, texts[::2]), width=1, shard_shingles=3_500)
    assert {row.component_id for row in df.collect()} == {0}
    assert calls and all(
        n_shards > 30 and n_routes < n_shards for n_shards, n_routes in calls
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(3, 10).split()
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[2:])]
    df = jaccard_join(documents(spark, texts), width=1, threshold=0.9).sort("doc_id")
    assert [row.component_id for row in df.collect()] == [0, 0, 2]


@pytest.mark.parametrize("n_own", [1, 2, 4])
def test_shard_search_keeps_star_graph_connected_for_any_input_order(spark, n_own):
    hub = set(range(10))
    sets = {9: hub, 1: hub - {0, 1}, 2: hub - {2, 3}, 3: hub - {4, 5}}
    rows = [
        (str(n), n, 1, len(s), np.array(sorted(s)).tobytes()) for n, s in sets.items()
    ]
    fields = "set_digest: string, class_id: long, copies: long, n_shingles: long, shared: binary"
    schema = ddl_to_arrow_schema(f"classes array<struct<{fields}>>")
    for permutation in permutations(rows):
        shards = [
            shard for shard in (permutation[:n_own], permutation[n_own:]) if shard
        ]
        batches = [
            pa.record_batch([shards[n:]], schema=schema) for n in range(len(shards))
        ]
        edges = [
            set(edge)
            for batch in batches
            for links in jaccard._search_shard(Fraction(4, 5), 0, [batch])
            for edge in zip(links["class_id"], links["linked_to"])
        ]
        reachable = {9}
        for _ in sets:
            reachable = reachable.union(*(edge for edge in edges if edge & reachable))
        assert reachable == set(sets)


def test_long_chain_converges_to_one_component_in_few_iterations(spark):
    nodes = random.Random(0).sample(range(300), 300)
    checkpoints = []

    def checkpoint(step_df):
        checkpoints.append(materialize(step_df))
        return checkpoints[-1]

    df = connected_components(
        create_small_dataframe(spark, zip(nodes, nodes[1:]), "a long, b long"),
        checkpoint,
    )
    assert sorted(map(tuple, df.collect())) == [(node, 0) for node in range(1, 300)]
    assert len(checkpoints) < 40


def test_jaccard_join_handles_edge_cases(odd):
    rows = jaccard_join(odd).collect()
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(row.component_id == row.doc_id for row in rows)
    assert [row.doc_id for row in rows if row.n_links] == [5, 5]
    assert {row.n_shingles for row in rows if row.doc_id in (1, 2, 3)} == {0}


def test_deduplication_keeps_one_row_per_component_and_handles_empty_input(
    spark, nothing
):
    texts = [
        generate_text(1, 90),
        generate_text(2, 90) + " more",
        generate_text(2, 90),
        None,
        None,
    ]
    assert get_sorted_ids(drop_near_duplicates(documents(spark, texts))) == [0, 1, 3, 4]
    assert drop_near_duplicates(nothing).isEmpty()

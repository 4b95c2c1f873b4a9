"""Tests for the cuckoo filter, the digest index and exact deduplication."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from holdfast.llm import sql
from holdfast.llm.cuckoo import MIN_BUCKETS, SLOTS_PER_BUCKET, CuckooFilter
from holdfast.llm.exact import DigestIndex, drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import documents, get_sorted_ids
from tests.support.compare import assert_same_rows, run_sql

DIGESTS = [sha256(str(i).encode()).hexdigest() for i in range(30_000)]


def live(index: DigestIndex) -> dict:
    return {
        row.text: (row.keep_id, row.group_size) for row in index.entries().collect()
    }


def collect_cuckoo_filters(index: DigestIndex) -> list[CuckooFilter]:
    return [
        CuckooFilter(row[0])
        for row in index.rows.select("cuckoo_filter").dropna().collect()
    ]


def test_filter_removes_digests_without_false_negatives():
    cuckoo = CuckooFilter(CuckooFilter.of(DIGESTS[:15_000]).to_bytes())
    for digest in DIGESTS[:5_000]:
        cuckoo.remove(digest)
    assert all(digest in cuckoo for digest in DIGESTS[5_000:15_000])
    assert sum(digest in cuckoo for digest in DIGESTS[:5_000] + DIGESTS[15_000:]) < 12


def test_filter_overflows_only_at_high_load_factor():
    cuckoo = CuckooFilter.of([], 1024)
    n_inserted = next(
        count for count, digest in enumerate(DIGESTS) if not cuckoo.add(digest)
    )
    assert 0.9 < n_inserted / (1024 * SLOTS_PER_BUCKET) <= 1


def test_index_supports_insert_delete_and_reinsert(spark, tmp_path):
    index_v1 = DigestIndex.empty(spark).insert(
        documents(spark, ["a", "b", "a"]), f"{tmp_path}/1"
    )
    reopened = DigestIndex.open(spark, f"{tmp_path}/1")
    index_v2 = reopened.delete(
        documents(spark, ["a", "a", "never seen"]), f"{tmp_path}/2"
    )
    index_v3 = index_v2.insert(documents(spark, ["a", None, "", "b"]), f"{tmp_path}/3")
    assert live(index_v1) == {"a": (2, 2), "b": (1, 1)}
    assert live(index_v2) == {"b": (1, 1)}
    assert sha256(b"a").hexdigest() not in collect_cuckoo_filters(index_v2)[0]
    assert live(index_v3) == {"a": (0, 1), "": (2, 2), "b": (3, 2)}


def test_filter_resizing_and_resharding_preserve_all_entries(spark, tmp_path):
    texts = [str(i) for i in range(3_000)]
    empty = DigestIndex.empty(spark, shard_bytes=500_000)
    small = empty.insert(documents(spark, texts[:1_000]), f"{tmp_path}/1")
    large = small.insert(documents(spark, texts), f"{tmp_path}/2")
    assert [
        cuckoo.buckets > MIN_BUCKETS for cuckoo in collect_cuckoo_filters(small)
    ] == [True]
    assert len(collect_cuckoo_filters(large)) == 4
    assert live(large) == {text: (int(text), 1 + (int(text) < 1_000)) for text in texts}


def test_filter_false_positive_is_not_treated_as_duplicate(spark):
    first_seen = {}
    for i, digest in enumerate(DIGESTS):
        j = first_seen.setdefault((digest[:4], int(digest[4:16], 16) % MIN_BUCKETS), i)
        if j != i:
            break
    assert j != i and digest in CuckooFilter.of([DIGESTS[j]])
    assert (
        exact_duplicates(documents(spark, [str(j), str(i)])).filter("kept").count() == 2
    )


def test_digest_match_is_verified_against_stored_text(spark, tmp_path):
    index = DigestIndex.empty(spark).insert(documents(spark, ["a"]), f"{tmp_path}/1")
    # Corrupt the stored text to simulate a hash collision.
    corrupted_index = DigestIndex(index.rows.withColumn("text", F.lit(b"b")))
    with pytest.raises(Exception, match="two texts have the digest"):
        corrupted_index.insert(documents(spark, ["a"]), f"{tmp_path}/2")


def test_edge_cases_and_skewed_keys_match_reference_sql(spark, odd, tmp_path):
    skewed_df = documents(spark, ["One", "one", "One "] * 400)
    docs_df = odd.unionByName(skewed_df, allowMissingColumns=True)
    expected = run_sql(
        str(tmp_path), sql.EXACT_DUPLICATE_GROUPS, documents=docs_df.toArrow()
    )
    assert_same_rows(exact_duplicates(docs_df).drop("text_hash"), expected)


def test_deduplication_keeps_one_row_per_text_with_all_columns(odd, nothing):
    deduplicated_df = drop_exact_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert get_sorted_ids(deduplicated_df) == [-7, 2, 3, 4, 5, 6, 6, 1 << 62, None]
    assert drop_exact_duplicates(nothing).isEmpty()

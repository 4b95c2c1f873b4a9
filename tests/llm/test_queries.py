"""Tests for the predefined corpus queries: SQL parity, scratch storage cleanup and batching."""

from pathlib import Path

import pytest

from holdfast.llm import queries, sql
from holdfast.llm.batches import map_texts
from holdfast.llm.storage import working_folder
from tests.llm.corpora import documents
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.language_model_scores, sql.LANGUAGE_MODEL_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    assert_same_rows(query(spark, medium_dir), run_sql(medium_dir, statement))


def test_working_folder_is_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), working_folder(spark, "test") as work_dir:
        assert Path(work_dir).is_dir()
        raise ZeroDivisionError
    assert not Path(work_dir).exists() and Path(work_dir).parent.is_dir()


def test_batches_are_bounded_by_bytes_without_splitting_texts(spark):
    docs = documents(spark, ["x" * 100] * 50 + ["y" * 5_000]).coalesce(1)

    def get_text_lengths(batch):
        return {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}

    batches = [
        row[0]
        for row in map_texts(
            docs, get_text_lengths, "lengths array<int>", 1_000
        ).collect()
    ]
    assert sorted(sum(batches, [])) == [100] * 50 + [5_000]
    assert all(sum(batch[:-1]) < 1_000 for batch in batches)

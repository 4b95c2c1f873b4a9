"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from holdfast.llm.storage import write_scratch_table
from holdfast.operators.frames import create_small_dataframe
from holdfast.sources.raw import RawData
from tests.llm.corpora import DOCUMENT_SCHEMA, get_sorted_ids, generate_text


def run_pipeline_stages(spark, docs, data_dir) -> list:
    """Run the stages in order and return the output of each."""
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_scratch_table(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs)
    return stage_outputs


def test_each_stage_removes_only_expected_documents(spark, medium_dir):
    texts = [generate_text(seed, 100) for seed in range(20)]
    # The last text is a synthetic toxic example.
    texts += [texts[0], f"{texts[1]} indeed", "You stupid idiot, you worthless moron."]
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    docs = create_small_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, source string")
    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        run_pipeline_stages(spark, docs, medium_dir)
    )
    assert get_sorted_ids(non_toxic_df) == list(range(22))
    assert get_sorted_ids(exact_deduped_df) == list(range(1, 22))
    assert get_sorted_ids(near_deduped_df) == list(range(1, 21))
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 7, "b": 13}
    assert get_sorted_ids(encoded_df.filter("round_trip")) == sorted(
        2 * get_sorted_ids(mixed_df)
    )


def test_preserves_schema_for_edge_case_and_empty_input(
    spark, odd, nothing, medium_dir
):
    for docs in (odd, nothing):
        *intermediate_dfs, encoded_df = run_pipeline_stages(spark, docs, medium_dir)
        assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
        assert (
            encoded_df.filter("round_trip").count() == 2 * intermediate_dfs[-1].count()
        )


def test_end_to_end_run_encodes_subset_of_documents(spark, sample_dir):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    assert encoded_df.filter("NOT round_trip").isEmpty()
    input_ids = set(get_sorted_ids(RawData(spark, sample_dir).table("documents")))
    assert (
        len(input_ids) / 2
        < len(set(get_sorted_ids(encoded_df)) & input_ids)
        < len(input_ids)
    )

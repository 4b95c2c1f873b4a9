"""Tests comparing sampled segmentations with the enumerated lattice and the SentencePiece decoder."""

from collections import Counter, defaultdict
from math import exp, sqrt

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from holdfast.llm.pieces import decode_pieces, sample_segmentations
from holdfast.llm.queries import PIECE_MODEL, tokenizer_file
from holdfast.operators.frames import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents

TEXT = "the in\nat"
ALPHA = 0.1


@pytest.fixture(scope="module")
def chances(piece_model) -> dict[tuple, float]:
    """Map every segmentation of ``TEXT`` to its probability."""
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(piece_model.spellings) if piece
    }

    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if suffix[:length] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:length]], *tail)
                    for tail in enumerate_paths(suffix[length:])
                )

    paths = list(enumerate_paths(f" {TEXT}".encode()))
    weights = [exp(ALPHA * piece_model.scores[list(path)].sum()) for path in paths]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def test_oversized_sample_returns_each_segmentation_once(spark, piece_model, chances):
    rows = sample_segmentations(
        documents(spark, [TEXT]), piece_model, 500, ALPHA
    ).collect()
    assert len(rows) == len(chances) > 50
    assert {tuple(row.piece_ids): exp(row.log_prob) for row in rows} == pytest.approx(
        chances
    )
    assert {row.log_inclusion for row in rows} == {0.0}


def test_distribution_matches_sampling_without_replacement(spark, piece_model, chances):
    n = 20_000
    rows = sample_segmentations(
        documents(spark, [TEXT] * n), piece_model, 3, ALPHA
    ).toArrow()
    sample_counts = Counter()
    paths_by_doc = defaultdict(set)
    estimated_length = 0.0
    for row in rows.to_pylist():
        sample_counts[row["sample"], tuple(row["piece_ids"])] += 1
        paths_by_doc[row["doc_id"]].add(tuple(row["piece_ids"]))
        estimated_length += (
            len(row["piece_ids"]) * exp(row["log_prob"] - row["log_inclusion"]) / n
        )
    assert {len(paths) for paths in paths_by_doc.values()} == {3}
    for path, first_prob in chances.items():
        second_prob = sum(
            p * first_prob / (1 - p)
            for other_path, p in chances.items()
            if other_path != path
        )
        for sample, prob in ((1, first_prob), (2, second_prob)):
            assert (
                abs(sample_counts[sample, path] - n * prob) < 4.5 * sqrt(n * prob) + 2
            )
    assert estimated_length == pytest.approx(
        sum(len(path) * p for path, p in chances.items()), rel=0.02
    )


def test_samples_depend_on_row_key_not_partitioning(spark, piece_model):
    docs = documents(spark, [f"{i % 5} internationalisation " * 40 for i in range(30)])

    def collect_samples(df, **kwargs):
        return sorted(sample_segmentations(df, piece_model, **kwargs).collect())

    baseline = collect_samples(docs)
    assert (
        baseline
        == collect_samples(docs.sort(F.desc("doc_id")).coalesce(1))
        != collect_samples(docs, seed=1)
    )
    assert len({tuple(row.piece_ids) for row in baseline}) == 60
    assert (
        len({tuple(row.piece_ids) for row in collect_samples(docs, row_key="text")})
        == 10
    )


def test_edge_case_rows_round_trip(odd, nothing, piece_model):
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    samples_df = sample_segmentations(odd, piece_model)
    rows = samples_df.withColumn(
        "text", decode_pieces("piece_ids", piece_model)
    ).collect()
    assert all(
        row.round_trip and processor.decode(row.piece_ids) == row.text for row in rows
    )
    expected = [
        (doc_id, text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
        for _ in range(2 if text else 1)
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert sample_segmentations(nothing, piece_model).isEmpty()


def test_handles_text_without_whitespace_and_batch_without_text(spark, piece_model):
    for texts, expected_count in ((["x" * 20_000], 2), ([None, ""], 2)):
        rows = sample_segmentations(documents(spark, texts), piece_model).collect()
        assert [row.round_trip for row in rows] == [True] * expected_count


def test_decodes_ids_encoded_by_sentencepiece(spark, piece_model):
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    ids = processor.encode("  Grüße,\n世界 🙂", add_bos=True, add_eos=True)
    ids_df = create_small_dataframe(
        spark, [(ids,), ([],), (None,), ([None],)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(decode_pieces("ids", piece_model)).collect()
    ]
    assert decoded == ["  Grüße,\n世界 🙂", "", None, ""]

"""Tests for token files: parity with the reference tokenizer and variable-byte encoding."""

import json
from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from holdfast.llm import varbyte
from holdfast.llm.byte_bpe import WordEncoder
from holdfast.llm.queries import BYTE_TOKENIZER, token_file_contents, tokenizer_file
from holdfast.llm.token_files import (
    MANIFEST,
    read_blocks,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_ROWS, get_sorted_ids

FRAGMENTS = [
    *"ab1.' \n\t\r\x1c\x7f\x85\xa0\u2003é×漢🙂",
    " ",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> WordEncoder:
    return WordEncoder(tokenizer.to_str())


def test_control_bytes_encode_integer_byte_lengths():
    control, data = varbyte.encode(np.array([255, 256, 1 << 16, 1 << 24, 7]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


@given(st.lists(st.integers(0, (1 << 32) - 1)))
@settings(database=None, deadline=None)
def test_varbyte_encoding_round_trips(values):
    encoded = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(*encoded, len(values)).tolist() == values


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(database=None, deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_file_contents_match_tokenizer_output(spark, medium_dir, tokenizer):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    encoded = tokenizer.encode_batch(docs["text"].to_pylist(), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encoded]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(
        zip(docs["doc_id"].to_pylist(), offsets, map(len, ids), map(crc32, ids))
    )
    assert (
        sorted(map(tuple, token_file_contents(spark, medium_dir).collect())) == expected
    )


def test_edge_case_rows_are_written_in_order_as_frequency_ranks(
    spark, odd, tokenizer, tmp_path
):
    output_dir = tmp_path / "tokens"
    write_token_files(
        odd, tokenizer_file(BYTE_TOKENIZER), str(output_dir), end_id=70_000
    )
    rows = read_token_files(spark, str(output_dir)).sort("start").collect()
    assert [row.doc_id for row in rows] == get_sorted_ids(EDGE_CASE_ROWS)
    assert {row.ids[-1] for row in rows} == {70_000}
    texts = [(row.doc_id, tokenizer.decode(row.ids[:-1], False)) for row in rows]
    assert Counter(texts) == Counter(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )

    file_contents = map(Path.read_bytes, sorted(output_dir.glob("shard=*/part-*")))
    ranks = np.concatenate(
        [ranks for content in file_contents for *_, ranks in read_blocks(content)]
    )
    ids_by_rank = np.array(
        json.loads((output_dir / MANIFEST).read_text())["ids_by_rank"]
    )
    assert ids_by_rank[ranks].tolist() == [token for row in rows for token in row.ids]
    assert (np.diff(np.bincount(ranks)) <= 0).all()


def test_empty_corpus_is_readable_and_not_overwritten(spark, nothing, tmp_path):
    args = (nothing, tokenizer_file(BYTE_TOKENIZER), f"{tmp_path}/tokens", 2)
    write_token_files(*args)
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_rejects_lossy_tokenizer(odd, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            odd, tokenizer_file("word_bpe_49k.json"), f"{tmp_path}/tokens", 2
        )

"""Read and write token ids as compact binary files for training.

Ids are remapped to their corpus frequency ranks, so the 256 most frequent take one byte, and then
encoded with Stream VByte. A dataset is a directory containing:

- ``_manifest.json``: written last, with ``ids_by_rank``, ``end_id`` and ``n_tokens``.
- ``shard=NNNNNNNN/part-*``: blocks, in ascending order of ``doc_id``.

Block layout (little-endian): the magic bytes ``HFTOKEN1``; three 64-bit integers (corpus offset of
the first token, document count and data size in bytes); one ``DOCUMENT_DTYPE`` record per document;
one control byte per four tokens; the data bytes; and a newline.
"""

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm import varbyte
from holdfast.llm.batches import (
    Columns,
    build_binary_array,
    map_partitions,
    lengths_to_offsets,
    pack_byte_planes,
    iter_rows,
    rebatch_by_text_size,
    unpack_byte_planes,
)
from holdfast.llm.byte_bpe import WordEncoder, validate_tokenizer
from holdfast.llm.storage import working_tables
from holdfast.operators.arrays import Batches, sum_over_batches
from holdfast.runtime import get_parallelism
from holdfast.sources.files import Folder

MANIFEST = "_manifest.json"
MAGIC = b"HFTOKEN1"
HEADER_FORMAT = "<8sqqq"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
BLOCKS_PER_FILE = 16

_TOKENIZED_SCHEMA = (
    "offset long, n_tokens long, documents binary, ids binary, frequencies binary"
)
_ENCODED_BLOCKS_SCHEMA = "shard string, start long, block binary"


def write_token_files(
    docs: DataFrame, tokenizer_path: str, location: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write to a directory that must not exist yet.

    A null or empty text encodes to just ``end_id``. Every row is written, including duplicates.
    Null document ids sort last, and rows with the same id are ordered by text hash. Ties in token
    frequency are broken by token id.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer(tokenizer_json)
    n_ids = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    n_shards = get_parallelism(spark)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    texts_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    with working_tables(spark, "tokens") as store:
        blocks_df = map_partitions(
            sorted_df,
            partial(_tokenize, tokenizer_broadcast, end_id, n_ids),
            _TOKENIZED_SCHEMA,
        )
        blocks_df = store(blocks_df.withColumn("shard", F.spark_partition_id()))
        frequencies = sum_over_batches(
            blocks_df.select("frequencies"), _sum_frequencies, n_shards
        )
        ids_by_rank = (
            np.arange(0)
            if frequencies is None
            else np.argsort(-frequencies, stable=True)
        )
        shard_sizes = dict(blocks_df.groupBy("shard").sum("n_tokens").collect())
        shard_starts = list(
            accumulate(
                (shard_sizes.get(shard, 0) for shard in range(n_shards)), initial=0
            )
        )
        ranks = np.argsort(ids_by_rank).astype(np.min_scalar_type(n_ids))
        encode = partial(_encode_blocks, ranks, shard_starts)
        encoded_df = map_partitions(
            blocks_df.drop("frequencies"), encode, _ENCODED_BLOCKS_SCHEMA
        )
        # The text writer writes bytes unchanged and commits only one attempt of each task.
        output_df = encoded_df.sortWithinPartitions("shard", "start").selectExpr(
            "shard", "string(block)"
        )
        writer = output_df.write.partitionBy("shard").option(
            "maxRecordsPerFile", BLOCKS_PER_FILE
        )
        writer.text(location, compression="none", lineSep="\n")
    manifest = {
        "n_tokens": shard_starts[-1],
        "end_id": end_id,
        "ids_by_rank": ids_by_rank.tolist(),
    }
    Folder(spark, location).create_text(MANIFEST, json.dumps(manifest))


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(Folder(spark, location).read_text(MANIFEST))
    ids_by_rank = np.array(manifest["ids_by_rank"], "<u4")

    def decode(batches: Batches) -> Iterator[Columns]:
        for content in (
            file.as_buffer() for batch in batches for file in batch["content"]
        ):
            for start, documents, ranks in read_blocks(content):
                offsets = lengths_to_offsets(documents["n_tokens"])
                ids = ids_by_rank[ranks]
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        build_binary_array(ids, 4 * offsets)
                        if packed
                        else pa.ListArray.from_arrays(offsets, ids)
                    ),
                }

    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return map_partitions(files_df.select("content"), decode, schema)


def read_blocks(
    content: bytes | pa.Buffer,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the starting token offset, document records and token ranks of each block in a file."""
    position = 0
    while position < len(content):
        magic, start, n_documents, n_bytes = struct.unpack_from(
            HEADER_FORMAT, content, position
        )
        if magic != MAGIC:
            raise ValueError(f"no block of tokens starts at byte {position}")
        position += struct.calcsize(HEADER_FORMAT)
        documents = np.frombuffer(content, DOCUMENT_DTYPE, n_documents, position)
        position += documents.nbytes
        n_tokens = int(documents["n_tokens"].sum())
        control = np.frombuffer(content, np.uint8, -(-n_tokens // 4), position)
        data = np.frombuffer(content, np.uint8, n_bytes, position + len(control))
        position += len(control) + n_bytes + 1
        yield start, documents, varbyte.decode(control, data, n_tokens)


def _tokenize(
    kept: Broadcast, end_id: int, n_ids: int, batches: Batches
) -> Iterator[Columns]:
    encoder = kept.value.setdefault("encoder", WordEncoder(kept.value["definition"]))
    offset = 0
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder.encode(_as_utf8(batch["text"]))
        ids = np.insert(ids.astype(np.min_scalar_type(n_ids)), offsets[1:], end_id)
        documents = np.zeros(batch.num_rows, DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["has_id"] = batch["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets) + 1
        yield {
            "offset": [offset],
            "n_tokens": [len(ids)],
            "documents": [documents.tobytes()],
            "ids": [ids.tobytes()],
            "frequencies": [pack_byte_planes(np.bincount(ids, minlength=n_ids))],
        }
        offset += len(ids)


def _as_utf8(texts: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing invalid bytes with U+FFFD. Arrow validates far faster than the JVM."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _sum_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    return sum(
        unpack_byte_planes(packed.as_buffer(), np.int64)
        for packed in batch["frequencies"]
    )


def _encode_blocks(
    ranks: np.ndarray, shard_starts: list[int], batches: Batches
) -> Iterator[Columns]:
    for shard, offset, documents, ids in iter_rows(
        batches, "shard", "offset", "documents", "ids"
    ):
        control, data = varbyte.encode(ranks[np.frombuffer(ids, ranks.dtype)])
        start = shard_starts[shard] + offset
        header = struct.pack(
            HEADER_FORMAT,
            MAGIC,
            start,
            len(documents) // DOCUMENT_DTYPE.itemsize,
            len(data),
        )
        block = b"".join([header, documents, control, data])
        yield {"shard": [f"{shard:08d}"], "start": [start], "block": [block]}

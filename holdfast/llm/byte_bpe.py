"""Byte-level BPE using the ``tokenizers`` library, with results cached per distinct word."""

import json
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
)

WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256


def validate_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` if a word's token ids could depend on the surrounding words."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"].get("dropout")
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer that takes texts as they are"
        )


class WordEncoder:
    """Caching encoder equivalent to tokenizing whole texts without adding special tokens.

    The tokenizer always splits where whitespace begins and where a run of letters ends, so texts
    can be pre-split at those boundaries and the token ids cached per word.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table marking the ASCII character pairs that the tokenizer always splits."""
        can_split = np.zeros((256, 256), bool)
        can_split[0x21:0x7F, list(b" \t\r\n")] = True
        is_letter = np.array([chr(code).isalpha() for code in range(128)])
        can_split[:128, :128] |= np.outer(is_letter, ~is_letter)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for pair in pairwise(
                _mask_latin1_letters(np.frombuffer(token.content.encode(), np.uint8))
            ):
                can_split[pair] = False
        return can_split.ravel()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = get_binary_buffers(texts)
        masked = _mask_latin1_letters(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[masked[:-1] << 8 | masked[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, build_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays([self._ids, self._tokenize(words.dictionary[n_cached:])])
        self._words, self._ids = (
            words.dictionary[:WORD_CACHE_SIZE],
            ids[:WORD_CACHE_SIZE],
        )
        encoded_words = ids.take(words.indices[n_cached:])
        offsets = encoded_words.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded_words.values.to_numpy(), offsets

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.zeros(0, np.uint32)]
        for batch in batched(
            words.view(pa.string()).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        ):
            [encoded] = self._tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_binary_buffers(words)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _mask_latin1_letters(data: np.ndarray) -> np.ndarray:
    """Replace each Latin-1 letter's last UTF-8 byte with ``a`` so it splits like an ASCII letter."""
    masked = data.astype(np.uint16)
    last_byte_indices = np.flatnonzero(data == 0xC3) + 1
    masked[
        last_byte_indices[~np.isin(data[last_byte_indices], list("×÷".encode()))]
    ] = ord("a")
    return masked

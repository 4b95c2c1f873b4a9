"""Lattice of all segmentations of a batch of texts under a SentencePiece model."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from holdfast.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    get_binary_buffers,
)
from holdfast.llm.ngrams import mix64

NO_EDGE = -1
# Process this many nodes or words at a time, so that temporary arrays stay in the CPU cache.
CHUNK_SIZE = 1 << 15
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)


@dataclass(frozen=True)
class PieceModel:
    """Each piece's bytes and log-probability, indexed by id, and the 256 byte-fallback piece ids.

    Unigram model scores are already log-probabilities. BPE model scores are merge ranks, which are
    converted to probabilities using Zipf's law.
    """

    spellings: tuple[bytes, ...]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )

        def piece_to_bytes(piece: int) -> bytes:
            if model.is_byte(piece):
                return bytes([byte_ids.index(piece)])
            is_special = (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            )
            return (
                b""
                if is_special
                else model.id_to_piece(piece).replace("▁", " ").encode()
            )

        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            scores[byte_ids] = -np.inf
            zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf / zipf.sum())
        return cls(
            tuple(map(piece_to_bytes, ids)), scores, np.array(byte_ids, np.int32)
        )

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Transitions (``256 * state + byte``) and their pieces. The nth leads to state n + 1."""
        transitions, piece_by_state = {}, {}
        for piece in np.setdiff1d(
            np.arange(len(self.spellings)), self.byte_ids
        ).tolist():
            state = 0
            for byte in self.spellings[piece]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            piece_by_state[state] = piece
        terminal_pieces = [
            piece_by_state.get(state, NO_EDGE) for state in transitions.values()
        ]
        return pd.Index(list(transitions)), np.array(terminal_pieces, np.int32)

    @cached_property
    def inseparable(self) -> np.ndarray:
        """Mask of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
        pairs = np.zeros((256, 256), bool)
        pairs[:, 0x80:0xC0] = True
        for pair in {
            pair for piece_bytes in self.spellings for pair in pairwise(piece_bytes)
        }:
            pairs[pair] = True
        return pairs.ravel()

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self.spellings, pa.binary())

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, stripping the leading space added by encoding."""
        offsets = lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        piece_bytes = self._spelling_table.take(piece_ids.flatten()).fill_null(b"")
        lists = pa.ListArray.from_arrays(offsets, piece_bytes, mask=piece_ids.is_null())
        joined = pc.binary_join(lists, b"")
        stripped = pc.binary_replace_slice(joined, 0, 1, "")
        return pc.if_else(pc.starts_with(joined, " "), stripped, joined)


class Lattice:
    """All segmentations of a batch of texts, with probabilities derived from their scores.

    Texts are split into words at boundaries that no piece can span. Identical words share their
    nodes, one per byte. A node's edges are the pieces that start there. ``log_chance`` is an edge's
    log-probability normalized over all paths from its node, which gives search an exact heuristic.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float):
        texts = texts.view(pa.binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        data, self.text_starts = get_binary_buffers(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_starts] = True
        self._word_starts = np.flatnonzero(is_boundary)
        words = build_binary_array(data, self._word_starts).dictionary_encode()
        word_bytes, offsets = get_binary_buffers(words.dictionary)
        self._word_nodes = offsets[words.indices.to_numpy()]

        splits = np.unique(
            offsets[
                [*np.searchsorted(offsets, range(0, len(word_bytes), CHUNK_SIZE)), -1]
            ]
        )
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_bytes), dtype=np.int32
        )
        chunks = zip(
            np.split(word_bytes, splits[1:-1]), np.split(remaining, splits[1:-1])
        )
        chunk_edges = [_build_weighted_edges(model, alpha, *chunk) for chunk in chunks]
        degrees, self.piece, self.length, self.ends_word, self.log_chance = map(
            np.concatenate, zip(*chunk_edges)
        )
        self.first_edge = lengths_to_offsets(degrees)
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[1:] - 1] = np.inf

    def node_of(self, edge: int) -> int:
        return self.first_edge.searchsorted(edge, "right") - 1

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample a path through each text, returning the edge starting at each byte or ``NO_EDGE``.

        Random numbers are hashes of a text's seed and a position, so other texts have no effect.
        """
        path = np.full(self.text_starts[-1], NO_EDGE, np.int32)
        starts = self._word_starts[:-1]
        n_words = np.diff(np.searchsorted(starts, self.text_starts))
        salts = np.repeat(seeds - self.text_starts[:-1], n_words)
        for chunk in (
            slice(start, start + CHUNK_SIZE)
            for start in range(0, len(starts), CHUNK_SIZE)
        ):
            self._walk(
                path,
                starts[chunk],
                self._word_nodes[chunk].astype(np.intp),
                salts[chunk],
            )
        return path

    def _walk(
        self,
        path: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
        salts: np.ndarray,
    ) -> None:
        while len(nodes):
            edges = self.first_edge[nodes]
            bits = mix64((salts + positions).view(np.uint64)).view(np.int64)
            residuals = bits * 2.0**-64 + 0.5 - self._chance[edges]
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residuals -= self._chance[next_edges]
                rejected = np.flatnonzero(residuals >= 0)
                pending = pending[rejected]
                residuals = residuals[rejected]
            path[positions] = edges
            active = np.flatnonzero(~self.ends_word[edges])
            lengths = self.length[edges[active]]
            positions = positions[active] + lengths
            nodes = nodes[active] + lengths
            salts = salts[active]


def _find_piece_matches(
    model: PieceModel, word_bytes: np.ndarray, remaining: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Return ``(starts, piece_ids, length)`` for the matches of each length, longest first.

    The trie is traversed from all nodes at once. Out-of-vocabulary characters fall back to bytes.
    """
    transitions, terminal_pieces = model.trie
    nodes = np.arange(len(word_bytes))
    states = np.zeros(len(word_bytes), np.int64)
    uncovered = _UTF8_CHAR_LENGTHS[word_bytes]
    matches = []
    while len(nodes):
        length = len(matches) + 1
        transition_ids = transitions.get_indexer(
            256 * states + word_bytes[nodes + (length - 1)]
        )
        pieces = terminal_pieces[transition_ids]
        complete = np.flatnonzero((transition_ids >= 0) & (pieces != NO_EDGE))
        starts = nodes[complete]
        matches.append((starts, pieces[complete], length))
        uncovered[starts[uncovered[starts] == length]] = 0
        active = np.flatnonzero((transition_ids >= 0) & (remaining[nodes] > length))
        nodes = nodes[active]
        states = transition_ids[active] + 1
    starts = np.flatnonzero(uncovered)
    return [*reversed(matches), (starts, model.byte_ids[word_bytes[starts]], 1)]


def _build_weighted_edges(
    model: PieceModel, alpha: float, word_bytes: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return node out-degrees and each edge's piece, length, end-of-word flag and log-probability.

    The backward pass is vectorized over all nodes at the same distance from the end of their word.
    """
    matches = _find_piece_matches(model, word_bytes, remaining)
    degrees = np.bincount(np.concatenate([starts for starts, _, _ in matches]))
    first_edge = lengths_to_offsets(degrees)
    piece = np.empty(first_edge[-1], np.int32)
    length = np.empty(first_edge[-1], np.int16)
    next_slot = first_edge[:-1].copy()
    for starts, pieces, size in matches:
        edges = next_slot[starts]
        piece[edges], length[edges], next_slot[starts] = pieces, size, edges + 1
    node = np.repeat(np.arange(len(word_bytes)), degrees)
    ends_word = length == remaining[node]
    target = np.where(ends_word, len(word_bytes), node + length)

    weight = alpha * model.scores[piece]
    log_total = np.zeros(len(word_bytes) + 1)
    distances = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
    order = np.argsort(distances, kind="stable")
    sorted_edges, starts = concat_ranges(
        first_edge[order], degrees[order]
    ), lengths_to_offsets(degrees[order])
    for start, end in pairwise(find_run_offsets(distances[order])):
        edges = sorted_edges[starts[start] : starts[end]]
        weights = weight[edges] + log_total[target[edges]]
        node_offsets = starts[start:end] - starts[start]
        log_total[order[start:end]] = np.logaddexp.reduceat(weights, node_offsets)
    return (
        degrees,
        piece,
        length,
        ends_word,
        weight + log_total[target] - log_total[node],
    )

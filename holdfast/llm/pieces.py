"""SentencePiece encoding by sampling distinct segmentations, and decoding.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples them
without replacement (Kool et al., ICML 2019). A* search finds the top k lazily, drawing noise only
for the sets of paths that it visits (Maddison et al., NeurIPS 2014).
"""

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count, pairwise
from math import exp, expm1, inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, rows_to_columns, map_texts, lengths_to_offsets
from holdfast.llm.documents import sanitize_text
from holdfast.llm.lattice import NO_EDGE, Lattice, PieceModel
from holdfast.vocabulary import SEED

LATTICE_BYTES = 2 << 20

_SAMPLES_SCHEMA = (
    "doc_id long, sample int, piece_ids array<int>,"
    " log_prob double, log_inclusion double, round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = SEED,
    row_key: Column | str = "doc_id",
) -> DataFrame:
    """Sample ``samples`` segmentations of each full text, without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``. Sampling depends only on the text, ``seed`` and ``row_key``, so task retries and
    duplicate rows produce the same results. Null keys are valid. Texts are not normalised.

    Returns up to ``samples`` rows per input row, one per segmentation: ``doc_id``, ``sample``
    (1-based draw order), ``piece_ids``, ``log_prob`` (log-probability of being drawn first),
    ``log_inclusion`` (log inclusion probability given the noise of the other segmentations, so
    ``exp(log_prob - log_inclusion)`` is the weight for unbiased estimates) and ``round_trip``
    (whether the ids decode to the text). A null or empty text has a single, empty segmentation.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha at least 0")
    seeded_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.xxhash64(F.lit(seed), row_key).alias("seed"),
    )
    return map_texts(
        seeded_df,
        partial(_encode, model, samples, alpha),
        _SAMPLES_SCHEMA,
        LATTICE_BYTES,
    )


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text, skipping control pieces and null ids. Null input returns null."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return F.make_valid_utf8(decode(piece_ids).cast("string"))


class _Branch(NamedTuple):
    """The paths that match ``path`` up to byte ``position`` and avoid ``banned`` edges there."""

    path: np.ndarray | None
    position: int
    banned: tuple[int, ...]
    log_prefix: float


class _BestFirstSearch:
    """Best-first search over one text's branches, prioritised by maximum perturbed score.

    A branch's highest-scoring path is an ordinary sample from that branch. Removing it splits the
    branch into one child per piece of the path, with Gumbel scores truncated at the parent's score.
    """

    def __init__(self, lattice: Lattice, seed: int, n_samples: int):
        self._lattice = lattice
        self._wanted = n_samples
        self._arrivals = count()
        self.random = np.random.default_rng(seed % (1 << 64))
        self._agenda, self._found = [], []
        self._add(self.random.gumbel(), _Branch(None, 0, (), 0.0))

    def advance(self, sampled_path: np.ndarray) -> None:
        """Record the best remaining path, using the fresh ``sampled_path`` to complete it."""
        if not self._agenda:
            return
        cost, _, branch = heappop(self._agenda)
        path, remaining_prob = (
            (sampled_path, None)
            if branch.path is None
            else self._leave(branch, sampled_path)
        )
        positions = np.flatnonzero(path != NO_EDGE)
        edges = path[positions].astype(np.intp)
        prefix_length = int(positions.searchsorted(branch.position))
        positions = positions[prefix_length:]
        suffix_edges = edges[prefix_length:]

        log_probs = self._lattice.log_chance[suffix_edges]
        self._found.append(
            (self._lattice.piece[edges], branch.log_prefix + log_probs.sum())
        )
        log_prefixes = log_probs.cumsum() - log_probs + branch.log_prefix
        alternative_probs = -np.expm1(log_probs)
        if remaining_prob is not None:
            alternative_probs[0] = remaining_prob
        exponential_noise = self.random.standard_exponential(len(suffix_edges))
        with np.errstate(divide="ignore"):
            perturbed = log_prefixes + np.log(alternative_probs / exponential_noise)
        # Enqueue one more branch than is still needed: the best unsampled score is the threshold.
        for _ in range(min(len(suffix_edges), self._wanted - len(self._found) + 1)):
            step = perturbed.argmax()
            if perturbed[step] == -inf:
                break
            banned = (*(() if step else branch.banned), int(suffix_edges[step]))
            truncated = -np.logaddexp(cost, -perturbed[step])
            self._add(
                truncated, _Branch(path, positions[step], banned, log_prefixes[step])
            )
            perturbed[step] = -inf

    def results(self) -> Iterator[tuple[int, np.ndarray, float, float]]:
        threshold = -self._agenda[0][0] if self._agenda else -inf
        for sample_number, (pieces, log_prob) in enumerate(self._found, 1):
            margin = min(log_prob - threshold, 30)
            yield sample_number, pieces, log_prob, (
                margin if margin < -30 else log(-expm1(-exp(margin)))
            )

    def _add(self, score: float, branch: _Branch) -> None:
        heappush(self._agenda, (-score, next(self._arrivals), branch))

    def _leave(
        self, branch: _Branch, sampled_path: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return a path sampled from the branch and the probability of its untried first edges."""
        lattice, position = self._lattice, branch.position
        sampled_path[:position] = branch.path[:position]
        node = lattice.node_of(branch.banned[0])
        edge, remaining_prob = self._choose(node, branch.banned)
        while True:
            length = lattice.length[edge]
            sampled_path[position : position + length] = NO_EDGE
            sampled_path[position] = edge
            if lattice.ends_word[edge]:
                return sampled_path, remaining_prob
            position, node = position + length, node + length
            edge, _ = self._choose(node, ())

    def _choose(self, node: int, banned: tuple[int, ...]) -> tuple[int, float]:
        edges = range(*self._lattice.first_edge[node : node + 2].tolist())
        log_probs = {e: self._lattice.log_chance[e] for e in edges if e not in banned}
        chosen = max(log_probs, key=lambda edge: log_probs[edge] + self.random.gumbel())
        del log_probs[chosen]
        return chosen, sum(map(exp, log_probs.values()))


def _encode(
    model: PieceModel, samples: int, alpha: float, batch: pa.RecordBatch
) -> Columns:
    lattice = Lattice(model, batch["text"], alpha)
    searches = [
        _BestFirstSearch(lattice, seed, samples) for seed in batch["seed"].to_pylist()
    ]
    all_seeds = [search.random.integers(1 << 62, size=samples) for search in searches]
    for seeds in np.transpose(all_seeds):
        sampled_paths = lattice.draw(seeds)
        for search, (start, end) in zip(searches, pairwise(lattice.text_starts)):
            search.advance(sampled_paths[start:end])
    rows = [
        (row, *result)
        for row, search in enumerate(searches)
        for result in search.results()
    ]
    columns = rows_to_columns(
        rows, "row", "sample", "pieces", "log_prob", "log_inclusion"
    )
    source_rows = batch.take(columns.pop("row"))
    pieces = columns.pop("pieces")
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, pieces))), np.concatenate(pieces)
    )
    round_trip_ok = pc.equal(model.decode(ids), source_rows["text"].view(pa.binary()))
    return columns | {
        "doc_id": source_rows["doc_id"],
        "piece_ids": ids,
        "round_trip": round_trip_ok,
    }

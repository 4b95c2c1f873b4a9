"""Exact top-k inner-product search by no-random-access aggregation (Fagin et al., PODS 2001)."""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, map_groups
from holdfast.operators.arrays import Batches
from holdfast.runtime import materialize

BLOCK_VALUES = 1 << 19
QUERY_BATCH_SIZE = 32
# Score bounds are checked after scanning these fractions of each sorted list.
READ_DEPTHS = (0.5, 0.75, 0.875, 0.95, 1.0)

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``floor(scale * x)``) for each all-finite ``embedding``."""
    values = F.col("embedding").cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(values, lambda x: F.floor(scale * x))
    return embeddings.filter(all_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. They are partitioned into blocks of
    about ``block_values`` components. Each query block searches the sorted lists of each candidate
    block, and only the local top hits are shuffled for the final ranking.

    Candidates with the query's id are excluded, and ties go to the smaller id. Rows with a null id
    or vector are dropped. Missing and null components are treated as 0. Rows are deduplicated by
    id, keeping the greatest vector. The job fails if a score could overflow 64 bits.
    """
    queries, n_query_blocks = _assign_blocks(queries, block_values)
    candidates, n_candidate_blocks = _assign_blocks(candidates, block_values)

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, step: int, n_tiles: int
    ) -> DataFrame:
        tile_ids = F.sequence(
            first_tile, first_tile + step * (n_tiles - 1), F.lit(step).cast("long")
        )
        return df.select(F.explode(tile_ids).alias("tile"), "vec_id", "vector")

    query_tiles = replicate_to_tiles(
        queries, F.col("block") * n_candidate_blocks, 1, n_candidate_blocks
    )
    candidate_tiles = replicate_to_tiles(
        candidates, F.col("block"), n_candidate_blocks, n_query_blocks
    )
    tiles = query_tiles.withColumn("asks", F.lit(True)).union(
        candidate_tiles.withColumn("asks", F.lit(False))
    )
    hits = map_groups(
        tiles, "tile", partial(_search_tile, k + 1), _HITS_SCHEMA, ["vec_id"]
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.filter("query_id != vec_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class _ScanSegment(NamedTuple):
    """The sorted-list entries between two scan depths, indexed by candidate and dimension."""

    values: np.ndarray  # 0 for entries outside this segment
    unread: np.ndarray  # 1 for entries after this segment
    frontier: np.ndarray  # Largest unread magnitude in each list


class SortedLists:
    """Per-dimension candidate lists, sorted by descending magnitude for sequential access only.

    This order works for both positive and negative query weights, so all queries share one scan.
    """

    def __init__(self, vectors: np.ndarray):
        self._size, n_dims = vectors.shape
        order = np.argsort(-np.abs(vectors), axis=0)
        magnitudes = np.pad(
            np.abs(np.take_along_axis(vectors, order, 0)), [(0, 1), (0, 0)]
        )
        self._stretches = []
        unread = np.ones_like(vectors)
        for fraction in READ_DEPTHS:
            depth = ceil(fraction * self._size)
            prev_unread = unread
            unread = unread.copy()
            unread[order[:depth], np.arange(n_dims)] = 0
            self._stretches.append(
                _ScanSegment(
                    vectors * (prev_unread - unread), unread, magnitudes[depth]
                )
            )

    def top(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` candidate indices and scores; lower indices win ties."""
        k = min(k, self._size)
        segments = iter(self._stretches)
        active = np.arange(self._size)
        scores = np.zeros((len(queries), self._size), queries.dtype)
        for segment in segments:
            scores += queries @ segment.values[active].T
            error_bound = (np.abs(queries) * segment.frontier) @ segment.unread[
                active
            ].T
            threshold = np.partition(scores - error_bound, -k, axis=1)[:, [-k]]
            qualifies = scores + error_bound >= threshold
            keep_mask = qualifies.any(axis=0)
            active = active[keep_mask]
            scores = scores.compress(keep_mask, axis=1)
            if np.count_nonzero(qualifies) == k * len(queries):
                break
        # The top-k sets are final. Scan the remaining segments only to complete their scores.
        for segment in segments:
            scores += queries @ segment.values[active].T
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return active[top_k], np.take_along_axis(scores, top_k, 1)


def _assign_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    df = materialize(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    n_vectors, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, ceil(n_vectors * (n_dims or 1) / block_values))
    return (
        df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))),
        n_blocks,
    )


def _search_tile(k: int, _: int, batches: Batches) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    is_query = rows["asks"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    sorted_lists = SortedLists(vectors[~is_query])
    candidate_ids = ids[~is_query]
    for query_indices in np.array_split(
        np.flatnonzero(is_query), ceil(is_query.sum() / QUERY_BATCH_SIZE)
    ):
        hit_indices, scores = sorted_lists.top(vectors[query_indices], k)
        yield {
            "query_id": np.repeat(ids[query_indices], hit_indices.shape[1]),
            "vec_id": candidate_ids[hit_indices.ravel()],
            "score": scores.ravel().astype(np.int64),
        }


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix: float64 for speed if scores stay exact, otherwise int64."""
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.fill_null(vectors.flatten(), 0).to_numpy()
    float_matrix = matrix.astype(np.float64)
    score_bound = np.square(float_matrix).max(axis=0).sum()
    if score_bound >= 2.0**63:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; scale them down"
        )
    return float_matrix if score_bound < 2.0**53 else matrix

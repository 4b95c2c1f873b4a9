"""Exact Jaccard self-join on word shingles, using T-occurrence search in a sharded inverted index.

1. Count shingles across the corpus. A shingle unique to one document cannot contribute to an
   overlap, so it is not indexed, and documents with too few shared shingles are pruned.
2. Group documents with identical shingle sets into equivalence classes.
3. Index each class in one shard of bounded size. Near-duplicates tend to be co-located.
4. Apply prefix filtering: similar sets must share one of their rarest shingles, so a shard's
   classes are routed as queries only to shards with such a shingle in common. DivideSkip then
   finds the sets with enough overlap.
5. Emit each shard's links as counts and a spanning forest, without materializing all pairs. A large
   group of near-duplicates spans many shards, which count its links in parallel.

Deduplication needs connected components but no link counts. It first connects each large group
along a tree of its shards, then skips searches between that group's shards. Its cost is therefore
linear rather than quadratic in the group size.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Columns,
    rows_to_columns,
    map_groups,
    lengths_to_offsets,
)
from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.documents import select_documents_by_key
from holdfast.llm.ngrams import Block, Corpus, NGrams, Occurrences
from holdfast.llm.storage import Store, write_scratch_table, working_tables
from holdfast.operators.arrays import Batches
from holdfast.operators.frames import union_all
from holdfast.operators.skew import skew_safe_left_join

SHARD_SHINGLES = 1 << 18
# Fixed per-class overhead added to the shingle count, which bounds the number of classes per shard.
CLASS_WEIGHT = 256

_SETS = (
    "doc_id long, text_hash long, n_shingles long,"
    " set_digest string, shared binary, rarest array<long>, home long"
)
_LINKS = "set_digest string, class_id long, n_links long, linked_to long"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (the number of other rows it is linked to) and
    ``text_hash``. The threshold is rounded to six decimals and applied in integer arithmetic.

    A text shorter than ``width`` words is a single shingle. Null texts and texts without words have
    no shingles and are never linked, nor are rows with a null id. Duplicate rows are linked to each
    other. Linked rows with the same id belong to the same component.
    """
    return _compute_similarity_components(
        docs, width, threshold, shard_shingles, count_links=True
    )


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Like ``jaccard_join`` but without ``n_links``, which avoids most work in large groups."""
    return _compute_similarity_components(
        docs, width, threshold, shard_shingles, count_links=False
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each ``near_duplicates`` component.

    Only one copy of a duplicated row is kept.
    """
    components = near_duplicates(docs, width, threshold)
    return select_documents_by_key(docs, components.filter("doc_id <=> component_id"))


def _compute_similarity_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    shard_shingles: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 1e-6 <= threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = Fraction(f"{threshold:.6f}")
    with working_tables(docs.sparkSession, "jaccard") as store:
        ngram_specs = [NGrams(width, short_texts=True)]
        summarize = partial(_summarize_shingle_sets, similarity)
        sets = store(
            Corpus.of(docs, store).join_counts(ngram_specs, summarize, _SETS, store)
        )
        classes = _assign_subpartitions(
            store(_build_equivalence_classes(sets)), shard_shingles
        )
        shards = store(_build_index_shards(classes))
        if count_links or shards.filter("pieces > 1").isEmpty():
            links = _search(shards, _build_all_routes(shards, similarity), similarity)
        else:
            links = _find_spanning_links(
                classes, shards, similarity, shard_shingles, store
            )
        doc_rows = sets.select("doc_id", "text_hash", "n_shingles", "set_digest")
        joined = skew_safe_left_join(
            doc_rows, _summarize_linked_classes(store(links), store), "set_digest"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "class_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "text_hash",
        )
        return write_scratch_table(joined, "jaccard-components")


def _ceil_multiply(values: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-values * share.numerator // share.denominator)


def _summarize_shingle_sets(
    similarity: Fraction, block: Block, joined: Iterator[Occurrences]
) -> Columns:
    """Compute each document's set size, plus search columns for those that could have a match."""
    grams, n_docs = next(joined), len(block.lengths)
    doc_indices = block.documents[grams.ends]
    is_shared = grams.is_first & (grams.in_corpus > grams.in_document)
    sizes = np.bincount(doc_indices[grams.is_first], minlength=n_docs)
    n_shared = np.bincount(doc_indices[is_shared], minlength=n_docs)
    prefix_lengths = n_shared - _ceil_multiply(sizes, similarity) + 1
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)

    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=n_docs))
    keys = grams.keys.view(np.int64)
    rows = [(None,) * 4] * n_docs
    for doc_idx in np.flatnonzero(has_id & (sizes > 0) & (prefix_lengths > 0)):
        span = slice(offsets[doc_idx], offsets[doc_idx + 1])
        digest = xxhash.xxh3_128_hexdigest(np.sort(keys[span][grams.is_first[span]]))
        shared = keys[span][is_shared[span]]
        # Rank by the count's order of magnitude so near-duplicates share a partition key (`home`).
        magnitude = np.frexp(grams.in_corpus[span][is_shared[span]])[1]
        prefix = np.lexsort((shared, magnitude))[: prefix_lengths[doc_idx]]
        partition_key = shared[prefix[np.argmax(magnitude[prefix])]]
        rows[doc_idx] = (
            digest,
            np.sort(shared).tobytes(),
            shared[prefix],
            partition_key,
        )
    columns = rows_to_columns(rows, "set_digest", "shared", "rarest", "home")
    return columns | dict(
        doc_id=block.doc_ids, text_hash=block.text_hashes, n_shingles=sizes
    )


def _build_equivalence_classes(sets: DataFrame) -> DataFrame:
    first_values = [
        F.first(name).alias(name) for name in ("n_shingles", "shared", "rarest", "home")
    ]
    return (
        sets.filter(F.col("set_digest").isNotNull())
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
            *first_values,
        )
    )


def _total_class_weight() -> Column:
    return F.sum(F.col("n_shingles") + CLASS_WEIGHT)


def _assign_subpartitions(classes: DataFrame, shard_shingles: int) -> DataFrame:
    """Salt skewed ``home`` keys, adding a subpartition count (``pieces``) and index (``piece``)."""
    shard_counts = classes.groupBy("home").agg(
        F.ceil(_total_class_weight() / shard_shingles).alias("pieces")
    )
    with_counts = skew_safe_left_join(
        classes, shard_counts.filter("pieces > 1"), "home"
    ).fillna({"pieces": 1})
    return with_counts.withColumn("piece", F.pmod(F.xxhash64("set_digest"), "pieces"))


def _build_index_shards(classes: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect classes into one row per shard, keyed by ``home``, ``piece`` and ``extra_keys``."""
    shards = classes.groupBy("home", "pieces", "piece", *extra_keys).agg(
        F.collect_list(F.struct(*_Classes._fields)).alias("classes"),
        F.array_distinct(F.flatten(F.collect_list("rarest"))).alias("rarest"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        _total_class_weight().alias("weight"),
    )
    return shards.withColumn("shard", F.xxhash64("home", "piece", *extra_keys))


def _build_shard_directory(shards: DataFrame, *extra_cols: str) -> DataFrame:
    return shards.selectExpr(
        "explode(rarest) AS shingle",
        "struct(weight, shard) AS rank",
        "smallest",
        "largest",
        *extra_cols,
    )


def _routes(
    sources: DataFrame,
    targets: DataFrame,
    similarity: Fraction,
    on: Sequence[str] = ("shingle",),
) -> DataFrame:
    """Join two shard directories to pair each ``shard`` with every heavier candidate ``host``."""
    numerator, denominator = similarity.as_integer_ratio()
    return (
        sources.alias("guest")
        .join(targets.alias("host"), list(on))
        .filter("guest.rank < host.rank")
        .filter(f"guest.largest * {denominator} >= host.smallest * {numerator}")
        .filter(f"host.largest * {denominator} >= guest.smallest * {numerator}")
        .selectExpr("guest.rank.shard AS shard", "host.rank.shard AS host")
        .distinct()
    )


def _build_all_routes(shards: DataFrame, similarity: Fraction) -> DataFrame:
    directory = _build_shard_directory(shards)
    return _routes(directory, directory, similarity)


def _build_tree_routes(shards: DataFrame, similarity: Fraction) -> DataFrame:
    """Build routes along a binary tree of each ``home`` key's shards, and between tree roots."""
    tree_edges = shards.filter("piece > 0").selectExpr(
        "xxhash64(home, piece DIV 2)", "shard"
    )
    return _build_all_routes(shards.filter("piece = 0"), similarity).union(tree_edges)


def _build_cross_group_routes(
    ungrouped: DataFrame, grouped: DataFrame, similarity: Fraction
) -> DataFrame:
    """Build all routes except those within a ``group``, which are never materialized."""
    ungrouped_dir = _build_shard_directory(ungrouped)
    grouped_dir = _build_shard_directory(grouped, "group")
    shingle_groups = grouped_dir.select("shingle", "group").distinct()
    probes = grouped_dir.withColumnRenamed("group", "own").join(
        shingle_groups, "shingle"
    )
    return union_all(
        [
            _routes(ungrouped_dir, ungrouped_dir, similarity),
            _routes(ungrouped_dir, grouped_dir, similarity),
            _routes(grouped_dir, ungrouped_dir, similarity),
            _routes(
                probes.filter("own != group"),
                grouped_dir,
                similarity,
                on=("shingle", "group"),
            ),
        ]
    )


def _search(shards: DataFrame, routes: DataFrame, similarity: Fraction) -> DataFrame:
    """Find links within each shard and between the two shards of each route."""
    queries = shards.join(routes, "shard").selectExpr(
        "host AS shard", "classes", "true AS visits"
    )
    inputs = shards.selectExpr("shard", "classes", "false AS visits").union(queries)
    return map_groups(
        inputs, "shard", partial(_search_shard, similarity), _LINKS, ["visits"]
    )


def _find_spanning_links(
    classes: DataFrame,
    shards: DataFrame,
    similarity: Fraction,
    shard_shingles: int,
    store: Store,
) -> DataFrame:
    """Find enough links for exact connected components, omitting only redundant ones."""
    skewed_shards = shards.filter("pieces > 1")
    tree_links = store(
        _search(
            skewed_shards, _build_tree_routes(skewed_shards, similarity), similarity
        )
    )
    members = _find_large_components(tree_links, shard_shingles // CLASS_WEIGHT, store)
    rekeyed = (
        classes.filter("pieces > 1")
        .drop("pieces", "piece")
        .join(members, "set_digest", "left")
    )
    rekeyed = store(rekeyed.withColumn("home", F.coalesce("group", "home")))
    resharded = store(
        _build_index_shards(_assign_subpartitions(rekeyed, shard_shingles), "group")
    )
    grouped = resharded.filter("group IS NOT NULL")
    ungrouped = union_all(
        [shards.filter("pieces = 1"), resharded.filter("group IS NULL")]
    )
    routes = _build_cross_group_routes(ungrouped, grouped, similarity)
    return tree_links.union(
        _search(union_all([ungrouped, grouped]), routes, similarity)
    )


def _find_large_components(
    links: DataFrame, size_threshold: int, store: Store
) -> DataFrame:
    """Map ``set_digest`` to ``group`` for components with more than ``size_threshold`` classes."""
    group = F.coalesce("component", "class_id").alias("group")
    members = store(_summarize_linked_classes(links, store).select("set_digest", group))
    large_groups = (
        members.groupBy("group").count().filter(F.col("count") > size_threshold)
    )
    return (
        skew_safe_left_join(members, large_groups, "group")
        .dropna()
        .select("set_digest", "group")
    )


class _Classes(NamedTuple):
    """The equivalence classes of one shard, in columnar form."""

    set_digest: np.ndarray
    class_id: np.ndarray
    copies: np.ndarray
    n_shingles: np.ndarray
    shared: np.ndarray

    @classmethod
    def read(cls, classes: pa.ListScalar) -> "_Classes":
        return cls(
            *(
                field.to_numpy(zero_copy_only=False)
                for field in classes.values.flatten()
            )
        )

    def sets(self) -> list[np.ndarray]:
        return [np.frombuffer(packed, np.int64) for packed in self.shared]

    def report(self, n_links: np.ndarray, linked_to: np.ndarray) -> Columns:
        has_links = n_links > 0
        return {
            "set_digest": self.set_digest[has_links],
            "class_id": self.class_id[has_links],
            "n_links": n_links[has_links],
            "linked_to": linked_to[has_links],
        }


def _search_shard(similarity: Fraction, _: int, batches: Batches) -> Iterator[Columns]:
    """Index a shard's local classes (the first row), then query with local and routed classes."""
    inputs = (
        _Classes.read(classes) for batch in batches for classes in batch["classes"]
    )
    local = next(inputs)
    index = InvertedIndex(local.sets())
    overlap_ratio = similarity / (1 + similarity)
    n_local_links = local.copies - 1
    roots = local.class_id.copy()
    for queries in chain([local], inputs):
        n_links = np.zeros_like(queries.copies)
        linked_to = queries.class_id.copy()
        for i, query in enumerate(queries.sets()):
            min_overlap = _ceil_multiply(
                local.n_shingles + queries.n_shingles[i], overlap_ratio
            )
            if queries is local:
                min_overlap[i:] = len(query) + 1
            matches = index.search(query, min_overlap)
            if len(matches):
                n_links[i] = local.copies[matches].sum()
                n_local_links[matches] += queries.copies[i]
                merged_roots = np.append(roots[matches], queries.class_id[i])
                roots[np.isin(roots, np.unique(merged_roots))] = merged_roots.min()
                # Roots may still change, so link to a matched class, which emits the final root.
                linked_to[i] = local.class_id[matches[0]]
        if n_links.any():
            yield queries.report(n_links, linked_to)
    if n_local_links.any():
        yield local.report(n_local_links, roots)


def _summarize_linked_classes(links: DataFrame, store: Store) -> DataFrame:
    components = connected_components(links.select("class_id", "linked_to"), store)
    totals = links.groupBy("set_digest", "class_id").agg(
        F.sum("n_links").alias("n_links")
    )
    return totals.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )

"""Quintile (equal-frequency) bucketing of scores, used for churn risk and uplift."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.quantiles import exact_quantiles
from holdfast.runtime import materialize
from holdfast.vocabulary import BUCKETS

QUINTILES = tuple(Fraction(k, 5) for k in range(1, 5))


def quintile_edges(
    df: DataFrame, score_col: str, rank_error: float = 0.0
) -> list[float]:
    """Return the four inner bucket edges, or an empty list if there are no scores.

    Edges are exact by default. A non-zero ``rank_error`` uses a single-pass approximation in which
    each edge's rank may be off by that fraction of the rows.
    """
    if rank_error:
        return df.approxQuantile(score_col, [float(q) for q in QUINTILES], rank_error)
    return exact_quantiles(df, score_col, QUINTILES).get(None, [])


def bucket_name(score_col: str, edges: Sequence[float]) -> Column:
    """Return the first bucket with ``score <= edge``. Duplicate edges leave buckets empty."""
    score = F.col(score_col)
    name = F.when(score.isNull(), F.lit(None).cast("string"))
    for bucket, edge in zip(BUCKETS, edges):
        name = name.when(score <= edge, bucket)
    return name.otherwise(BUCKETS[-1])


def with_buckets(
    df: DataFrame,
    score_col: str,
    bucket_col: str,
    rank_error: float = 0.0,
    strict: bool = False,
) -> DataFrame:
    """Add each row's global quintile bucket. The scores are computed only once.

    With ``strict``, raise ``ValueError`` if tied scores produce duplicate edges.
    """
    scores = materialize(df)
    edges = quintile_edges(scores, score_col, rank_error)
    if strict and len(set(edges)) < len(edges):
        raise ValueError(
            f"{score_col} has too many ties for five buckets; the edges are {edges}"
        )
    return scores.withColumn(bucket_col, bucket_name(score_col, edges))

"""Connected components by star contraction (based on Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.storage import Store
from holdfast.operators.skew import skew_safe_left_join


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest reachable id.

    ``edges`` has two id columns. Each iteration reassigns a node's other edges to its parent (its
    smallest neighbour) and links the node to its grandparent, halving path lengths. Minima are
    aggregated map-side and joins are salted, so components can be arbitrarily large.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    directed_edges = store(directed_edges.filter("node != lower").distinct())
    while True:
        parents = store(
            directed_edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        shortcut_edges = skew_safe_left_join(
            parents, grandparents, "parent"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS lower",
            "grandparent IS NOT NULL AS moved",
        )
        rewired_edges = skew_safe_left_join(directed_edges, parents, "node").filter(
            "lower != parent"
        )
        rewired_edges = rewired_edges.selectExpr(
            "lower AS node", "parent AS lower", "true AS moved"
        ).distinct()
        directed_edges = store(shortcut_edges.union(rewired_edges))
        if directed_edges.filter("moved").isEmpty():
            return directed_edges.selectExpr("node", "lower AS component")

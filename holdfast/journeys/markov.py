"""Markov chain channel attribution based on removal effects (Anderl et al., 2016).

Given the fundamental matrix N of expected visits between states, the probability of converting
through channel c is N[start, c] * N[c, converted] / N[c, c], so one solve covers all removals.

Pasted links and typos make channel cardinality unbounded. Only the highest-traffic channels become
hubs in a small dense matrix. Walks through the other channels are extended by self-joins, doubling
in length each iteration until they reach a hub. This reduction does not change the results.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import typed_literal, sum_or_zero
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.operators.skew import with_share
from holdfast.runtime import materialize

MAX_HUBS = 200
# Iteration stops once the total probability of unfinished walks is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-14
# Enough for walks of millions of steps. Longer ones fail the job rather than being truncated.
MAX_DOUBLINGS = 24
_START = "start"
_CONVERTED = "converted"
_LOST = "lost"
_CHANNEL = "channel"


def compute_removal_effects(paths: DataFrame, max_hubs: int = MAX_HUBS) -> DataFrame:
    """Compute the drop in conversion probability without each channel, and its share of credit."""
    path_states = materialize(_explode_path_states(paths))
    transitions = materialize(_compute_transition_probabilities(path_states))
    top_states = (
        transitions.filter(F.col("origin") != _START)
        .groupBy("origin")
        .agg(F.sum("walkers").alias("walkers"))
        .orderBy(F.desc("walkers"), "origin")
        .take(max_hubs)
    )
    states = [_START, _CONVERTED, *(row.origin for row in top_states)]
    hub_indices = typed_literal(
        {state: index for index, state in enumerate(states)}, "map<string, int>"
    )
    walks = transitions.drop("walkers")
    if len(top_states) == max_hubs:
        walks = _propagate_to_hubs(walks, hub_indices)
    walks = walks.withColumns(
        {"from_hub": hub_indices[F.col("origin")], "to_hub": hub_indices[F.col("at")]}
    )

    transition_matrix = np.zeros((len(states), len(states)))
    for from_hub, to_hub, probability in (
        walks.select("from_hub", "to_hub", "chance").dropna().collect()
    ):
        transition_matrix[from_hub, to_hub] = probability
    # Avoid ``inv``: its multithreaded LU can hang after the process forks to start Spark.
    fundamental_matrix = np.linalg.pinv(np.eye(len(states)) - transition_matrix)

    base_conversion = (
        float(fundamental_matrix[0, 1]) if transition_matrix[:, 1].any() else 0.0
    )
    state_channels = path_states.select("state", "channel").distinct()
    channels = materialize(
        _compute_conversion_probabilities(walks, fundamental_matrix, hub_indices).join(
            state_channels, "state"
        )
    )
    total_credit = channels.agg(F.sum("through")).first()[0] if base_conversion else 0.0
    return channels.select(
        "channel",
        F.lit(base_conversion).alias("base_conversion"),
        F.greatest(base_conversion - F.col("through"), F.lit(0.0)).alias(
            "conversion_without"
        ),
        F.try_divide("through", F.lit(base_conversion)).alias("removal_effect"),
        F.try_divide("through", F.lit(total_credit)).alias("credit_share"),
    )


def _explode_path_states(paths: DataFrame) -> DataFrame:
    """Return one row per path and channel, with its Markov ``state`` and the ``previous`` state.

    Consecutive channels unique to one path are always traversed together, so they form one state.
    Otherwise a shared account's long sequence of one-off links would need a transition per link.
    """
    paths_with_id = materialize(
        paths.withColumn("route", F.monotonically_increasing_id())
    )
    touches = paths_with_id.selectExpr(
        "route",
        "users",
        "converted",
        "size(path) AS size",
        "posexplode(path) AS (place, channel)",
    )
    channel_counts = touches.groupBy("channel").agg(
        F.count("*").alias("paths"), F.min("route").alias("route")
    )
    single_path_channels = channel_counts.filter("paths = 1").selectExpr(
        "route", "channel", "true AS one_off"
    )
    flagged = materialize(
        touches.join(single_path_channels, ["route", "channel"], "left")
    )
    shared_touch = F.expr(
        f"if(one_off, NULL, struct(place, '{_CHANNEL}:' || channel AS state))"
    )
    collapsed_state_sql = (
        f"concat_ws('#', '{_CHANNEL}', string(route), string(last_shared.place))"
    )
    previous_state_sql = f"""CASE WHEN place = 0 THEN '{_START}'
        WHEN place = last_shared.place + 1 THEN last_shared.state ELSE {collapsed_state_sql} END"""
    state_columns = {
        "state": F.coalesce(shared_touch["state"], F.expr(collapsed_state_sql)),
        "previous": F.expr(previous_state_sql),
    }
    with_last_shared = with_preceding_aggregates(
        flagged, ["route"], ["place"], latest={"last_shared": shared_touch}
    )
    return with_last_shared.withColumns(state_columns)


def _compute_transition_probabilities(path_states: DataFrame) -> DataFrame:
    """Compute one-step probabilities from ``origin`` to ``at``, omitting the lost state."""
    transitions_sql = f"""stack(3,
        previous, state, if(previous != state, users, 0),
        state, '{_CONVERTED}', if(place = size - 1, converted, 0),
        state, '{_LOST}', if(place = size - 1, users - converted, 0)
    ) AS (origin, at, walkers)"""
    transition_counts = (
        path_states.selectExpr(transitions_sql)
        .filter("walkers > 0")
        .groupBy("origin", "at")
        .agg(F.sum("walkers").alias("walkers"))
    )
    return with_share(transition_counts, "origin", "walkers", "chance").filter(
        F.col("at") != _LOST
    )


def _propagate_to_hubs(transitions: DataFrame, hub_indices: Column) -> DataFrame:
    """Sum the probabilities of all walks from ``origin`` to ``at`` with no intermediate hub.

    After each iteration, ``chance`` covers walks of up to n steps, and ``going`` covers walks of
    exactly n steps that have not reached a hub. Extending the unfinished walks by both gives the
    same quantities for 2n steps.
    """
    walks = transitions.withColumn(
        "going", F.when(hub_indices[F.col("at")].isNull(), F.col("chance"))
    )
    sums = [F.sum(name).alias(name) for name in ("chance", "going")]
    for _ in range(MAX_DOUBLINGS):
        if walks.agg(sum_or_zero("going")).first()[0] <= CONVERGENCE_TOLERANCE:
            return walks.drop("going")
        unfinished_walks = (
            walks.filter("going > 0").drop("chance").toDF("start", "origin", "so_far")
        )
        joined = unfinished_walks.join(walks, "origin")
        extended_walks = joined.selectExpr(
            "start", "at", "so_far * chance", "so_far * going"
        )
        existing_walks = walks.withColumn("going", F.lit(0.0))
        walks = materialize(
            existing_walks.union(extended_walks).groupBy("origin", "at").agg(*sums)
        )
    raise ArithmeticError(f"walks were still under way after {MAX_DOUBLINGS} doublings")


def _compute_conversion_probabilities(
    walks: DataFrame, fundamental_matrix: np.ndarray, hub_indices: Column
) -> DataFrame:
    """Compute the probability of passing ``through`` each channel ``state`` and converting."""
    matrix = typed_literal(fundamental_matrix.tolist(), "array<array<double>>")

    def build_edge(hub: Column, probability: Column) -> Column:
        return F.when(
            hub.isNotNull(), F.struct(hub.alias("hub"), probability.alias("chance"))
        )

    def unit_vector(hub: Column) -> Column:
        return F.array(build_edge(hub, F.lit(1.0)))

    def weighted_sum(edges: Column, value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            edges, F.lit(0.0), lambda acc, edge: acc + edge.chance * value_fn(edge.hub)
        )

    def sum_visits_via_hubs(out_edges: Column, in_edges: Column) -> Column:
        return weighted_sum(
            out_edges, lambda i: weighted_sum(in_edges, lambda j: matrix[i][j])
        )

    # A channel has at most one edge to and from each hub, which bounds the collected lists.
    probability = F.col("chance")
    hub_index = hub_indices[F.col("state")]
    is_outgoing = F.col("state") == F.col("origin")
    is_incoming = F.col("state") == F.col("at")
    out_edges = F.collect_list(
        F.when(is_outgoing, build_edge(F.col("to_hub"), probability))
    )
    in_edges = F.collect_list(
        F.when(is_incoming, build_edge(F.col("from_hub"), probability))
    )
    visits_before_hub = 1 + F.sum(
        F.when(is_outgoing & is_incoming, probability).otherwise(0.0)
    )
    is_non_hub = hub_index.isNull()
    channels = (
        walks.withColumn("state", F.explode(F.array_distinct(F.array("origin", "at"))))
        .filter(F.col("state").startswith(_CHANNEL))
        .groupBy("state")
        .agg(
            F.when(is_non_hub, out_edges)
            .otherwise(unit_vector(hub_index))
            .alias("exits"),
            F.when(is_non_hub, in_edges)
            .otherwise(unit_vector(hub_index))
            .alias("entries"),
            F.when(is_non_hub, visits_before_hub)
            .otherwise(0.0)
            .alias("visits_before_hub"),
        )
    )
    visits_from_start = sum_visits_via_hubs(unit_vector(F.lit(0)), F.col("entries"))
    conversion_probability = sum_visits_via_hubs(F.col("exits"), unit_vector(F.lit(1)))
    self_visits = F.col("visits_before_hub") + sum_visits_via_hubs(
        F.col("exits"), F.col("entries")
    )
    return channels.select(
        "state",
        (visits_from_start * conversion_probability / self_visits).alias("through"),
    )

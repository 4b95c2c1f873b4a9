"""Exact order statistics over any number of rows, without sorting or shuffling them.

Spark's exact ``percentile`` collects every distinct value in one task. Here a quantile sketch
brackets each requested position, and the next pass counts exactly how many values lie below and
inside the bracket. Each pass narrows it by over 100x, until the values inside are few enough to
collect. Ties are only counted, so they add no cost. Millions of rows take two passes, and a
trillion take five. The input is read once per pass and should be stored or materialized.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.values import typed_literal, double_array_literal
from holdfast.operators.frames import collect_at_most

GRID_STEPS = 1000
MAX_COLLECTED_VALUES = 20_000
MAX_GROUPS = 256


@dataclass(frozen=True)
class _Bracket:
    """A closed interval of a group's values, with at most ``size`` values strictly inside."""

    group: Hashable
    low: float
    high: float
    size: int


@dataclass(frozen=True)
class OrderStatistics:
    """A group's non-null count and its values at the requested zero-based positions."""

    count: int
    at: dict[int, float]


def order_statistics(
    df: DataFrame,
    value_col: str,
    positions: Callable[[int], Iterable[int]],
    by: str | None = None,
    max_listed: int = MAX_COLLECTED_VALUES,
) -> dict[Hashable, OrderStatistics]:
    """Return the values at ``positions(count)`` in ascending order, for a small number of groups.

    ``by`` names a string or integer column without nulls; if omitted, the only group is ``None``.
    Null values are ignored, and groups without values are excluded.
    """
    group = F.col(by) if by else F.lit(None).cast("int")
    values = df.select(group.alias("group"), F.col(value_col).alias("x")).filter(
        "x IS NOT NULL"
    )
    sketches = values.groupBy("group").agg(
        F.count("x").alias("inside"), *_sketch_aggregates(F.col("x"))
    )

    results, pending = {}, {}
    for sketch in collect_at_most(sketches, MAX_GROUPS, "groups to rank"):
        results[sketch.group] = OrderStatistics(sketch.inside, {})
        for position in positions(sketch.inside):
            pending.setdefault(
                _narrow_bracket(sketch.group, sketch, position), set()
            ).add(position)

    while pending:
        current, pending = pending, {}
        for bracket, summary in _summarize_brackets(values, list(current), max_listed):
            for position in current[bracket]:
                offset = position - summary.through_low
                if not summary.below_low <= position < summary.through_high:
                    raise RuntimeError(
                        "the rows changed between passes; materialize them first"
                    )
                if offset < 0:
                    results[bracket.group].at[position] = bracket.low
                elif offset >= summary.inside:
                    results[bracket.group].at[position] = bracket.high
                elif summary.listed:
                    results[bracket.group].at[position] = summary.listed[offset]
                else:
                    pending.setdefault(
                        _narrow_bracket(bracket.group, summary, offset), set()
                    ).add(position)
    return results


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    by: str | None = None,
    interpolate: bool = True,
) -> dict[Hashable, list[float]]:
    """Return each group's value at position ``q * (count - 1)`` for every q in ``probabilities``.

    Fractional positions are interpolated linearly, or rounded down if ``interpolate`` is False.
    """

    def get_adjacent_positions(count: int) -> set[int]:
        return {
            round_fn(q * (count - 1))
            for q in probabilities
            for round_fn in (floor, ceil)
        }

    def compute_quantile(stats: OrderStatistics, q: Fraction) -> float:
        position = q * (stats.count - 1)
        low = stats.at[floor(position)]
        high = stats.at[ceil(position)]
        return low + (high - low) * float(position % 1) if interpolate else low

    return {
        group: [compute_quantile(stats, q) for q in probabilities]
        for group, stats in order_statistics(
            df, value_col, get_adjacent_positions, by
        ).items()
    }


def _sketch_aggregates(value: Column) -> list[Column]:
    """Return aggregates for the exact min and max and evenly spaced approximate quantiles."""
    probabilities = double_array_literal(
        step / GRID_STEPS for step in range(1, GRID_STEPS)
    )
    return [
        F.min(value).alias("least"),
        F.percentile_approx(value, probabilities, 2 * GRID_STEPS).alias("grid"),
        F.max(value).alias("greatest"),
    ]


def _narrow_bracket(group: Hashable, sketch: Row, position: int) -> _Bracket:
    """Bracket a position on the grid, with a two-step margin for the sketch's half-step error."""
    grid = [sketch.least, *sketch.grid, sketch.greatest]
    low_idx = max((position - 1) * GRID_STEPS // sketch.inside - 2, 0)
    high_idx = min((position + 2) * GRID_STEPS // sketch.inside + 3, GRID_STEPS)
    size = ceil((high_idx - low_idx + 1) * sketch.inside / GRID_STEPS)
    return _Bracket(group, grid[low_idx], grid[high_idx], size)


def _summarize_brackets(
    values: DataFrame, brackets: list[_Bracket], max_listed: int
) -> list[tuple[_Bracket, Row]]:
    """Count values relative to each bracket and collect or sketch those inside, in one pass."""
    by_group = {}
    for index, bracket in enumerate(brackets):
        is_small = bracket.size <= max_listed
        by_group.setdefault(
            "" if bracket.group is None else str(bracket.group), []
        ).append(
            {"number": index, "low": bracket.low, "high": bracket.high, "few": is_small}
        )
    value_type = values.schema["x"].dataType.simpleString()
    entry_type = (
        f"struct<number: int, low: {value_type}, high: {value_type}, few: boolean>"
    )
    lookup = typed_literal(by_group, f"map<string, array<{entry_type}>>")
    all_small = all(bracket.size <= max_listed for bracket in brackets)
    x = F.col("x")
    inside = F.expr("x > low AND x < high")
    summaries = (
        values.select("x", F.inline(lookup[F.expr("coalesce(string(`group`), '')")]))
        .groupBy("number")
        .agg(
            F.expr("count_if(x < low) AS below_low"),
            F.expr("count_if(x <= low) AS through_low"),
            F.expr("count_if(x <= high) AS through_high"),
            F.count_if(inside).alias("inside"),
            F.sort_array(F.collect_list(F.when(inside & F.col("few"), x))).alias(
                "listed"
            ),
            *(
                []
                if all_small
                else _sketch_aggregates(F.when(inside & ~F.col("few"), x))
            ),
        )
    )
    return [(brackets[row.number], row) for row in summaries.collect()]

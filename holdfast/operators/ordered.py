"""Running totals and last non-null values in sort order, for groups too large for one task.

A standard window sends a whole group, or the whole table if there are no keys, to a single task.
Here a hot group is range-partitioned into slices by its sort order. Each slice is windowed
independently, seeded with a carry row that aggregates the preceding slices. The rows are shuffled
once, as for any window, and groups of normal size are not split.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holdfast.operators.frames import union_all
from holdfast.operators.skew import SAMPLES_PER_SPLIT, sample_for_partitioning

SLICE_COL = "_slice"
IS_SPLIT_COL = "_is_cut"
COPIES_COL = "_copies"
_CARRY_COL = "_carried"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Slicing:
    """Range-partitioning plan for hot groups: ``cuts`` are JSON bounds with schema ``places``."""

    places: StructType
    is_hot: Column
    cuts: list[str]

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Slicing":
        """Pick evenly spaced range bounds from a sorted sample; a group with several is hot."""
        sort_keys = df.select(*keys, *order)
        group_hash = F.xxhash64(F.lit(0), *keys)
        helper_cols = {
            "_group": group_hash,
            "_json": F.to_json(F.struct(*sort_keys.columns), _JSON_OPTIONS),
        }
        sample = sample_for_partitioning(sort_keys).withColumns(helper_cols).toArrow()
        ascending = [(name, "ascending") for name in sort_keys.columns]
        candidates = sample.sort_by(ascending, null_placement="at_start")[
            ::SAMPLES_PER_SPLIT
        ]
        groups = candidates["_group"].to_pylist()
        json_rows = candidates["_json"].to_pylist()
        if not keys:
            return cls(sort_keys.schema, F.lit(True), json_rows or ["{}"])
        hot_groups = {group for group, count in Counter(groups).items() if count > 1}
        bounds = [
            json_row
            for group, json_row in zip(groups, json_rows)
            if group in hot_groups
        ]
        return cls(sort_keys.schema, group_hash.isin(sorted(hot_groups)), bounds)

    @property
    def heavy_ties(self) -> bool:
        """Whether rows tied on keys and sort order, which cannot be split, fill a whole slice."""
        return len(set(self.cuts)) < len(self.cuts)

    def apply(self, df: DataFrame) -> DataFrame:
        """Assign slices, collapsing duplicates on heavy ties; ``COPIES_COL`` is the row weight."""
        if self.heavy_ties:
            return self.number(
                df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COL))
            )
        return self.number(df.withColumn(COPIES_COL, F.lit(1).cast("long")))

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``IS_SPLIT_COL`` and ``SLICE_COL``.

        The slice index is the number of bounds below the row in a hot group, and 0 otherwise. It is
        found by binary search, with one projection per step so that it stays in generated code.
        """
        bounds = F.from_json(
            F.lit(f"[{','.join(self.cuts)}]"), ArrayType(self.places), _JSON_OPTIONS
        )
        sort_key = F.struct(*self.places.fieldNames())
        initial_cols = {
            IS_SPLIT_COL: self.is_hot,
            SLICE_COL: F.lit(0),
            "_cuts": bounds,
            "_place": sort_key,
        }
        sliced_df = df.withColumns(initial_cols)
        for bit in reversed(range(len(self.cuts).bit_length())):
            probe = f"{SLICE_COL} + {1 << bit}"
            step = f"if({IS_SPLIT_COL} AND get(_cuts, {probe} - 1) < _place, {probe}, {SLICE_COL})"
            sliced_df = sliced_df.withColumn(SLICE_COL, F.expr(step))
        return sliced_df.drop("_cuts", "_place")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    Rows are sorted by ``order`` ascending, nulls first, or in reverse with ``backwards``. Each of
    ``totals`` sums an expression over the preceding rows (0 if there are none); each of ``latest``
    takes its last non-null value among them. The input is read several times, so it should be
    stored or materialized. Slices are planned here unless the input already has them; the result
    keeps ``IS_SPLIT_COL`` and ``SLICE_COL`` for further passes.
    """
    totals, latest = dict(totals or {}), dict(latest or {})
    if SLICE_COL not in df.columns:
        df = Slicing.plan(df, keys, order).number(df)
    direction, last_by = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)

    def last_non_null(name: str) -> Column:
        return last_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
            name
        )

    data_rows = df.withColumns({**totals, **latest, _CARRY_COL: F.lit(False)})
    slice_aggs = (
        data_rows.filter(IS_SPLIT_COL)
        .groupBy(*keys, SLICE_COL)
        .agg(*[F.sum(name).alias(name) for name in totals], *map(last_non_null, latest))
    )
    if keys:
        group_window = Window.partitionBy(*keys).orderBy(direction(SLICE_COL))
        carry_rows = slice_aggs.withColumns(
            _preceding_aggregates(group_window, totals, latest)
        )
    else:
        carry_rows = _aggregate_preceding_slices(slice_aggs, totals, latest, backwards)
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(
        F.desc(_CARRY_COL), *map(direction, order)
    )
    return (
        union_all([data_rows, carry_rows.withColumn(_CARRY_COL, F.lit(True))])
        .withColumns(_preceding_aggregates(slice_window, totals, latest))
        .filter(~F.col(_CARRY_COL))
        .drop(_CARRY_COL)
    )


def _preceding_aggregates(
    window: WindowSpec, totals: Iterable, latest: Iterable
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in totals},
        **{name: F.last(name, ignorenulls=True).over(preceding) for name in latest},
    }


def _aggregate_preceding_slices(
    slice_aggs: DataFrame, totals: Iterable, latest: Iterable, backwards: bool
) -> DataFrame:
    """Compute ``_preceding_aggregates`` on the driver for the slices of a table without keys.

    Collects one row per slice, so at most about ``MAX_SPLITS`` rows.
    """
    summaries, acc, carry_rows = slice_aggs.toArrow(), {}, []
    for summary in sorted(
        summaries.to_pylist(), key=lambda row: row[SLICE_COL], reverse=backwards
    ):
        carry_rows.append(acc | {SLICE_COL: summary[SLICE_COL]})
        acc |= {name: acc.get(name, 0) + (summary[name] or 0) for name in totals}
        acc |= {name: summary[name] for name in latest if summary[name] is not None}
    table = pa.Table.from_pylist(carry_rows, summaries.schema)
    return slice_aggs.sparkSession.createDataFrame(table, slice_aggs.schema).coalesce(1)

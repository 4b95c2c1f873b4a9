"""Incremental updates of the daily user facts from nightly loads.

The table is partitioned by week. Each load reads only its own events and the affected partitions,
and writes only changed rows. The rows and the list of applied loads are committed atomically.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.facts import user_day_merge_aggs, build_user_day_facts
from holdfast.functions.times import date_literal, week_number
from holdfast.operators.frames import collect_at_most
from holdfast.runtime import materialize
from holdfast.sources.tables import Table

FACT_KEYS = ("user_id", "day")
# Sanity limit on collected weeks or load dates; no realistic date range exceeds it.
MAX_PERIODS = 200_000


def update_facts_incrementally(
    events: DataFrame, first_incremental_date: date, target: Table
) -> DataFrame:
    """Merge pending loads from ``events`` into the target table and return its rows.

    A new table is bootstrapped in one batch from the loads before ``first_incremental_date``.
    Any later loads that have not been applied are then merged in chronological order.
    """
    load_date = F.col("load_date")
    if not target.exists():
        history = _aggregate_load_facts(
            events.filter(load_date < date_literal(first_incremental_date))
        )
        cutoff = first_incremental_date.isoformat()
        target.upsert(
            history,
            FACT_KEYS,
            partition=week_partition(),
            built_before=cutoff,
            applied=[],
        )

    metadata = target.notes()
    is_incremental = load_date >= date_literal(
        date.fromisoformat(metadata["built_before"])
    )
    pending_events = events.filter(
        is_incremental & ~load_date.cast("string").isin(metadata["applied"])
    )
    pending_loads = collect_at_most(
        pending_events.select(load_date).distinct(), MAX_PERIODS, "loads"
    )
    for (day,) in sorted(pending_loads):
        merge_load(events, day, target)
    return target.read()


def merge_load(events: DataFrame, load_date: date, target: Table) -> None:
    """Merge one load's events into the daily facts, skipping the load if already applied."""
    metadata = target.notes()
    load_id = load_date.isoformat()
    if load_id < metadata["built_before"] or load_id in metadata["applied"]:
        return
    new_facts = materialize(
        _aggregate_load_facts(
            events.filter(F.col("load_date") == date_literal(load_date))
        )
    )
    affected_weeks = collect_at_most(
        new_facts.select(week_partition()).distinct(), MAX_PERIODS, "weeks"
    )
    merged = (
        target.read_matching(
            new_facts.select(*FACT_KEYS), [week for (week,) in affected_weeks]
        )
        .unionByName(new_facts)
        .groupBy(*FACT_KEYS)
        .agg(*user_day_merge_aggs(), F.max("last_load_date").alias("last_load_date"))
    )
    target.upsert(
        merged,
        FACT_KEYS,
        partition=week_partition(),
        applied=[*metadata["applied"], load_id],
    )


def week_partition() -> Column:
    """Return the weekly partition expression for the daily fact table."""
    return week_number(F.col("day"))


def _aggregate_load_facts(events: DataFrame) -> DataFrame:
    return build_user_day_facts(events, F.max("load_date").alias("last_load_date"))

"""Dashboard measures: headline KPIs, slicer breakdowns and subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.labels import is_labelled
from holdfast.functions.segments import is_high_risk
from holdfast.sources import published
from holdfast.sources.tables import Warehouse
from holdfast.vocabulary import SEGMENT_COLUMNS

SLICERS = (*SEGMENT_COLUMNS, "risk_bucket")


def compute_headline_measures(
    warehouse: Warehouse,
    churn_reduction: float = 0.0,
    slicer: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the six headline measures from the published tables, each with one row per user.

    ``churn_reduction`` is the fraction of high-risk customers assumed to be saved. ``slicer``
    filters the customers and ``by`` groups the result; both may use any column in ``SLICERS``.
    """
    revenue = warehouse.read(published.CUSTOMER_SNAPSHOT).select("user_id", "rev90")
    customers = (
        warehouse.read(published.DIM_USERS)
        .join(revenue, "user_id", "left")
        .join(warehouse.read(published.PREDICTIONS), "user_id", "left")
        .join(warehouse.read(published.UPLIFT_EFFECTS), "user_id", "left")
    )
    if slicer is not None:
        customers = customers.filter(slicer)
    high_risk_count = F.count_if(is_high_risk())
    return customers.groupBy(*by).agg(
        F.count("*").alias("customers"),
        F.avg("churn_proba").alias("avg_churn_risk"),
        high_risk_count.alias("high_risk_customers"),
        F.sum("rev90").alias("revenue_90d"),
        (high_risk_count * float(churn_reduction)).alias("expected_saves"),
        F.avg("uplift").alias("avg_uplift"),
    )


def build_measure_cube(risk_scores: DataFrame) -> DataFrame:
    """Aggregate risk and revenue over all 16 slicer grouping sets, identified by ``grouping_id``.

    Pre-aggregates to the finest grain so the cube expands aggregated rows rather than user rows.
    """
    base_agg = risk_scores.groupBy(*SLICERS).agg(
        F.count("*").alias("users"),
        F.sum("churn_proba").alias("risk"),
        F.count_if(is_high_risk()).alias("high_risk"),
        F.sum("rev90").alias("revenue"),
    )
    totals = base_agg.cube(*SLICERS).agg(
        F.sum("users").alias("customers"),
        (F.sum("risk") / F.sum("users")).alias("avg_churn_risk"),
        F.sum("high_risk").alias("high_risk_customers"),
        F.sum("revenue").alias("revenue_90d"),
        F.grouping_id().cast("int").alias("grouping_id"),
    )
    return totals.select("grouping_id", *totals.columns[:-1])


def build_churn_rollup(users: DataFrame) -> DataFrame:
    """Roll up observed churn by region, plan and channel. ``depth`` counts the grouping columns."""
    counts = users.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("customers"),
        F.count_if(is_labelled()).alias("labelled"),
        F.count_if(F.col("is_churn") == 1).alias("churners"),
    )
    count_cols = counts.columns[len(SEGMENT_COLUMNS) :]
    depth = len(SEGMENT_COLUMNS) - F.bit_count(F.grouping_id())
    return (
        counts.rollup(*SEGMENT_COLUMNS)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in count_cols])
        .select(
            "depth",
            *counts.columns,
            F.try_divide("churners", "labelled").alias("churn_rate")
        )
    )

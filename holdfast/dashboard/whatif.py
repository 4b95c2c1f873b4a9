"""What-if metrics: customers and revenue saved by retaining a share of high-risk customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.segments import is_high_risk
from holdfast.functions.values import typed_literal, sum_or_zero
from holdfast.operators.frames import collect_at_most, null_safe_join
from holdfast.vocabulary import SEGMENT_COLUMNS

MAX_SLIDER_VALUES = 100_000
# Array columns holding a saved scenario's selected values, in SEGMENT_COLUMNS order.
SLICER_SELECTION_COLUMNS = ("regions", "plans", "acq_channels")


def compute_saves_grid(risk: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute expected saves per segment for each churn reduction slider value."""
    rate_rows = collect_at_most(
        rates.select("churn_reduction"), MAX_SLIDER_VALUES, "slider values"
    )
    reduction = F.col("churn_reduction")
    exploded_rates = F.explode(
        typed_literal([rate for (rate,) in rate_rows], "array<double>")
    )
    return (
        _aggregate_by_segment(risk)
        .withColumn("churn_reduction", exploded_rates)
        .select(
            *SEGMENT_COLUMNS,
            reduction,
            "high_risk_customers",
            _expected_saves(),
            (F.col("high_risk_revenue") * reduction).alias("revenue_saved"),
        )
    )


def compute_scenario_saves(risk: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute expected saves for each saved scenario's slicer and slider selections.

    Each scenario is exploded into the segment cube cells it covers, so they can be looked up with
    an equi-join. A slicer with no selection maps to the total for that column.
    """
    count_aggs = [
        sum_or_zero(name).alias(name) for name in ("customers", "high_risk_customers")
    ]
    cube = (
        _aggregate_by_segment(risk)
        .cube(*SEGMENT_COLUMNS)
        .agg(F.grouping_id().alias("level"), *count_aggs)
    )

    cells = scenarios.withColumn("churn_reduction", _selected_value("reductions"))
    grouping_id = F.lit(0)
    for segment_col, selection_col in zip(SEGMENT_COLUMNS, SLICER_SELECTION_COLUMNS):
        cells = cells.withColumn(
            segment_col, F.explode_outer(_distinct_selections(selection_col))
        )
        grouping_id = 2 * grouping_id + F.col(segment_col).isNull().cast("long")
    join_keys = ("level", *SEGMENT_COLUMNS)
    return (
        null_safe_join(cells.withColumn("level", grouping_id), cube, join_keys, "left")
        .groupBy("scenario_id")
        .agg(*count_aggs, F.first("churn_reduction").alias("churn_reduction"))
        .select("*", _expected_saves())
    )


def _aggregate_by_segment(risk: DataFrame) -> DataFrame:
    return risk.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("customers"),
        F.count_if(is_high_risk()).alias("high_risk_customers"),
        sum_or_zero(F.when(is_high_risk(), F.col("rev90"))).alias("high_risk_revenue"),
    )


def _expected_saves() -> Column:
    return (F.col("high_risk_customers") * F.col("churn_reduction")).alias(
        "expected_saves"
    )


def _distinct_selections(selection_col: str) -> Column:
    return F.array_distinct(F.array_compact(selection_col))


def _selected_value(selection_col: str) -> Column:
    """Return the slider value if exactly one distinct value is selected, otherwise 0."""
    return F.when(
        F.size(_distinct_selections(selection_col)) == 1, F.array_max(selection_col)
    ).otherwise(0.0)

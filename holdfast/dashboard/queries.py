"""Dashboard queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.churn.scoring import score_snapshot
from holdfast.dashboard import pages, sketches
from holdfast.dashboard.measures import (
    build_churn_rollup,
    compute_headline_measures,
    build_measure_cube,
)
from holdfast.dashboard.trends import compute_daily_trend
from holdfast.dashboard.whatif import compute_saves_grid, compute_scenario_saves
from holdfast.explain.shapley import Explainer
from holdfast.features.facts import build_user_dimension
from holdfast.features.labels import with_labels
from holdfast.plans.datasets import Datasets
from holdfast.runtime import run_concurrently
from holdfast.sources import published
from holdfast.sources.raw import RawData
from holdfast.sources.tables import Table, Warehouse
from holdfast.uplift.effects import stratified_effects
from holdfast.vocabulary import MODEL_COLUMNS, SEGMENT_COLUMNS

# What-if slider value used on the headline page.
HEADLINE_CHURN_REDUCTION = 0.10


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables and compute the six headline measures from them."""
    return compute_headline_measures(
        _build_dashboard_warehouse(spark, data_dir), HEADLINE_CHURN_REDUCTION
    )


def kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six headline measures by region, plan and channel."""
    warehouse = _build_dashboard_warehouse(spark, data_dir)
    return compute_headline_measures(
        warehouse, HEADLINE_CHURN_REDUCTION, by=SEGMENT_COLUMNS
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn risk and revenue per slicer combination, with subtotals and a grand total."""
    return build_measure_cube(Datasets(spark, data_dir).risk(*SEGMENT_COLUMNS, "rev90"))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observed churn by region, plan and acquisition channel."""
    raw = RawData(spark, data_dir)
    return build_churn_rollup(with_labels(raw.users, raw.labels))


def risk_bucket_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, risk and revenue per risk bucket for the overview page."""
    return pages.build_bucket_overview(Datasets(spark, data_dir).risk("rev90"))


def churn_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score, rank, top drivers and key features for the explorer page."""
    data = Datasets(spark, data_dir)
    return pages.build_explorer_table(
        data.risk(*MODEL_COLUMNS), Explainer.of(data.model)
    )


def uplift_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize estimated uplift and observed retention per uplift bucket (causal impact page)."""
    training = Datasets(spark, data_dir).training
    return pages.summarize_uplift_by_bucket(
        stratified_effects(training, keep=("treatment", "retained"))
    )


def risk_uplift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and revenue by risk bucket and uplift bucket."""
    return pages.build_risk_uplift_matrix(
        Datasets(spark, data_dir).risk_and_uplift("rev90")
    )


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each region's top 100 high-risk customers by expected promotion revenue gain."""
    return pages.select_top_targets(
        Datasets(spark, data_dir).risk_and_uplift("region", "rev90")
    )


def whatif_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers and revenue saved per segment for each churn reduction slider value."""
    data = Datasets(spark, data_dir)
    return compute_saves_grid(
        data.risk(*SEGMENT_COLUMNS, "rev90"), data.table("whatif_rates")
    )


def whatif_scenario_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected saves for each saved dashboard scenario."""
    data = Datasets(spark, data_dir)
    return compute_scenario_saves(
        data.risk(*SEGMENT_COLUMNS, "rev90"), data.table("whatif_scenarios")
    )


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users, events, orders and revenue, plus trailing 7-day revenue."""
    raw = RawData(spark, data_dir)
    return compute_daily_trend(raw.events, raw.orders)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily and monthly active users."""
    daily_sketches = sketches.daily_user_sketches(RawData(spark, data_dir).events)
    return sketches.active_users(
        Table.scratch(spark, "daily_user_sketches").replace(daily_sketches).read()
    )


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users at each funnel stage by channel and month, with totals."""
    return sketches.estimate_funnel_reach(RawData(spark, data_dir).events)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of event values and order amounts per month and category."""
    raw = RawData(spark, data_dir)
    return sketches.estimate_value_quantiles(raw.users, raw.events, raw.orders)


def _build_dashboard_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with users, the snapshot, served model predictions and linear uplift."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    training = data.training
    run_concurrently(
        spark,
        lambda: warehouse.table(published.DIM_USERS).replace(
            build_user_dimension(data.users)
        ),
        lambda: warehouse.table(published.CUSTOMER_SNAPSHOT).replace(
            training.drop("is_churn")
        ),
        lambda: score_snapshot(
            training, data.model, warehouse.table(published.PREDICTIONS)
        ),
        lambda: warehouse.table(published.UPLIFT_EFFECTS).replace(
            stratified_effects(training)
        ),
    )
    return warehouse

"""Entry points for scheduled jobs. Each takes only paths and plain values.

``raw`` is a folder of input tables or a warehouse populated by ``load``. A ``warehouse`` is a
folder of published tables, and any other path refers to a single table. If ``schema`` is given,
the warehouse's tables are also registered under that schema in the Spark catalog.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from holdfast.churn.binning import MAX_BINS
from holdfast.churn.boosting import PRODUCTION
from holdfast.churn.model import ChurnModel
from holdfast.churn.promotion import run_champion_challenger
from holdfast.churn.scoring import load_bucket_edges, score_snapshot
from holdfast.churn.training import train_and_publish
from holdfast.dashboard.measures import compute_headline_measures
from holdfast.explain.drivers import publish_explanations
from holdfast.features.incremental import update_facts_incrementally
from holdfast.features.labels import derive_labels, publish_labels, build_training_set
from holdfast.features.snapshot import backfill_history, publish_clean_layer
from holdfast.ingest.export import export_tables, profile_exported_tables
from holdfast.ingest.load import load_deliveries
from holdfast.operators.frames import create_small_dataframe
from holdfast.plans.nightly import refresh_scores
from holdfast.plans.publishing import publish_dashboard_tables
from holdfast.plans.refresh import FullRefresh
from holdfast.quality.checks import check_raw_data
from holdfast.sources import published
from holdfast.sources.landing import LandingFolder
from holdfast.sources.raw import open_raw
from holdfast.sources.schemas import EVENTS
from holdfast.sources.tables import CsvTable, Table, Warehouse
from holdfast.streaming.live import LiveTables
from holdfast.streaming.loading import start_ingestion_stream
from holdfast.streaming.sink import Sink
from holdfast.uplift.effects import publish_effects
from holdfast.uplift.forests import ForestSettings
from holdfast.vocabulary import CHURN_INACTIVITY_DAYS, CHURN_EXEMPT_PLAN


def load(spark: SparkSession, *, landing: str, target: str) -> DataFrame:
    """Overwrite the raw tables in a warehouse with the CSV files from a landing folder."""
    return load_deliveries(LandingFolder(spark, landing), Warehouse(spark, target))


def export(
    spark: SparkSession, *, raw: str, target: str, verify: bool = False
) -> DataFrame:
    """Write each raw table as CSV into its own folder, and optionally profile the output."""
    tables = export_tables(open_raw(spark, raw), Warehouse(spark, target))
    folders = [table.current_folders() for table in tables]
    return (
        profile_exported_tables(tables)
        if verify
        else create_small_dataframe(spark, folders, "folder string")
    )


def check(spark: SparkSession, *, raw: str, target: str) -> DataFrame:
    """Validate events, orders and promotions, and store the rows that fail."""
    return check_raw_data(open_raw(spark, raw), Table(spark, target))


def label(
    spark: SparkSession,
    *,
    raw: str,
    target: str,
    as_of: date,
    silence_days: int = CHURN_INACTIVITY_DAYS,
    exempt_plan: str = CHURN_EXEMPT_PLAN,
) -> DataFrame:
    """Derive churn labels from user inactivity and write them as CSV."""
    tables = open_raw(spark, raw)
    labels = derive_labels(
        tables.users, tables.events, as_of, silence_days, exempt_plan
    )
    return publish_labels(labels, CsvTable(spark, target))


def features(
    spark: SparkSession, *, raw: str, warehouse: str, as_of: date, schema: str = ""
) -> DataFrame:
    """Publish the user dimension, the daily facts and the feature snapshot for a date."""
    tables = Warehouse(spark, warehouse, schema)
    return publish_clean_layer(open_raw(spark, raw).activity, as_of, tables)


def backfill(
    spark: SparkSession,
    *,
    raw: str,
    target: str,
    dates: Sequence[date],
    rebuild: bool = False,
) -> DataFrame:
    """Backfill point-in-time snapshots for the dates missing from a history table."""
    return backfill_history(
        open_raw(spark, raw).activity, dates, Table(spark, target), rebuild
    )


def merge_facts(
    spark: SparkSession, *, raw: str, target: str, first_load: date
) -> DataFrame:
    """Incrementally merge unprocessed nightly loads into the daily user facts."""
    return update_facts_incrementally(
        open_raw(spark, raw).events, first_load, Table(spark, target)
    )


def train(
    spark: SparkSession,
    *,
    raw: str,
    warehouse: str,
    schema: str = "",
    trees: int = PRODUCTION.trees,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Train on the published snapshot; publish the model, its metrics and its predictions."""
    tables = Warehouse(spark, warehouse, schema)
    settings = replace(PRODUCTION, trees=trees)
    training_set = build_training_set(tables, open_raw(spark, raw).labels)
    return train_and_publish(training_set, tables, settings, max_bins=max_bins).metrics


def promote(
    spark: SparkSession,
    *,
    raw: str,
    warehouse: str,
    model: str,
    schema: str = "",
    trees: int = PRODUCTION.trees,
) -> DataFrame:
    """Train a challenger, and publish it with its predictions only if it beats the champion."""
    tables = Warehouse(spark, warehouse, schema)
    settings = replace(PRODUCTION, trees=trees)
    training_set = build_training_set(tables, open_raw(spark, raw).labels)
    run_champion_challenger(
        training_set, ChurnModel.open(spark, model), tables, settings
    )
    return tables.read(published.PROMOTION)


def score(
    spark: SparkSession, *, snapshot: str, model: str, target: str, edges: str = ""
) -> DataFrame:
    """Overwrite the predictions using a saved model, with new or stored bucket edges."""
    bucket_edges = load_bucket_edges(Table(spark, edges)) if edges else None
    users = Table(spark, snapshot).read()
    return score_snapshot(
        users, ChurnModel.open(spark, model), Table(spark, target), bucket_edges
    )


def explain(
    spark: SparkSession, *, snapshot: str, model: str, drivers: str, importance: str
) -> DataFrame:
    """Overwrite each user's top drivers and the global feature importance using a saved model."""
    users = Table(spark, snapshot).read()
    saved_model = ChurnModel.open(spark, model)
    return publish_explanations(
        users, saved_model, Table(spark, drivers), Table(spark, importance)
    )


def uplift(
    spark: SparkSession,
    *,
    raw: str,
    warehouse: str,
    schema: str = "",
    trees: int = ForestSettings.trees,
    max_depth: int = ForestSettings.max_depth,
    min_leaf_users: int = ForestSettings.min_leaf_users,
) -> DataFrame:
    """Estimate and publish each user's uplift from the published snapshot."""
    tables = Warehouse(spark, warehouse, schema)
    training_set = build_training_set(tables, open_raw(spark, raw).labels)
    settings = ForestSettings(trees, max_depth, min_leaf_users)
    return publish_effects(
        training_set, tables.table(published.UPLIFT_EFFECTS), settings
    )


def dashboard(
    spark: SparkSession,
    *,
    warehouse: str,
    churn_reduction: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the headline measures from the published tables, overall or by slicer columns."""
    return compute_headline_measures(
        Warehouse(spark, warehouse), churn_reduction, by=by
    )


def nightly(
    spark: SparkSession,
    *,
    raw: str,
    landing: str,
    model: str,
    warehouse: str,
    as_of: date,
    schema: str = "",
) -> DataFrame:
    """Ingest new files, rebuild the snapshot and publish updated scores."""
    saved_model = ChurnModel.open(spark, model)
    tables = Warehouse(spark, warehouse, schema)
    return refresh_scores(open_raw(spark, raw), landing, saved_model, as_of, tables)


def refresh(
    spark: SparkSession,
    *,
    raw: str,
    warehouse: str,
    as_of: date,
    schema: str = "",
    run_id: str = "",
) -> DataFrame:
    """Run the full pipeline from features to dashboard, or resume an interrupted run."""
    tables = Warehouse(spark, warehouse, schema)
    return FullRefresh(open_raw(spark, raw), tables, as_of, run_id).run()


def publish(
    spark: SparkSession,
    *,
    raw: str,
    model: str,
    warehouse: str,
    schema: str,
    as_of: date,
) -> DataFrame:
    """Rebuild all dashboard tables with a saved model and register them in a catalog schema."""
    inputs = open_raw(spark, raw)
    saved_model = ChurnModel.open(spark, model)
    tables = Warehouse(spark, warehouse, schema)
    return publish_dashboard_tables(
        inputs.activity, inputs.labels, saved_model, as_of, tables
    )


def stream(
    spark: SparkSession,
    *,
    keep: Literal[
        "facts",
        "funnel",
        "sessions",
        "snapshot",
        "scores",
        "alerts",
        "promotions",
        "tickets",
    ],
    raw: str,
    target: str,
    as_of: date,
    model: str = "",
    every: str = "",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream updates from raw Parquet folders to a table, on an interval or until caught up."""
    live_tables = LiveTables(open_raw(spark, raw), as_of, files_per_batch, model)
    sink = Sink(Table(spark, target), every)
    getattr(live_tables, keep)(sink).awaitTermination()
    return sink.table.read()


def stream_load(
    spark: SparkSession,
    *,
    landing: str,
    target: str,
    rejected: str,
    every: str = "",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Load event CSV files as they land, each exactly once."""
    sink = Sink(Table(spark, target), every)
    start_ingestion_stream(
        landing, EVENTS, sink, Table(spark, rejected), files_per_batch
    ).awaitTermination()
    return sink.table.read()


def sql(
    spark: SparkSession, *, warehouse: str, statement: str, target: str = ""
) -> DataFrame:
    """Run SQL over a warehouse's published tables, and optionally store the result."""
    Warehouse(spark, warehouse).register_views()
    result = spark.sql(statement)
    return Table(spark, target).replace(result).read() if target else result


def query(spark: SparkSession, *, name: str, data: str, target: str = "") -> DataFrame:
    """Run a predefined query, such as journeys.user_sessions, and optionally store the result."""
    package, _, function = name.partition(".")
    result = getattr(import_module(f"holdfast.{package}.queries"), function)(
        spark, data
    )
    return Table(spark, target).replace(result).read() if target else result

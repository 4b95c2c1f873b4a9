"""Predefined load and export queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ingest.deliveries import Deliveries
from holdfast.ingest.export import export_tables, profile_exported_tables
from holdfast.ingest.load import load_deliveries
from holdfast.ingest.users import merge_users, with_change_type
from holdfast.plans.datasets import Datasets
from holdfast.sources.schemas import USERS
from holdfast.sources.tables import Warehouse


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into typed tables and return counts and totals per table."""
    return load_deliveries(
        Datasets(spark, data_dir).landing(), Warehouse.scratch(spark)
    )


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV and return row, null and distinct counts per exported column."""
    return profile_exported_tables(
        export_tables(Datasets(spark, data_dir), Warehouse.scratch(spark))
    )


def merge_delivered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered user records and return the user table with each row's change type."""
    data = Datasets(spark, data_dir)
    deliveries = Deliveries.read(data.landing([USERS]))
    return with_change_type(
        merge_users(data.users, deliveries, Warehouse.scratch(spark)), data.users
    )

"""Predefined end-to-end pipelines over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.ingest.intake import NIGHTLY_FEEDS
from holdfast.operators.frames import union_all
from holdfast.plans.datasets import Datasets
from holdfast.plans.nightly import refresh_scores
from holdfast.plans.publishing import publish_dashboard_tables
from holdfast.plans.refresh import FullRefresh
from holdfast.sources.raw import Activity
from holdfast.sources.schemas import ACTIVITY_FEEDS
from holdfast.sources.tables import Warehouse
from holdfast.vocabulary import DELIVERY_DATE, SNAPSHOT_DATE


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish all tables from raw data; return one row of row counts and KPIs."""
    return FullRefresh(
        Datasets(spark, data_dir), Warehouse.scratch(spark), SNAPSHOT_DATE
    ).run()


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's key features and churn risk after ingesting the latest files."""
    datasets = Datasets(spark, data_dir)
    landing_folder = datasets.landing(NIGHTLY_FEEDS).location
    scored_df = refresh_scores(
        datasets,
        landing_folder,
        datasets.model,
        DELIVERY_DATE,
        Warehouse.scratch(spark),
    )
    features = (
        "plan_at_signup",
        "v30",
        "rev90",
        "inactivity_days",
        "campaign_exposures",
    )
    return scored_df.select("user_id", *features, "churn_proba", "risk_bucket")


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``clean`` before and after late-arriving data; summarize what other sessions read."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse(spark, Warehouse.scratch(spark).location, schema="clean")
    is_on_time = F.col("load_date") <= date_literal(SNAPSHOT_DATE)
    on_time_activity = Activity(
        datasets.users,
        *[datasets.read(feed).filter(is_on_time) for feed in ACTIVITY_FEEDS]
    )

    def publish(run_number: int, activity: Activity) -> DataFrame:
        summary_df = publish_dashboard_tables(
            activity, datasets.labels, datasets.model, SNAPSHOT_DATE, warehouse
        )
        return summary_df.select(F.lit(run_number).alias("run"), "*")

    return union_all([publish(1, on_time_activity), publish(2, datasets.activity)])

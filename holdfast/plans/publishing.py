"""Publish the dashboard tables to the catalog, so any session sharing it can query them by name."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import score_snapshot
from holdfast.explain.drivers import publish_explanations
from holdfast.features.labels import with_labels
from holdfast.features.snapshot import publish_clean_layer
from holdfast.operators.frames import create_small_dataframe
from holdfast.runtime import map_concurrently, run_concurrently
from holdfast.sources import published
from holdfast.sources.raw import Activity
from holdfast.sources.tables import Table, Warehouse
from holdfast.uplift.effects import stratified_effects

# Maps each table to the column summed as its control total, a quick check for changed data.
CONTROL_TOTALS = {
    published.DIM_USERS: None,
    published.FACT_USER_DAY: "engagement_score",
    published.FACT_ORDERS_DAY: "revenue",
    published.CUSTOMER_SNAPSHOT: "rev90",
    published.FEATURES_TRAINING: "rev90",
    published.PREDICTIONS: "churn_proba",
    published.SHAP_GLOBAL: "abs_mean_shap",
    published.SHAP_TOP_FEATURES: None,
    published.UPLIFT_EFFECTS: "uplift",
}


def publish_dashboard_tables(
    activity: Activity,
    labels: DataFrame,
    model: ChurnModel,
    snapshot_date: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Rebuild the tables in ``CONTROL_TOTALS`` using a saved model and stratified uplift estimates.

    Returns a summary of each table as read from the warehouse's catalog schema by a new session.
    """
    snapshot = publish_clean_layer(activity, snapshot_date, warehouse)

    def explain_model() -> None:
        importance_table = Table.scratch(warehouse.spark, published.GLOBAL_IMPORTANCE)
        publish_explanations(
            snapshot,
            model,
            warehouse.table(published.SHAP_TOP_FEATURES),
            importance_table,
        )
        warehouse.table(published.SHAP_GLOBAL).replace(
            importance_table.read().drop("importance_rank")
        )

    def estimate_uplift() -> None:
        training_table = warehouse.table(published.FEATURES_TRAINING)
        training_table.replace(with_labels(snapshot, labels))
        warehouse.table(published.UPLIFT_EFFECTS).replace(
            stratified_effects(training_table.read())
        )

    run_concurrently(
        warehouse.spark,
        lambda: score_snapshot(snapshot, model, warehouse.table(published.PREDICTIONS)),
        explain_model,
        estimate_uplift,
    )
    return _summarize_catalog_tables(warehouse.spark, warehouse.schema, CONTROL_TOTALS)


def _summarize_catalog_tables(
    spark: SparkSession, schema: str, table_names: Iterable[str]
) -> DataFrame:
    new_session = spark.newSession()

    def summarize_table(name: str) -> tuple:
        df = new_session.sql(f"SELECT * FROM {schema}.{name}")
        totals = df.selectExpr(
            "count(*)", f"sum(double({CONTROL_TOTALS[name] or 'NULL'}))"
        )
        return name, df.columns, *totals.first()

    summary_schema = "table_name string, column_names array<string>, row_count bigint, value_sum double"
    return create_small_dataframe(
        spark, map_concurrently(spark, summarize_table, table_names), summary_schema
    )

"""Churn score explanation queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from holdfast.explain.drivers import (
    summarize_drivers_by_bucket,
    publish_explanations,
    publish_importance,
)
from holdfast.explain.sensitivity import (
    compute_partial_dependence,
    compute_permutation_importance,
)
from holdfast.explain.shapley import Explainer
from holdfast.features.labels import is_labelled
from holdfast.plans.datasets import Datasets
from holdfast.sources import published
from holdfast.sources.tables import Table
from holdfast.vocabulary import MODEL_COLUMNS


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's exact Shapley values per user and feature, in log-odds."""
    data = Datasets(spark, data_dir)
    explainer = Explainer.of(data.model)
    shap_df = explainer.by_feature(explainer.attribute(data.snapshot), "user_id")
    return shap_df.withColumn("base_value", F.lit(explainer.base_value))


def explain_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top three drivers and the global feature importance ranking."""
    data = Datasets(spark, data_dir)
    drivers_table = Table.scratch(spark, published.TOP_DRIVERS)
    importance_table = Table.scratch(spark, published.GLOBAL_IMPORTANCE)
    return publish_explanations(
        data.snapshot, data.model, drivers_table, importance_table
    )


def explain_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the served model's top 20 features by mean absolute Shapley value."""
    data = Datasets(spark, data_dir)
    explainer = Explainer.of(data.model)
    target = Table.scratch(spark, published.GLOBAL_IMPORTANCE)
    return publish_importance(explainer.attribute(data.snapshot), explainer, target)


def drivers_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature contributions to churn scores per risk bucket."""
    data = Datasets(spark, data_dir)
    return summarize_drivers_by_bucket(
        data.risk(*MODEL_COLUMNS), Explainer.of(data.model)
    )


def risk_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of risk on inactivity, tickets and promotions, per plan."""
    data = Datasets(spark, data_dir)
    return compute_partial_dependence(data.snapshot, data.model)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the served model's ROC-AUC when each snapshot column is permuted."""
    data = Datasets(spark, data_dir)
    return compute_permutation_importance(
        data.training.filter(is_labelled()), data.model
    )

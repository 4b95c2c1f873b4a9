"""Shapley value summaries: top drivers per user and global feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.churn.model import ChurnModel
from holdfast.explain.shapley import TOP_N_FEATURES, SHAP_VALUES, Explainer
from holdfast.functions.values import typed_literal
from holdfast.operators.frames import create_small_dataframe
from holdfast.runtime import materialize, run_concurrently
from holdfast.sources.tables import Table

DRIVER_COLUMNS = ("top1_feature", "top2_feature", "top3_feature")
# Differences within this tolerance are rounding error; such ties are broken by feature name.
TIE_TOLERANCE = 1e-12


def with_top_drivers(shap_df: DataFrame, explainer: Explainer) -> DataFrame:
    """Add the names of each row's top three features by absolute Shapley value."""
    feature_names = typed_literal(explainer.names, "array<string>")
    top_position_sql = (
        f"array_position(transform(_sizes, x -> x >= _largest - {TIE_TOLERANCE}), true)"
    )
    df = shap_df.withColumn("_sizes", F.transform(SHAP_VALUES, F.abs))
    for column in DRIVER_COLUMNS:
        remaining_magnitudes = F.expr(
            "transform(_sizes, (x, place) -> if(place = _leader, NULL, x))"
        )
        df = (
            df.withColumn("_largest", F.array_max("_sizes"))
            .withColumn("_leader", F.expr(f"int({top_position_sql}) - 1"))
            .withColumns(
                {
                    column: F.get(feature_names, "_leader"),
                    "_sizes": remaining_magnitudes,
                }
            )
        )
    return df.drop("_sizes", "_largest", "_leader")


def publish_importance(
    shap_df: DataFrame, explainer: Explainer, target: Table
) -> DataFrame:
    """Overwrite ``target`` with the top 20 features by mean absolute Shapley value."""
    top_features = (
        explainer.by_feature(shap_df)
        .groupBy("feature")
        .agg(F.avg(F.abs("shap_value")).alias("size"))
        .orderBy(F.desc("size"), "feature")
        .take(TOP_N_FEATURES)
    )
    rows = [
        (feature, rank, importance)
        for rank, (feature, importance) in enumerate(top_features, start=1)
    ]
    schema = "feature string, importance_rank int, abs_mean_shap double"
    return target.replace(
        create_small_dataframe(target.spark, rows, schema).coalesce(1)
    ).read()


def publish_explanations(
    snapshot: DataFrame,
    model: ChurnModel,
    drivers_table: Table,
    importance_table: Table,
) -> DataFrame:
    """Compute Shapley values once, overwrite both tables and return the per-user drivers."""
    explainer = Explainer.of(model)
    drivers_df = with_top_drivers(explainer.attribute(snapshot), explainer)
    explanations = materialize(
        drivers_df.select("user_id", *DRIVER_COLUMNS, SHAP_VALUES)
    )
    run_concurrently(
        snapshot.sparkSession,
        lambda: drivers_table.replace(explanations.drop(SHAP_VALUES)),
        lambda: publish_importance(explanations, explainer, importance_table),
    )
    return drivers_table.read()


def summarize_drivers_by_bucket(risk: DataFrame, explainer: Explainer) -> DataFrame:
    """Compute mean SHAP, mean absolute SHAP and top-driver counts per risk bucket and feature."""
    explanations = with_top_drivers(explainer.attribute(risk), explainer)
    return (
        explainer.by_feature(explanations, "risk_bucket", "top1_feature")
        .groupBy("risk_bucket", "feature")
        .agg(
            F.count("*").alias("users"),
            F.avg("shap_value").alias("mean_shap"),
            F.avg(F.abs("shap_value")).alias("abs_mean_shap"),
            F.count_if(F.col("top1_feature") == F.col("feature")).alias(
                "top_driver_users"
            ),
        )
    )

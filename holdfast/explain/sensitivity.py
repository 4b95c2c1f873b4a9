"""Model sensitivity analysis: perturb one snapshot column at a time and rescore."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.churn.model import ChurnModel
from holdfast.functions.sampling import user_hash
from holdfast.functions.values import typed_literal
from holdfast.operators.frames import create_small_dataframe
from holdfast.operators.ranking import (
    DEFAULT_THRESHOLD,
    ranking_metrics,
    with_row_number,
)
from holdfast.runtime import run_concurrently, repartition_users
from holdfast.vocabulary import MODEL_COLUMNS, SEED

# Values at which each column's partial dependence curve is evaluated.
PARTIAL_DEPENDENCE_GRID = {
    "inactivity_days": (0, 15, 30, 45, 60, 90),
    "sup30": (0, 1, 2, 4),
    "campaign_exposures": (0, 1, 2),
}


def compute_partial_dependence(
    snapshot: DataFrame,
    model: ChurnModel,
    grid: Mapping[str, Sequence[int]] = PARTIAL_DEPENDENCE_GRID,
) -> DataFrame:
    """Compute mean risk per plan with one column set to each grid value, alongside actual risk."""
    grid_points = [
        {"feature": name, "set_to": value} for name in grid for value in grid[name]
    ]
    exploded_grid = F.inline(
        typed_literal(grid_points, "array<struct<feature: string, set_to: int>>")
    )
    replicated_df = model.score(repartition_users(snapshot), "actual").select(
        "*", exploded_grid
    )
    perturbed_df = _with_feature_replaced(
        replicated_df, {name: F.col("set_to") for name in grid}
    )
    return (
        model.score(perturbed_df)
        .groupBy("feature", "set_to", "plan_at_signup")
        .agg(
            F.count("*").alias("customers"),
            F.avg("churn_proba").alias("avg_risk"),
            F.avg("actual").alias("actual_avg_risk"),
            F.count_if(F.col("churn_proba") >= DEFAULT_THRESHOLD).alias(
                "predicted_churners"
            ),
        )
    )


def compute_permutation_importance(
    labelled_df: DataFrame, model: ChurnModel, seed: int = SEED
) -> DataFrame:
    """Compute the ROC-AUC drop from permuting each column. The input should be materialized.

    Users are numbered in two independent random orders and joined on row number, pairing each
    recipient with a donor of feature values. This uniform permutation is reused for all columns.
    """

    def number_rows_randomly(salt: str, column_mapping: Mapping[str, str]) -> DataFrame:
        hashed_df = labelled_df.select(
            user_hash(seed, salt).alias("lot"), *column_mapping
        )
        return (
            with_row_number(hashed_df, ["lot"], "place")
            .drop("lot")
            .withColumnsRenamed(column_mapping)
        )

    donor_columns = {name: f"given_{name}" for name in MODEL_COLUMNS}
    recipients, donors = run_concurrently(
        labelled_df.sparkSession,
        lambda: number_rows_randomly(
            "take", {name: name for name in ("user_id", "is_churn", *MODEL_COLUMNS)}
        ),
        lambda: number_rows_randomly("give", donor_columns),
    )
    exploded_features = F.explode(
        typed_literal(["none", *MODEL_COLUMNS], "array<string>")
    )
    replicated_df = repartition_users(recipients.join(donors, "place")).withColumn(
        "feature", exploded_features
    )
    permuted_df = _with_feature_replaced(
        replicated_df, {name: F.col(donor_columns[name]) for name in donor_columns}
    )
    metrics = ranking_metrics(
        model.score(permuted_df), "churn_proba", "is_churn", by=["feature"]
    )
    auc = dict(metrics.select("feature", "roc_auc").collect())
    base_auc = auc.get("none")
    rows = [
        (name, base_auc, None if base_auc is None else base_auc - auc[name])
        for name in MODEL_COLUMNS
    ]
    schema = "feature string, base_auc double, auc_drop double"
    return create_small_dataframe(labelled_df.sparkSession, rows, schema)


def _with_feature_replaced(
    df: DataFrame, replacements: Mapping[str, Column]
) -> DataFrame:
    """In each row, replace the value of the column named by ``feature``."""
    return df.withColumns(
        {
            name: F.when(F.col("feature") == name, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )

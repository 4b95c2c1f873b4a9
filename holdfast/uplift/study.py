"""Treatment, outcome and doubly robust score definitions for the causal study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.churn.split import assign_cv_fold
from holdfast.features.labels import is_labelled
from holdfast.functions.values import value_or_null

FOLDS = 2
SCORE_COLUMNS = (
    "user_id",
    "fold",
    "treatment",
    "retained",
    "propensity",
    "retain_treated",
    "retain_control",
    "dr_score",
)


def with_outcomes(df: DataFrame) -> DataFrame:
    """Add ``treatment`` (exposed to any promotion) and ``retained`` (null if unknown)."""
    return df.withColumns(
        {
            "treatment": (F.col("campaign_exposures") > 0).cast("int"),
            "retained": F.when(is_labelled(), 1 - F.col("is_churn")),
        }
    )


def study_users(df: DataFrame) -> DataFrame:
    """Return labelled users with their treatment, outcome and cross-fitting fold."""
    return with_outcomes(df.filter(is_labelled())).withColumn(
        "fold", assign_cv_fold(FOLDS)
    )


def with_dr_score(df: DataFrame) -> DataFrame:
    """Add ``dr_score``, the predicted effect corrected by the inverse-propensity-weighted residual.

    Its mean estimates the average treatment effect if either the propensity or the retention
    model is correctly specified (Robins, Rotnitzky and Zhao, 1994).
    """
    treated = F.col("treatment")
    retained = F.col("retained")
    propensity = F.col("propensity")
    pred_treated = F.col("retain_treated")
    pred_control = F.col("retain_control")
    return df.withColumn(
        "dr_score",
        (pred_treated - pred_control)
        + treated * (retained - pred_treated) / propensity
        - (1 - treated) * (retained - pred_control) / (1 - propensity),
    )


def in_arm(treatment: int, value: Column | str) -> Column:
    """Return ``value`` for users in the given arm and null otherwise, which aggregates ignore."""
    return value_or_null(F.col("treatment") == treatment, value)


def arm_sizes() -> list[Column]:
    """Return aggregate expressions that count ``treated`` and ``control`` users."""
    return [
        F.count_if(F.col("treatment") == 1).alias("treated"),
        F.count_if(F.col("treatment") == 0).alias("control"),
    ]


def mean_effect() -> list[Column]:
    """Return aggregate expressions for the mean doubly robust score and its standard error."""
    std_error = F.try_divide(F.stddev_samp("dr_score"), F.sqrt(F.count("dr_score")))
    return [F.avg("dr_score").alias("avg_uplift"), std_error.alias("std_error")]

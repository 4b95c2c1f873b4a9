"""Deterministic doubly robust scores computed from per-stratum counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import broadcast_if_small, null_safe_join
from holdfast.uplift.study import with_dr_score
from holdfast.vocabulary import CHURN_INACTIVITY_DAYS

_RATE_COLUMNS = ("propensity", "retain_treated", "retain_control")


def stratified_scores(study_df: DataFrame) -> DataFrame:
    """Score each user in the materialized ``study_df`` using their stratum's out-of-fold rates.

    Strata are defined by plan and dormancy. Laplace smoothing adds one success and one failure,
    so every rate is strictly between 0 and 1 and defaults to 0.5 without observations.
    """

    def smoothed_rate(success: str, where: str) -> Column:
        return F.expr(
            f"(count_if({where} AND {success}) + 1) / (count_if({where}) + 2)"
        )

    is_dormant = F.coalesce(
        F.col("inactivity_days") >= CHURN_INACTIVITY_DAYS, F.lit(True)
    )
    users_df = study_df.withColumn("dormant", is_dormant)
    rates_df = users_df.groupBy(
        "plan_at_signup", "dormant", (1 - F.col("fold")).alias("fold")
    ).agg(
        smoothed_rate("treatment = 1", where="true").alias("propensity"),
        smoothed_rate("retained = 1", where="treatment = 1").alias("retain_treated"),
        smoothed_rate("retained = 1", where="treatment = 0").alias("retain_control"),
    )
    join_keys = ("plan_at_signup", "dormant", "fold")
    joined_df = null_safe_join(
        users_df, broadcast_if_small(rates_df), join_keys, "left"
    )
    return with_dr_score(joined_df.fillna(0.5, _RATE_COLUMNS).drop("dormant"))

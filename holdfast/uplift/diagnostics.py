"""Uplift diagnostics: segment effects, covariate balance, gain curves and confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.segments import explode_segments
from holdfast.functions.values import sum_or_zero, variance
from holdfast.operators.arrays import from_matrix
from holdfast.operators.frames import unpivot_numeric_columns, add_placeholder_rows
from holdfast.operators.ranking import with_row_number
from holdfast.uplift.study import arm_sizes, in_arm, mean_effect
from holdfast.vocabulary import NUMERIC_COVARIATES, SEED


def effects_by_segment(scores: DataFrame) -> DataFrame:
    """Compute the raw retention difference and the adjusted effect, overall and per segment."""
    raw_gap = F.avg(in_arm(1, "retained")) - F.avg(in_arm(0, "retained"))
    segmented_df = scores.select(
        explode_segments(with_total=True), "treatment", "retained", "dr_score"
    )
    return (
        add_placeholder_rows(segmented_df, "dimension string", [("all",)])
        .groupBy("dimension", "segment")
        .agg(*arm_sizes(), raw_gap.alias("raw_gap"), *mean_effect())
    )


def compute_covariate_balance(
    scores: DataFrame, covariates: Sequence[str] = NUMERIC_COVARIATES
) -> DataFrame:
    """Compute standardised mean differences before and after inverse propensity weighting."""
    value = F.col("value")
    propensity = F.col("propensity")

    def weighted_mean(arm: int, weight: Column) -> Column:
        total_weight = F.sum(in_arm(arm, F.when(value.isNotNull(), weight)))
        return F.sum(in_arm(arm, weight * value)) / total_weight

    treated_mean = F.avg(in_arm(1, value))
    control_mean = F.avg(in_arm(0, value))
    weighted_diff = weighted_mean(1, 1 / propensity) - weighted_mean(
        0, 1 / (1 - propensity)
    )
    pooled_std = F.sqrt((variance(in_arm(1, value)) + variance(in_arm(0, value))) / 2)
    unpivoted_df = unpivot_numeric_columns(
        scores, covariates, keep=("treatment", "propensity")
    )
    return (
        add_placeholder_rows(unpivoted_df, "feature string", zip(covariates))
        .groupBy(F.col("feature").alias("covariate"))
        .agg(
            treated_mean.alias("treated_mean"),
            control_mean.alias("control_mean"),
            F.try_divide(treated_mean - control_mean, pooled_std).alias(
                "raw_difference"
            ),
            F.try_divide(weighted_diff, pooled_std).alias("weighted_difference"),
        )
    )


def gain_curve(effects: DataFrame) -> DataFrame:
    """Compute the cumulative gain in retained customers by decile of descending uplift."""
    ranked_df = with_row_number(
        effects.withColumn("descent", -F.col("uplift")), ["descent", "user_id"], "place"
    )
    user_decile = F.expr(f"int((place - 1) * 10 div {max(effects.count(), 1)}) + 1")
    decile_totals = ranked_df.groupBy(user_decile.alias("own_decile")).agg(
        F.count("*").alias("users"),
        *arm_sizes(),
        sum_or_zero(in_arm(1, "retained")).alias("treated_retained"),
        sum_or_zero(in_arm(0, "retained")).alias("control_retained"),
    )
    expected_retained = F.col("control_retained") * F.try_divide("treated", "control")
    return (
        decile_totals.withColumn(
            "decile", F.explode(F.sequence("own_decile", F.lit(10)))
        )
        .groupBy("decile")
        .agg(*[F.sum(name).alias(name) for name in decile_totals.columns[1:]])
        .withColumn("gain", F.col("treated_retained") - expected_retained)
    )


def bootstrap_interval(
    scores: DataFrame,
    group_col: str = "plan_at_signup",
    num_resamples: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% percentile interval for each group's mean score using the Poisson bootstrap.

    Each user has a Poisson(1) weight in a resample, so ``n`` users with the same score have a total
    weight of Poisson(n). Users are therefore grouped by score first and sampled together.
    """

    @F.arrow_udf("array<bigint>")
    def sample_weights(seeds: pa.Array, user_counts: pa.Array) -> pa.Array:
        pairs = zip(seeds.to_numpy().view(np.uint64), user_counts.to_numpy())
        weights = [
            np.random.default_rng(row_seed).poisson(n, num_resamples)
            for row_seed, n in pairs
        ]
        return from_matrix(np.array(weights).reshape(-1, num_resamples))

    def mean_score(weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(weight_col) * F.col("dr_score")), F.sum(weight_col)
        )

    resample_weights = F.posexplode_outer(
        sample_weights(F.xxhash64(F.lit(seed), group_col, "dr_score"), "count")
    )
    return (
        scores.groupBy(group_col, "dr_score")
        .count()
        .select("*", resample_weights.alias("resample", "drawn"))
        .groupBy(group_col, "resample")
        .agg(
            F.sum("count").alias("users"),
            mean_score("count").alias("observed"),
            mean_score("drawn").alias("resampled"),
        )
        .groupBy(group_col)
        .agg(
            F.max("users").alias("users"),
            F.max("observed").alias("avg_uplift"),
            F.percentile("resampled", 0.025).alias("low"),
            F.percentile("resampled", 0.975).alias("high"),
        )
    )

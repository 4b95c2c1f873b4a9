"""Numeric feature profiling: distributions, correlations and drift."""

from datetime import date
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.functions.values import (
    clip,
    typed_literal,
    is_true,
    value_or_null,
    sum_or_zero,
    variance,
)
from holdfast.operators.buckets import QUINTILES
from holdfast.operators.frames import unpivot_numeric_columns, add_placeholder_rows
from holdfast.operators.quantiles import exact_quantiles
from holdfast.runtime import materialize
from holdfast.vocabulary import NUMERIC_FEATURES

# Sums are rounded to this many decimals before binning, so float error does not split equal values.
DRIFT_DECIMALS = 3


def profile_by_class(labelled_df: DataFrame) -> DataFrame:
    """Compute summary statistics of each numeric feature for churned and for retained users."""
    long_df = unpivot_numeric_columns(labelled_df, NUMERIC_FEATURES, keep=["is_churn"])
    group_key = F.concat_ws(" ", "feature", "is_churn")
    value = F.col("value")
    medians = exact_quantiles(
        long_df.withColumn("of", group_key), "value", [Fraction(1, 2)], by="of"
    )
    return long_df.groupBy("feature", "is_churn").agg(
        F.count("*").alias("users"),
        F.count_if(value.isNull()).alias("nulls"),
        F.avg(value).alias("mean"),
        F.sqrt(variance(value)).alias("std_dev"),
        F.min(value).alias("minimum"),
        F.get(typed_literal(medians, "map<string, array<double>>")[group_key], 0).alias(
            "median"
        ),
        F.max(value).alias("maximum"),
    )


def compute_correlations(labelled_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the label.

    Each pair of columns uses the rows where both are non-null.
    """
    col_names = sorted((*NUMERIC_FEATURES, "is_churn"))
    pairs = list(combinations(range(len(col_names)), 2))
    pairs_array = typed_literal(
        [{"i": i, "j": j} for i, j in pairs], "array<struct<i: int, j: int>>"
    )
    pairs_df = (
        labelled_df.select(F.array(*col_names).alias("values"), F.inline(pairs_array))
        .selectExpr("i", "j", "values[i] AS a", "values[j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    a = F.col("a")
    b = F.col("b")
    names_array = typed_literal(col_names, "array<string>")
    coefficient = F.try_divide(
        F.covar_pop(a, b), F.sqrt(variance(a)) * F.sqrt(variance(b))
    )
    return (
        add_placeholder_rows(pairs_df, "i int, j int", pairs)
        .groupBy("i", "j")
        .agg(
            F.get(names_array, "i").alias("feature_a"),
            F.get(names_array, "j").alias("feature_b"),
            F.count(a).alias("users"),
            clip(coefficient, -1.0, 1.0).alias("correlation"),
        )
        .drop("i", "j")
    )


def compute_drift(
    history: DataFrame, baseline_date: date, current_date: date
) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) between two snapshot dates.

    The bins are the baseline quintiles, plus one for nulls. Add-one (Laplace) smoothing prevents
    an empty bin from making the index infinite.
    """
    double_cols = [name for name, dtype in history.dtypes if dtype == "double"]
    rounded_df = history.withColumns(
        {name: F.round(name, DRIFT_DECIMALS) for name in double_cols}
    )
    features_df = materialize(rounded_df.select("snapshot_date", *NUMERIC_FEATURES))
    long_df = unpivot_numeric_columns(
        features_df, NUMERIC_FEATURES, keep=["snapshot_date"]
    )
    value = F.col("value")
    is_baseline, is_current = (
        F.col("snapshot_date") == date_literal(day)
        for day in (baseline_date, current_date)
    )

    edges = exact_quantiles(
        long_df.filter(is_baseline), "value", QUINTILES, "feature", interpolate=False
    )
    feature_edges = typed_literal(edges, "map<string, array<double>>")[F.col("feature")]
    above_edge_flags = [
        is_true(F.get(feature_edges, k) < value).cast("int")
        for k in range(len(QUINTILES))
    ]
    num_bins = len(QUINTILES) + 2
    in_null_bin = F.col("bin") == num_bins - 1

    def count_users(condition: Column) -> Column:
        return sum_or_zero(value_or_null(condition, "users"))

    def mean(date_filter: Column) -> Column:
        return F.try_divide(
            F.sum(value_or_null(date_filter, "total")),
            count_users(date_filter & ~in_null_bin),
        )

    def psi_term(bin_index: int) -> Column:
        baseline_share, current_share = (
            (count_users(date_filter & (F.col("bin") == bin_index)) + 1)
            / (count_users(date_filter) + num_bins)
            for date_filter in (is_baseline, is_current)
        )
        return (current_share - baseline_share) * F.log(current_share / baseline_share)

    bin_col = (
        F.when(value.isNull(), num_bins - 1)
        .otherwise(sum(above_edge_flags))
        .alias("bin")
    )
    histogram = long_df.groupBy("feature", "snapshot_date", bin_col).agg(
        F.count("*").alias("users"), F.sum(value).alias("total")
    )
    return (
        add_placeholder_rows(histogram, "feature string", zip(NUMERIC_FEATURES))
        .groupBy("feature")
        .agg(
            sum(map(psi_term, range(num_bins))).alias("psi"),
            mean(is_baseline).alias("mean_before"),
            mean(is_current).alias("mean_after"),
            count_users(is_baseline & in_null_bin).alias("nulls_before"),
            count_users(is_current & in_null_bin).alias("nulls_after"),
        )
    )

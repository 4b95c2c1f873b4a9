"""Test that the generic operators return exact results and split skewed keys."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators.arrays import sum_over_batches
from holdfast.operators.buckets import with_buckets
from holdfast.operators.design import Design
from holdfast.operators.frames import (
    TooLargeError,
    broadcast_if_small,
    collect_at_most,
    create_small_dataframe,
)
from holdfast.operators.ordered import (
    COPIES_COL,
    SLICE_COL,
    Slicing,
    with_preceding_aggregates,
)
from holdfast.operators.quantiles import exact_quantiles, order_statistics
from holdfast.operators.ranking import ranking_metrics, with_rank
from holdfast.operators.regression import fit_logistic, fitted_value
from holdfast.operators.skew import Salting, skew_safe_left_join, repeat_rows
from holdfast.runtime import materialize
from tests.support.compare import assert_same_rows

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data where key 0 and value 0 each cover a third of the rows, with nulls in both columns."""
    return materialize(
        spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 500 + 1 END AS key",
            "CASE WHEN id % 3 = 1 THEN 0D WHEN id % 11 != 0 THEN hash(id) / 8 END AS value",
        )
    )


def get_max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_window_functions(skewed, keys, backwards):
    sparse_id = F.when(F.col("id") % 9_001 == 0, F.col("id"))
    order_cols = ["value", "id"]
    actual = with_preceding_aggregates(
        skewed, keys, order_cols, {"total": F.col("id")}, {"last": sparse_id}, backwards
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc if backwards else F.asc, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "id",
        F.coalesce(F.sum("id").over(preceding_window), F.lit(0)).alias("total"),
        F.last(sparse_id, ignorenulls=True).over(preceding_window).alias("last"),
    )
    assert_same_rows(actual.select("id", "total", "last"), expected.toArrow())


def test_slicing_splits_only_hot_keys(skewed):
    sliced_df = Slicing.plan(skewed, ["key"], ["id"]).apply(skewed)
    assert get_max_group_size(sliced_df, "key", SLICE_COL) < NUM_ROWS / 16
    split_keys = (
        sliced_df.groupBy("key")
        .agg(F.count_distinct(SLICE_COL).alias("slices"))
        .where("slices > 1")
    )
    assert {row.key for row in split_keys.collect()} == {0, None}


def test_slicing_collapses_duplicate_rows(skewed):
    df = skewed.drop("id")
    sliced_df = Slicing.plan(df, ["key"], ["value"]).apply(df)
    assert get_max_group_size(sliced_df, "key", SLICE_COL) < NUM_ROWS / 16
    assert sliced_df.agg(F.sum(COPIES_COL)).first()[0] == NUM_ROWS


def test_salting_spreads_hot_and_null_keys(skewed):
    salting = Salting.plan(skewed, "key")
    assert salting.hot == [0]
    assert (
        get_max_group_size(salting.scatter(skewed), *salting.join_keys) < NUM_ROWS / 16
    )


def test_skew_safe_left_join_matches_plain_left_join(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        skew_safe_left_join(skewed, lookup_df, "key"),
        skewed.join(lookup_df, "key", "left").toArrow(),
    )


def test_repeat_rows_numbers_every_copy(spark):
    counts = create_small_dataframe(
        spark, [("a", 1), ("b", 20), ("c", 21)], "name string, copies bigint"
    )
    copies = repeat_rows(counts, "copies", "copy", per_task=10).select("name", "copy")
    expected = [
        (name, index)
        for name, num_copies in counts.collect()
        for index in range(num_copies)
    ]
    assert sorted(copies.collect()) == sorted(expected)


@pytest.mark.parametrize("max_listed", [20_000, 10])
def test_order_statistics_are_exact_after_any_number_of_passes(skewed, max_listed):
    values = np.sort(skewed.select("value").dropna().toArrow()["value"].to_numpy())
    positions = [0, 1, 777, len(values) // 2, len(values) - 4_321, len(values) - 1]
    stats = order_statistics(
        skewed, "value", lambda _: positions, max_listed=max_listed
    )[None]
    assert stats.count == len(values)
    assert stats.at == {position: values[position] for position in positions}


def test_quantiles_interpolate_within_each_group(skewed):
    df = skewed.withColumn("half", F.col("id") % 2)
    actual = exact_quantiles(df, "value", [Fraction(1, 7), Fraction(9, 10)], by="half")
    for half, group in df.toPandas().groupby("half"):
        assert actual[half] == pytest.approx(
            group.value.quantile([1 / 7, 0.9]).tolist(), rel=1e-12
        )


@pytest.mark.parametrize(
    ("scores", "buckets"),
    [
        ([], []),
        ([3.0], ["Very Low"]),
        ([1.0, None, 1.0], ["Very Low", None, "Very Low"]),
        ([0.0, 1.0], ["Very Low", "Very High"]),
        ([1.0, 2.0, 2.0, 2.0, 3.0, 4.0], [*["Very Low"] * 4, "High", "Very High"]),
        ([1.0, 2.0, 3.0, 4.0, 5.0], ["Very Low", "Low", "Medium", "High", "Very High"]),
    ],
)
def test_score_on_boundary_falls_in_lower_bucket(spark, scores, buckets):
    df = create_small_dataframe(spark, enumerate(scores), "id int, score double")
    assert [
        row.name for row in sorted(with_buckets(df, "score", "name").collect())
    ] == buckets


def test_strict_bucketing_rejects_duplicate_boundaries(skewed):
    with pytest.raises(ValueError, match="too many ties"):
        with_buckets(skewed, "value", "bucket", strict=True)


def test_equal_scores_share_a_rank(skewed):
    df = skewed.where("value IS NOT NULL")
    expected = df.select(
        "id", F.rank().over(Window.orderBy(F.desc("value"))).cast("long")
    )
    actual = with_rank(df, "value", "id", "rank").select("id", "rank")
    assert_same_rows(actual, expected.toDF("id", "rank").toArrow())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], (0.75, 5 / 6, 2 / 3)),
        ([(0.5, 0), (0.5, 0), (0.5, 0), (0.5, 1)], (0.5, 0.25, 0.4)),
        ([(0.2, 0), (0.3, 0)], (None, None, 0.0)),
        ([(0.2, 1), (0.9, 1)], (None, 1.0, 2 / 3)),
    ],
)
def test_ranking_metrics_match_hand_calculations(spark, rows, expected):
    metrics = ranking_metrics(
        create_small_dataframe(spark, rows, "p double, y int"), "p", "y"
    ).first()
    assert (metrics.roc_auc, metrics.average_precision, metrics.f1) == pytest.approx(
        expected
    )


def test_partial_sums_are_merged_by_tree_aggregation(skewed):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    total = sum_over_batches(skewed, count_and_sum, partitions=16, fan_in=3)
    assert total.tolist() == [NUM_ROWS, NUM_ROWS * (NUM_ROWS - 1) / 2]


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr("double(id) AS x", "3 * id - 7D AS y")
    prediction = fitted_value(df, Design({}, ["x", "x + x", "5", "0"]), "y")
    assert df.agg(F.max(F.abs(prediction - F.col("y")))).first()[0] < 1e-9


def test_logistic_regression_converges_on_separable_data_with_outlier(spark):
    points = np.array([(-2.0, 0), (-1.0, 0), (0.5, 1), (1.0, 1), (900.0, 1)])
    df = create_small_dataframe(spark, points.tolist(), "x double, y double")
    slope, intercept = fit_logistic(df, Design({}, ["x"]), "y", penalty=0.005).weights
    x, y = points.T
    error = 1 / (1 + np.exp(-intercept - slope * x)) - y
    assert [error.mean(), (error * x).mean() + 0.01 * slope] == pytest.approx(
        [0, 0], abs=1e-9
    )


def test_size_checks_never_drop_rows(skewed):
    assert broadcast_if_small(skewed, max_rows=10) is skewed
    assert broadcast_if_small(skewed.limit(10), max_rows=10).count() == 10
    with pytest.raises(TooLargeError, match="at most 10 things"):
        collect_at_most(skewed, 10, "things")

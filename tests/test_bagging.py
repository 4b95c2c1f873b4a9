"""Tests for large-study forests against greedy trees, Spark ML and known synthetic effects."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from holdfast.features.encoding import Encoder
from holdfast.functions.sampling import user_uniform
from holdfast.runtime import materialize
from holdfast.uplift import forests
from holdfast.uplift.bagging import Bagging, _poisson_quantiles
from holdfast.uplift.effects import publish_effects
from holdfast.uplift.forests import ForestSettings, forest_scores
from holdfast.uplift.refutation import refute
from holdfast.uplift.routing import Level
from holdfast.uplift.study import study_users
from holdfast.uplift.tallies import HistogramBuilder
from tests.support.compare import assert_same_rows, index_by_user

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=5)


@pytest.fixture(scope="module")
def many_users(spark):
    """Synthetic users with an uplift of 0.3 on the free plan only, confounded by inactivity."""
    uniform_cols = {
        name: user_uniform(1, name) for name in ("plan", "silence", "arm", "outcome")
    }
    users = spark.range(110_000).toDF("user_id").withColumns(uniform_cols)
    is_treated = "arm < if(silence > 0.5, 0.75, 0.25)"
    retention_proba = (
        f"if(silence > 0.5, 0.2, 0.6) + if(plan < 0.5 AND {is_treated}, 0.3, 0)"
    )
    return materialize(
        users.selectExpr(
            "user_id",
            "'EU' AS region",
            "if(plan < 0.5, 'free', 'pro') AS plan_at_signup",
            "string(NULL) AS acq_channel",
            "silence * 100 AS inactivity_days",
            "double(NULL) AS rev90",
            f"int({is_treated}) AS campaign_exposures",
            f"int(outcome >= {retention_proba}) AS is_churn",
        )
    )


def test_tree_matches_greedy_fit_on_bootstrap_sample(spark):
    rng, bins = np.random.default_rng(0), [9, 2, 5]
    features = rng.integers(bins, size=(6_000, 3))
    outcome = (
        rng.random(6_000) < (1 + features[:, 0] * features[:, 1] + features[:, 2]) / 14
    )
    codes = np.column_stack([features, outcome]).astype(np.uint8)
    row_hashes = rng.integers(2**64, size=6_000, dtype=np.uint64)
    bagging = Bagging(bins, features_per_split=3, min_leaf_rows=400, seed=7)

    def fit_predict_greedy(weights: np.ndarray, depth: int) -> np.ndarray:
        masks = (x <= threshold for x in features.T for threshold in range(9))
        splits = [(weights * mask, weights * ~mask) for mask in masks]
        splits = [split for split in splits if min(map(np.sum, split)) >= 400]
        if not depth or not splits:
            return (weights > 0) * np.average(outcome, weights=weights)
        best = max(
            splits, key=lambda split: sum((w @ outcome) ** 2 / w.sum() for w in split)
        )
        return sum(
            fit_predict_greedy(child_weights, depth - 1) for child_weights in best
        )

    multiplier = bagging._random(0, 0).integers(2**64, dtype=np.uint64) | 1
    weights = _poisson_quantiles()[row_hashes * multiplier >> 48].astype(float)
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.06)
    for num_blocks, num_partitions in ((2, 2), (10, 3)):
        blocks = list(
            zip(np.split(codes, num_blocks), np.split(row_hashes, num_blocks))
        )
        forest = bagging.fit(
            spark.sparkContext.parallelize(blocks, num_partitions), trees=1, max_depth=4
        )
        assert (weights > 0) * forest.predict(codes) == pytest.approx(
            fit_predict_greedy(weights, 4)
        )


def test_large_study_recovers_known_effect_without_spark_ml(
    many_users, table, monkeypatch
):
    monkeypatch.delattr(Estimator, "fit")
    effects = index_by_user(
        publish_effects(
            many_users, table, SMALL_FOREST_SETTINGS, ["inactivity_days", "rev90"]
        )
    )
    by_plan = effects.uplift.groupby(index_by_user(many_users).plan_at_signup).mean()
    assert by_plan.to_dict() == pytest.approx({"free": 0.3, "pro": 0.0}, abs=0.015)
    assert effects.uplift.notna().sum() == 110_000


def test_large_study_refits_all_refutation_scenarios_without_spark_ml(
    many_users, monkeypatch
):
    monkeypatch.delattr(Estimator, "fit")
    study = study_users(many_users)
    results = refute(
        study, Encoder.fit(study, ["inactivity_days"]), SMALL_FOREST_SETTINGS
    ).toPandas()
    uplift = results.set_index("scenario").refitted_uplift
    assert (
        len(results) == 4 and results.passed.all() and set(results.users) == {110_000}
    )
    assert uplift[["original", "placebo_treatment"]].tolist() == pytest.approx(
        [0.15, 0], abs=0.01
    )


def test_histogram_forests_approximate_spark_ml_predictions(many_users, monkeypatch):
    study = study_users(many_users.where("user_id < 20000"))
    encoder = Encoder.fit(study, ["inactivity_days"])
    expected = index_by_user(forest_scores(study, encoder, SMALL_FOREST_SETTINGS))
    monkeypatch.setattr(forests, "MAX_SPARK_ML_USERS", 0)
    actual = index_by_user(forest_scores(study, encoder, SMALL_FOREST_SETTINGS))
    assert actual.columns.equals(expected.columns) and actual.index.equals(
        expected.index
    )
    for name in ("propensity", "retain_treated", "retain_control"):
        assert (actual[name] - expected[name]).abs().mean() < 0.03


def test_histogram_forests_score_users_out_of_fold(many_users, monkeypatch):
    monkeypatch.setattr(forests, "MAX_SPARK_ML_USERS", 0)
    study = study_users(many_users.where("user_id < 2000"))
    encoder = Encoder.fit(study, ["inactivity_days"])
    label_cols = ("treatment", "retained")
    flipped = study.withColumns(
        {name: study[name].bitwiseXOR(study.fold) for name in label_cols}
    )
    prediction_cols = ("user_id", "propensity", "retain_treated", "retain_control")
    before, after = (
        forest_scores(df, encoder, SMALL_FOREST_SETTINGS)
        .where("fold = 1")
        .select(*prediction_cols)
        for df in (study, flipped)
    )
    assert_same_rows(after, before.toArrow())


def generate_binned_block(size: int, bins: list[int]) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    codes = rng.integers([*bins, 2], size=(size, len(bins) + 1), dtype=np.uint8)
    return codes, rng.integers(2**64, size=size, dtype=np.uint64)


def traverse_tree(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    node_ids = np.zeros(len(codes), int)
    for level in levels:
        feature_codes = codes[np.arange(len(codes)), level.column[node_ids]]
        node_ids = level.first_child[node_ids] + (
            feature_codes > level.last_below[node_ids]
        )
    return node_ids


def test_counts_only_smaller_child_and_leaf_values_are_exact(spark):
    bins = [32, 9, 2, 2, 1, 2]
    blocks = [generate_binned_block(size, bins) for size in (1_501, 2_003)]
    codes, row_hashes = map(np.concatenate, zip(*blocks))
    bagging = Bagging(bins, features_per_split=4, min_leaf_rows=5, seed=7)
    forest = bagging.fit(
        spark.sparkContext.parallelize(blocks, 2), trees=1, max_depth=11
    )
    multiplier = bagging._random(0, 0).integers(2**64, dtype=np.uint64) | 1
    weights = _poisson_quantiles()[row_hashes * multiplier >> 48]
    levels = forest.trees[0]

    leaf_ids = traverse_tree(levels, codes)
    positive_rates = np.bincount(leaf_ids, weights * codes[:, -1]) / np.bincount(
        leaf_ids, weights
    )
    assert np.array_equal(forest.predict(codes), positive_rates[leaf_ids])
    for depth in range(1, 12):
        (counts,) = bagging._count(blocks, [levels[:depth]])
        assert 0 < counts.sum() / len(bins) <= weights.sum() / 2


def test_unsplittable_trees_predict_sample_positive_rate(spark):
    codes, row_hashes = generate_binned_block(300, [4, 2])
    codes[:, -1] = 1
    blocks = spark.sparkContext.parallelize([(codes, row_hashes)], 2)
    forest = Bagging([4, 2], 2, min_leaf_rows=5, seed=7).fit(
        blocks, trees=2, max_depth=3
    )
    assert forest.predict(codes).tolist() == [1.0] * 300


@pytest.mark.parametrize(("rows", "groups"), [(0, 4), (64, 3), (10_000, 2)])
def test_grouped_features_have_exact_per_feature_histograms(rows, groups):
    bins = [2, 32, 1, 9, 2, 2, 20]
    (codes, _), builder = generate_binned_block(900, bins), HistogramBuilder(bins, rows)
    node_ids = np.arange(900) % 3
    weights = np.arange(900, dtype=np.uint32) % 4
    expected = np.zeros((3, 2, sum(bins)), int)
    histogram = builder.table(3)
    for column, offset in zip(codes.T, np.cumsum(bins) - bins):
        np.add.at(expected, (node_ids, codes[:, -1], offset + column), weights)
    builder.add(histogram, node_ids, builder.cells(codes), weights)
    assert len(builder.groups) == groups and np.array_equal(
        builder.by_bin(histogram), expected
    )

"""Tests for Shapley values against a brute-force reference, top drivers and feature importance."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.churn.trees import Node
from holdfast.explain import queries
from holdfast.explain.drivers import (
    DRIVER_COLUMNS,
    publish_explanations,
    with_top_drivers,
)
from holdfast.explain.sensitivity import compute_permutation_importance
from holdfast.explain.shapley import SHAP_VALUES, Explainer
from holdfast.explain.sql import EXPLAIN_GLOBAL_IMPORTANCE
from holdfast.features.encoding import Feature
from holdfast.features.labels import is_labelled
from holdfast.operators.frames import create_small_dataframe
from holdfast.vocabulary import MODEL_COLUMNS
from tests.support.awkward import generate_random_tree
from tests.support.brute_force import (
    roc_auc,
    compute_shapley_value,
    compute_tree_expectation,
)
from tests.support.compare import assert_same_rows, index_by_user, run_sql
from tests.support.models import build_churn_model, build_stump


@pytest.mark.parametrize("depth", [1, 5, 10])
def test_shapley_values_match_brute_force_over_all_coalitions(awkward, depth):
    rng = random.Random(depth)
    numeric_cols = ["v30", "rev90", "days_since_order", "inactivity_days"]
    trees = [
        generate_random_tree(rng, tree_depth, numeric_cols)
        for tree_depth in (depth, 0, min(depth, 4))
    ]
    explainer = Explainer.of(build_churn_model(*trees))
    feature_cols = [
        F.expr(Feature.from_name(name).sql).alias(name) for name in explainer.names
    ]
    users = explainer.attribute(awkward.training.where("user_id % 12 = 7"))
    assert explainer.base_value == pytest.approx(
        sum(compute_tree_expectation(tree, {}, set()) for tree in trees)
    )
    for actual, features in users.select(
        SHAP_VALUES, F.struct(*feature_cols)
    ).collect():
        expected = [
            compute_shapley_value(trees, features.asDict(), name)
            for name in explainer.names
        ]
        assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("heights", "expected"),
    [
        (
            {"v30": 1.0 + 1e-13, "s30": -1.0, "co30": 0.5},
            ("num__s30", "num__v30", "num__co30"),
        ),
        ({"v30": 2.0, "s30": 1.0}, ("num__v30", "num__s30", None)),
        ({}, (None, None, None)),
    ],
)
def test_top_drivers_break_near_ties_by_name_and_pad_with_nulls(
    spark, heights, expected
):
    stumps = [
        build_stump(column, 1.0, leaf_value) for column, leaf_value in heights.items()
    ]
    explainer = Explainer.of(build_churn_model([Node.leaf(0.25, 3)], *stumps))
    user = create_small_dataframe(
        spark, [(1, 5, 5, 5)], "user_id bigint, v30 int, s30 int, co30 int"
    )
    drivers = with_top_drivers(explainer.attribute(user), explainer)
    assert drivers.select(*DRIVER_COLUMNS).collect() == [expected]


def test_publish_explanations_writes_global_importance(awkward, warehouse):
    targets = warehouse.table("drivers"), warehouse.table("importance")
    publish_explanations(awkward.training, awkward.model, *targets)
    assert_same_rows(
        targets[1].read(), run_sql(awkward.folder, EXPLAIN_GLOBAL_IMPORTANCE)
    )


def test_permuting_only_informative_feature_drops_auc_to_chance(medium):
    labelled = medium.training.where(is_labelled()).withColumn("v30", F.lit(1))
    model = build_churn_model(
        build_stump("inactivity_days", 45.0, 1.0), build_stump("v30", 3.0, 1.0)
    )
    importance = (
        compute_permutation_importance(labelled, model).toPandas().set_index("feature")
    )
    users = index_by_user(model.score(labelled))
    base_auc = roc_auc(users.churn_proba, users.is_churn)
    assert importance.base_auc.to_numpy() == pytest.approx(base_auc)
    assert importance.auc_drop["inactivity_days"] == pytest.approx(
        base_auc - 0.5, abs=0.04
    )
    assert set(importance.auc_drop.drop("inactivity_days")) == {0.0}


def test_permutation_importance_is_null_without_labels(spark, empty_dir):
    rows = queries.permutation_importance(spark, empty_dir).collect()
    assert rows == [(name, None, None) for name in MODEL_COLUMNS]

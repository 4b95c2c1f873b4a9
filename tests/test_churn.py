"""Tests for churn models: train/test splitting, training, persistence and scoring."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from holdfast.churn import queries
from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import (
    load_bucket_edges,
    publish_bucket_edges,
    score_snapshot,
)
from holdfast.churn.split import with_stratified_split
from holdfast.churn.sql import NIGHTLY_SCORE
from holdfast.churn.training import train_and_publish
from holdfast.features.labels import is_labelled
from holdfast.features.sql import ENCODE_FEATURES
from holdfast.sources import published
from holdfast.sources.schemas import SchemaError
from holdfast.sources.tables import Warehouse
from holdfast.vocabulary import BUCKETS
from tests.support.brute_force import (
    assign_quintile_buckets,
    roc_auc,
    compute_inactivity_auc,
)
from tests.support.compare import assert_same_rows, index_by_user, run_sql
from tests.support.failures import stopped_at_publish


@pytest.fixture(scope="module")
def production(spark, medium):
    warehouse = Warehouse.scratch(spark)
    return train_and_publish(medium.training, warehouse), warehouse


@pytest.fixture(scope="module")
def labelled(medium):
    return medium.training.where(is_labelled())


def test_split_holds_out_20_percent_of_each_class(spark, data_dir):
    users = index_by_user(queries.stratified_split(spark, data_dir))
    assert set(users.split) == {"train", "test"} and set(users.is_churn) == {0, 1}
    for _, class_users in users.groupby("is_churn"):
        assert (class_users.split == "test").sum() == round(len(class_users) / 5)


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    users = spark.range(6_000).selectExpr("id AS user_id", "int(id < 2) AS is_churn")
    split = index_by_user(with_stratified_split(users)).split
    assert split.equals(
        index_by_user(with_stratified_split(users.repartition(3))).split
    )
    assert not split.equals(index_by_user(with_stratified_split(users, seed=1)).split)
    assert 0.18 < (split[:3_000] == "test").mean() < 0.22
    assert set(split[:2]) == {"train"}


def test_production_model_is_calibrated_and_meets_holdout_auc_threshold(
    production, medium
):
    users = index_by_user(production[0].scores).join(
        index_by_user(medium.snapshot).inactivity_days
    )
    labelled_users = users[users.split != "unlabelled"]
    holdout = users[users.split == "test"]
    assert users.churn_proba.between(0, 1).all()
    assert labelled_users.churn_proba.mean() == pytest.approx(
        labelled_users.is_churn.mean(), abs=0.03
    )
    assert (
        roc_auc(holdout.churn_proba, holdout.is_churn)
        > compute_inactivity_auc(holdout) - 0.06
    )
    assert users.risk_bucket.tolist() == assign_quintile_buckets(users.churn_proba)


def test_training_publishes_metrics_and_saved_model_reproduces_predictions(
    production, medium
):
    run, warehouse = production
    users = index_by_user(run.scores)
    metrics = warehouse.read(published.HOLDOUT_METRICS).first()
    holdout = users[users.split == "test"]
    assert metrics[:3] == (
        (users.split == "train").sum(),
        len(holdout),
        holdout.is_churn.sum(),
    )
    assert metrics.roc_auc == pytest.approx(
        roc_auc(holdout.churn_proba, holdout.is_churn)
    )
    assert metrics.average_precision >= 2 * holdout.is_churn.mean()
    assert metrics[6:] == tuple(
        pd.crosstab(holdout.is_churn, holdout.churn_proba >= 0.5).to_numpy().flat
    )

    loaded_model = ChurnModel.load(warehouse.table(published.CHURN_MODEL))
    assert loaded_model == run.model and len(loaded_model.trees) == 500
    rescored = score_snapshot(medium.snapshot, loaded_model, warehouse.table("again"))
    assert_same_rows(rescored, warehouse.read(published.PREDICTIONS).toArrow())


def test_training_on_single_class_raises(labelled, warehouse):
    with pytest.raises(ValueError, match="needs both classes"):
        train_and_publish(labelled.where("is_churn = 0"), warehouse)


def test_failed_scoring_preserves_previous_predictions(awkward, table):
    score_snapshot(awkward.training, awkward.model, table)
    with pytest.raises(SchemaError, match="lacks columns of the model: region"):
        score_snapshot(awkward.training.drop("region"), awkward.model, table)
    with stopped_at_publish("table"):
        score_snapshot(awkward.training.limit(3), awkward.model, table)
    assert_same_rows(table.read(), run_sql(awkward.folder, NIGHTLY_SCORE))


def test_stored_edges_keep_buckets_stable_when_population_changes(awkward, warehouse):
    publish_bucket_edges(
        awkward.model.score(awkward.training), warehouse.table("edges")
    )
    edges = load_bucket_edges(warehouse.table("edges"))
    subset = awkward.training.where("user_id < 9")
    assert_same_rows(
        score_snapshot(subset, awkward.model, warehouse.table("few"), edges),
        run_sql(awkward.folder, f"SELECT * FROM ({NIGHTLY_SCORE}) WHERE user_id < 9"),
    )


def test_approximate_buckets_are_ordered_and_similar_in_size(spark, medium_dir):
    users = index_by_user(queries.approx_risk_buckets(spark, medium_dir)).sort_values(
        "churn_proba"
    )
    assert users.risk_bucket.map(BUCKETS.index).is_monotonic_increasing
    for k, bucket in enumerate(BUCKETS[:4], start=1):
        edge = users.churn_proba[users.risk_bucket == bucket].max()
        rank = k * len(users) // 5
        assert (
            users.churn_proba.iloc[rank - 4] <= edge <= users.churn_proba.iloc[rank + 3]
        )

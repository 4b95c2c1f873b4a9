"""Doubly robust scores from cross-fitted random forests.

Spark ML stores a sample count per row and tree and traverses object-based trees row by row, which
is too slow for large studies. Those use ``Bagging`` with the same hyperparameters instead; the two
implementations differ in their random sampling and bin edges.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.churn.binning import Bins
from holdfast.features.encoding import Encoder
from holdfast.functions.sampling import user_hash
from holdfast.functions.values import double_array_expr, clip
from holdfast.operators.arrays import Batches, from_matrix, coalesce_batches, to_matrix
from holdfast.operators.design import Design
from holdfast.operators.frames import union_all
from holdfast.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    get_fit_parallelism,
)
from holdfast.uplift.bagging import Bagging, Forest
from holdfast.uplift.study import FOLDS, with_dr_score
from holdfast.vocabulary import SEED

INDICATORS_PER_DIGIT = 16
# Spark ML stops splitting a node if none of its sampled features is informative, so sample enough.
MIN_FEATURES_PER_SPLIT = 6
# A fold of n users is trained on sqrt(n / this value) partitions, e.g. 16 for a million users.
USERS_PER_SQUARED_PARTITION = 4_096
MAX_SPARK_ML_USERS = 100_000
FOREST_BINS = 32
BLOCK_USERS = 30_000
# Each task shuffles histograms for all nodes of all trees, and needs many users to amortize that.
MIN_USERS_PER_TASK = 400_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Propensities are clipped to [min_propensity, 1 - min_propensity]."""

    trees: int = 200
    max_depth: int = 10
    min_leaf_users: int = 5
    min_propensity: float = 0.05
    seed: int = SEED


# PySpark builds a Python wrapper for each of a new forest's ``trees``, which takes seconds and is
# not needed here. These estimators return models with that attribute disabled.
class _Classifier(RandomForestClassifier):
    class Model(RandomForestClassificationModel):
        trees = None

    _create_model = Model


class _Regressor(RandomForestRegressor):
    class Model(RandomForestRegressionModel):
        trees = None

    _create_model = Model


def forest_scores(
    study_df: DataFrame, encoder: Encoder, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each user in the materialized ``study_df`` with forests trained on the other fold."""
    spark = study_df.sparkSession
    num_users = _validate_and_count_users(study_df)
    # Forests sample by row position, so partitioning and row order must depend only on the users.
    num_partitions = ceil(sqrt(num_users / FOLDS / USERS_PER_SQUARED_PARTITION))
    partitioned_df = study_df.repartition(
        max(2, num_partitions), "user_id"
    ).sortWithinPartitions("user_id")
    is_large = num_users > MAX_SPARK_ML_USERS
    covariates = _covariate_vector(encoder.design)
    users = materialize(
        partitioned_df
        if is_large
        else partitioned_df.withColumn("covariates", covariates)
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        if is_large:
            return _predict_binned(
                users.filter(~in_fold), users.filter(in_fold), encoder, settings
            )
        return _predict(users.filter(~in_fold), users.filter(in_fold), settings)

    predictions = union_all(map_concurrently(spark, score_fold, range(FOLDS)))
    return with_dr_score(predictions.drop("covariates"))


def _covariate_vector(design: Design) -> Column:
    @F.arrow_udf("array<double>")
    def encode(inputs: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(_encode_covariates(design, *design.read(inputs))).T
        )

    return encode(design.inputs())


def _encode_covariates(
    design: Design, codes: list[np.ndarray], numeric_values: np.ndarray
) -> list[np.ndarray]:
    """Return the numeric features plus the one-hot encoded base-16 digits of each category code.

    For up to 16 categories, this is plain one-hot encoding. Spark ML stores every feature for every
    row, so higher cardinality adds digits rather than one feature per category. Each category
    still has a unique encoding.
    """
    features = [np.nan_to_num(numeric_values)]
    for code, count in zip(codes, design.level_counts):
        is_known = code < count
        for size in _digit_sizes(count):
            features.append(
                is_known & (code % INDICATORS_PER_DIGIT == np.arange(size)[:, None])
            )
            code = code // INDICATORS_PER_DIGIT
    return features


def _digit_sizes(count: int) -> Iterator[int]:
    """Yield the number of indicators per digit for a column with ``count`` categories."""
    while count:
        yield min(count, INDICATORS_PER_DIGIT)
        count = (
            ceil(count / INDICATORS_PER_DIGIT) if count > INDICATORS_PER_DIGIT else 0
        )


def _validate_and_count_users(study_df: DataFrame) -> int:
    group_counts = study_df.groupBy("fold", "treatment").count().collect()
    if len(group_counts) < 2 * FOLDS:
        found = sorted((row.fold, row.treatment) for row in group_counts)
        raise ValueError(
            f"every fold needs treated and untreated users; found (fold, treatment) {found}"
        )
    return sum(row["count"] for row in group_counts)


def _count_features(users: DataFrame) -> int:
    return users.select(F.size("covariates")).first()[0]


def _features_per_split(width: int) -> list[int]:
    """Return the feature subset sizes for the classifier and the regressor."""
    return [
        max(ceil(count), MIN_FEATURES_PER_SPLIT)
        for count in (sqrt(width), (width + 1) / 3)
    ]


def _predict(
    training_df: DataFrame, holdout_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Predict each held-out user's propensity score and retention under treatment and control."""

    def assemble_features(df: DataFrame, *treatment: str) -> DataFrame:
        values = F.concat("covariates", double_array_expr(treatment))
        return df.withColumn("features", array_to_vector(values))

    def build_params(features_per_split: int) -> dict:
        return {
            "numTrees": settings.trees,
            "maxDepth": settings.max_depth,
            "minInstancesPerNode": settings.min_leaf_users,
            "featureSubsetStrategy": str(features_per_split),
            "maxBins": FOREST_BINS,
            "seed": settings.seed,
        }

    classifier_subset_size, regressor_subset_size = _features_per_split(
        _count_features(training_df)
    )
    disabled_outputs = {"predictionCol": "", "rawPredictionCol": ""}
    classifier = _Classifier(
        labelCol="treatment", **disabled_outputs, **build_params(classifier_subset_size)
    )
    regressor = _Regressor(labelCol="retained", **build_params(regressor_subset_size))
    propensity_model, retention_model = run_concurrently(
        training_df.sparkSession,
        lambda: classifier.fit(assemble_features(training_df)),
        lambda: regressor.fit(assemble_features(training_df, "treatment")),
    )

    min_propensity = settings.min_propensity
    propensity = clip(
        vector_to_array(F.col("probability"))[1], min_propensity, 1.0 - min_propensity
    )
    users = propensity_model.transform(assemble_features(holdout_df)).withColumn(
        "propensity", propensity
    )
    for arm, name in (("1", "retain_treated"), ("0", "retain_control")):
        users = retention_model.transform(
            assemble_features(users, arm)
        ).withColumnRenamed("prediction", name)
    return users.drop("features", "probability")


def _predict_binned(
    training_df: DataFrame,
    holdout_df: DataFrame,
    encoder: Encoder,
    settings: ForestSettings,
) -> DataFrame:
    """Like ``_predict``, but train both forests from one cached RDD of binned features."""
    spark = training_df.sparkSession
    design = encoder.design
    edges = Bins.fit(training_df, encoder, FOREST_BINS).edges
    num_indicators = sum(sum(_digit_sizes(count)) for count in design.level_counts)
    bins = [len(feature_edges) + 1 for feature_edges in edges] + [2] * num_indicators
    blocks = _build_binned_blocks(training_df, design, edges, settings.seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def fit_forest(feature_bins: list[int], features_per_split: int) -> Forest:
        bagging = Bagging(
            feature_bins, features_per_split, settings.min_leaf_users, settings.seed
        )
        return bagging.fit(blocks, settings.trees, settings.max_depth)

    classifier_subset_size, regressor_subset_size = _features_per_split(len(bins))
    try:
        propensity_model, retention_model = run_concurrently(
            spark,
            lambda: fit_forest(bins, classifier_subset_size),
            lambda: fit_forest([*bins, 2], regressor_subset_size),
        )
    finally:
        blocks.unpersist()
    min_propensity = settings.min_propensity

    @F.arrow_udf("propensity double, retain_treated double, retain_control double")
    def predict(inputs: pa.Array) -> pa.Array:
        codes_by_arm = [_bin_covariates(inputs, design, edges, arm) for arm in (1, 0)]
        propensity = propensity_model.predict(codes_by_arm[0]).clip(
            min_propensity, 1.0 - min_propensity
        )
        retention_by_arm = np.split(retention_model.predict(np.vstack(codes_by_arm)), 2)
        field_names = ["propensity", "retain_treated", "retain_control"]
        return pa.StructArray.from_arrays([propensity, *retention_by_arm], field_names)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each field access.
    predictions = holdout_df.withColumn(
        "predicted", predict.asNondeterministic()(design.inputs())
    )
    return predictions.select("*", "predicted.*").drop("predicted")


def _build_binned_blocks(
    users: DataFrame, design: Design, edges: list[np.ndarray], seed: int
) -> RDD:
    """Build an RDD of blocks holding binned covariates, treatment, retention and row hashes."""

    def serialize_blocks(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, BLOCK_USERS):
            labels = (batch[name].to_numpy() for name in ("treatment", "retained"))
            codes = _bin_covariates(batch["inputs"], design, edges, *labels)
            row_hashes = batch["lot"].to_numpy().view(np.uint64)
            yield pa.record_batch({"block": [pickle.dumps((codes, row_hashes))]})

    row_hash = user_hash(seed, "bagging").alias("lot")
    inputs = design.inputs().alias("inputs")
    num_partitions = get_fit_parallelism(
        users.sparkSession, users.count(), MIN_USERS_PER_TASK
    )
    partitioned_df = users.select(
        row_hash, inputs, "treatment", "retained"
    ).repartition(num_partitions, "lot")
    return partitioned_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _bin_covariates(
    inputs: pa.Array, design: Design, edges: list[np.ndarray], *flags: np.ndarray | int
) -> np.ndarray:
    """Return a (rows, columns) matrix of covariate bin codes followed by the binary ``flags``."""
    numeric_values, *indicators = _encode_covariates(design, *design.read(inputs))
    binned = [
        feature_edges.searchsorted(x, "right")
        for feature_edges, x in zip(edges, numeric_values)
    ]
    columns = [
        *binned,
        *indicators,
        *(np.broadcast_to(flag, len(inputs)) for flag in flags),
    ]
    return np.vstack(columns, dtype=np.uint8, casting="unsafe").T.copy()

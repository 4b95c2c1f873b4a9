"""Association between users' channel paths and churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.features.labels import select_labelled_users
from holdfast.functions.values import sigmoid
from holdfast.operators.design import Design
from holdfast.operators.frames import create_small_dataframe
from holdfast.operators.regression import fit_logistic, linear_predictor
from holdfast.runtime import materialize
from holdfast.vocabulary import SEGMENT_COLUMNS

_EFFECTS_SCHEMA = "path array<string>, users long, churners long, weight double, expected_churners double"


def fit_journey_churn_effects(
    users: DataFrame, paths: DataFrame, labels: DataFrame
) -> DataFrame:
    """Fit path weights in a logistic regression of churn on path, region, plan and acquisition.

    Every path is one-hot encoded, however rare, and users without a path get the empty path. The
    fit minimises the summed log loss plus an L2 penalty of half the squared weights. The result is
    empty unless both classes are present.
    """
    training_set = (
        select_labelled_users(users, labels)
        .join(paths, "user_id", "left")
        .select(
            "is_churn", *SEGMENT_COLUMNS, F.coalesce("path", F.array()).alias("path")
        )
    )
    training_set = materialize(
        training_set.withColumn("journey", F.md5(F.to_json("path")))
    )
    n_users, n_churners = training_set.selectExpr(
        "count(*)", "count_if(is_churn = 1)"
    ).first()
    if not 0 < n_churners < n_users:
        return create_small_dataframe(users.sparkSession, [], _EFFECTS_SCHEMA)

    design = Design.of_levels(training_set, ["journey", *SEGMENT_COLUMNS])
    weights = fit_logistic(
        training_set, design, "is_churn", penalty=0.5 / n_users
    ).weights
    journeys = design.levels["journey"]
    path_weight = linear_predictor(
        Design({"journey": journeys}), [*weights[: len(journeys)], 0.0]
    )
    churn_probability = sigmoid(linear_predictor(design, weights))
    return (
        training_set.withColumns({"weight": path_weight, "chance": churn_probability})
        .groupBy("path")
        .agg(
            F.count("*").alias("users"),
            F.sum("is_churn").alias("churners"),
            F.max("weight").alias("weight"),
            F.sum("chance").alias("expected_churners"),
        )
    )

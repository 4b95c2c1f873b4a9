"""Train/test splitting for labelled users."""

from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features.labels import is_labelled
from holdfast.functions.sampling import user_hash
from holdfast.functions.values import is_true
from holdfast.operators.quantiles import order_statistics
from holdfast.vocabulary import SEED

TEST_FRACTION = Fraction(1, 5)


def with_stratified_split(
    users: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train', 'test' or 'unlabelled'), stratified by label.

    The test set is the ``test_fraction`` of each class with the lowest user id hashes. Only the
    cutoff hash is computed per class, so sizes are exact without sorting or shuffling any class.
    """

    def get_cutoff_ranks(class_size: int) -> list[int]:
        test_size = floor(class_size * test_fraction + Fraction(1, 2))
        return [test_size - 1] if test_size else []

    split_hash = user_hash(seed, "split")
    hashes = users.filter(is_labelled()).select("is_churn", split_hash.alias("lot"))
    split = F.when(~is_true(is_labelled()), "unlabelled")
    for label, stats in order_statistics(
        hashes, "lot", get_cutoff_ranks, by="is_churn"
    ).items():
        for cutoff_hash in stats.at.values():
            split = split.when(
                (F.col("is_churn") == label) & (split_hash <= cutoff_hash), "test"
            )
    return users.withColumn("split", split.otherwise("train"))


def assign_cv_fold(num_folds: int) -> Column:
    """Return a zero-based cross-validation fold derived deterministically from the user id."""
    return F.pmod("user_id", F.lit(num_folds)).cast("int")

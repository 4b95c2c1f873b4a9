"""Exact ranks and ranking metrics, computed from one row per distinct score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import sum_or_zero
from holdfast.operators.ordered import (
    IS_SPLIT_COL,
    SLICE_COL,
    with_preceding_aggregates,
)
from holdfast.operators.skew import SALT_COL
from holdfast.runtime import materialize, get_parallelism

# Scores at or above this threshold predict the positive class.
DEFAULT_THRESHOLD = 0.5
CONFUSION_COUNTS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
)


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number. The ``order`` columns must uniquely identify each row."""
    numbered = with_preceding_aggregates(df, [], order, totals={output_col: F.lit(1)})
    return numbered.withColumn(output_col, F.col(output_col) + 1).drop(
        IS_SPLIT_COL, SLICE_COL
    )


def with_rank(df: DataFrame, score_col: str, id_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher score.

    The aggregation and join keys are salted, so a very common score is spread across several
    tasks.
    """
    n_salts = get_parallelism(df.sparkSession)
    salted = df.withColumn(SALT_COL, F.pmod(F.xxhash64(id_col), F.lit(n_salts)))
    counts = materialize(
        salted.groupBy(score_col, SALT_COL)
        .count()
        .withColumn("descent", -F.col(score_col))
    )
    offsets = with_preceding_aggregates(
        counts, [], ["descent", SALT_COL], totals={"ahead": F.col("count")}
    )
    rank = F.min("ahead").over(Window.partitionBy(score_col)) + 1
    return salted.join(
        offsets.select(score_col, SALT_COL, rank.alias(output_col)),
        [score_col, SALT_COL],
    ).drop(SALT_COL)


def ranking_metrics(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str] = (),
    cutoff: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ROC-AUC, average precision, F1 and confusion counts for a 0/1 label, per group.

    Scores are not binned, and a tie between a positive and a negative counts as half. ROC-AUC is
    null unless both classes are present; average precision is null if there are no positives.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("positives_above") + positives
    precision = true_positives / (true_positives + F.col("negatives_above") + negatives)
    concordant_pairs = F.sum(negatives * (F.col("positives_above") + positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    flagged = F.col("threshold") >= cutoff
    confusion_counts = [
        sum_or_zero(F.when(condition, label_count)).alias(name)
        for name, label_count, condition in zip(
            CONFUSION_COUNTS,
            (negatives, negatives, positives, positives),
            (~flagged, flagged) * 2,
        )
    ]
    metrics = (
        _with_counts_above(_count_labels_by_score(df, score_col, label_col, by), by)
        .groupBy(*by)
        .agg(
            sum_or_zero(positives + negatives).alias("users"),
            sum_or_zero(positives).alias("churners"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
            *confusion_counts,
        )
    )
    return metrics.select(
        *by,
        "users",
        "churners",
        "roc_auc",
        "average_precision",
        _f1(),
        *CONFUSION_COUNTS,
    )


def threshold_table(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the points of the ROC and precision-recall curves, one per distinct score."""
    counts = _count_labels_by_score(df, score_col, label_col, ())
    positives, negatives = counts.agg(
        sum_or_zero("positives"), sum_or_zero("negatives")
    ).first()
    true_positives = F.col("positives_above") + F.col("positives")
    false_positives = F.col("negatives_above") + F.col("negatives")
    return _with_counts_above(counts, ()).select(
        (F.col("scores_above") + 1).alias("score_rank"),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, F.lit(positives)).alias("recall"),
        F.try_divide(false_positives, F.lit(negatives)).alias("false_positive_rate"),
    )


def _count_labels_by_score(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    return materialize(counts.filter("positives + negatives > 0"))


def _with_counts_above(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = {
        "positives_above": F.col("positives"),
        "negatives_above": F.col("negatives"),
        "scores_above": F.lit(1),
    }
    return with_preceding_aggregates(
        counts.withColumn("descent", -F.col("threshold")), by, ["descent"], totals
    )


def _f1() -> Column:
    numerator = 2 * F.col("true_positives")
    f1 = F.try_divide(
        numerator, numerator + F.col("false_positives") + F.col("false_negatives")
    )
    return F.coalesce(f1, F.lit(0.0)).alias("f1")

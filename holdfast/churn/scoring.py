"""Batch churn scoring for all customers and publishing of the results."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.churn.model import ChurnModel
from holdfast.functions.times import date_literal
from holdfast.operators.buckets import bucket_name, quintile_edges, with_buckets
from holdfast.operators.frames import collect_at_most, create_small_dataframe
from holdfast.operators.quantiles import exact_quantiles
from holdfast.runtime import materialize
from holdfast.sources.tables import Table

PREDICTION_COLUMNS = ("user_id", "churn_proba", "risk_bucket")
EDGE_PERCENTS = (0, 20, 40, 60, 80, 100)


def score_churn_risk(
    snapshot: DataFrame,
    model: ChurnModel,
    keep: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Return each user's churn probability, risk bucket and the snapshot columns in ``keep``."""
    scores = model.score(snapshot).select("user_id", *keep, "churn_proba")
    return with_buckets(scores, "churn_proba", "risk_bucket", rank_error)


def publish_predictions(risk_scores: DataFrame, target: Table) -> DataFrame:
    """Overwrite the predictions table. The old version stays readable until the write completes."""
    return target.replace(risk_scores.select(*PREDICTION_COLUMNS)).read()


def score_snapshot(
    snapshot: DataFrame,
    model: ChurnModel,
    target: Table,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Run the nightly scoring job, bucketing by ``edges`` if given, else by current quintiles."""
    if edges is None:
        return publish_predictions(score_churn_risk(snapshot, model), target)
    scores = model.score(snapshot)
    risk_scores = scores.withColumn("risk_bucket", bucket_name("churn_proba", edges))
    return publish_predictions(risk_scores, target)


def publish_bucket_edges(scores: DataFrame, target: Table) -> DataFrame:
    """Save the exact bucket edges and cumulative user counts for auditing and reuse."""
    scores = materialize(scores.select("churn_proba"))
    fractions = [Fraction(percent, 100) for percent in EDGE_PERCENTS]
    edges = exact_quantiles(scores, "churn_proba", fractions).get(None, [])
    cumulative_counts = F.array(
        *[F.count_if(F.col("churn_proba") <= edge) for edge in edges]
    )
    rows = zip(EDGE_PERCENTS, edges, scores.agg(cumulative_counts).first()[0])
    schema = "percent int, edge double, users_at_or_below bigint"
    return target.replace(
        create_small_dataframe(scores.sparkSession, rows, schema).coalesce(1)
    ).read()


def load_bucket_edges(table: Table) -> list[float]:
    """Load the four inner edges written by ``publish_bucket_edges``."""
    rows = collect_at_most(table.read(), len(EDGE_PERCENTS), "bucket edges")
    return [row.edge for row in sorted(rows)[1:-1]]


def compute_bucket_migration(
    history: DataFrame, model: ChurnModel, start: date, end: date
) -> DataFrame:
    """Summarize user transitions between risk buckets, with edges fixed at the start date."""

    def score_on(day: date) -> Column:
        return F.max(
            F.when(F.col("snapshot_date") == date_literal(day), F.col("churn_proba"))
        )

    by_user = model.score(history).groupBy("user_id")
    users = materialize(
        by_user.agg(score_on(start).alias("before"), score_on(end).alias("after"))
    )
    edges = quintile_edges(users, "before")
    return (
        users.filter(F.col("after").isNotNull())
        .groupBy(
            F.coalesce(bucket_name("before", edges), F.lit("New")).alias("from_bucket"),
            bucket_name("after", edges).alias("to_bucket"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.avg("before").alias("avg_risk_before"),
            F.avg("after").alias("avg_risk_after"),
        )
    )

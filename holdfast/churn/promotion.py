"""Champion/challenger retraining: promote a new model only if it outperforms the deployed one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.churn.boosting import PRODUCTION, BoostingSettings, TrainingSet
from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import publish_predictions
from holdfast.churn.split import with_stratified_split
from holdfast.functions.values import log_loss, sigmoid
from holdfast.operators.buckets import with_buckets
from holdfast.runtime import materialize
from holdfast.sources import published
from holdfast.sources.tables import Warehouse


def run_champion_challenger(
    training: DataFrame,
    champion: ChurnModel,
    warehouse: Warehouse,
    settings: BoostingSettings = PRODUCTION,
) -> DataFrame:
    """Train a challenger, then publish the winning model and its predictions to the warehouse.

    The challenger is promoted if its test log loss is lower than that of both the champion and a
    constant baseline (the training churn rate). Both models and the decision are also saved, and
    nothing is written until training succeeds. Returns each user's split, both models' scores and
    the published score.
    """
    users = with_stratified_split(training, seed=settings.seed)
    train = TrainingSet.prepare(users.filter("split = 'train'"))
    challenger = train.fit(settings)
    scored = challenger.score(
        champion.score(users, "champion_proba"), "challenger_proba"
    )
    scores = materialize(
        scored.select(
            "user_id", "is_churn", "split", "champion_proba", "challenger_proba"
        )
    )

    proba_cols = {
        "champion_loss": F.col("champion_proba"),
        "challenger_loss": F.col("challenger_proba"),
        "constant_loss": sigmoid(F.lit(train.prior)),
    }
    losses = [
        F.avg(log_loss(p, F.col("is_churn"))).alias(name)
        for name, p in proba_cols.items()
    ]
    should_promote = F.expr(
        "(challenger_loss < least(champion_loss, constant_loss)) IS TRUE"
    )
    decision = (
        scores.filter("split = 'test'")
        .agg(*losses)
        .withColumn("promoted", should_promote)
    )
    promoted = (
        warehouse.table(published.PROMOTION).replace(decision).read().first().promoted
    )

    champion.save(warehouse.table(published.CHAMPION_MODEL))
    challenger.save(warehouse.table(published.CHALLENGER_MODEL))
    winner, column = (
        (challenger, "challenger_proba") if promoted else (champion, "champion_proba")
    )
    predictions = scores.withColumns(
        {"promoted": F.lit(promoted), "churn_proba": F.col(column)}
    )
    risk_scores = with_buckets(predictions, "churn_proba", "risk_bucket")
    winner.save(warehouse.table(published.CHURN_MODEL))
    publish_predictions(risk_scores, warehouse.table(published.PREDICTIONS))
    return risk_scores

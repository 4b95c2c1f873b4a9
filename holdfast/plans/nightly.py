"""Nightly job that ingests new files and refreshes churn scores."""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import score_snapshot
from holdfast.features.facts import build_user_dimension
from holdfast.features.snapshot import publish_snapshot
from holdfast.ingest.intake import ingest_new_files
from holdfast.runtime import run_concurrently
from holdfast.sources import published
from holdfast.sources.raw import RawData
from holdfast.sources.tables import Warehouse


def refresh_scores(
    raw: RawData,
    landing_folder: str,
    model: ChurnModel,
    run_date: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Ingest new files, rebuild the user dimension and the ``run_date`` snapshot, and score users.

    Raw tables are not modified; new records are appended to the ``delivered_<feed>`` tables, and
    each file is ingested once. Returns the published snapshot joined to the published predictions.
    """
    activity = ingest_new_files(raw, landing_folder, warehouse)
    snapshot, _ = run_concurrently(
        raw.spark,
        lambda: publish_snapshot(
            activity, run_date, warehouse.table(published.CUSTOMER_SNAPSHOT)
        ),
        lambda: warehouse.table(published.DIM_USERS).replace(
            build_user_dimension(activity.users)
        ),
    )
    predictions = score_snapshot(
        snapshot, model, warehouse.table(published.PREDICTIONS)
    )
    return snapshot.join(predictions, "user_id")

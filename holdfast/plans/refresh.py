"""Full refresh that rebuilds features, model, explanations, uplift and dashboard from raw data."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.churn.boosting import PRODUCTION, BoostingSettings
from holdfast.churn.model import ChurnModel
from holdfast.churn.training import train_and_publish
from holdfast.dashboard.measures import compute_headline_measures
from holdfast.explain.drivers import publish_explanations
from holdfast.features.labels import build_training_set
from holdfast.features.snapshot import publish_clean_layer
from holdfast.runtime import map_concurrently, run_concurrently
from holdfast.sources import published
from holdfast.sources.files import Folder, Journal
from holdfast.sources.raw import RawData
from holdfast.sources.tables import Warehouse
from holdfast.uplift.effects import publish_effects
from holdfast.uplift.forests import ForestSettings

log = logging.getLogger(__name__)

# Summary column -> the published table whose rows it counts.
_ROW_COUNT_TABLES = {
    "customers": published.CUSTOMER_SNAPSHOT,
    "user_day_rows": published.FACT_USER_DAY,
    "order_day_rows": published.FACT_ORDERS_DAY,
    "prediction_rows": published.PREDICTIONS,
    "driver_rows": published.TOP_DRIVERS,
    "uplift_rows": published.UPLIFT_EFFECTS,
    "importance_rows": published.GLOBAL_IMPORTANCE,
}


@dataclass(frozen=True)
class FullRefresh:
    """A single run of the full pipeline. Stages exchange data only through published tables.

    Rerunning with the same input files, date, settings and ``run_id`` skips completed stages.
    Any change triggers a full rebuild for the snapshot date.
    """

    raw: RawData
    warehouse: Warehouse
    snapshot_date: date
    run_id: str = ""
    boosting: BoostingSettings = PRODUCTION
    forests: ForestSettings = ForestSettings()

    def run(self) -> DataFrame:
        """Run the pending stages and return a one-row summary of the published tables."""
        self.raw.check_schemas()
        settings = (self.snapshot_date, self.run_id, self.boosting, self.forests)
        run_key = [self.raw.fingerprint(), self.warehouse.schema, *map(str, settings)]
        self._run_missing(run_key, self.build_features)
        run_concurrently(
            self.raw.spark,
            lambda: self._run_missing(run_key, self.train_model, self.explain_model),
            lambda: self._run_missing(run_key, self.estimate_uplift),
        )
        self._run_missing(run_key, self.update_dashboard)
        return self.summary()

    def build_features(self) -> None:
        publish_clean_layer(self.raw.activity, self.snapshot_date, self.warehouse)

    def train_model(self) -> None:
        training = build_training_set(self.warehouse, self.raw.labels)
        train_and_publish(training, self.warehouse, self.boosting)

    def explain_model(self) -> None:
        publish_explanations(
            self.warehouse.read(published.CUSTOMER_SNAPSHOT),
            ChurnModel.load(self.warehouse.table(published.CHURN_MODEL)),
            self.warehouse.table(published.TOP_DRIVERS),
            self.warehouse.table(published.GLOBAL_IMPORTANCE),
        )

    def estimate_uplift(self) -> None:
        target = self.warehouse.table(published.UPLIFT_EFFECTS)
        publish_effects(
            build_training_set(self.warehouse, self.raw.labels), target, self.forests
        )

    def update_dashboard(self) -> None:
        self.warehouse.table(published.DASHBOARD_KPIS).replace(
            compute_headline_measures(self.warehouse)
        )

    def summary(self) -> DataFrame:
        row_counts = map_concurrently(
            self.raw.spark,
            lambda name: self.warehouse.read(name).count(),
            _ROW_COUNT_TABLES.values(),
        )
        *count_cols, importance_count_col = [
            F.lit(count).cast("long").alias(name)
            for name, count in zip(_ROW_COUNT_TABLES, row_counts)
        ]
        return self.warehouse.read(published.DASHBOARD_KPIS).select(
            *count_cols,
            "revenue_90d",
            importance_count_col,
            "avg_churn_risk",
            "high_risk_customers",
            "avg_uplift",
        )

    def _run_missing(self, run_key: list, *stages: Callable[[], None]) -> None:
        folder = Folder(self.raw.spark, self.warehouse.path("_stages"))
        for stage in stages:
            journal = Journal(folder, stage.__name__)
            if journal.last().get("finished") == run_key:
                log.info("skipping %s, which has already finished", stage.__name__)
                continue
            log.info("starting %s", stage.__name__)
            journal.add(started=run_key)
            stage()
            journal.add(finished=run_key)

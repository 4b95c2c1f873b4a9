"""Intermediate datasets shared by several predefined queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from holdfast.churn.model import ChurnModel
from holdfast.churn.scoring import score_churn_risk
from holdfast.features.labels import select_labelled_users, with_labels
from holdfast.features.snapshot import build_snapshot
from holdfast.runtime import materialize, run_concurrently
from holdfast.sources.landing import LandingFolder
from holdfast.sources.raw import RawData
from holdfast.sources.schemas import FEEDS, Feed
from holdfast.uplift.effects import stratified_effects
from holdfast.uplift.strata import stratified_scores
from holdfast.uplift.study import study_users
from holdfast.vocabulary import SNAPSHOT_DATE


class Datasets(RawData):
    """A directory of input tables and the datasets derived from them on the default snapshot date.

    Besides the raw tables, the directory may contain ``model_trees`` (the production churn model)
    and ``landing_files`` (archived CSV deliveries). Instances share no state.
    """

    @cached_property
    def snapshot(self) -> DataFrame:
        """The lazily evaluated feature snapshot, for queries that read it once."""
        return build_snapshot(self.activity, SNAPSHOT_DATE)

    @cached_property
    def training(self) -> DataFrame:
        """The snapshot with the supplied labels, materialized for multi-pass queries."""
        return materialize(with_labels(self.snapshot, self.labels))

    @cached_property
    def model(self) -> ChurnModel:
        """The production churn model."""
        return ChurnModel.open(self.spark, self.path("model_trees"))

    def risk(self, *keep_cols: str) -> DataFrame:
        """Return each user's churn probability and risk bucket, plus the given snapshot columns."""
        return score_churn_risk(self.snapshot, self.model, keep_cols)

    def labelled_scores(self) -> DataFrame:
        """Return the labelled users' snapshot rows with their label and churn probability."""
        return self.model.score(select_labelled_users(self.snapshot, self.labels))

    def effect_scores(self) -> DataFrame:
        """Return the labelled users' snapshot rows with stratified doubly robust scores."""
        return stratified_scores(study_users(self.training))

    def risk_and_uplift(self, *keep_cols: str) -> DataFrame:
        """Return the output of ``risk``, plus uplift and uplift bucket for labelled users."""
        training = self.training
        risk, uplift = run_concurrently(
            self.spark,
            lambda: score_churn_risk(training, self.model, keep_cols),
            lambda: stratified_effects(training),
        )
        return risk.join(uplift, "user_id", "left")

    def landing(self, feeds: Sequence[Feed] = FEEDS) -> LandingFolder:
        """Create a landing folder populated with the archived files of the given feeds."""
        landing = LandingFolder.scratch(self.spark, feeds)
        landing.restore(self.table("landing_files"))
        return landing

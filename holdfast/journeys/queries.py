"""Predefined customer journey queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.journeys.attribution import attribute_revenue_by_channel
from holdfast.journeys.channels import (
    aggregate_conversion_paths,
    transitions,
    build_user_paths,
)
from holdfast.journeys.effects import fit_journey_churn_effects
from holdfast.journeys.funnels import compute_stage_times, compute_stage_totals
from holdfast.journeys.lifetimes import (
    compute_survival_by_plan,
    compute_weekly_retention,
)
from holdfast.journeys.markov import compute_removal_effects
from holdfast.journeys.sessions import build_sessions
from holdfast.journeys.timeline import build_timeline
from holdfast.sources.raw import RawData
from holdfast.vocabulary import SNAPSHOT_DATE


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events, orders and promotions as numbered steps."""
    raw = RawData(spark, data_dir)
    return build_timeline(raw.events, raw.orders, raw.campaigns)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its time range, activity metrics and entry channel."""
    return build_sessions(RawData(spark, data_dir).events)


def funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users at each stage, per plan and overall, for the funnel page."""
    raw = RawData(spark, data_dir)
    return compute_stage_totals(raw.users, raw.events)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's funnel progress, requiring stages to be completed in order."""
    return compute_stage_times(RawData(spark, data_dir).events)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between each pair of channels."""
    return transitions(RawData(spark, data_dir).events)


def channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel paths preceding a first order, with their conversion rates."""
    raw = RawData(spark, data_dir)
    return aggregate_conversion_paths(raw.events, raw.orders)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order revenue per channel under first-touch, last-touch and linear attribution."""
    raw = RawData(spark, data_dir)
    return attribute_revenue_by_channel(raw.events, raw.orders)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the first orders that would be lost without it."""
    return compute_removal_effects(channel_paths(spark, data_dir))


def journey_churn_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each path's association with churn, controlling for region, plan and acquisition."""
    raw = RawData(spark, data_dir)
    return fit_journey_churn_effects(
        raw.users, build_user_paths(raw.events, raw.orders), raw.labels
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that is active in each subsequent week."""
    raw = RawData(spark, data_dir)
    return compute_weekly_retention(raw.users, raw.events)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer survival probability by plan and lifetime in days."""
    raw = RawData(spark, data_dir)
    return compute_survival_by_plan(raw.users, raw.events, SNAPSHOT_DATE)

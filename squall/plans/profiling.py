"""Profiling stage jobs over the processed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.operators import profile
from squall.plans.tables import kept_raw_rows, processed_events
from squall.session import output_root
from squall.sinks import save_results


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_summary(processed_events(spark, root))


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return profile.yearly_trend(processed_events(spark, root))


def top_event_types(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_event_types(processed_events(spark, root))


def log_damage_by_type(spark: SparkSession, root: str) -> DataFrame:
    return profile.log_damage_by_type(processed_events(spark, root))


def seasonal_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return profile.seasonal_crosstab(processed_events(spark, root))


def hex_density(spark: SparkSession, root: str) -> DataFrame:
    return profile.hex_density(processed_events(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(processed_events(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_profile(kept_raw_rows(spark, root))


def temporal_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.temporal_counts(processed_events(spark, root))


def damage_vs_impact(spark: SparkSession, root: str) -> DataFrame:
    return profile.damage_vs_impact(processed_events(spark, root))


def state_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.state_stats(processed_events(spark, root))


def event_type_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.event_type_stats(processed_events(spark, root))


def tier_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.tier_stats(processed_events(spark, root))


def damage_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.damage_histogram(processed_events(spark, root))


def tier_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.tier_box_stats(processed_events(spark, root))


def damage_skew(spark: SparkSession, root: str) -> DataFrame:
    return profile.damage_skew(processed_events(spark, root))


def damage_concentration(spark: SparkSession, root: str) -> DataFrame:
    return profile.damage_concentration(processed_events(spark, root))


def headline_findings(spark: SparkSession, root: str) -> DataFrame:
    return profile.headline_findings(processed_events(spark, root))


def extreme_events(spark: SparkSession, root: str) -> DataFrame:
    return profile.extreme_events(processed_events(spark, root))


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Save the state, event-type and tier summaries as named CSV results."""
    events = processed_events(spark, root)
    return save_results({
        "eda_state_stats": profile.state_stats(events),
        "eda_event_type_stats": profile.event_type_stats(events),
        "eda_damage_class_stats": profile.tier_stats(events),
    }, f"{output_root(spark)}/results")

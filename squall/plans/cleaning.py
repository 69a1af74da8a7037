"""Ingest stage jobs: choose landed files, build and store the processed table,
and expose each cleaning step's columns for inspection.

Every job takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators.sampling import keyed_sample as keyed_sample_op
from squall.operators.profile import event_type_stats
from squall.plans.tables import kept_raw_rows, processed_events, processed_with_cuts
from squall.session import output_root
from squall.sinks import read_result_csv, write_result_csv
from squall.sources.ingest import clean_coordinates as clean_coordinates_op
from squall.sources.landed import latest_revision_files as latest_files_op
from squall.sources.landed import missing_years, read_file_listing

INGEST_COLUMNS = ["EVENT_ID", "EPISODE_ID", "STATE", "EVENT_TYPE", "BEGIN_DATE_TIME", "END_DATE_TIME",
                  "BEGIN_LAT", "BEGIN_LON", "TOTAL_DAMAGE", "LOG_DAMAGE", "DURATION_MIN", "YEAR", "MONTH",
                  "SEASON", "EF_NUMERIC", "PATH_LENGTH_DEG", "IS_COASTAL", "EPISODE_SIZE", "HUMAN_IMPACT",
                  "DAMAGE_CLASS", "source_file"]


def ingest_storm_events(spark: SparkSession, root: str) -> DataFrame:
    """Processed events: newest readable revision per year, one row per event.

    The full table is stored partitioned by YEAR with the tier cut points
    beside it (see ``stored_processed_path``); this returns its main columns.
    """
    df, _ = processed_with_cuts(spark, root)
    return df.select(*INGEST_COLUMNS)


def latest_revision_files(spark: SparkSession, root: str) -> DataFrame:
    return latest_files_op(read_file_listing(spark, root))


def missing_year_report(spark: SparkSession, root: str) -> DataFrame:
    return missing_years(spark, read_file_listing(spark, root))


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "EVENT_TYPE", "STATE")


def parse_damage(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select(
        "EVENT_ID", "DAMAGE_PROPERTY_NUM", "DAMAGE_CROPS_NUM", "TOTAL_DAMAGE", "LOG_DAMAGE")


def parse_times(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "BEGIN_DATE_TIME", "END_DATE_TIME", "DURATION_MIN")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select(
        "EVENT_ID", "YEAR", "MONTH", "HOUR", "DAY_OF_WEEK", "DECADE", "SEASON")


def ef_scale(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "EF_NUMERIC")


def clean_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned coordinates of every event; the result ``nulled_begin_points`` reports how many points were nulled."""
    write_result_csv(nulled_begin_points(spark, root), "nulled_begin_points", f"{output_root(spark)}/results")
    return processed_events(spark, root).select("EVENT_ID", "BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON")


def nulled_begin_points(spark: SparkSession, root: str) -> DataFrame:
    """How many begin points the coordinate clean-up nulled (one row)."""
    cleaned = clean_coordinates_op(kept_raw_rows(spark, root))
    return cleaned.agg(F.count_if(F.col("_begin_nulled")).alias("n_nulled"))


def geo_features(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "PATH_LENGTH_DEG", "IS_COASTAL")


def episode_size(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "EPISODE_ID", "EPISODE_SIZE")


def human_impact(spark: SparkSession, root: str) -> DataFrame:
    return processed_events(spark, root).select("EVENT_ID", "TOTAL_INJURIES", "TOTAL_DEATHS", "HUMAN_IMPACT")


def damage_tiers(spark: SparkSession, root: str) -> DataFrame:
    df, cuts = processed_with_cuts(spark, root)
    return df.select("EVENT_ID", "TOTAL_DAMAGE", "DAMAGE_CLASS",
                     F.lit(cuts.q1).cast("double").alias("q1"), F.lit(cuts.q2).cast("double").alias("q2"),
                     F.lit(cuts.q3).cast("double").alias("q3"))


def keyed_sample(spark: SparkSession, root: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """A reproducible sample of geocoded events (the map point layer)."""
    geocoded = processed_events(spark, root).filter(
        F.col("BEGIN_LAT").isNotNull() & F.col("BEGIN_LON").isNotNull())
    return keyed_sample_op(geocoded, n, seed).select("EVENT_ID", "BEGIN_LAT", "BEGIN_LON", "TOTAL_DAMAGE")


def result_csv_export(spark: SparkSession, root: str, name: str = "eda_event_type_stats") -> DataFrame:
    """Write the event-type statistics as a named CSV result and read it back."""
    table = event_type_stats(processed_events(spark, root)).select(
        "EVENT_TYPE", "count", "total_damage", "mean_damage")
    path = write_result_csv(table, name, f"{output_root(spark)}/results")
    return read_result_csv(spark, path, table.schema)

"""DuckDB statements of the ingest-stage results, used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import (INGEST_SQL, LATEST_REVISION_FILES_SQL, MISSING_YEAR_REPORT_SQL,
                                       over_processed)

__all__ = ["INGEST_SQL", "LATEST_REVISION_FILES_SQL", "MISSING_YEAR_REPORT_SQL"]

NORMALIZE_LABELS_SQL = over_processed("SELECT EVENT_ID, EVENT_TYPE, STATE FROM processed")

PARSE_DAMAGE_SQL = over_processed(
    "SELECT EVENT_ID, DAMAGE_PROPERTY_NUM, DAMAGE_CROPS_NUM, TOTAL_DAMAGE, LOG_DAMAGE FROM processed")

PARSE_TIMES_SQL = over_processed(
    "SELECT EVENT_ID, BEGIN_DATE_TIME, END_DATE_TIME, DURATION_MIN FROM processed")

CALENDAR_FEATURES_SQL = over_processed(
    "SELECT EVENT_ID, YEAR, MONTH, HOUR, DAY_OF_WEEK, DECADE, SEASON FROM processed")

EF_SCALE_SQL = over_processed("SELECT EVENT_ID, EF_NUMERIC FROM processed")

CLEAN_COORDINATES_SQL = over_processed(
    "SELECT EVENT_ID, BEGIN_LAT, BEGIN_LON, END_LAT, END_LON FROM processed")

GEO_FEATURES_SQL = over_processed("SELECT EVENT_ID, PATH_LENGTH_DEG, IS_COASTAL FROM processed")

EPISODE_SIZE_SQL = over_processed("SELECT EVENT_ID, EPISODE_ID, EPISODE_SIZE FROM processed")

HUMAN_IMPACT_SQL = over_processed(
    "SELECT EVENT_ID, TOTAL_INJURIES, TOTAL_DEATHS, HUMAN_IMPACT FROM processed")

DAMAGE_TIERS_SQL = over_processed(
    "SELECT EVENT_ID, TOTAL_DAMAGE, DAMAGE_CLASS, q1, q2, q3 FROM processed")

RESULT_CSV_EXPORT_SQL = over_processed("""
SELECT EVENT_TYPE, count(*) AS count, sum(TOTAL_DAMAGE) AS total_damage, avg(TOTAL_DAMAGE) AS mean_damage
FROM processed WHERE EVENT_TYPE IS NOT NULL GROUP BY EVENT_TYPE""")

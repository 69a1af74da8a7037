"""Cleaning and profiling jobs against their DuckDB statements."""

import pytest

from squall.plans import cleaning, profiling
from squall.plans import cleaning_sql as C
from squall.plans import profiling_sql as P
from squall.testing import assert_same_rows, duckdb_frame

CASES = [
    (cleaning.ingest_storm_events, C.INGEST_SQL, ["EVENT_ID"]),
    (cleaning.latest_revision_files, C.LATEST_REVISION_FILES_SQL, ["data_year"]),
    (cleaning.missing_year_report, C.MISSING_YEAR_REPORT_SQL, ["data_year"]),
    (cleaning.normalize_labels, C.NORMALIZE_LABELS_SQL, ["EVENT_ID"]),
    (cleaning.parse_damage, C.PARSE_DAMAGE_SQL, ["EVENT_ID"]),
    (cleaning.parse_times, C.PARSE_TIMES_SQL, ["EVENT_ID"]),
    (cleaning.calendar_features, C.CALENDAR_FEATURES_SQL, ["EVENT_ID"]),
    (cleaning.ef_scale, C.EF_SCALE_SQL, ["EVENT_ID"]),
    (cleaning.clean_coordinates, C.CLEAN_COORDINATES_SQL, ["EVENT_ID"]),
    (cleaning.geo_features, C.GEO_FEATURES_SQL, ["EVENT_ID"]),
    (cleaning.episode_size, C.EPISODE_SIZE_SQL, ["EVENT_ID"]),
    (cleaning.human_impact, C.HUMAN_IMPACT_SQL, ["EVENT_ID"]),
    (cleaning.damage_tiers, C.DAMAGE_TIERS_SQL, ["EVENT_ID"]),
    (cleaning.result_csv_export, C.RESULT_CSV_EXPORT_SQL, ["EVENT_TYPE"]),
    (profiling.dataset_summary, P.DATASET_SUMMARY_SQL, None),
    (profiling.yearly_trend, P.YEARLY_TREND_SQL, ["YEAR"]),
    (profiling.top_event_types, P.TOP_EVENT_TYPES_SQL, ["metric", "rank"]),
    (profiling.log_damage_by_type, P.LOG_DAMAGE_BY_TYPE_SQL, ["EVENT_TYPE"]),
    (profiling.seasonal_crosstab, P.SEASONAL_CROSSTAB_SQL, ["EVENT_TYPE", "SEASON"]),
    (profiling.hex_density, P.HEX_DENSITY_SQL, ["lattice", "i", "j"]),
    (profiling.correlation_matrix, P.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (profiling.missing_profile, P.MISSING_PROFILE_SQL, ["column_name"]),
    (profiling.temporal_counts, P.TEMPORAL_COUNTS_SQL, ["dimension", "value"]),
    (profiling.damage_vs_impact, P.DAMAGE_VS_IMPACT_SQL, ["EVENT_ID"]),
    (profiling.state_stats, P.STATE_STATS_SQL, ["STATE"]),
    (profiling.event_type_stats, P.EVENT_TYPE_STATS_SQL, ["EVENT_TYPE"]),
    (profiling.tier_stats, P.TIER_STATS_SQL, ["DAMAGE_CLASS"]),
    (profiling.damage_histogram, P.DAMAGE_HISTOGRAM_SQL, ["bin"]),
    (profiling.tier_box_stats, P.TIER_BOX_STATS_SQL, ["DAMAGE_CLASS"]),
    (profiling.damage_skew, P.DAMAGE_SKEW_SQL, None),
    (profiling.damage_concentration, P.DAMAGE_CONCENTRATION_SQL, None),
    (profiling.headline_findings, P.HEADLINE_FINDINGS_SQL, None),
    (profiling.extreme_events, P.EXTREME_EVENTS_SQL, ["EVENT_ID"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = f"{data_root}/{folder}"
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same_rows(actual, expected, key=key, rel=1e-7, abs_tol=1e-9)

"""DuckDB statement of the maintained event table, for checking the stream."""

# Newest revision's row per event among files of data years 1996-2024.
STREAM_DETAIL_UPSERTS_SQL = r"""
WITH kept AS (
    SELECT EVENT_ID, EPISODE_ID, EVENT_TYPE, STATE, BEGIN_DATE_TIME, DAMAGE_PROPERTY, DAMAGE_CROPS, source_file,
           landed_at, TRY_CAST(regexp_extract(source_file, '_c(\d+)', 1) AS BIGINT) AS created
    FROM storm_details
    WHERE TRY_CAST(regexp_extract(source_file, '_d(\d{4})', 1) AS INTEGER) BETWEEN 1996 AND 2024
)
SELECT EVENT_ID, EPISODE_ID, EVENT_TYPE, STATE, BEGIN_DATE_TIME, DAMAGE_PROPERTY, DAMAGE_CROPS, source_file, landed_at
FROM kept
QUALIFY row_number() OVER (PARTITION BY EVENT_ID ORDER BY created DESC NULLS LAST, landed_at DESC) = 1
"""

"""DuckDB statements of the outlier results that SQL can state, used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import over_processed

ZSCORE_OUTLIERS_SQL = over_processed("""
, r AS (SELECT EVENT_ID, EVENT_TYPE, TOTAL_DAMAGE FROM processed WHERE TOTAL_DAMAGE > 0 AND EVENT_TYPE IS NOT NULL),
s AS (SELECT EVENT_TYPE, avg(TOTAL_DAMAGE) AS mu, stddev_samp(TOTAL_DAMAGE) AS sd, count(*) AS n FROM r GROUP BY 1),
z AS (SELECT r.*, CASE WHEN n > 1 AND sd > 0 THEN (TOTAL_DAMAGE - mu) / sd ELSE 0.0 END AS z FROM r JOIN s USING (EVENT_TYPE))
SELECT EVENT_ID, EVENT_TYPE, TOTAL_DAMAGE, z, abs(z) > 3 AS is_outlier FROM z""")

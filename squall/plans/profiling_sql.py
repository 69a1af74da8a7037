"""DuckDB statements of the profiling results, used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import over_processed

DATASET_SUMMARY_SQL = over_processed("""
SELECT count(*) AS n_events, CAST(min(YEAR) AS INTEGER) AS first_year, CAST(max(YEAR) AS INTEGER) AS last_year,
       count(DISTINCT EVENT_TYPE) AS n_event_types, count(DISTINCT STATE) AS n_states,
       100.0 * avg(CASE WHEN BEGIN_LAT IS NOT NULL AND BEGIN_LON IS NOT NULL THEN 1.0 ELSE 0.0 END) AS pct_geocoded,
       100.0 * avg(CASE WHEN TOTAL_DAMAGE > 0 THEN 1.0 ELSE 0.0 END) AS pct_positive,
       sum(TOTAL_DAMAGE) AS total_damage, sum(TOTAL_DEATHS) AS total_deaths, sum(TOTAL_INJURIES) AS total_injuries
FROM processed""")

YEARLY_TREND_SQL = over_processed("""
SELECT YEAR, count(*) AS event_count, sum(TOTAL_DAMAGE) AS total_damage
FROM processed WHERE YEAR IS NOT NULL GROUP BY YEAR""")

TOP_EVENT_TYPES_SQL = over_processed("""
, per_type AS (
  SELECT EVENT_TYPE, CAST(count(*) AS DOUBLE) AS c, sum(TOTAL_DAMAGE) AS d, CAST(sum(TOTAL_DEATHS) AS DOUBLE) AS k
  FROM processed WHERE EVENT_TYPE IS NOT NULL GROUP BY EVENT_TYPE
), long AS (
  SELECT 'count' AS metric, EVENT_TYPE, c AS value FROM per_type
  UNION ALL SELECT 'damage', EVENT_TYPE, d FROM per_type
  UNION ALL SELECT 'deaths', EVENT_TYPE, k FROM per_type
), ranked AS (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, EVENT_TYPE) AS INTEGER) AS rank,
         EVENT_TYPE, value,
         CASE WHEN sum(value) OVER (PARTITION BY metric) = 0 THEN NULL
              ELSE value / sum(value) OVER (PARTITION BY metric) END AS share
  FROM long
)
SELECT * FROM ranked
WHERE rank <= CASE metric WHEN 'count' THEN 15 WHEN 'damage' THEN 15 ELSE 8 END""")

LOG_DAMAGE_BY_TYPE_SQL = over_processed("""
, leaders AS (
  SELECT EVENT_TYPE FROM processed WHERE EVENT_TYPE IS NOT NULL
  GROUP BY EVENT_TYPE ORDER BY count(*) DESC, EVENT_TYPE LIMIT 10
), stats AS (
  SELECT EVENT_TYPE, count(*) AS n_positive, quantile_cont(LOG_DAMAGE, 0.25) AS q1,
         quantile_cont(LOG_DAMAGE, 0.5) AS median, quantile_cont(LOG_DAMAGE, 0.75) AS q3
  FROM processed WHERE TOTAL_DAMAGE > 0 AND EVENT_TYPE IN (SELECT EVENT_TYPE FROM leaders)
  GROUP BY EVENT_TYPE
)
SELECT *, CAST(row_number() OVER (ORDER BY median DESC, EVENT_TYPE) AS INTEGER) AS order_rank FROM stats""")

SEASONAL_CROSSTAB_SQL = over_processed("""
, leaders AS (
  SELECT EVENT_TYPE, count(*) AS type_rows FROM processed WHERE EVENT_TYPE IS NOT NULL
  GROUP BY EVENT_TYPE ORDER BY count(*) DESC, EVENT_TYPE LIMIT 12
), seasons AS (SELECT unnest(['Winter', 'Spring', 'Summer', 'Fall']) AS SEASON),
counts AS (SELECT EVENT_TYPE, SEASON, count(*) AS n FROM processed GROUP BY ALL)
SELECT l.EVENT_TYPE, s.SEASON, coalesce(c.n, 0) AS n, 100.0 * coalesce(c.n, 0) / l.type_rows AS pct
FROM leaders l CROSS JOIN seasons s LEFT JOIN counts c ON c.EVENT_TYPE = l.EVENT_TYPE AND c.SEASON = s.SEASON""")

HEX_DENSITY_SQL = over_processed("""
, pts AS (SELECT BEGIN_LON AS x, BEGIN_LAT AS y FROM processed WHERE BEGIN_LAT IS NOT NULL AND BEGIN_LON IS NOT NULL),
ext AS (SELECT min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax,
               CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 80 ELSE 1.0 END AS sx,
               CASE WHEN max(y) > min(y) THEN (max(y) - min(y)) / floor(80 / sqrt(3)) ELSE 1.0 END AS sy FROM pts),
uv AS (SELECT (x - xmin) / sx AS u, (y - ymin) / sy AS v, xmin, ymin, sx, sy FROM pts, ext),
cells AS (
  SELECT *, (u - round_even(u, 0)) ** 2 + 3 * (v - round_even(v, 0)) ** 2
            < (u - floor(u) - 0.5) ** 2 + 3 * (v - floor(v) - 0.5) ** 2 AS use_a FROM uv),
assigned AS (
  SELECT CASE WHEN use_a THEN 'A' ELSE 'B' END AS lattice,
         CAST(CASE WHEN use_a THEN round_even(u, 0) ELSE floor(u) END AS INTEGER) AS i,
         CAST(CASE WHEN use_a THEN round_even(v, 0) ELSE floor(v) END AS INTEGER) AS j,
         CASE WHEN use_a THEN 0.0 ELSE 0.5 END AS off, xmin, ymin, sx, sy
  FROM cells)
SELECT lattice, i, j, any_value(xmin) + (i + any_value(off)) * any_value(sx) AS centre_lon,
       any_value(ymin) + (j + any_value(off)) * any_value(sy) AS centre_lat, count(*) AS count
FROM assigned GROUP BY lattice, i, j""")


def _correlation_sql() -> str:
    cols = ["TOTAL_DAMAGE", "DAMAGE_PROPERTY_NUM", "DAMAGE_CROPS_NUM", "DURATION_MIN", "INJURIES_DIRECT",
            "DEATHS_DIRECT", "TOTAL_INJURIES", "TOTAL_DEATHS", "HUMAN_IMPACT", "BEGIN_LAT", "BEGIN_LON",
            "MAGNITUDE"]
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            n = f"count(*) FILTER (WHERE {both})"
            r = (f"CASE WHEN {n} >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
                 f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN "
                 + ("1.0" if a == b else f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))") + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {n} AS n_pairs, {r} AS r FROM processed")
    return over_processed("\nUNION ALL\n".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()


def _missing_sql() -> str:
    cols = ["EVENT_ID", "EPISODE_ID", "STATE", "CZ_TYPE", "CZ_NAME", "EVENT_TYPE", "BEGIN_DATE_TIME",
            "END_DATE_TIME", "CZ_TIMEZONE", "BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON", "DAMAGE_PROPERTY",
            "DAMAGE_CROPS", "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT",
            "TOR_F_SCALE", "TOR_LENGTH", "TOR_WIDTH", "MAGNITUDE", "MAGNITUDE_TYPE", "FLOOD_CAUSE", "SOURCE",
            "EPISODE_NARRATIVE", "EVENT_NARRATIVE", "source_file", "landed_at"]
    doubles = {"BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON", "TOR_LENGTH", "TOR_WIDTH", "MAGNITUDE"}
    parts = []
    for c in cols:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in doubles else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS null_pct FROM kept_raw")
    return over_processed(", counts AS (" + "\nUNION ALL\n".join(parts) + ")\n"
                          "SELECT * FROM counts WHERE null_count > 0 ORDER BY null_count DESC, column_name LIMIT 25")


MISSING_PROFILE_SQL = _missing_sql()

TEMPORAL_COUNTS_SQL = over_processed("""
, grid AS (
  SELECT 'hour' AS dimension, CAST(range AS VARCHAR) AS value FROM range(24)
  UNION ALL SELECT 'month', CAST(range AS VARCHAR) FROM range(1, 13)
  UNION ALL SELECT 'weekday', CAST(range AS VARCHAR) FROM range(7)
  UNION ALL SELECT 'season', unnest(['Winter', 'Spring', 'Summer', 'Fall'])
), long AS (
  SELECT 'hour' AS dimension, CAST(HOUR AS VARCHAR) AS value FROM processed
  UNION ALL SELECT 'month', CAST(MONTH AS VARCHAR) FROM processed
  UNION ALL SELECT 'weekday', CAST(DAY_OF_WEEK AS VARCHAR) FROM processed
  UNION ALL SELECT 'season', SEASON FROM processed
), counts AS (SELECT dimension, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT g.dimension, g.value, coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c USING (dimension, value)""")

DAMAGE_VS_IMPACT_SQL = over_processed("""
SELECT EVENT_ID, EVENT_TYPE, log10(TOTAL_DAMAGE) AS log_damage, log10(HUMAN_IMPACT + 1) AS log_impact,
       CASE WHEN DURATION_MIN IS NULL THEN NULL ELSE least(DURATION_MIN, 500.0) END AS duration_capped
FROM processed WHERE TOTAL_DAMAGE > 0 AND HUMAN_IMPACT > 0""")

STATE_STATS_SQL = over_processed("""
SELECT STATE, count(*) AS count, sum(TOTAL_DAMAGE) AS total_damage, sum(TOTAL_DAMAGE) / count(*) AS mean_damage,
       sum(TOTAL_DEATHS) AS total_deaths,
       CAST(row_number() OVER (ORDER BY sum(TOTAL_DAMAGE) DESC, STATE) AS INTEGER) AS damage_rank
FROM processed WHERE STATE IS NOT NULL GROUP BY STATE""")

EVENT_TYPE_STATS_SQL = over_processed("""
SELECT EVENT_TYPE, count(*) AS count, sum(TOTAL_DAMAGE) AS total_damage, avg(TOTAL_DAMAGE) AS mean_damage,
       quantile_cont(TOTAL_DAMAGE, 0.5) AS median_damage, max(TOTAL_DAMAGE) AS max_damage,
       sum(TOTAL_DEATHS) AS total_deaths, sum(TOTAL_INJURIES) AS total_injuries,
       avg(DURATION_MIN) AS mean_duration,
       100.0 * avg(CASE WHEN TOTAL_DAMAGE > 0 THEN 1.0 ELSE 0.0 END) AS pct_with_damage
FROM processed WHERE EVENT_TYPE IS NOT NULL GROUP BY EVENT_TYPE""")

TIER_STATS_SQL = over_processed("""
, t AS (SELECT DAMAGE_CLASS, count(*) AS count, avg(TOTAL_DAMAGE) AS mean_damage,
               quantile_cont(TOTAL_DAMAGE, 0.5) AS median_damage FROM processed GROUP BY DAMAGE_CLASS)
SELECT *, 100.0 * count / sum(count) OVER () AS pct_of_all,
       CASE WHEN DAMAGE_CLASS <> 'None'
            THEN 100.0 * count / sum(CASE WHEN DAMAGE_CLASS <> 'None' THEN count END) OVER () END AS pct_of_damaging
FROM t""")

DAMAGE_HISTOGRAM_SQL = over_processed("""
, vals AS (SELECT TOTAL_DAMAGE AS v FROM processed WHERE TOTAL_DAMAGE > 0),
ext0 AS (SELECT min(v) AS lo0, quantile_cont(v, 0.99) AS hi0 FROM vals),
ext AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN lo0 + 0.5 ELSE hi0 END AS hi FROM ext0),
binned AS (
  SELECT CAST(least(greatest(floor((least(v, hi) - lo) / ((hi - lo) / 100)), 0), 99) AS INTEGER) AS bin
  FROM vals, ext),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.range AS INTEGER) AS bin, lo + b.range * ((hi - lo) / 100) AS lower,
       lo + (b.range + 1) * ((hi - lo) / 100) AS upper, coalesce(c.n, 0) AS count
FROM range(100) b CROSS JOIN ext LEFT JOIN counts c ON c.bin = b.range
WHERE (SELECT count(*) FROM vals) > 0""")

TIER_BOX_STATS_SQL = over_processed("""
, x AS (SELECT DAMAGE_CLASS, log10(TOTAL_DAMAGE) AS x FROM processed WHERE TOTAL_DAMAGE > 0 AND DAMAGE_CLASS <> 'None'),
q AS (SELECT DAMAGE_CLASS, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x GROUP BY DAMAGE_CLASS),
w AS (SELECT q.DAMAGE_CLASS, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM x JOIN q USING (DAMAGE_CLASS) GROUP BY q.DAMAGE_CLASS)
SELECT q.DAMAGE_CLASS, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM x WHERE x.DAMAGE_CLASS = q.DAMAGE_CLASS AND (x < whisker_low OR x > whisker_high)) AS n_fliers
FROM q JOIN w USING (DAMAGE_CLASS)""")

DAMAGE_SKEW_SQL = over_processed("""
SELECT 100.0 * avg(CASE WHEN TOTAL_DAMAGE = 0 THEN 1.0 ELSE 0.0 END) AS pct_zero,
       count(*) FILTER (WHERE TOTAL_DAMAGE > 0) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE TOTAL_DAMAGE > 0) >= 3
                 AND var_pop(TOTAL_DAMAGE) FILTER (WHERE TOTAL_DAMAGE > 0) > 0
            THEN skewness(TOTAL_DAMAGE) FILTER (WHERE TOTAL_DAMAGE > 0) END AS skew_damage,
       CASE WHEN count(*) FILTER (WHERE TOTAL_DAMAGE > 0) >= 3
                 AND var_pop(log10(TOTAL_DAMAGE)) FILTER (WHERE TOTAL_DAMAGE > 0) > 0
            THEN skewness(log10(TOTAL_DAMAGE)) FILTER (WHERE TOTAL_DAMAGE > 0) END AS skew_log_damage
FROM processed""")

DAMAGE_CONCENTRATION_SQL = over_processed("""
, s AS (SELECT count(*) FILTER (WHERE TOTAL_DAMAGE > 0) AS n_positive, sum(TOTAL_DAMAGE) AS all_damage FROM processed),
k AS (SELECT n_positive, CAST(floor(0.01 * n_positive) AS BIGINT) AS k, all_damage FROM s),
ranked AS (SELECT TOTAL_DAMAGE, row_number() OVER (ORDER BY TOTAL_DAMAGE DESC) AS rn FROM processed WHERE TOTAL_DAMAGE > 0)
SELECT n_positive, k, coalesce((SELECT sum(TOTAL_DAMAGE) FROM ranked WHERE rn <= k.k), 0.0) AS top_damage,
       all_damage, CASE WHEN all_damage <> 0 THEN coalesce((SELECT sum(TOTAL_DAMAGE) FROM ranked WHERE rn <= k.k), 0.0) / all_damage END AS top_share
FROM k""")

HEADLINE_FINDINGS_SQL = over_processed("""
, t AS (SELECT EVENT_TYPE, sum(TOTAL_DAMAGE) AS d, sum(TOTAL_DEATHS) AS k FROM processed WHERE EVENT_TYPE IS NOT NULL GROUP BY 1),
y AS (SELECT YEAR, sum(TOTAL_DAMAGE) AS d FROM processed WHERE YEAR IS NOT NULL GROUP BY 1),
s AS (SELECT SEASON, sum(TOTAL_DAMAGE) AS d FROM processed WHERE SEASON IS NOT NULL GROUP BY 1),
c AS (SELECT EVENT_TYPE, d FROM t ORDER BY d DESC, EVENT_TYPE LIMIT 1),
dd AS (SELECT EVENT_TYPE, k FROM t ORDER BY k DESC, EVENT_TYPE LIMIT 1),
yy AS (SELECT YEAR, d FROM y ORDER BY d DESC, YEAR LIMIT 1),
ss AS (SELECT SEASON, d FROM s ORDER BY d DESC, SEASON LIMIT 1)
SELECT c.EVENT_TYPE AS costliest_type, c.d AS costliest_damage, dd.EVENT_TYPE AS deadliest_type,
       dd.k AS deadliest_deaths, c.EVENT_TYPE <> dd.EVENT_TYPE AS types_differ,
       yy.YEAR AS worst_year, yy.d AS worst_year_damage, ss.SEASON AS worst_season, ss.d AS worst_season_damage
FROM c, dd, yy, ss""")

EXTREME_EVENTS_SQL = over_processed("""
, top AS (SELECT *, CAST(row_number() OVER (ORDER BY TOTAL_DAMAGE DESC, EVENT_ID) AS INTEGER) AS damage_rank
          FROM processed ORDER BY TOTAL_DAMAGE DESC, EVENT_ID LIMIT 50)
SELECT EVENT_ID, damage_rank, EVENT_TYPE, STATE, TOTAL_DAMAGE, TOTAL_DEATHS, YEAR, BEGIN_LAT, BEGIN_LON
FROM top WHERE BEGIN_LAT IS NOT NULL AND BEGIN_LON IS NOT NULL""")

"""The processed event table in DuckDB SQL, as an independent statement of it.

``PROCESSED_EVENTS_CTE`` is a ``WITH`` clause over the views ``storm_details``
and ``detail_files`` that ends in a relation named ``processed``; queries that
start from the processed table append their own CTEs and final SELECT via
:func:`over_processed`. Tests run these with DuckDB and compare them with the
Spark jobs.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def title_case_sql(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({_strip(x)}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def damage_sql(x: str) -> str:
    t = f"upper({_strip(x)})"
    suffixed = "^([0-9.]+)\\s*([KMB]?)$"
    num = f"regexp_extract({t}, '{suffixed}', 1)"
    suf = f"regexp_extract({t}, '{suffixed}', 2)"
    plain = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)(E[+-]?[0-9]+)?$"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 0.0 "
            f"WHEN regexp_full_match({t}, '{suffixed}') THEN "
            f"CASE WHEN length({num}) - length(replace({num}, '.', '')) >= 2 THEN 0.0 "
            f"ELSE coalesce(try_cast({num} AS DOUBLE), 0.0) * "
            f"CASE {suf} WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1.0 END END "
            f"WHEN regexp_full_match({t}, '{plain}') THEN coalesce(try_cast({t} AS DOUBLE), 0.0) "
            f"ELSE 0.0 END)")


def _stamp(y: str, mo: str, d: str, h: str, mi: str, s: str) -> str:
    ok = (f"{mo} BETWEEN 1 AND 12 AND {d} >= 1 AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 "
          f"AND {s} BETWEEN 0 AND 59 AND {d} <= day(last_day(make_date({y}, {mo}, 1)))")
    return f"CASE WHEN {ok} THEN make_timestamp({y}, {mo}, {d}, {h}, {mi}, {s}) END"


def time_sql(x: str) -> str:
    t = _strip(x)
    dmy = "^(\\d{1,2})-([A-Za-z]{3})-(\\d{2}|\\d{4}) (\\d{1,2}):(\\d{2}):(\\d{2})$"
    iso = "^(\\d{4})-(\\d{1,2})-(\\d{1,2}) (\\d{1,2}):(\\d{2}):(\\d{2})$"
    us = "^(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{2})$"

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({t}, '{p}', {i}) AS INTEGER)"

    raw_year = f"regexp_extract({t}, '{dmy}', 3)"
    year_dmy = (f"(CASE WHEN length({raw_year}) = 2 THEN "
                f"CASE WHEN CAST({raw_year} AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST({raw_year} AS INTEGER) "
                f"ELSE CAST({raw_year} AS INTEGER) END)")
    month_dmy = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], "
                 f"upper(regexp_extract({t}, '{dmy}', 2)))")
    return (f"(CASE WHEN regexp_full_match({t}, '{dmy}') THEN "
            f"{_stamp(year_dmy, f'coalesce({month_dmy}, 0)', g(dmy, 1), g(dmy, 4), g(dmy, 5), g(dmy, 6))} "
            f"WHEN regexp_full_match({t}, '{iso}') THEN "
            f"{_stamp(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6))} "
            f"WHEN regexp_full_match({t}, '{us}') THEN "
            f"{_stamp(g(us, 3), g(us, 1), g(us, 2), g(us, 4), g(us, 5), '0')} END)")


def season_sql(month: str) -> str:
    return (f"(CASE WHEN {month} IN (12, 1, 2) THEN 'Winter' WHEN {month} IN (3, 4, 5) THEN 'Spring' "
            f"WHEN {month} IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END)")


_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

PROCESSED_EVENTS_CTE = f"""
WITH chosen AS (
  SELECT data_year, arg_max(file_name, created || file_name) AS file_name,
         max(created) AS created, count(*) AS n_revisions
  FROM detail_files
  WHERE table_kind = 'details' AND size_bytes > 0 AND data_year BETWEEN 1996 AND 2024
  GROUP BY data_year
),
kept_raw AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.EVENT_ID ORDER BY c.created DESC, d.source_file DESC) AS _rn
    FROM storm_details d JOIN chosen c ON d.source_file = c.file_name)
  WHERE _rn = 1
),
step1 AS (
  SELECT * REPLACE (
      {title_case_sql('EVENT_TYPE')} AS EVENT_TYPE,
      {title_case_sql('STATE')} AS STATE,
      {time_sql('BEGIN_DATE_TIME')} AS BEGIN_DATE_TIME,
      {time_sql('END_DATE_TIME')} AS END_DATE_TIME,
      {_NAN.format(c='BEGIN_LAT')} AS BEGIN_LAT,
      {_NAN.format(c='BEGIN_LON')} AS BEGIN_LON,
      {_NAN.format(c='END_LAT')} AS END_LAT,
      {_NAN.format(c='END_LON')} AS END_LON,
      coalesce(INJURIES_DIRECT, 0) AS INJURIES_DIRECT,
      coalesce(INJURIES_INDIRECT, 0) AS INJURIES_INDIRECT,
      coalesce(DEATHS_DIRECT, 0) AS DEATHS_DIRECT,
      coalesce(DEATHS_INDIRECT, 0) AS DEATHS_INDIRECT),
    {damage_sql('DAMAGE_PROPERTY')} AS DAMAGE_PROPERTY_NUM,
    {damage_sql('DAMAGE_CROPS')} AS DAMAGE_CROPS_NUM
  FROM kept_raw
),
step2 AS (
  SELECT * REPLACE (
      CASE WHEN _outside THEN NULL ELSE BEGIN_LAT END AS BEGIN_LAT,
      CASE WHEN _outside THEN NULL ELSE BEGIN_LON END AS BEGIN_LON)
  FROM (SELECT *, (BEGIN_LAT IS NOT NULL AND NOT coalesce(BEGIN_LAT BETWEEN 17 AND 72
                   AND BEGIN_LON BETWEEN -180 AND -60, false)) AS _outside FROM step1)
),
step3 AS (
  SELECT *,
    DAMAGE_PROPERTY_NUM + DAMAGE_CROPS_NUM AS TOTAL_DAMAGE,
    CASE WHEN DAMAGE_PROPERTY_NUM + DAMAGE_CROPS_NUM > 0
         THEN log10(DAMAGE_PROPERTY_NUM + DAMAGE_CROPS_NUM) ELSE 0.0 END AS LOG_DAMAGE,
    CASE WHEN BEGIN_DATE_TIME IS NOT NULL AND END_DATE_TIME IS NOT NULL THEN
      least(greatest(date_diff('second', BEGIN_DATE_TIME, END_DATE_TIME) / 60.0, 0.0), 14400.0) END AS DURATION_MIN,
    CAST(year(BEGIN_DATE_TIME) AS INTEGER) AS YEAR,
    CAST(month(BEGIN_DATE_TIME) AS INTEGER) AS MONTH,
    CAST(hour(BEGIN_DATE_TIME) AS INTEGER) AS HOUR,
    CAST(isodow(BEGIN_DATE_TIME) - 1 AS INTEGER) AS DAY_OF_WEEK,
    CAST(floor(year(BEGIN_DATE_TIME) / 10) * 10 AS INTEGER) AS DECADE,
    {season_sql('month(BEGIN_DATE_TIME)')} AS SEASON,
    CASE WHEN regexp_full_match(upper({_strip('TOR_F_SCALE')}), '^E?F[0-5]$')
         THEN CAST(right(upper({_strip('TOR_F_SCALE')}), 1) AS INTEGER) END AS EF_NUMERIC,
    sqrt((END_LAT - BEGIN_LAT) ** 2 + (END_LON - BEGIN_LON) ** 2) AS PATH_LENGTH_DEG,
    CASE WHEN coalesce(BEGIN_LON > -82 OR (BEGIN_LAT < 32 AND BEGIN_LON > -98) OR BEGIN_LON < -117, false)
         THEN 1 ELSE 0 END AS IS_COASTAL,
    INJURIES_DIRECT + INJURIES_INDIRECT AS TOTAL_INJURIES,
    DEATHS_DIRECT + DEATHS_INDIRECT AS TOTAL_DEATHS,
    INJURIES_DIRECT + INJURIES_INDIRECT + 10 * (DEATHS_DIRECT + DEATHS_INDIRECT) AS HUMAN_IMPACT
  FROM step2
),
episode_rows AS (
  SELECT EPISODE_ID, count(*) AS n FROM step3 WHERE EPISODE_ID IS NOT NULL GROUP BY EPISODE_ID
),
cuts AS (
  SELECT quantile_cont(TOTAL_DAMAGE, 0.25) AS q1, quantile_cont(TOTAL_DAMAGE, 0.5) AS q2,
         quantile_cont(TOTAL_DAMAGE, 0.75) AS q3
  FROM step3 WHERE TOTAL_DAMAGE > 0
),
processed AS (
  SELECT s.*,
    CAST(CASE WHEN s.EPISODE_ID IS NULL THEN 1 ELSE least(e.n, 100) END AS INTEGER) AS EPISODE_SIZE,
    CASE WHEN s.TOTAL_DAMAGE = 0 THEN 'None' WHEN s.TOTAL_DAMAGE <= c.q1 THEN 'Low'
         WHEN s.TOTAL_DAMAGE <= c.q2 THEN 'Medium' WHEN s.TOTAL_DAMAGE <= c.q3 THEN 'High'
         ELSE 'Catastrophic' END AS DAMAGE_CLASS,
    c.q1, c.q2, c.q3
  FROM step3 s LEFT JOIN episode_rows e ON s.EPISODE_ID = e.EPISODE_ID CROSS JOIN cuts c
)"""


def over_processed(body: str) -> str:
    """Append further CTEs (starting with a comma) or a final SELECT to the processed CTE."""
    body = body.strip()
    return PROCESSED_EVENTS_CTE + ("\n" if body.startswith(",") else "\n") + body


INGEST_SQL = over_processed("""
SELECT EVENT_ID, EPISODE_ID, STATE, EVENT_TYPE, BEGIN_DATE_TIME, END_DATE_TIME, BEGIN_LAT, BEGIN_LON,
       TOTAL_DAMAGE, LOG_DAMAGE, DURATION_MIN, YEAR, MONTH, SEASON, EF_NUMERIC, PATH_LENGTH_DEG,
       IS_COASTAL, EPISODE_SIZE, HUMAN_IMPACT, DAMAGE_CLASS, source_file
FROM processed""")

LATEST_REVISION_FILES_SQL = """
SELECT CAST(data_year AS INTEGER) AS data_year, arg_max(file_name, created || file_name) AS file_name,
       arg_max(created, created || file_name) AS created, count(*) AS n_revisions
FROM detail_files
WHERE table_kind = 'details' AND size_bytes > 0 AND data_year BETWEEN 1996 AND 2024
GROUP BY data_year"""

MISSING_YEAR_REPORT_SQL = """
SELECT CAST(y.data_year AS INTEGER) AS data_year,
       coalesce(bool_or(f.size_bytes = 0), false) AS has_empty_file
FROM (SELECT range AS data_year FROM range(1996, 2025)) y
LEFT JOIN (SELECT * FROM detail_files WHERE table_kind = 'details') f ON f.data_year = y.data_year
GROUP BY y.data_year
HAVING coalesce(sum(CASE WHEN f.size_bytes > 0 THEN 1 ELSE 0 END), 0) = 0"""

"""DuckDB statements of the archive monitoring results, used to check the Spark jobs."""

from __future__ import annotations

from squall.plans.zoning_sql import _hav, hazard_score_sql, zones_cte
from squall.sources.ingest_sql import _strip, over_processed, time_sql, title_case_sql
from squall.sources.landed import DETAIL_SCHEMA

_DOUBLES = {f.name for f in DETAIL_SCHEMA.fields if f.dataType.typeName() == "double"}
_COMPARED = sorted(f.name for f in DETAIL_SCHEMA.fields if f.name not in ("EVENT_ID", "source_file", "landed_at"))


def _side(table: str, name: str) -> str:
    return f"nullif({table}.{name}, 'nan'::DOUBLE)" if name in _DOUBLES else f"{table}.{name}"


def _damage(x: str) -> str:
    t = f"upper({_strip(x)})"
    number = f"TRY_CAST(regexp_extract({t}, '^([0-9.]+)', 1) AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9.]+\\s*[KMB]?') THEN {number} * "
            f"CASE right({t}, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)(E[+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)")


_UNEQUAL = ", ".join(f"CASE WHEN {_side('o', c)} IS DISTINCT FROM {_side('n', c)} THEN '{c}' END" for c in _COMPARED)

REVISION_CHANGES_SQL = f"""
WITH revisions AS (
  SELECT data_year, lag(file_name) OVER (PARTITION BY data_year ORDER BY created, file_name) AS old_file, file_name AS new_file
  FROM detail_files WHERE table_kind = 'details' AND size_bytes > 0
), single AS (SELECT DISTINCT ON (source_file, EVENT_ID) *, coalesce({_damage('DAMAGE_PROPERTY')}, 0) + coalesce({_damage('DAMAGE_CROPS')}, 0) AS damage
              FROM storm_details),
n AS (SELECT r.data_year, r.old_file, r.new_file, s.* FROM revisions r JOIN single s ON s.source_file = r.new_file WHERE r.old_file IS NOT NULL),
o AS (SELECT r.data_year, r.old_file, r.new_file, s.* FROM revisions r JOIN single s ON s.source_file = r.old_file),
compared AS (
  SELECT coalesce(o.data_year, n.data_year) AS data_year, coalesce(o.old_file, n.old_file) AS old_file, coalesce(o.new_file, n.new_file) AS new_file,
         coalesce(o.EVENT_ID, n.EVENT_ID) AS EVENT_ID,
         CASE WHEN o.EVENT_ID IS NULL THEN 'added' WHEN n.EVENT_ID IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN o.EVENT_ID IS NULL OR n.EVENT_ID IS NULL THEN [] ELSE list_filter([{_UNEQUAL}], lambda x: x IS NOT NULL) END AS changed_columns,
         o.damage AS old_damage, n.damage AS new_damage
  FROM o FULL JOIN n ON o.new_file = n.new_file AND o.EVENT_ID = n.EVENT_ID)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0"""


def _unreadable(x: str) -> str:
    return f"(coalesce({_strip(x)}, '') <> '' AND {_damage(x)} IS NULL)"


LANDED_DATA_QUALITY_SQL = f"""
WITH parsed AS (
  SELECT *, {time_sql('BEGIN_DATE_TIME')} AS b, {time_sql('END_DATE_TIME')} AS e, nullif(BEGIN_LAT, 'nan'::DOUBLE) AS lat,
         nullif(BEGIN_LON, 'nan'::DOUBLE) AS lon, row_number() OVER (PARTITION BY source_file, EVENT_ID) AS copy
  FROM storm_details
), tested AS (
  SELECT source_file, unnest([
    {{'rule': 'no_event_type', 'failed': coalesce({_strip('EVENT_TYPE')}, '') = ''}},
    {{'rule': 'no_begin_time', 'failed': b IS NULL}},
    {{'rule': 'end_before_begin', 'failed': coalesce(e < b, false)}},
    {{'rule': 'bad_damage', 'failed': {_unreadable('DAMAGE_PROPERTY')} OR {_unreadable('DAMAGE_CROPS')}}},
    {{'rule': 'bad_point', 'failed': lat IS NOT NULL AND NOT coalesce(lat BETWEEN 17 AND 72 AND lon BETWEEN -180 AND -60, false)}},
    {{'rule': 'repeated_row', 'failed': copy > 1}}]) AS t
  FROM parsed)
SELECT source_file, t.rule AS rule, count(*) AS n_rows, count(*) FILTER (t.failed) AS n_failed FROM tested GROUP BY source_file, t.rule"""

EPISODE_IMPACTS_SQL = over_processed("""
SELECT EPISODE_ID, count(*) AS n_events, count(DISTINCT EVENT_TYPE) AS n_types,
       coalesce(list_sort(list(DISTINCT STATE) FILTER (STATE IS NOT NULL)), []) AS states, min(BEGIN_DATE_TIME) AS first_begin,
       max(END_DATE_TIME) AS last_end, sum(TOTAL_DAMAGE) AS total_damage, CAST(sum(TOTAL_DEATHS) AS BIGINT) AS total_deaths,
       CAST(sum(TOTAL_INJURIES) AS BIGINT) AS total_injuries,
       first(EVENT_ID ORDER BY TOTAL_DAMAGE DESC, EVENT_ID) FILTER (TOTAL_DAMAGE > 0) AS costliest_event
FROM processed WHERE EPISODE_ID IS NOT NULL GROUP BY EPISODE_ID""")

ANNUAL_LOSS_BY_STATE_SQL = over_processed("""
, years AS (SELECT DISTINCT YEAR FROM processed WHERE YEAR IS NOT NULL),
states AS (SELECT DISTINCT STATE FROM processed WHERE STATE IS NOT NULL AND YEAR IS NOT NULL),
losses AS (
  SELECT s.STATE, y.YEAR, coalesce(sum(p.TOTAL_DAMAGE), 0) AS loss
  FROM states s CROSS JOIN years y LEFT JOIN processed p ON p.STATE = s.STATE AND p.YEAR = y.YEAR GROUP BY s.STATE, y.YEAR)
SELECT STATE, count(*) AS n_years, count(*) FILTER (loss > 0) AS years_with_damage, avg(loss) AS mean_annual_damage,
       quantile_cont(loss, 0.9) AS p90_annual_damage, CAST(first(YEAR ORDER BY loss DESC, YEAR) AS INTEGER) AS worst_year, max(loss) AS worst_year_damage
FROM losses GROUP BY STATE""")

ESCALATION_BACKTEST_SQL = over_processed("""
, ev AS (
  SELECT EPISODE_ID, EVENT_TYPE AS a, lead(EVENT_TYPE) OVER w AS b, first_value(YEAR) OVER w AS began
  FROM processed WHERE EPISODE_ID IS NOT NULL AND EVENT_TYPE IS NOT NULL
  WINDOW w AS (PARTITION BY EPISODE_ID ORDER BY BEGIN_DATE_TIME NULLS LAST, EVENT_ID)),
pairs AS (SELECT * FROM ev WHERE b IS NOT NULL AND a <> b),
past AS (SELECT a, b, count(*) AS n FROM pairs WHERE began <= 2018 GROUP BY a, b),
follows AS (SELECT a, first(b ORDER BY n DESC, b) AS forecast FROM past GROUP BY a),
ends AS (SELECT b, sum(n) AS n FROM past GROUP BY b),
later AS (SELECT a, b FROM pairs WHERE began >= 2019),
usual AS (SELECT t.a, first(e.b ORDER BY e.n DESC, e.b) AS baseline FROM (SELECT DISTINCT a FROM later) t JOIN ends e ON e.b <> t.a GROUP BY t.a)
SELECT l.a AS from_type, f.forecast, u.baseline, count(*) AS n_pairs, count(*) FILTER (l.b = f.forecast) AS forecast_hits,
       count(*) FILTER (l.b = u.baseline) AS baseline_hits
FROM later l LEFT JOIN follows f USING (a) LEFT JOIN usual u USING (a) GROUP BY l.a, f.forecast, u.baseline""")

# The split of added events is a draw and isn't stated here.
REFRESHED_LABELS_SQL = over_processed("""
, present AS (
  SELECT EVENT_ID AS event_id, CASE DAMAGE_CLASS WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Catastrophic' THEN 3 END AS new_label
  FROM processed)
SELECT coalesce(l.event_id, p.event_id) AS event_id, l.label AS old_label, p.new_label,
       CASE WHEN l.label IS NULL THEN 'added' WHEN p.new_label IS NULL THEN 'removed' WHEN l.label = p.new_label THEN 'same' ELSE 'changed' END AS change
FROM labelled_events l FULL JOIN present p ON p.event_id = l.event_id WHERE l.label IS NOT NULL OR p.new_label IS NOT NULL""")


def new_event_zones_sql(eps: float, min_pts: int) -> str:
    return f"""
WITH newest AS (
  SELECT data_year, arg_max(file_name, created || file_name) AS file_name FROM detail_files
  WHERE table_kind = 'details' AND size_bytes > 0 AND data_year > 2024 GROUP BY data_year),
fresh AS (
  SELECT DISTINCT ON (EVENT_ID) EVENT_ID, {title_case_sql('EVENT_TYPE')} AS EVENT_TYPE, nullif(BEGIN_LAT, 'nan'::DOUBLE) AS lat0,
         nullif(BEGIN_LON, 'nan'::DOUBLE) AS lon0, coalesce(lat0 BETWEEN 17 AND 72 AND lon0 BETWEEN -180 AND -60, false) OR lat0 IS NULL AS fits,
         CASE WHEN fits THEN lat0 END AS lat, CASE WHEN fits THEN lon0 END AS lon
  FROM storm_details d JOIN newest n ON n.file_name = d.source_file ORDER BY EVENT_ID, n.data_year DESC),
cores AS (SELECT BEGIN_LAT AS lat, BEGIN_LON AS lon, CLUSTER FROM ({zones_cte(eps, min_pts)} SELECT * FROM labels) WHERE is_core),
placed AS (SELECT f.EVENT_ID, min(c.CLUSTER) AS cluster_id FROM fresh f JOIN cores c ON {_hav('f', 'c')} <= {eps!r} GROUP BY f.EVENT_ID)
SELECT f.EVENT_ID, f.EVENT_TYPE, f.lat AS BEGIN_LAT, f.lon AS BEGIN_LON, p.cluster_id, h.hazard_rank, h.hazard_tier
FROM fresh f LEFT JOIN placed p USING (EVENT_ID) LEFT JOIN ({hazard_score_sql(eps, min_pts)}) h ON h.cluster_id = p.cluster_id"""

"""DuckDB statements of the zoning results (DBSCAN by recursive CTE), used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import PROCESSED_EVENTS_CTE


def _hav(a: str, b: str) -> str:
    return (f"2 * asin(sqrt(least(1.0, sin((radians({b}.lat) - radians({a}.lat)) / 2) ** 2 + "
            f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * "
            f"sin((radians({b}.lon) - radians({a}.lon)) / 2) ** 2)))")


def zones_cte(eps: float, min_pts: int) -> str:
    """Processed CTE plus ``hd`` (high-damage points) and ``labels`` (EVENT_ID, CLUSTER, is_core)."""
    base = PROCESSED_EVENTS_CTE.replace("WITH chosen AS", "WITH RECURSIVE chosen AS", 1)
    return base + f"""
, hd AS (
  SELECT EVENT_ID, BEGIN_LAT AS lat, BEGIN_LON AS lon FROM processed
  WHERE TOTAL_DAMAGE >= q3 AND BEGIN_LAT BETWEEN 24.5 AND 49.5 AND BEGIN_LON BETWEEN -125 AND -66.5
), near AS (
  SELECT a.EVENT_ID AS ia, b.EVENT_ID AS ib FROM hd a JOIN hd b ON {_hav('a', 'b')} <= {eps!r}
), deg AS (SELECT ia AS id, count(*) AS k FROM near GROUP BY ia),
core AS (SELECT id FROM deg WHERE k >= {int(min_pts)}),
cedge AS (SELECT ia, ib FROM near WHERE ia IN (SELECT id FROM core) AND ib IN (SELECT id FROM core)),
reach(id, comp) AS (
  SELECT id, id FROM core
  UNION
  SELECT e.ib, r.comp FROM reach r JOIN cedge e ON r.id = e.ia
), comp AS (SELECT id, min(comp) AS comp FROM reach GROUP BY id),
numbered AS (SELECT comp, CAST(row_number() OVER (ORDER BY comp) - 1 AS INTEGER) AS cl FROM (SELECT DISTINCT comp FROM comp)),
core_label AS (SELECT c.id, n.cl FROM comp c JOIN numbered n USING (comp)),
border AS (
  SELECT n.ia AS id, min(cl.cl) AS cl FROM near n JOIN core_label cl ON cl.id = n.ib
  WHERE n.ia NOT IN (SELECT id FROM core) GROUP BY n.ia
), labels AS (
  SELECT hd.EVENT_ID, hd.lat AS BEGIN_LAT, hd.lon AS BEGIN_LON,
         CAST(coalesce(cl.cl, b.cl, -1) AS INTEGER) AS CLUSTER, hd.EVENT_ID IN (SELECT id FROM core) AS is_core
  FROM hd LEFT JOIN core_label cl ON cl.id = hd.EVENT_ID LEFT JOIN border b ON b.id = hd.EVENT_ID
), members AS (SELECT p.*, l.CLUSTER FROM labels l JOIN processed p USING (EVENT_ID) WHERE l.CLUSTER >= 0),
ent AS (
  SELECT CLUSTER, -sum(p * log2(p + 1e-10)) AS event_diversity FROM (
    SELECT CLUSTER, count(*) / sum(count(*)) OVER (PARTITION BY CLUSTER) AS p
    FROM members WHERE EVENT_TYPE IS NOT NULL GROUP BY CLUSTER, EVENT_TYPE) GROUP BY CLUSTER
), prof AS (
  SELECT m.CLUSTER AS cluster_id, count(*) AS n_events, avg(BEGIN_LAT) AS centroid_lat, avg(BEGIN_LON) AS centroid_lon,
         sqrt(var_samp(BEGIN_LAT) + var_samp(BEGIN_LON)) AS spatial_spread_deg, sum(TOTAL_DAMAGE) AS total_damage,
         avg(TOTAL_DAMAGE) AS mean_damage, quantile_cont(TOTAL_DAMAGE, 0.5) AS median_damage,
         max(TOTAL_DAMAGE) AS max_damage,
         quantile_cont(TOTAL_DAMAGE, 0.75) - quantile_cont(TOTAL_DAMAGE, 0.25) AS damage_iqr,
         sum(TOTAL_DEATHS) AS total_deaths, sum(TOTAL_INJURIES) AS total_injuries,
         10 * sum(TOTAL_DEATHS) + sum(TOTAL_INJURIES) AS human_impact_score,
         count(DISTINCT EVENT_TYPE) AS n_event_types,
         (SELECT EVENT_TYPE FROM members x WHERE x.CLUSTER = m.CLUSTER AND EVENT_TYPE IS NOT NULL
          GROUP BY EVENT_TYPE ORDER BY count(*) DESC, EVENT_TYPE LIMIT 1) AS dominant_event,
         coalesce(any_value(e.event_diversity), 0.0) AS event_diversity,
         count(DISTINCT YEAR) AS n_years, count(*) / greatest(1, count(DISTINCT YEAR)) AS events_per_year,
         100.0 * avg(CASE WHEN DAMAGE_CLASS = 'Catastrophic' THEN 1.0 ELSE 0.0 END) AS pct_catastrophic,
         100.0 * avg(CASE WHEN DAMAGE_CLASS = 'High' THEN 1.0 ELSE 0.0 END) AS pct_high,
         count(DISTINCT STATE) AS n_states,
         (SELECT STATE FROM members x WHERE x.CLUSTER = m.CLUSTER AND STATE IS NOT NULL
          GROUP BY STATE ORDER BY count(*) DESC, STATE LIMIT 1) AS primary_state
  FROM members m LEFT JOIN ent e USING (CLUSTER) GROUP BY m.CLUSTER
), scaled AS (
  SELECT cluster_id,
    CASE WHEN max(mean_damage) OVER () > min(mean_damage) OVER ()
         THEN (mean_damage - min(mean_damage) OVER ()) / (max(mean_damage) OVER () - min(mean_damage) OVER ()) ELSE 0.0 END AS norm_damage_intensity,
    CASE WHEN max(human_impact_score) OVER () > min(human_impact_score) OVER ()
         THEN (human_impact_score - min(human_impact_score) OVER ()) / (max(human_impact_score) OVER () - min(human_impact_score) OVER ()) ELSE 0.0 END AS norm_human_impact,
    CASE WHEN max(event_diversity) OVER () > min(event_diversity) OVER ()
         THEN (event_diversity - min(event_diversity) OVER ()) / (max(event_diversity) OVER () - min(event_diversity) OVER ()) ELSE 0.0 END AS norm_cascading_risk,
    CASE WHEN max(events_per_year) OVER () > min(events_per_year) OVER ()
         THEN (events_per_year - min(events_per_year) OVER ()) / (max(events_per_year) OVER () - min(events_per_year) OVER ()) ELSE 0.0 END AS norm_frequency,
    CASE WHEN max(pct_catastrophic) OVER () > min(pct_catastrophic) OVER ()
         THEN (pct_catastrophic - min(pct_catastrophic) OVER ()) / (max(pct_catastrophic) OVER () - min(pct_catastrophic) OVER ()) ELSE 0.0 END AS norm_catastrophic_pct
  FROM prof
), score AS (
  SELECT *, 0.25 * norm_damage_intensity + 0.25 * norm_human_impact + 0.20 * norm_cascading_risk
            + 0.15 * norm_frequency + 0.15 * norm_catastrophic_pct AS hazard_score FROM scaled
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY hazard_score DESC) AS INTEGER) AS hazard_rank,
         CASE WHEN hazard_score > 0 AND hazard_score <= 0.25 THEN 'Low Risk'
              WHEN hazard_score > 0.25 AND hazard_score <= 0.5 THEN 'Moderate Risk'
              WHEN hazard_score > 0.5 AND hazard_score <= 0.75 THEN 'High Risk'
              WHEN hazard_score > 0.75 AND hazard_score <= 1.01 THEN 'Extreme Risk' END AS hazard_tier
  FROM score
), ev AS (SELECT EPISODE_ID, EVENT_ID, BEGIN_DATE_TIME, EVENT_TYPE FROM processed
          WHERE EPISODE_ID IS NOT NULL AND EVENT_TYPE IS NOT NULL),
adj AS (
  SELECT EPISODE_ID, EVENT_TYPE AS a,
         lead(EVENT_TYPE) OVER (PARTITION BY EPISODE_ID ORDER BY BEGIN_DATE_TIME ASC NULLS LAST, EVENT_ID) AS b
  FROM ev
), zone_eps AS (
  SELECT DISTINCT l.CLUSTER AS cluster_id, p.EPISODE_ID FROM labels l JOIN processed p USING (EVENT_ID)
  WHERE l.CLUSTER >= 0 AND p.EPISODE_ID IS NOT NULL
), esc_counts AS (
  SELECT z.cluster_id, a, b, count(*) AS n FROM zone_eps z JOIN adj USING (EPISODE_ID)
  WHERE b IS NOT NULL AND a <> b GROUP BY ALL
), esc AS (
  SELECT c.cluster_id,
         coalesce((SELECT a || ' → ' || b FROM esc_counts x WHERE x.cluster_id = c.cluster_id
                   ORDER BY n DESC, a, b LIMIT 1), 'N/A') AS top_escalation,
         coalesce((SELECT n FROM esc_counts x WHERE x.cluster_id = c.cluster_id ORDER BY n DESC, a, b LIMIT 1), 0)
           AS escalation_count,
         (SELECT count(*) FROM esc_counts x WHERE x.cluster_id = c.cluster_id) AS n_unique_transitions
  FROM (SELECT DISTINCT CLUSTER AS cluster_id FROM labels WHERE CLUSTER >= 0) c
)"""


def high_damage_points_sql() -> str:
    return zones_cte(0.015, 20) + "\nSELECT EVENT_ID, lat AS BEGIN_LAT, lon AS BEGIN_LON, p.TOTAL_DAMAGE " \
                                  "FROM hd JOIN processed p USING (EVENT_ID)"


def dbscan_zones_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + "\nSELECT * FROM labels"


def cluster_profiles_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + """
SELECT cluster_id AS CLUSTER, n_events, mean_damage, median_damage, total_damage, centroid_lat AS mean_lat,
       centroid_lon AS mean_lon, total_deaths, total_injuries, dominant_event, n_states FROM prof"""


def zone_profiles_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + "\nSELECT * FROM prof"


def hazard_score_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + """
SELECT cluster_id, norm_damage_intensity, norm_human_impact, norm_cascading_risk, norm_frequency,
       norm_catastrophic_pct, hazard_score, hazard_rank, hazard_tier FROM ranked"""


def zone_escalation_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + "\nSELECT * FROM esc"


def zone_summary_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + """
SELECT p.cluster_id, centroid_lat, centroid_lon, n_events, total_damage, total_deaths, hazard_score, hazard_rank,
       hazard_tier, count(*) OVER (PARTITION BY hazard_tier) AS zones_in_tier
FROM prof p JOIN ranked r USING (cluster_id)"""


def enriched_zone_profiles_sql(eps: float = 0.015, min_pts: int = 20) -> str:
    return zones_cte(eps, min_pts) + """
SELECT p.cluster_id, n_events, primary_state, dominant_event, hazard_score, hazard_rank, hazard_tier,
       top_escalation, escalation_count, n_unique_transitions
FROM prof p JOIN ranked r USING (cluster_id) LEFT JOIN esc e USING (cluster_id)"""


HIGH_DAMAGE_POINTS_SQL = high_damage_points_sql()
DBSCAN_ZONES_SQL = dbscan_zones_sql()
CLUSTER_PROFILES_SQL = cluster_profiles_sql()
ZONE_PROFILES_SQL = zone_profiles_sql()
HAZARD_SCORE_SQL = hazard_score_sql()
ZONE_ESCALATION_SQL = zone_escalation_sql()
ZONE_SUMMARY_SQL = zone_summary_sql()
ENRICHED_ZONE_PROFILES_SQL = enriched_zone_profiles_sql()

TYPE_PROFILES_SQL = PROCESSED_EVENTS_CTE + """
SELECT EVENT_TYPE, avg(TOTAL_DAMAGE) AS avg_damage, quantile_cont(TOTAL_DAMAGE, 0.5) AS median_damage,
       avg(DURATION_MIN) AS avg_duration, avg(INJURIES_DIRECT) AS avg_injuries, avg(DEATHS_DIRECT) AS avg_deaths,
       count(*) AS event_count,
       100.0 * avg(CASE WHEN DAMAGE_CLASS = 'Catastrophic' THEN 1.0 ELSE 0.0 END) AS pct_catastrophic
FROM processed WHERE EVENT_TYPE IS NOT NULL GROUP BY EVENT_TYPE
HAVING count(*) >= 100 AND avg(DURATION_MIN) IS NOT NULL"""

MORANS_I_SQL = PROCESSED_EVENTS_CTE + """
, st AS (
  SELECT STATE, avg(TOTAL_DAMAGE) AS y,
         avg(BEGIN_LAT) FILTER (WHERE BEGIN_LAT IS NOT NULL AND BEGIN_LON IS NOT NULL) AS clat,
         avg(BEGIN_LON) FILTER (WHERE BEGIN_LAT IS NOT NULL AND BEGIN_LON IS NOT NULL) AS clon
  FROM processed WHERE STATE IS NOT NULL GROUP BY STATE
), s AS (SELECT * FROM st WHERE clat IS NOT NULL AND clon IS NOT NULL),
z AS (SELECT STATE, y - avg(y) OVER () AS z FROM s),
nb AS (SELECT a.STATE AS i, b.STATE AS j FROM s a JOIN s b ON a.STATE <> b.STATE
       AND sqrt((a.clat - b.clat) ** 2 + (a.clon - b.clon) ** 2) < 4.5),
w AS (SELECT i, j, 1.0 / count(*) OVER (PARTITION BY i) AS w FROM nb),
parts AS (
  SELECT (SELECT count(*) FROM s) AS n, (SELECT sum(z * z) FROM z) AS zz,
         (SELECT sum(w.w * zi.z * zj.z) FROM w JOIN z zi ON zi.STATE = w.i JOIN z zj ON zj.STATE = w.j) AS c,
         (SELECT sum(w) FROM w) AS s0, (SELECT count(DISTINCT i) FROM w) AS n_with
)
SELECT CASE WHEN coalesce(zz * s0, 0) = 0 THEN 0.0 ELSE n * c / (zz * s0) END AS Morans_I,
       n AS n_states, n - n_with AS n_isolated
FROM parts WHERE n >= 5"""

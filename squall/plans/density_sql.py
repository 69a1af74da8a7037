"""DuckDB statements of the kernel density estimates (full kernel sums), used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import over_processed

KDE_BY_TYPE_SQL = over_processed("""
, pos AS (SELECT EVENT_TYPE, LOG_DAMAGE FROM processed WHERE TOTAL_DAMAGE > 0 AND EVENT_TYPE IS NOT NULL),
leaders AS (SELECT EVENT_TYPE FROM pos GROUP BY EVENT_TYPE ORDER BY count(*) DESC, EVENT_TYPE LIMIT 10),
st AS (SELECT EVENT_TYPE, count(*) AS n, stddev_samp(LOG_DAMAGE) AS s, min(LOG_DAMAGE) AS mn, max(LOG_DAMAGE) AS mx
       FROM pos WHERE EVENT_TYPE IN (SELECT EVENT_TYPE FROM leaders) GROUP BY EVENT_TYPE
       HAVING count(*) >= 2 AND stddev_samp(LOG_DAMAGE) > 0),
g AS (SELECT EVENT_TYPE, n, s * pow(3.0 * n / 4.0, -0.2) AS h, CAST(range AS INTEGER) AS point,
             (mn - 0.5) + range * ((mx - mn + 1.0) / 499) AS x FROM st, range(500))
SELECT g.EVENT_TYPE, point, x,
       sum(exp(-((x - p.LOG_DAMAGE) ** 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g JOIN pos p USING (EVENT_TYPE) GROUP BY g.EVENT_TYPE, point, x""")

KDE_BANDWIDTH_SWEEP_SQL = over_processed("""
, pos AS (SELECT LOG_DAMAGE AS v FROM processed WHERE TOTAL_DAMAGE > 0 AND EVENT_TYPE = 'Tornado'),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx FROM pos HAVING count(*) >= 100),
bw AS (
  SELECT '0.05' AS setting, 0.05 * s AS h FROM st UNION ALL SELECT '0.1', 0.1 * s FROM st
  UNION ALL SELECT '0.2', 0.2 * s FROM st UNION ALL SELECT '0.5', 0.5 * s FROM st
  UNION ALL SELECT 'silverman', s * pow(3.0 * n / 4.0, -0.2) FROM st UNION ALL SELECT 'scott', s * pow(n, -0.2) FROM st
),
g AS (SELECT setting, h, n, CAST(range AS INTEGER) AS point, (mn - 1.0) + range * ((mx - mn + 2.0) / 499) AS x
      FROM bw, st, range(500))
SELECT setting, any_value(h) AS bandwidth, point, x,
       sum(exp(-((x - v) ** 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, pos GROUP BY setting, point, x""")

KDE_2D_SQL = over_processed("""
, r AS (SELECT log10(TOTAL_DAMAGE) AS x, log10(DURATION_MIN + 1) AS y FROM processed
        WHERE TOTAL_DAMAGE > 0 AND DURATION_MIN > 0 AND DURATION_MIN < 1440),
st AS (SELECT count(*) AS n, var_samp(x) * pow(count(*), -1.0 / 3) AS hxx, var_samp(y) * pow(count(*), -1.0 / 3) AS hyy,
              covar_samp(x, y) * pow(count(*), -1.0 / 3) AS hxy, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
       FROM r HAVING count(*) >= 100 AND var_samp(x) * var_samp(y) - covar_samp(x, y) ** 2 <> 0),
k AS (SELECT *, hxx * hyy - hxy * hxy AS det FROM st),
g AS (SELECT CAST(a.range AS INTEGER) AS ix, CAST(b.range AS INTEGER) AS iy,
             x0 + a.range * (x1 - x0) / 99 AS gx, y0 + b.range * (y1 - y0) / 99 AS gy FROM k, range(100) a, range(100) b)
SELECT ix, iy, gx AS x, gy AS y,
       sum(exp(-((hyy / det) * (gx - r.x) ** 2 + 2 * (-hxy / det) * (gx - r.x) * (gy - r.y) + (hxx / det) * (gy - r.y) ** 2) / 2))
         / (any_value(n) * 2 * pi() * sqrt(any_value(det))) AS density
FROM g, k, r GROUP BY ix, iy, gx, gy""")

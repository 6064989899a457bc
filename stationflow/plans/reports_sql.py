"""Reference SQL (DuckDB dialect) for the report queries, with the served default parameters."""

from stationflow.plans.rollups_sql import READINGS_SQL

REPORT_STATION_MAP_SQL = READINGS_SQL + """
SELECT STATION AS station_id, yr AS year, sum(t) / (count(t) * 10) AS mean_tmp,
       arg_max(LATITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS latitude,
       arg_max(LONGITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS longitude
FROM r WHERE yr = 2022 GROUP BY STATION, yr ORDER BY station_id
"""

REPORT_MEAN_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS date, sum(t) / (count(t) * 10) AS mean_tmp FROM r WHERE yr IS NOT NULL GROUP BY yr ORDER BY yr
"""

REPORT_MEAN_BY_MONTH_SQL = READINGS_SQL + """
SELECT CAST(mo AS VARCHAR) || '-' || CAST(yr AS VARCHAR) AS date, sum(t) / (count(t) * 10) AS mean_tmp
FROM r WHERE yr = 2022 GROUP BY yr, mo ORDER BY yr, mo
"""

REPORT_MEAN_BY_DAY_SQL = READINGS_SQL + """
SELECT strftime(dy, '%m/%d/%Y') AS date, sum(t) / (count(t) * 10) AS mean_tmp
FROM r WHERE dy > DATE '2022-06-30' GROUP BY dy ORDER BY dy
"""

REPORT_MEAN_BY_SEASON_SQL = READINGS_SQL + """
SELECT season || ' ' || CAST(yr AS VARCHAR) AS date, sum(t) / (count(t) * 10) AS mean_tmp
FROM r WHERE yr IS NOT NULL GROUP BY yr, season ORDER BY yr, season
"""

REPORT_MIN_MAX_BY_SEASON_SQL = READINGS_SQL + """
SELECT season || ' ' || CAST(yr AS VARCHAR) AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r WHERE yr IS NOT NULL GROUP BY yr, season ORDER BY yr, season
"""

REPORT_MIN_MAX_BY_DAY_SQL = READINGS_SQL + """
SELECT strftime(dy, '%m/%d/%Y') AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r WHERE dy > DATE '2022-06-30' GROUP BY dy ORDER BY dy
"""

REPORT_MIN_MAX_BY_MONTH_SQL = READINGS_SQL + """
SELECT CAST(mo AS VARCHAR) || '-' || CAST(yr AS VARCHAR) AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r WHERE yr = 2022 GROUP BY yr, mo ORDER BY yr, mo
"""

REPORT_MIN_MAX_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp FROM r WHERE yr IS NOT NULL GROUP BY yr ORDER BY yr
"""

REPORT_CITY_SQL = READINGS_SQL + """
SELECT NAME AS city, STATION AS station, CAST(mo AS VARCHAR) || '-' || CAST(yr AS VARCHAR) AS date,
       min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r WHERE NAME = 'VARKOLA INTERNATIONAL AIRPORT, FI' AND yr IS NOT NULL
GROUP BY NAME, STATION, yr, mo ORDER BY STATION, yr, mo
"""

REPORT_ELEVATION_SQL = READINGS_SQL + r"""
SELECT yr AS date, STATION AS station, sum(t) / (count(t) * 10) AS mean_tmp,
       avg(TRY_CAST(NULLIF(regexp_extract(ELEVATION, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS mean_elevation
FROM r WHERE ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999') AND STATION IS NOT NULL AND yr = 2022
GROUP BY yr, STATION ORDER BY yr, STATION
"""

REPORT_TMP_DEW_SQL = READINGS_SQL + """
SELECT CAST(mo AS VARCHAR) || '-' || CAST(yr AS VARCHAR) AS date,
       sum(t) / (count(t) * 10) AS mean_tmp, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL AND yr = 2022 GROUP BY yr, mo ORDER BY yr, mo
"""

REPORT_FACETS_SQL = READINGS_SQL + """
SELECT DISTINCT 'distinct_years' AS facet, CAST(yr AS VARCHAR) AS value FROM r WHERE yr IS NOT NULL
UNION
SELECT DISTINCT 'distinct_city' AS facet, NAME AS value FROM r
UNION
SELECT DISTINCT 'distinct_hours' AS facet, strftime(timezone('UTC', reported_hour), '%Y-%m-%dT%H:%M:%S') AS value
FROM hourly_store
"""

REPORT_HOURLY_SQL = """
SELECT strftime(timezone('UTC', reported_hour), '%Y-%m-%dT%H:%M:%S') AS reported_hour, mean_tmp, max_tmp, min_tmp
FROM hourly_store ORDER BY hourly_store.reported_hour
"""

REALTIME_DAY_GRID_SQL = """
WITH hours AS (
  SELECT timezone('UTC', h) AS reported_hour
  FROM unnest(generate_series(TIMESTAMP '2025-03-09 00:00:00', TIMESTAMP '2025-03-09 23:00:00', INTERVAL 1 HOUR)) AS g(h)
)
SELECT h.reported_hour, lpad(CAST(hour(timezone('UTC', h.reported_hour)) AS VARCHAR), 2, '0') || ':00 - '
         || lpad(CAST(hour(timezone('UTC', h.reported_hour)) AS VARCHAR), 2, '0') || ':59' AS display_date,
       s.mean_tmp, s.min_tmp, s.max_tmp
FROM hours h LEFT JOIN (
  SELECT reported_hour, arg_max(mean_tmp, id) AS mean_tmp, arg_max(min_tmp, id) AS min_tmp,
         arg_max(max_tmp, id) AS max_tmp
  FROM hourly_store GROUP BY reported_hour
) s ON s.reported_hour = h.reported_hour
ORDER BY h.reported_hour
"""

REPORT_DOCUMENT_SQL = READINGS_SQL + """,
months AS (
  SELECT yr, mo, sum(t) / (count(t) * 10) AS mean_tmp FROM r WHERE yr IS NOT NULL GROUP BY yr, mo
)
SELECT
  coalesce((SELECT list({'date': CAST(mo AS VARCHAR) || '-' || CAST(yr AS VARCHAR), 'mean_tmp': mean_tmp} ORDER BY mo)
            FROM months WHERE yr = 2022), []) AS _data,
  {'distinct_years': coalesce((SELECT list(DISTINCT yr ORDER BY yr) FROM months), [])} AS _meta
"""

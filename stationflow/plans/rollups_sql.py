"""Reference SQL (DuckDB dialect) for the rollups, over a view named ``observations``.

Each constant states what one rollup returns, independently of the DataFrame
code, and the tests compare the two.  Means are written as exact integer sums
of tenths divided once, as the DataFrame code computes them.
"""

# Readings with a usable temperature (and, where present, dew point), as
# integer tenths, with UTC period keys.
READINGS_SQL = r"""
WITH src AS (
  SELECT *,
    CASE WHEN TMP IS NOT NULL AND NOT contains(TMP, '+9999')
         THEN TRY_CAST(NULLIF(regexp_extract(split_part(TMP, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
    END AS t,
    CASE WHEN DEW IS NOT NULL AND NOT contains(DEW, '+9999')
         THEN TRY_CAST(NULLIF(regexp_extract(split_part(DEW, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
    END AS d,
    CAST(year(timezone('UTC', DATE)) AS INTEGER) AS yr,
    CAST(month(timezone('UTC', DATE)) AS INTEGER) AS mo,
    CAST(timezone('UTC', DATE) AS DATE) AS dy
  FROM observations
),
r AS (
  SELECT *,
    CASE WHEN mo IN (1, 2, 3) THEN 'Winter' WHEN mo IN (7, 8, 9) THEN 'Summer'
         WHEN mo IN (10, 11, 12) THEN 'Autumn' ELSE 'Spring' END AS season
  FROM src WHERE t IS NOT NULL
)
"""

MEAN_TMP_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS year, sum(t) / (count(t) * 10) AS mean_tmp FROM r GROUP BY yr ORDER BY yr NULLS FIRST
"""

MEAN_TMP_BY_MONTH_SQL = READINGS_SQL + """
SELECT yr AS year, mo AS month, sum(t) / (count(t) * 10) AS mean_tmp
FROM r GROUP BY yr, mo ORDER BY yr NULLS FIRST, mo NULLS FIRST
"""

MEAN_TMP_BY_DAY_SQL = READINGS_SQL + """
SELECT dy AS date, sum(t) / (count(t) * 10) AS mean_tmp FROM r GROUP BY dy ORDER BY dy NULLS FIRST
"""

MEAN_TMP_BY_SEASON_SQL = READINGS_SQL + """
SELECT yr AS year, season, sum(t) / (count(t) * 10) AS mean_tmp
FROM r GROUP BY yr, season ORDER BY yr NULLS FIRST, season
"""

MIN_MAX_TMP_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS year, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY yr ORDER BY yr NULLS FIRST
"""

MIN_MAX_TMP_BY_MONTH_SQL = READINGS_SQL + """
SELECT yr AS year, mo AS month, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY yr, mo ORDER BY yr NULLS FIRST, mo NULLS FIRST
"""

MIN_MAX_TMP_BY_DAY_SQL = READINGS_SQL + """
SELECT dy AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY dy ORDER BY dy NULLS FIRST
"""

MIN_MAX_TMP_BY_SEASON_SQL = READINGS_SQL + """
SELECT yr AS year, season, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY yr, season ORDER BY yr NULLS FIRST, season
"""

MIN_MAX_TMP_BY_CITY_MONTH_SQL = READINGS_SQL + """
SELECT NAME AS ville, STATION, yr AS year, mo AS month, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY NAME, STATION, yr, mo
ORDER BY ville NULLS FIRST, STATION NULLS FIRST, year NULLS FIRST, month NULLS FIRST
"""

MEAN_TMP_ELEVATION_BY_STATION_YEAR_SQL = READINGS_SQL + r"""
SELECT yr AS year, STATION, sum(t) / (count(t) * 10) AS mean_tmp,
       avg(TRY_CAST(NULLIF(regexp_extract(ELEVATION, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS mean_elevation
FROM r WHERE ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')
GROUP BY yr, STATION ORDER BY year NULLS FIRST, STATION NULLS FIRST
"""

MEAN_DEW_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS year, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL GROUP BY yr ORDER BY yr NULLS FIRST
"""

MEAN_DEW_BY_MONTH_SQL = READINGS_SQL + """
SELECT yr AS year, mo AS month, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL GROUP BY yr, mo ORDER BY yr NULLS FIRST, mo NULLS FIRST
"""

MEAN_DEW_BY_DAY_SQL = READINGS_SQL + """
SELECT dy AS date, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL GROUP BY dy ORDER BY dy NULLS FIRST
"""

MEAN_DEW_BY_SEASON_SQL = READINGS_SQL + """
SELECT yr AS year, season, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL GROUP BY yr, season ORDER BY yr NULLS FIRST, season
"""

MEAN_TMP_DEW_BY_MONTH_SQL = READINGS_SQL + """
SELECT yr AS year, mo AS month, sum(t) / (count(t) * 10) AS mean_tmp, sum(d) / (count(d) * 10) AS mean_dew
FROM r WHERE d IS NOT NULL GROUP BY yr, mo ORDER BY yr NULLS FIRST, mo NULLS FIRST
"""

STATION_YEAR_LOCATION_SQL = READINGS_SQL + """
SELECT STATION AS station_id, yr AS year, sum(t) / (count(t) * 10) AS mean_tmp,
       arg_max(LATITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS latitude,
       arg_max(LONGITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS longitude
FROM r GROUP BY STATION, yr
"""

KNOWN_ELEVATION_TMP_BY_YEAR_SQL = READINGS_SQL + """
SELECT yr AS year, sum(t) / (count(t) * 10) AS mean_tmp, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r WHERE ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')
GROUP BY yr ORDER BY yr NULLS FIRST
"""

EARLIEST_DAYS_MIN_MAX_SQL = READINGS_SQL + """
SELECT dy AS date, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
FROM r GROUP BY dy ORDER BY dy NULLS FIRST LIMIT 10
"""

STATION_INVENTORY_SQL = r"""
SELECT STATION, min(DATE) AS first_report, max(DATE) AS last_report, count(*) AS reports,
  count(*) FILTER (WHERE TMP IS NOT NULL AND NOT contains(TMP, '+9999')
    AND TRY_CAST(NULLIF(regexp_extract(split_part(TMP, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL)
    AS usable_tmp,
  coalesce(list_sort(list_distinct(list(NAME) FILTER (WHERE NAME IS NOT NULL))), []::VARCHAR[]) AS names,
  arg_max(LATITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS latitude,
  arg_max(LONGITUDE, (DATE, LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS longitude
FROM observations GROUP BY STATION
"""

# Row counts of the twelve published tables, each the row count of its rollup.
PUBLISH_ROLLUPS_SQL = READINGS_SQL + r"""
SELECT 'mean_temperatures_by_year' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT yr FROM r)) AS row_count
UNION ALL SELECT 'mean_temperatures_by_month', (SELECT count(*) FROM (SELECT DISTINCT yr, mo FROM r))
UNION ALL SELECT 'mean_temperatures_by_day', (SELECT count(*) FROM (SELECT DISTINCT dy FROM r))
UNION ALL SELECT 'mean_temperatures_by_season', (SELECT count(*) FROM (SELECT DISTINCT yr, season FROM r))
UNION ALL SELECT 'min_max_temperatures_by_year', (SELECT count(*) FROM (SELECT DISTINCT yr FROM r))
UNION ALL SELECT 'min_max_temperatures_by_month', (SELECT count(*) FROM (SELECT DISTINCT yr, mo FROM r))
UNION ALL SELECT 'min_max_temperatures_by_day', (SELECT count(*) FROM (SELECT DISTINCT dy FROM r))
UNION ALL SELECT 'min_max_temperatures_by_season', (SELECT count(*) FROM (SELECT DISTINCT yr, season FROM r))
UNION ALL SELECT 'min_max_temperatures_by_month_and_city', (SELECT count(*) FROM (SELECT DISTINCT NAME, STATION, yr, mo FROM r))
UNION ALL SELECT 'mean_tmp_elevation_by_year', (SELECT count(*) FROM (SELECT DISTINCT yr, STATION FROM r
    WHERE ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')))
UNION ALL SELECT 'mean_dew_tmp_by_month', (SELECT count(*) FROM (SELECT DISTINCT yr, mo FROM r WHERE d IS NOT NULL))
UNION ALL SELECT 'grouped_by_year_by_stations', (SELECT count(*) FROM (SELECT DISTINCT STATION, yr FROM r))
"""

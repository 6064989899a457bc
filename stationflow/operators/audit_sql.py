"""Reference SQL (DuckDB dialect) for the audits, over a view named ``observations``."""

from stationflow.operators.cleaning_sql import _ELEVATION, _TENTHS

ROW_COUNTS_SQL = f"""
WITH f AS (
  SELECT *,
    (TMP IS NOT NULL AND NOT contains(TMP, '+9999')) AS tmp_present,
    ({_TENTHS.format(c="TMP")}) AS t,
    (DEW IS NOT NULL AND NOT contains(DEW, '+9999')) AS dew_present,
    ({_TENTHS.format(c="DEW")}) AS d,
    (ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')) AS elev_present,
    ({_ELEVATION}) AS e
  FROM observations
)
SELECT
  count(*) AS rows,
  count(*) FILTER (WHERE tmp_present) AS tmp_present,
  count(*) FILTER (WHERE tmp_present AND t IS NULL) AS tmp_malformed,
  count(*) FILTER (WHERE t IS NOT NULL) AS tmp_valid,
  count(*) FILTER (WHERE dew_present) AS dew_present,
  count(*) FILTER (WHERE dew_present AND d IS NULL) AS dew_malformed,
  count(*) FILTER (WHERE t IS NOT NULL AND elev_present) AS tmp_elevation_valid,
  count(*) FILTER (WHERE t IS NOT NULL AND elev_present AND e IS NULL) AS elevation_malformed,
  count(DISTINCT {{'s': STATION, 'y': year(timezone('UTC', DATE))}}) FILTER (WHERE t IS NOT NULL AND elev_present)
    AS station_years
FROM f
"""

REPEATED_READINGS_SQL = """
SELECT STATION, DATE, count(*) AS n_rows, count(DISTINCT observations) AS n_distinct
FROM observations WHERE DATE IS NOT NULL
GROUP BY STATION, DATE HAVING count(*) >= 2
"""

DISTINCT_STATIONS_SQL = "SELECT DISTINCT STATION FROM observations"

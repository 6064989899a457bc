"""Reference SQL (DuckDB dialect) for the lookups, with the served default parameters."""

from stationflow.operators.cleaning_sql import CORE_COLUMN_LIST

STATION_AT_SQL = f"""
SELECT {CORE_COLUMN_LIST} FROM observations
WHERE STATION = '07777799999' AND DATE = TIMESTAMPTZ '2023-07-01 12:00:00+00'
"""

HOURLY_SNAPSHOT_SQL = f"""
SELECT {CORE_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY STATION, DATE ORDER BY
      SOURCE NULLS LAST, LATITUDE NULLS LAST, LONGITUDE NULLS LAST, ELEVATION NULLS LAST, NAME NULLS LAST,
      REPORT_TYPE NULLS LAST, CALL_SIGN NULLS LAST, QUALITY_CONTROL NULLS LAST, WND NULLS LAST, CIG NULLS LAST,
      VIS NULLS LAST, TMP NULLS LAST, DEW NULLS LAST, SLP NULLS LAST) AS rn
  FROM observations
  WHERE STATION IS NOT NULL AND DATE IS NOT NULL
    AND DATE >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND DATE <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND timezone('UTC', DATE) = date_trunc('hour', timezone('UTC', DATE))
) WHERE rn = 1
"""

FEED_EXTRACT_DAY_SQL = """
SELECT STATION, DATE, SOURCE, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL, TMP FROM observations
WHERE STATION IN (SELECT STATION FROM observations WHERE year(timezone('UTC', DATE)) = 2022)
  AND DATE >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND DATE < TIMESTAMPTZ '2024-03-02 00:00:00+00'
"""

# The day's extract as replay messages: dense positions in event-time order and
# compact JSON with NULL fields left out.
FEED_REPLAY_MESSAGES_SQL = """
WITH extract AS (
""" + FEED_EXTRACT_DAY_SQL + """
)
SELECT row_number() OVER (ORDER BY DATE NULLS LAST, STATION NULLS LAST, SOURCE NULLS LAST, REPORT_TYPE NULLS LAST,
                                   CALL_SIGN NULLS LAST, QUALITY_CONTROL NULLS LAST, TMP NULLS LAST) AS seq,
       '{' || concat_ws(',',
         CASE WHEN STATION IS NOT NULL THEN '"STATION":' || to_json(STATION) END,
         CASE WHEN DATE IS NOT NULL THEN '"DATE":"' || strftime(timezone('UTC', DATE), '%Y-%m-%d %H:%M:%S') || '"' END,
         CASE WHEN SOURCE IS NOT NULL THEN '"SOURCE":' || CAST(SOURCE AS VARCHAR) END,
         CASE WHEN REPORT_TYPE IS NOT NULL THEN '"REPORT_TYPE":' || to_json(REPORT_TYPE) END,
         CASE WHEN CALL_SIGN IS NOT NULL THEN '"CALL_SIGN":' || to_json(CALL_SIGN) END,
         CASE WHEN QUALITY_CONTROL IS NOT NULL THEN '"QUALITY_CONTROL":' || to_json(QUALITY_CONTROL) END,
         CASE WHEN TMP IS NOT NULL THEN '"TMP":' || to_json(TMP) END) || '}' AS value
FROM extract
"""

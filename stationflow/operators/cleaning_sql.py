"""Reference SQL (DuckDB dialect) for the cleaning rules, over a view named ``observations``."""

CORE_COLUMN_LIST = ("STATION, DATE, SOURCE, LATITUDE, LONGITUDE, ELEVATION, NAME, REPORT_TYPE, "
                    "CALL_SIGN, QUALITY_CONTROL, WND, CIG, VIS, TMP, DEW, SLP")

# Integer tenths of a present, well-formed packed measure.
_TENTHS = r"""CASE WHEN {c} IS NOT NULL AND NOT contains({c}, '+9999')
  THEN TRY_CAST(NULLIF(regexp_extract(split_part({c}, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END"""
# A present elevation that reads as a decimal number.
_ELEVATION = r"""CASE WHEN ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')
  THEN TRY_CAST(NULLIF(regexp_extract(ELEVATION, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) END"""

CORE_COLUMNS_SQL = f"SELECT {CORE_COLUMN_LIST} FROM observations"

VALID_TEMPERATURE_SQL = f"""
SELECT {CORE_COLUMN_LIST} FROM observations WHERE TMP IS NOT NULL AND NOT contains(TMP, '+9999')
"""

VALID_ELEVATION_SQL = f"""
SELECT {CORE_COLUMN_LIST} FROM observations WHERE ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999')
"""

VALID_DEW_SQL = f"""
SELECT {CORE_COLUMN_LIST} FROM observations WHERE DEW IS NOT NULL AND NOT contains(DEW, '+9999')
"""

DECODE_TEMPERATURE_SQL = f"""
SELECT * FROM (SELECT {CORE_COLUMN_LIST}, ({_TENTHS.format(c="TMP")}) / 10 AS temperature FROM observations)
WHERE temperature IS NOT NULL
"""

DECODE_DEW_SQL = f"""
SELECT * FROM (SELECT {CORE_COLUMN_LIST}, ({_TENTHS.format(c="DEW")}) / 10 AS dew_point FROM observations)
WHERE dew_point IS NOT NULL
"""

SEASON_OF_READING_SQL = f"""
SELECT {CORE_COLUMN_LIST},
  CASE WHEN month(timezone('UTC', DATE)) IN (1, 2, 3) THEN 'Winter'
       WHEN month(timezone('UTC', DATE)) IN (7, 8, 9) THEN 'Summer'
       WHEN month(timezone('UTC', DATE)) IN (10, 11, 12) THEN 'Autumn'
       ELSE 'Spring' END AS season
FROM observations
"""

QUARANTINE_BAD_MEASURES_SQL = f"""
SELECT * FROM (
  SELECT {CORE_COLUMN_LIST},
    (TMP IS NOT NULL AND NOT contains(TMP, '+9999') AND ({_TENTHS.format(c="TMP")}) IS NULL) AS bad_tmp,
    (DEW IS NOT NULL AND NOT contains(DEW, '+9999') AND ({_TENTHS.format(c="DEW")}) IS NULL) AS bad_dew,
    (ELEVATION IS NOT NULL AND NOT contains(ELEVATION, '+9999') AND ({_ELEVATION}) IS NULL) AS bad_elevation
  FROM observations)
WHERE bad_tmp OR bad_dew OR bad_elevation
"""

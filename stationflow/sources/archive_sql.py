"""Reference SQL (DuckDB dialect) for archive lines, over a view named ``archive_lines``.

Fields are runs of characters other than commas, or of quoted text, which may
hold commas.  A field in quotes is unquoted, and an empty one is NULL.
"""

# Every line of the chosen file versions, classified, with its fields.
_LINES = r"""
WITH chosen AS (
  SELECT l.* FROM archive_lines l
  JOIN (SELECT path, {pick}(landed_at) AS landed_at FROM archive_lines GROUP BY path) v
    ON l.path = v.path AND l.landed_at = v.landed_at
),
prepared AS (
  SELECT path, landed_at, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM chosen
),
split AS (
  SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 = 0 AS balanced,
         regexp_extract_all(text, '(?:^|,)((?:[^",]|"[^"]*")*)', 1) AS raw_fields
  FROM prepared
),
fields AS (
  SELECT *, list_transform(raw_fields, lambda f: CASE
             WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN nullif(replace(f[2:length(f) - 1], '""', '"'), '')
             ELSE nullif(replace(f, '""', '"'), '') END) AS f
  FROM split
),
classified AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN text = '' THEN 'blank'
         WHEN balanced AND len(f) >= 16
              AND regexp_full_match(coalesce(f[2], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND try_strptime(f[2], '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'reading'
         ELSE 'reject' END AS kind
  FROM fields
),
readings AS (
  SELECT path, line_no, f[1] AS STATION, timezone('UTC', try_strptime(f[2], '%Y-%m-%dT%H:%M:%S')) AS DATE,
         TRY_CAST(trim(f[3]) AS INTEGER) AS SOURCE, TRY_CAST(trim(f[4]) AS DOUBLE) AS LATITUDE,
         TRY_CAST(trim(f[5]) AS DOUBLE) AS LONGITUDE, f[6] AS ELEVATION, f[7] AS NAME, f[8] AS REPORT_TYPE,
         f[9] AS CALL_SIGN, f[10] AS QUALITY_CONTROL, f[11] AS WND, f[12] AS CIG, f[13] AS VIS,
         f[14] AS TMP, f[15] AS DEW, f[16] AS SLP
  FROM classified WHERE kind = 'reading'
)
"""

ARCHIVE_SCAN_SQL = _LINES.format(pick="max") + "SELECT * FROM readings"

ARCHIVE_REJECTS_SQL = _LINES.format(pick="max") + """
SELECT path, landed_at, line_no, line FROM classified WHERE kind = 'reject'
"""

ARCHIVE_INGEST_SQL = _LINES.format(pick="min") + """
SELECT *, CAST(year(timezone('UTC', DATE)) AS INTEGER) AS year FROM readings
"""

YEAR_PARTITION_REPLACE_SQL = _LINES.format(pick="max") + """,
incoming AS (
  SELECT STATION, DATE, SOURCE, LATITUDE, LONGITUDE, ELEVATION, NAME, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL,
         WND, CIG, VIS, TMP, DEW, SLP, CAST(year(timezone('UTC', DATE)) AS INTEGER) AS year
  FROM readings WHERE starts_with(path, '2023/')
)
SELECT STATION, DATE, SOURCE, LATITUDE, LONGITUDE, ELEVATION, NAME, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL,
       WND, CIG, VIS, TMP, DEW, SLP, CAST(year(timezone('UTC', DATE)) AS INTEGER) AS year
FROM observations
WHERE CAST(year(timezone('UTC', DATE)) AS INTEGER) IS NULL
   OR CAST(year(timezone('UTC', DATE)) AS INTEGER) NOT IN (SELECT DISTINCT year FROM incoming)
UNION ALL
SELECT * FROM incoming
"""

# The same readings as read from files, which do not number their lines.
ARCHIVE_CSV_SCAN_SQL = _LINES.format(pick="max") + "SELECT * EXCLUDE (line_no) FROM readings"

ROLLUP_REFRESH_ON_LANDING_SQL = _LINES.format(pick="max") + r""",
measured AS (
  SELECT STATION, CAST(year(timezone('UTC', DATE)) AS INTEGER) AS year, CAST(month(timezone('UTC', DATE)) AS INTEGER) AS month,
         TRY_CAST(NULLIF(regexp_extract(split_part(TMP, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS t
  FROM readings WHERE TMP IS NOT NULL AND NOT contains(TMP, '+9999')
)
SELECT STATION, year, month, count(*) AS n_readings, sum(t) / (count(*) * 10) AS mean_tmp, min(t) / 10 AS min_tmp,
       max(t) / 10 AS max_tmp
FROM measured WHERE t IS NOT NULL GROUP BY STATION, year, month
"""

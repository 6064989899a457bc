"""Reference SQL (DuckDB dialect) for the speed layer, over views named after the topic tables.

Invalid UTF-8 is caught with ``try(decode(...))``; only a valid JSON object
is read, with nested ``CASE`` so that no JSON function sees invalid text.
"""

# Raw-topic records decoded to the seven feed fields, plus the arrival time.
DECODED_FEED_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival, try(decode(value)) AS v FROM feed_messages
),
obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM raw
),
fields AS (
  SELECT "partition", "offset", arrival,
    json_extract_string(j, '$.STATION') AS STATION,
    json_extract_string(j, '$.DATE') AS date_text,
    json_extract_string(j, '$.SOURCE') AS source_text,
    json_extract_string(j, '$.REPORT_TYPE') AS REPORT_TYPE,
    json_extract_string(j, '$.CALL_SIGN') AS CALL_SIGN,
    json_extract_string(j, '$.QUALITY_CONTROL') AS QUALITY_CONTROL,
    json_extract_string(j, '$.TMP') AS TMP
  FROM obj
),
decoded AS (
  SELECT "partition", "offset", arrival, STATION,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(replace(date_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS DATE,
    TRY_CAST(source_text AS INTEGER) AS SOURCE, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL, TMP,
    CASE WHEN TMP IS NOT NULL AND NOT contains(TMP, '+9999')
         THEN TRY_CAST(NULLIF(regexp_extract(split_part(TMP, ',', 1), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
    END AS t
  FROM fields
)
"""

DECODE_FEED_MESSAGES_SQL = DECODED_FEED_SQL + """
SELECT "partition", "offset", STATION, DATE, SOURCE, REPORT_TYPE, CALL_SIGN, QUALITY_CONTROL, TMP FROM decoded
"""

CLEAN_FEED_READINGS_SQL = DECODED_FEED_SQL + """
SELECT "partition", "offset", STATION, DATE, t / 10 AS temperature FROM decoded WHERE t IS NOT NULL
"""

HOURLY_STREAM_SQL = DECODED_FEED_SQL + """
SELECT timezone('UTC', hour_utc) AS window_start, timezone('UTC', hour_utc + INTERVAL 1 HOUR) AS window_end,
       sum(t) / (count(t) * 10) AS mean_tmp, max(t) / 10 AS max_tmp, min(t) / 10 AS min_tmp
FROM (SELECT *, date_trunc('hour', timezone('UTC', DATE)) AS hour_utc FROM decoded)
WHERE t IS NOT NULL AND DATE IS NOT NULL
GROUP BY hour_utc
"""

LATE_FEED_READINGS_SQL = DECODED_FEED_SQL + """
SELECT "partition", "offset", STATION, DATE, "timestamp", watermark FROM (
  SELECT "partition", "offset", STATION, DATE, arrival AS "timestamp",
         max(DATE) OVER (ORDER BY arrival, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - TO_MINUTES(30) AS watermark
  FROM decoded WHERE t IS NOT NULL AND DATE IS NOT NULL
) WHERE DATE < watermark
"""

# Aggregate-topic records decoded to window bounds and measures.
_DECODED_HOURLY = """
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS v FROM hourly_messages
),
obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM raw
),
decoded AS (
  SELECT "partition", "offset",
    TRY_CAST(json_extract_string(j, '$.datetime.start') AS TIMESTAMPTZ) AS reported_hour,
    TRY_CAST(json_extract_string(j, '$.datetime.end') AS TIMESTAMPTZ) AS window_end,
    TRY_CAST(json_extract_string(j, '$.mean_tmp') AS DOUBLE) AS mean_tmp,
    TRY_CAST(json_extract_string(j, '$.max_tmp') AS DOUBLE) AS max_tmp,
    TRY_CAST(json_extract_string(j, '$.min_tmp') AS DOUBLE) AS min_tmp
  FROM obj
)
"""

DECODE_HOURLY_MESSAGES_SQL = _DECODED_HOURLY + """
SELECT "partition", "offset", reported_hour, window_end, mean_tmp, max_tmp, min_tmp FROM decoded
"""

# The stored table with one row per hour (the later insert where an hour repeats).
_STORE = """
store AS (
  SELECT reported_hour, arg_max(mean_tmp, id) AS mean_tmp, arg_max(min_tmp, id) AS min_tmp,
         arg_max(max_tmp, id) AS max_tmp
  FROM hourly_store GROUP BY reported_hour
)
"""

HOURLY_UPSERT_SQL = _DECODED_HOURLY + """,""" + _STORE + """,
winners AS (
  SELECT reported_hour,
         arg_max(mean_tmp, ("partition", "offset")) AS mean_tmp,
         arg_max(min_tmp, ("partition", "offset")) AS min_tmp,
         arg_max(max_tmp, ("partition", "offset")) AS max_tmp
  FROM decoded
  WHERE reported_hour IS NOT NULL AND mean_tmp IS NOT NULL AND max_tmp IS NOT NULL AND min_tmp IS NOT NULL
  GROUP BY reported_hour
)
SELECT coalesce(w.reported_hour, s.reported_hour) AS reported_hour,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.mean_tmp AS FLOAT) ELSE s.mean_tmp END AS mean_tmp,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.min_tmp AS FLOAT) ELSE s.min_tmp END AS min_tmp,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.max_tmp AS FLOAT) ELSE s.max_tmp END AS max_tmp
FROM store s FULL OUTER JOIN winners w ON s.reported_hour = w.reported_hour
"""

SPEED_LAYER_END_TO_END_SQL = DECODED_FEED_SQL + """,""" + _STORE + """,
windows AS (
  SELECT timezone('UTC', hour_utc) AS reported_hour,
         sum(t) / (count(t) * 10) AS mean_tmp, min(t) / 10 AS min_tmp, max(t) / 10 AS max_tmp
  FROM (SELECT *, date_trunc('hour', timezone('UTC', DATE)) AS hour_utc FROM decoded)
  WHERE t IS NOT NULL AND DATE IS NOT NULL GROUP BY hour_utc
)
SELECT coalesce(w.reported_hour, s.reported_hour) AS reported_hour,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.mean_tmp AS FLOAT) ELSE s.mean_tmp END AS mean_tmp,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.min_tmp AS FLOAT) ELSE s.min_tmp END AS min_tmp,
       CASE WHEN w.reported_hour IS NOT NULL THEN CAST(w.max_tmp AS FLOAT) ELSE s.max_tmp END AS max_tmp
FROM store s FULL OUTER JOIN windows w ON s.reported_hour = w.reported_hour
"""

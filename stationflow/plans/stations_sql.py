"""Reference SQL (DuckDB dialect) for the jobs on single stations and on both layers."""

from stationflow.plans.rollups_sql import READINGS_SQL
from stationflow.streaming.messages_sql import DECODED_FEED_SQL, HOURLY_STREAM_SQL

IMPLAUSIBLE_TEMPERATURES_SQL = READINGS_SQL + """
SELECT STATION, DATE, TMP, t / 10 AS temperature, median_tmp
FROM (SELECT *, median(t) OVER (PARTITION BY STATION, mo) / 10 AS median_tmp FROM r WHERE DATE IS NOT NULL)
WHERE abs(2 * t - round(20 * median_tmp)) > 600
"""

STATION_OUTAGES_SQL = """
WITH reports AS (SELECT DISTINCT STATION, DATE FROM observations WHERE DATE IS NOT NULL),
silences AS (
  SELECT STATION, DATE AS silent_from, lead(DATE) OVER (PARTITION BY STATION ORDER BY DATE) AS silent_to,
         (SELECT max(DATE) FROM reports) AS latest
  FROM reports
)
SELECT STATION, silent_from, silent_to,
       (epoch_us(coalesce(silent_to, latest)) - epoch_us(silent_from)) / 3600000000 AS hours
FROM silences
WHERE epoch_us(coalesce(silent_to, latest)) - epoch_us(silent_from) > 86400000000
"""

STATION_MONTH_ANOMALIES_SQL = READINGS_SQL + """,
months AS (SELECT STATION, yr, mo, sum(t) / (count(t) * 10) AS mean_tmp FROM r WHERE DATE IS NOT NULL GROUP BY ALL),
normals AS (SELECT STATION, mo, avg(mean_tmp) AS normal_tmp, count(*) AS n_years FROM months GROUP BY ALL)
SELECT m.STATION, m.yr AS year, m.mo AS month, m.mean_tmp, n.normal_tmp, n.n_years, m.mean_tmp - n.normal_tmp AS anomaly
FROM months m JOIN normals n ON m.STATION IS NOT DISTINCT FROM n.STATION AND m.mo = n.mo
"""

STATION_DAYS_BATCH_AND_LIVE_SQL = DECODED_FEED_SQL + """,
archive AS (
  SELECT STATION, CAST(timezone('UTC', DATE) AS DATE) AS date, 'batch' AS layer,
         TRY_CAST(NULLIF(regexp_extract(split_part(TMP, ',', 1), '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS t
  FROM observations WHERE DATE IS NOT NULL AND TMP IS NOT NULL AND NOT contains(TMP, '+9999')
),
live AS (
  SELECT STATION, CAST(timezone('UTC', DATE) AS DATE) AS date, 'speed' AS layer, t
  FROM decoded WHERE STATION IS NOT NULL AND DATE IS NOT NULL
),
archived AS (SELECT DISTINCT STATION, date FROM archive WHERE t IS NOT NULL),
served AS (
  SELECT * FROM archive UNION ALL
  SELECT * FROM live WHERE NOT EXISTS (SELECT 1 FROM archived a WHERE a.STATION = live.STATION AND a.date = live.date)
)
SELECT STATION, date, layer, count(*) AS n_readings, sum(t) / (count(*) * 10) AS mean_tmp, min(t) / 10 AS min_tmp,
       max(t) / 10 AS max_tmp
FROM served WHERE t IS NOT NULL GROUP BY STATION, date, layer
"""

HOURLY_STORE_AUDIT_SQL = f"""
WITH expected AS (
  SELECT window_start, mean_tmp::FLOAT AS mean_tmp, min_tmp::FLOAT AS min_tmp, max_tmp::FLOAT AS max_tmp
  FROM ({HOURLY_STREAM_SQL})
),
stored AS (SELECT * FROM hourly_store QUALIFY row_number() OVER (PARTITION BY reported_hour ORDER BY id DESC) = 1)
SELECT coalesce(s.reported_hour, e.window_start) AS reported_hour,
       CASE WHEN s.reported_hour IS NULL THEN 'missing' WHEN e.window_start IS NULL THEN 'no readings'
            WHEN isnan(s.mean_tmp) OR isnan(s.min_tmp) OR isnan(s.max_tmp) THEN 'different'
            WHEN abs(s.mean_tmp::DOUBLE - e.mean_tmp::DOUBLE) <= 0.001 AND abs(s.min_tmp::DOUBLE - e.min_tmp::DOUBLE) <= 0.001
             AND abs(s.max_tmp::DOUBLE - e.max_tmp::DOUBLE) <= 0.001 THEN 'same' ELSE 'different' END AS status,
       e.mean_tmp AS expected_mean_tmp, e.min_tmp AS expected_min_tmp, e.max_tmp AS expected_max_tmp,
       s.mean_tmp AS stored_mean_tmp, s.min_tmp AS stored_min_tmp, s.max_tmp AS stored_max_tmp
FROM expected e FULL JOIN stored s ON e.window_start = s.reported_hour
"""

# The stored hours, with those that the archive has readings for measured anew.
ARCHIVE_REPLAY_BACKFILL_SQL = READINGS_SQL + """,
hours AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', DATE))) AS reported_hour, (sum(t) / (count(t) * 10))::FLOAT AS mean_tmp,
         (min(t) / 10)::FLOAT AS min_tmp, (max(t) / 10)::FLOAT AS max_tmp
  FROM r WHERE DATE IS NOT NULL GROUP BY 1
),
kept AS (
  SELECT * FROM hourly_store WHERE reported_hour NOT IN (SELECT reported_hour FROM hours)
  QUALIFY row_number() OVER (PARTITION BY reported_hour ORDER BY id DESC) = 1
)
SELECT * FROM hours UNION ALL SELECT reported_hour, mean_tmp, min_tmp, max_tmp FROM kept
"""

STATION_HISTORY_SQL = """
WITH instants AS (
  SELECT STATION, DATE, max(NAME) AS NAME, max(CASE WHEN NOT isnan(LATITUDE) THEN LATITUDE END) AS LATITUDE,
         max(CASE WHEN NOT isnan(LONGITUDE) THEN LONGITUDE END) AS LONGITUDE, count(*) AS n
  FROM observations WHERE DATE IS NOT NULL GROUP BY STATION, DATE
),
known AS (
  SELECT STATION, DATE, n, last_value(NAME IGNORE NULLS) OVER w AS NAME, last_value(LATITUDE IGNORE NULLS) OVER w AS LATITUDE,
         last_value(LONGITUDE IGNORE NULLS) OVER w AS LONGITUDE, row_number() OVER w AS place
  FROM instants WINDOW w AS (PARTITION BY STATION ORDER BY DATE)
),
changes AS (
  SELECT *, place = 1 OR NAME IS DISTINCT FROM lag(NAME) OVER w OR LATITUDE IS DISTINCT FROM lag(LATITUDE) OVER w
            OR LONGITUDE IS DISTINCT FROM lag(LONGITUDE) OVER w AS changed
  FROM known WINDOW w AS (PARTITION BY STATION ORDER BY DATE)
),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY STATION ORDER BY DATE) AS stretch FROM changes)
SELECT STATION, min(DATE) AS valid_from, lead(min(DATE)) OVER (PARTITION BY STATION ORDER BY min(DATE)) AS valid_to,
       any_value(NAME) AS NAME, any_value(LATITUDE) AS LATITUDE, any_value(LONGITUDE) AS LONGITUDE, sum(n)::BIGINT AS n_reports
FROM numbered GROUP BY STATION, stretch
"""

WARM_SPELLS_SQL = READINGS_SQL + """,
plausible AS (
  SELECT * FROM (SELECT *, round(2 * median(t) OVER (PARTITION BY STATION, mo)) AS middle FROM r WHERE DATE IS NOT NULL)
  WHERE abs(2 * t - middle) <= 600
),
highs AS (SELECT STATION, dy, mo, max(t) AS high FROM plausible GROUP BY STATION, dy, mo),
limits AS (SELECT STATION, mo, quantile_disc(high, 0.9) AS usual FROM highs GROUP BY STATION, mo),
warm AS (
  SELECT h.*, usual, dy - row_number() OVER (PARTITION BY h.STATION ORDER BY dy)::INT AS run
  FROM highs h JOIN limits l ON h.STATION = l.STATION AND h.mo = l.mo WHERE high > usual
)
SELECT STATION, min(dy) AS first_day, max(dy) AS last_day, count(*) AS n_days, max(high) / 10 AS max_tmp,
       sum(high - usual) / (count(*) * 10) AS mean_excess
FROM warm GROUP BY STATION, run HAVING count(*) >= 3
"""

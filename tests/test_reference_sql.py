"""Queries against their reference SQL on the landed tables and on the odd-rows set."""

from __future__ import annotations

import pytest

from stationflow import queries
from stationflow.operators import audit_sql, cleaning_sql, lookups_sql
from stationflow.plans import reports_sql, rollups_sql, stations_sql
from stationflow.sources import archive_sql
from stationflow.streaming import messages_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

OBS = ["observations"]
CASES = [
    ("core_columns", cleaning_sql.CORE_COLUMNS_SQL, OBS),
    ("valid_temperature", cleaning_sql.VALID_TEMPERATURE_SQL, OBS),
    ("valid_elevation", cleaning_sql.VALID_ELEVATION_SQL, OBS),
    ("valid_dew", cleaning_sql.VALID_DEW_SQL, OBS),
    ("decode_temperature", cleaning_sql.DECODE_TEMPERATURE_SQL, OBS),
    ("decode_dew", cleaning_sql.DECODE_DEW_SQL, OBS),
    ("season_of_reading", cleaning_sql.SEASON_OF_READING_SQL, OBS),
    ("quarantine_bad_measures", cleaning_sql.QUARANTINE_BAD_MEASURES_SQL, OBS),
    ("row_counts", audit_sql.ROW_COUNTS_SQL, OBS),
    ("repeated_readings", audit_sql.REPEATED_READINGS_SQL, OBS),
    ("distinct_stations", audit_sql.DISTINCT_STATIONS_SQL, OBS),
    ("station_at", lookups_sql.STATION_AT_SQL, OBS),
    ("hourly_snapshot", lookups_sql.HOURLY_SNAPSHOT_SQL, OBS),
    ("feed_extract_day", lookups_sql.FEED_EXTRACT_DAY_SQL, OBS),
    ("report_station_map", reports_sql.REPORT_STATION_MAP_SQL, OBS),
    ("report_mean_by_year", reports_sql.REPORT_MEAN_BY_YEAR_SQL, OBS),
    ("report_mean_by_month", reports_sql.REPORT_MEAN_BY_MONTH_SQL, OBS),
    ("report_mean_by_day", reports_sql.REPORT_MEAN_BY_DAY_SQL, OBS),
    ("report_mean_by_season", reports_sql.REPORT_MEAN_BY_SEASON_SQL, OBS),
    ("report_min_max_by_season", reports_sql.REPORT_MIN_MAX_BY_SEASON_SQL, OBS),
    ("report_min_max_by_day", reports_sql.REPORT_MIN_MAX_BY_DAY_SQL, OBS),
    ("report_min_max_by_month", reports_sql.REPORT_MIN_MAX_BY_MONTH_SQL, OBS),
    ("report_min_max_by_year", reports_sql.REPORT_MIN_MAX_BY_YEAR_SQL, OBS),
    ("report_city", reports_sql.REPORT_CITY_SQL, OBS),
    ("report_elevation", reports_sql.REPORT_ELEVATION_SQL, OBS),
    ("report_tmp_dew", reports_sql.REPORT_TMP_DEW_SQL, OBS),
    ("report_facets", reports_sql.REPORT_FACETS_SQL, OBS + ["hourly_store"]),
    ("report_hourly", reports_sql.REPORT_HOURLY_SQL, ["hourly_store"]),
    ("realtime_day_grid", reports_sql.REALTIME_DAY_GRID_SQL, ["hourly_store"]),
    ("report_document", reports_sql.REPORT_DOCUMENT_SQL, OBS),
    ("feed_replay_messages", lookups_sql.FEED_REPLAY_MESSAGES_SQL, OBS),
    ("publish_rollups", rollups_sql.PUBLISH_ROLLUPS_SQL, OBS),
    ("archive_scan", archive_sql.ARCHIVE_SCAN_SQL, ["archive_lines"]),
    ("archive_rejects", archive_sql.ARCHIVE_REJECTS_SQL, ["archive_lines"]),
    ("archive_ingest", archive_sql.ARCHIVE_INGEST_SQL, ["archive_lines"]),
    ("year_partition_replace", archive_sql.YEAR_PARTITION_REPLACE_SQL, ["archive_lines", "observations"]),
    ("decode_feed_messages", messages_sql.DECODE_FEED_MESSAGES_SQL, ["feed_messages"]),
    ("clean_feed_readings", messages_sql.CLEAN_FEED_READINGS_SQL, ["feed_messages"]),
    ("hourly_stream", messages_sql.HOURLY_STREAM_SQL, ["feed_messages"]),
    ("late_feed_readings", messages_sql.LATE_FEED_READINGS_SQL, ["feed_messages"]),
    ("decode_hourly_messages", messages_sql.DECODE_HOURLY_MESSAGES_SQL, ["hourly_messages"]),
    ("hourly_upsert", messages_sql.HOURLY_UPSERT_SQL, ["hourly_messages", "hourly_store"]),
    ("speed_layer_end_to_end", messages_sql.SPEED_LAYER_END_TO_END_SQL, ["feed_messages", "hourly_store"]),
    ("archive_csv_scan", archive_sql.ARCHIVE_CSV_SCAN_SQL, ["archive_lines"]),
    ("rollup_refresh_on_landing", archive_sql.ROLLUP_REFRESH_ON_LANDING_SQL, ["archive_lines"]),
    ("implausible_temperatures", stations_sql.IMPLAUSIBLE_TEMPERATURES_SQL, OBS),
    ("station_outages", stations_sql.STATION_OUTAGES_SQL, OBS),
    ("station_history", stations_sql.STATION_HISTORY_SQL, OBS),
    ("warm_spells", stations_sql.WARM_SPELLS_SQL, OBS),
    ("station_month_anomalies", stations_sql.STATION_MONTH_ANOMALIES_SQL, OBS),
    ("station_days_batch_and_live", stations_sql.STATION_DAYS_BATCH_AND_LIVE_SQL, OBS + ["feed_messages"]),
    ("hourly_store_audit", stations_sql.HOURLY_STORE_AUDIT_SQL, ["feed_messages", "hourly_store"]),
    ("archive_replay_backfill", stations_sql.ARCHIVE_REPLAY_BACKFILL_SQL, OBS + ["hourly_store"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, table_set, name, sql, tables):
    tables_dir = f"{data_root}/{table_set}"
    df = getattr(queries, name)(spark, tables_dir)
    cols, expected = duckdb_rows(sql, tables_dir, tables)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, rel=1e-6)


ORDERED = ["report_mean_by_month", "report_mean_by_day", "report_city", "report_tmp_dew",
           "report_hourly", "realtime_day_grid", "report_mean_by_season", "report_elevation"]


@pytest.mark.parametrize("name", ORDERED)
def test_reports_keep_their_order(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.01"
    sql = dict((c[0], (c[1], c[2])) for c in CASES)[name]
    _, expected = duckdb_rows(sql[0], tables_dir, sql[1])
    actual = spark_rows(getattr(queries, name)(spark, tables_dir))
    assert [r[0] for r in actual] == [
        r[0].replace(tzinfo=None) if hasattr(r[0], "tzinfo") and r[0].tzinfo else r[0] for r in expected
    ]


def test_five_years_before_maps_leap_day():
    import datetime as dt

    from stationflow.plans.reports import five_years_before
    assert five_years_before(dt.date(2027, 6, 30)) == dt.date(2022, 6, 30)
    assert five_years_before(dt.date(2024, 2, 29)) == dt.date(2019, 2, 28)
    assert five_years_before(dt.date(2025, 1, 31)) == dt.date(2020, 1, 31)
    assert five_years_before(dt.date(2025, 12, 15)) == dt.date(2020, 12, 15)


def test_day_reports_without_a_year_use_the_five_year_window(spark, medium_dir):
    import datetime as dt

    from stationflow.plans import reports, rollups
    from stationflow.sources.tables import read_observations
    obs = read_observations(spark, medium_dir)
    as_of = dt.date(2027, 6, 30)
    direct = reports.report_mean_by_day(rollups.mean_tmp_by_day(obs), None, as_of).collect()
    narrowed = queries.report_mean_by_day(spark, medium_dir, year=None, as_of=as_of).collect()
    assert direct == narrowed
    assert direct[0].date == "07/01/2022"


def test_year_reports_prune_the_scan_by_date(spark, medium_dir):
    plan = queries.report_mean_by_month(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(DATE" in plan and "LessThan(DATE" in plan



@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_reference_sql_does_not_depend_on_the_sql_session_zone(data_root, name, sql, tables):
    tables_dir = f"{data_root}/sf0.001"
    cols_utc, utc = duckdb_rows(sql, tables_dir, tables, "UTC")
    cols_ist, ist = duckdb_rows(sql, tables_dir, tables, "Asia/Kolkata")
    assert cols_utc == cols_ist
    assert_same_rows(ist, utc, rel=0)

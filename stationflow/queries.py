"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed tables (``observations``,
``archive_lines``, ``feed_messages``, ``hourly_messages``, ``hourly_store``,
one Parquet file or folder each).  Keyword parameters carry the served
defaults of parameterised reports.  Jobs that write (stores, quarantines,
result tables, streaming checkpoints) write below a fresh run folder in the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import audit, cleaning, lookups
from stationflow.plans import (
    anomalies,
    forecast,
    history,
    hourly_forecast,
    outages,
    plausibility,
    publish,
    refresh,
    reports,
    rollups,
    serving,
    sketches,
    spells,
)
from stationflow.schemas import HOURLY_TOPIC, RAW_TOPIC, RAW_TOPIC_PARTITIONS, TOPIC_RECORD_SCHEMA
from stationflow.session import work_dir
from stationflow.sources import archive, csv_archive, store
from stationflow.sources.feed_files import scan_feed, write_feed
from stationflow.sources.results import ParquetResults
from stationflow.sources.fs import is_directory
from stationflow.sources.tables import (
    read_archive_lines,
    table_path,
    read_feed_messages,
    read_hourly_messages,
    read_hourly_store,
    read_observations,
    table_stream,
)
from stationflow.streaming import hourly, lateness, messages, replay, upsert
from stationflow.streaming.topics import ParquetTopic


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir)


# Cleaning and decoding -------------------------------------------------------

def core_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its sixteen core columns; the optional trailing ones are dropped."""
    return cleaning.core_columns(_obs(spark, tables_dir))


def valid_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose temperature is present (the batch job's first cleaning rule)."""
    return cleaning.valid_temperature(cleaning.core_columns(_obs(spark, tables_dir)))


def valid_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose elevation is present (needed by the elevation rollup)."""
    return cleaning.valid_elevation(cleaning.core_columns(_obs(spark, tables_dir)))


def valid_dew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose dew point is present (needed by the dew-point rollups)."""
    return cleaning.valid_dew(cleaning.core_columns(_obs(spark, tables_dir)))


def decode_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a usable temperature, decoded to degrees Celsius."""
    return cleaning.decode_temperature(cleaning.core_columns(_obs(spark, tables_dir)))


def decode_dew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a usable dew point, decoded to degrees Celsius."""
    return cleaning.decode_dew(cleaning.core_columns(_obs(spark, tables_dir)))


def season_of_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled with its calendar-quarter season."""
    return cleaning.season_of_reading(cleaning.core_columns(_obs(spark, tables_dir)))


# Rollups ------------------------------------------------------------------------

def mean_tmp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per UTC year over all stations."""
    return rollups.mean_tmp_by_year(_obs(spark, tables_dir))


def mean_tmp_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per year and month over all stations."""
    return rollups.mean_tmp_by_month(_obs(spark, tables_dir))


def mean_tmp_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per UTC calendar day over all stations."""
    return rollups.mean_tmp_by_day(_obs(spark, tables_dir))


def mean_tmp_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per year and season over all stations."""
    return rollups.mean_tmp_by_season(_obs(spark, tables_dir))


def min_max_tmp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per year."""
    return rollups.min_max_tmp_by_year(_obs(spark, tables_dir))


def min_max_tmp_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per year and month."""
    return rollups.min_max_tmp_by_month(_obs(spark, tables_dir))


def min_max_tmp_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per calendar day."""
    return rollups.min_max_tmp_by_day(_obs(spark, tables_dir))


def min_max_tmp_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per year and season."""
    return rollups.min_max_tmp_by_season(_obs(spark, tables_dir))


def min_max_tmp_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per place name, station, year and month."""
    return rollups.min_max_tmp_by_city_month(_obs(spark, tables_dir))


def mean_tmp_elevation_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and mean elevation per year and station."""
    return rollups.mean_tmp_elevation_by_station_year(_obs(spark, tables_dir))


def mean_dew_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dew point per year (readings with usable temperature and dew point)."""
    return rollups.mean_dew_by_year(_obs(spark, tables_dir))


def mean_dew_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dew point per year and month."""
    return rollups.mean_dew_by_month(_obs(spark, tables_dir))


def mean_dew_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dew point per calendar day."""
    return rollups.mean_dew_by_day(_obs(spark, tables_dir))


def mean_dew_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dew point per year and season."""
    return rollups.mean_dew_by_season(_obs(spark, tables_dir))


def mean_tmp_dew_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and mean dew point per month over the same readings."""
    return rollups.mean_tmp_dew_by_month(_obs(spark, tables_dir))


def station_year_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and latest position of every station in every year."""
    return rollups.station_year_location(_obs(spark, tables_dir))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station: reporting span, counts, names seen, latest position."""
    return rollups.station_inventory(_obs(spark, tables_dir))


def known_elevation_tmp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean, lowest and highest temperature over readings with a present elevation."""
    return rollups.known_elevation_tmp_by_year(_obs(spark, tables_dir))


def earliest_days_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten days of the daily extremes table."""
    return rollups.earliest_days_min_max(_obs(spark, tables_dir))


def publish_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job: publish every rollup table to a Parquet result store; one row per table."""
    run = work_dir(spark, "publish_rollups")
    results = ParquetResults(spark, f"{run}/results")
    return publish.publish_rollups(_obs(spark, tables_dir), results, f"{run}/daily_partials")


# Audits and lookups ---------------------------------------------------------------

def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of readings before and after each cleaning rule, for auditing a batch run."""
    return audit.row_counts(_obs(spark, tables_dir))


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station instants reported more than once, and whether the repeats are exact copies."""
    return audit.repeated_readings(_obs(spark, tables_dir))


def distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station id in the readings, before cleaning."""
    return audit.distinct_stations(_obs(spark, tables_dir))


def quarantine_bad_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a malformed present measure, written to a quarantine folder and read back."""
    run = work_dir(spark, "quarantine_bad_measures")
    return cleaning.quarantine_bad_measures(cleaning.core_columns(_obs(spark, tables_dir)), f"{run}/quarantine")


def station_at(spark: SparkSession, tables_dir: str, station: str = "07777799999",
               instant: dt.datetime = dt.datetime(2023, 7, 1, 12, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """All reports of one station at one exact instant."""
    return lookups.station_at(_obs(spark, tables_dir), station, instant)


def hourly_snapshot(spark: SparkSession, tables_dir: str,
                    start: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
                    days: int = 365) -> DataFrame:
    """One report per station for every exact hour of a period, for the hourly replay."""
    return lookups.hourly_snapshot(_obs(spark, tables_dir), start, days)


# Sketches ------------------------------------------------------------------------

def approx_station_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of reporting stations per year (HyperLogLog)."""
    return sketches.approx_station_count_by_year(_obs(spark, tables_dir))


def approx_median_tmp_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature per month (quantile sketch)."""
    return sketches.approx_median_tmp_by_month(_obs(spark, tables_dir))


def next_day_mean_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 12, 1),
                           end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Each station's forecast daily mean for every day of the period with data on it and the day before."""
    return forecast.next_day_mean_forecast(_obs(spark, tables_dir), start, end)


# Reports -------------------------------------------------------------------------

def report_station_map(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """The station map for one year: mean temperature and position per station."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_station_map(rollups.station_year_location(obs), year)


def report_mean_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature by year, labelled for the chart."""
    return reports.report_mean_by_year(rollups.mean_tmp_by_year(_obs(spark, tables_dir)))


def report_mean_by_month(spark: SparkSession, tables_dir: str, year: int | None = 2022) -> DataFrame:
    """Mean temperature by month, optionally for one year, labelled 'M-YYYY'."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_mean_by_month(rollups.mean_tmp_by_month(obs), year)


def _day_report_readings(spark: SparkSession, tables_dir: str, year: int | None, as_of: dt.date) -> DataFrame:
    obs = _obs(spark, tables_dir)
    if year is not None:
        return reports.readings_in_year(obs, year)
    return reports.readings_after_day(obs, reports.five_years_before(as_of))


def report_mean_by_day(spark: SparkSession, tables_dir: str, year: int | None = None,
                       as_of: dt.date = dt.date(2027, 6, 30)) -> DataFrame:
    """Mean temperature by day for one year or the last five years, labelled 'MM/DD/YYYY'."""
    return reports.report_mean_by_day(rollups.mean_tmp_by_day(_day_report_readings(spark, tables_dir, year, as_of)),
                                      year, as_of)


def report_mean_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature by year and season, labelled 'Season YYYY'."""
    return reports.report_mean_by_season(rollups.mean_tmp_by_season(_obs(spark, tables_dir)))


def report_min_max_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature extremes by year and season, labelled 'Season YYYY'."""
    return reports.report_min_max_by_season(rollups.min_max_tmp_by_season(_obs(spark, tables_dir)))


def report_min_max_by_day(spark: SparkSession, tables_dir: str, year: int | None = None,
                          as_of: dt.date = dt.date(2027, 6, 30)) -> DataFrame:
    """Temperature extremes by day for one year or the last five years."""
    return reports.report_min_max_by_day(
        rollups.min_max_tmp_by_day(_day_report_readings(spark, tables_dir, year, as_of)), year, as_of)


def report_min_max_by_month(spark: SparkSession, tables_dir: str, year: int | None = 2022) -> DataFrame:
    """Temperature extremes by month, optionally for one year."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_min_max_by_month(rollups.min_max_tmp_by_month(obs), year)


def report_min_max_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature extremes by year, labelled for the chart."""
    return reports.report_min_max_by_year(rollups.min_max_tmp_by_year(_obs(spark, tables_dir)))


def report_city(spark: SparkSession, tables_dir: str, city: str = "VARKOLA INTERNATIONAL AIRPORT, FI",
                year: int | None = None) -> DataFrame:
    """Monthly temperature extremes of one place, optionally for one year."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_city(rollups.min_max_tmp_by_city_month(obs), city, year)


def report_elevation(spark: SparkSession, tables_dir: str, year: int | None = 2022) -> DataFrame:
    """Yearly mean temperature against mean elevation per station, optionally for one year."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_elevation(rollups.mean_tmp_elevation_by_station_year(obs), year)


def report_tmp_dew(spark: SparkSession, tables_dir: str, year: int | None = 2022) -> DataFrame:
    """Monthly mean temperature with mean dew point, optionally for one year."""
    obs = reports.readings_in_year(_obs(spark, tables_dir), year)
    return reports.report_tmp_dew(rollups.mean_tmp_dew_by_month(obs), year)


def report_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years and place names come from one aggregation of the readings, shared by both facets."""
    keys = [("year", F.year("DATE")), ("ville", F.col("NAME"))]
    pairs = rollups.rollup(rollups.with_temperature_tenths(_obs(spark, tables_dir)), keys, {},
                           F.col(rollups.TENTHS))
    return reports.report_facets(pairs, read_hourly_store(spark, tables_dir))


def report_document(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """The month report of one year nested with every year on offer, as one response row."""
    return reports.report_document(rollups.mean_tmp_by_month(_obs(spark, tables_dir)), year)


def report_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly table in time order, for the real-time page."""
    return reports.report_hourly(read_hourly_store(spark, tables_dir))


def realtime_day_grid(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 3, 12)) -> DataFrame:
    """The 24 hours of the real-time page's day with their stored statistics, gaps empty."""
    return reports.realtime_day_grid(read_hourly_store(spark, tables_dir), as_of)


# Archive files -------------------------------------------------------------------

def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the current archive files; rejected lines go to a quarantine folder."""
    run = work_dir(spark, "archive_scan")
    return archive.scan_archive(read_archive_lines(spark, tables_dir), f"{run}/quarantine")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the current archive files that cannot be read, written to a quarantine and read back."""
    run = work_dir(spark, "archive_rejects")
    return archive.quarantine_rejects(read_archive_lines(spark, tables_dir), f"{run}/quarantine")


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed archive lines into the year-partitioned store and return its contents."""
    run = work_dir(spark, "archive_ingest")
    landing = table_path(tables_dir, "archive_lines")
    whole_folder = is_directory(spark, landing)
    query = store.start_archive_ingest(spark, landing if whole_folder else tables_dir, f"{run}/store", f"{run}/checkpoint",
                                       glob=None if whole_folder else "archive_lines.parquet")
    query.awaitTermination()
    return store.read_ingested(spark, f"{run}/store")


def year_partition_replace(spark: SparkSession, tables_dir: str, incoming_prefix: str = "2023/") -> DataFrame:
    """Load the readings into the year store, then replace the years of one batch of scanned files."""
    run = work_dir(spark, "year_partition_replace")
    path = f"{run}/store"
    store.write_year_partitions(cleaning.core_columns(_obs(spark, tables_dir)), path)
    incoming = (archive.scan_archive(read_archive_lines(spark, tables_dir))
                .where(F.col("path").startswith(incoming_prefix))
                .drop("path", "line_no"))
    store.write_year_partitions(incoming, path)
    return store.read_year_store(spark, path)


# Speed layer ---------------------------------------------------------------------

class _LandedTopic:
    """A landed topic table read as a stream of its files."""

    def __init__(self, tables_dir: str, name: str):
        self.tables_dir = tables_dir
        self.name = name

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return table_stream(spark, self.tables_dir, self.name, TOPIC_RECORD_SCHEMA)


def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading messages decoded to the seven feed fields, broken messages as NULLs."""
    return messages.decode_readings(read_feed_messages(spark, tables_dir))


def clean_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings with a usable temperature, decoded as the batch cleaning does."""
    readings = messages.clean_readings(messages.decode_readings(read_feed_messages(spark, tables_dir)))
    return readings.drop("tmp_tenths")


def decode_hourly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly aggregate messages decoded to window bounds and measures, every version kept."""
    return messages.decode_hourly(read_hourly_messages(spark, tables_dir))


def late_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrive behind a 30-minute watermark on event time."""
    return lateness.late_readings(read_feed_messages(spark, tables_dir))


def _run_hourly_stream(spark: SparkSession, tables_dir: str, output_mode: str, name: str) -> DataFrame:
    run = work_dir(spark, name)
    sink = ParquetTopic(f"{run}/{HOURLY_TOPIC}", HOURLY_TOPIC)
    query = hourly.start_hourly_stream(spark, _LandedTopic(tables_dir, "feed_messages"), sink,
                                       f"{run}/checkpoint", output_mode=output_mode, available_now=True)
    query.awaitTermination()
    return hourly.last_emissions(sink.read(spark))


def hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly stream over the whole raw topic; each window's last emission."""
    return _run_hourly_stream(spark, tables_dir, "complete", "hourly_stream")


def hourly_stream_update_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly stream in update mode (windows closed by the watermark drop late readings)."""
    return _run_hourly_stream(spark, tables_dir, "update", "hourly_stream_update_mode")


def _served(table: DataFrame) -> DataFrame:
    return table.select("reported_hour", "mean_tmp", "min_tmp", "max_tmp")


def hourly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the aggregate topic into a copy of the stored hourly table; the table afterwards."""
    run = work_dir(spark, "hourly_upsert")
    table = f"{run}/real_time_tmp_by_hour"
    upsert.create_table(spark, table, read_hourly_store(spark, tables_dir))
    query = upsert.start_hourly_upsert(spark, _LandedTopic(tables_dir, "hourly_messages"), table,
                                       f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return _served(upsert.hourly_table(spark, table))


def _through_speed_layer(spark: SparkSession, tables_dir: str, raw_topic, run: str) -> DataFrame:
    """Everything on a raw topic taken to a copy of the stored hourly table, by way of the aggregate topic."""
    agg_topic = ParquetTopic(f"{run}/{HOURLY_TOPIC}", HOURLY_TOPIC)
    table = f"{run}/real_time_tmp_by_hour"
    upsert.create_table(spark, table, read_hourly_store(spark, tables_dir))
    stream = hourly.start_hourly_stream(spark, raw_topic, agg_topic,
                                        f"{run}/checkpoint_stats", available_now=True)
    stream.awaitTermination()
    merge = upsert.start_hourly_upsert(spark, agg_topic, table, f"{run}/checkpoint_merge", available_now=True)
    merge.awaitTermination()
    return _served(upsert.hourly_table(spark, table))


def speed_layer_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic to hourly stream to aggregate topic to merge into the stored table."""
    return _through_speed_layer(spark, tables_dir, _LandedTopic(tables_dir, "feed_messages"),
                                work_dir(spark, "speed_layer_end_to_end"))


# Feed extracts and replay -----------------------------------------------------------

# The replay publishes readings in event-time order; ties by the other fields.
REPLAY_ORDER = ["DATE", "STATION", "SOURCE", "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "TMP"]


def _extract(spark: SparkSession, tables_dir: str, stations_of_year: int, as_of: dt.date, path: str) -> DataFrame:
    """The day's extract for every station that reported in a year, written as CSV and read back.

    The stations are taken in two lists, those whose id is a plain number and
    the others, as the feed requests them; their extracts become one.
    """
    obs = _obs(spark, tables_dir)
    stations = reports.readings_in_year(obs, stations_of_year).select("STATION").distinct()
    numbered = F.col("STATION").rlike("^[0-9]+$")
    chunks = [lookups.day_slice(obs, stations.where(part), as_of) for part in (numbered, ~numbered)]
    write_feed(lookups.union_feed_chunks(*chunks), path)
    return scan_feed(spark, path)


def feed_extract_day(spark: SparkSession, tables_dir: str, stations_of_year: int = 2022,
                     as_of: dt.date = dt.date(2024, 3, 4)) -> DataFrame:
    """One day's seven-column extract for the stations that reported in a year, read back from CSV."""
    run = work_dir(spark, "feed_extract_day")
    return _extract(spark, tables_dir, stations_of_year, as_of, f"{run}/feed.csv")


def feed_replay_messages(spark: SparkSession, tables_dir: str, stations_of_year: int = 2022,
                         as_of: dt.date = dt.date(2024, 3, 4)) -> DataFrame:
    """The day's extract as raw-topic messages in event-time order, published to a raw topic folder."""
    run = work_dir(spark, "feed_replay_messages")
    messages_ = replay.replay_messages(_extract(spark, tables_dir, stations_of_year, as_of, f"{run}/feed.csv"), REPLAY_ORDER)
    replay.publish_replay(messages_, ParquetTopic(f"{run}/{RAW_TOPIC}", RAW_TOPIC, partitions=RAW_TOPIC_PARTITIONS))
    return messages_


def archive_replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole archive through the speed layer into a copy of the stored hourly table; the table afterwards."""
    run = work_dir(spark, "archive_replay_backfill")
    dated = _obs(spark, tables_dir).where(F.col("DATE").isNotNull())
    raw_topic = ParquetTopic(f"{run}/{RAW_TOPIC}", RAW_TOPIC, partitions=RAW_TOPIC_PARTITIONS)
    replay.publish_replay(replay.replay_messages(dated, ["DATE"]), raw_topic)
    return _through_speed_layer(spark, tables_dir, raw_topic, run)


# Stations ----------------------------------------------------------------------------

def implausible_temperatures(spark: SparkSession, tables_dir: str, limit: float = 30) -> DataFrame:
    """Readings more than ``limit`` degrees from what their station usually reports in that month."""
    return plausibility.implausible_temperatures(_obs(spark, tables_dir), limit)


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The times when a station stayed silent for more than a day."""
    return outages.station_outages(_obs(spark, tables_dir))


def station_month_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer or colder each station's month was than is normal for it."""
    return anomalies.station_month_anomalies(_obs(spark, tables_dir))


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's names and positions with the time in which they held."""
    return history.station_history(_obs(spark, tables_dir))


def warm_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three or more days in a row on which a station was unusually warm for the month."""
    return spells.warm_spells(_obs(spark, tables_dir))


# Both layers -------------------------------------------------------------------------

def station_days_batch_and_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperatures per station: from the archive where it reaches, from live readings elsewhere."""
    return serving.station_days(_obs(spark, tables_dir), read_feed_messages(spark, tables_dir))


def hourly_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly table compared with what the raw topic's readings give."""
    return serving.audit_hourly_table(read_feed_messages(spark, tables_dir), read_hourly_store(spark, tables_dir))


def next_day_hourly_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 3, 2),
                             end: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Forecasts for every hour of a period, each from the days before, stored in a table of their own."""
    results = ParquetResults(spark, f"{work_dir(spark, 'next_day_hourly_forecast')}/results")
    hourly_means = hourly_forecast.hourly_means(read_feed_messages(spark, tables_dir))
    results.write("hourly_forecasts", hourly_forecast.next_day_hourly_forecast(hourly_means, start, end))
    return results.read("hourly_forecasts")


# Landing archive files ---------------------------------------------------------------

def archive_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed lines as the archive's CSV files and read all of them back as typed readings."""
    root = f"{work_dir(spark, 'archive_csv_scan')}/archive"
    csv_archive.land_files(read_archive_lines(spark, tables_dir), root)
    return csv_archive.scan_observations(spark, csv_archive.archive_glob(root))


def rollup_refresh_on_landing(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Keep a table of station months current over the time in which files landed.

    As a regular job would, it runs after each of ``runs`` equal parts of that
    time and takes what has landed since; returns the table after the last run.
    """
    lines = read_archive_lines(spark, tables_dir)
    folder = work_dir(spark, "rollup_refresh_on_landing")
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    for run in range(1, runs):
        if first is not None:
            refresh.refresh_station_months(lines, folder, until=first + (last - first) * run / runs)
    refresh.refresh_station_months(lines, folder)
    return refresh.station_months(spark, folder)

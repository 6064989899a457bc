"""The publish job, sketches, forecast, feed extract and replay, and a hand-computed fixture."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.operators import audit
from stationflow.plans import publish
from stationflow.plans.forecast import daily_station_means
from stationflow.schemas import OBSERVATION_SCHEMA
from stationflow.sources.results import ParquetResults
from stationflow.sources.tables import read_observations
from tests.compare import assert_same_rows, spark_rows

PUBLISHED_AS = {
    "mean_temperatures_by_year": "mean_tmp_by_year",
    "mean_temperatures_by_month": "mean_tmp_by_month",
    "mean_temperatures_by_day": "mean_tmp_by_day",
    "mean_temperatures_by_season": "mean_tmp_by_season",
    "min_max_temperatures_by_year": "min_max_tmp_by_year",
    "min_max_temperatures_by_month": "min_max_tmp_by_month",
    "min_max_temperatures_by_day": "min_max_tmp_by_day",
    "min_max_temperatures_by_season": "min_max_tmp_by_season",
    "min_max_temperatures_by_month_and_city": "min_max_tmp_by_city_month",
    "mean_tmp_elevation_by_year": "mean_tmp_elevation_by_station_year",
    "mean_dew_tmp_by_month": "mean_tmp_dew_by_month",
    "grouped_by_year_by_stations": "station_year_location",
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_published_tables_equal_the_rollups(spark, data_root, table_set, scratch_dir):
    tables_dir = f"{data_root}/{table_set}"
    results = ParquetResults(spark, f"{scratch_dir}/results")
    counts = publish.publish_rollups(read_observations(spark, tables_dir), results, f"{scratch_dir}/partials")
    counted = {r.table_name: r.row_count for r in counts.collect()}
    assert set(counted) == set(PUBLISHED_AS)
    for table, query in PUBLISHED_AS.items():
        direct = getattr(queries, query)(spark, tables_dir)
        stored = results.read(table)
        assert stored.columns == direct.columns, table
        assert [f.dataType for f in stored.schema] == [f.dataType for f in direct.schema], table
        assert_same_rows(spark_rows(stored), spark_rows(direct), rel=1e-9)
        assert counted[table] == len(spark_rows(direct))


def test_published_position_is_the_latest_of_a_station_that_moves(spark, scratch_dir):
    rows = [("A", "2022-05-01 01:00:00", 1.0, 9.0, "+0010,1"), ("A", "2022-05-01 02:00:00", 2.0, 3.0, "+0020,1"),
            ("A", "2022-05-01 03:00:00", 7.0, 7.0, "+9999,9"), ("A", "2022-05-01 04:00:00", None, 8.0, "+0060,1"),
            ("B", None, 4.0, 5.0, "+0010,1")]
    given = spark.createDataFrame(rows, "STATION string, DATE string, LATITUDE double, LONGITUDE double, TMP string")
    obs = given.withColumn("DATE", F.to_timestamp("DATE"))
    for field in OBSERVATION_SCHEMA.fields:
        if field.name not in obs.columns:
            obs = obs.withColumn(field.name, F.lit(None).cast(field.dataType))
    results = ParquetResults(spark, f"{scratch_dir}/results")
    publish.publish_rollups(obs, results, f"{scratch_dir}/partials")
    assert {tuple(r) for r in results.read("grouped_by_year_by_stations").collect()} == {
        ("A", 2022, 3.0, 2.0, 3.0), ("B", None, 1.0, 4.0, 5.0)}


def test_rows_count_as_distinct_by_value(spark):
    def row(latitude, ga1, ga2):
        values = {"STATION": "A", "DATE": dt.datetime(2022, 5, 1), "LATITUDE": latitude, "GA1": ga1, "GA2": ga2}
        return tuple(values.get(field.name) for field in OBSERVATION_SCHEMA.fields)

    rows = [row(0.0, "x", None), row(-0.0, "x", None), row(0.0, None, "x"), row(0.0, "x", ""), row(0.0, "", "x"), row(0.0, "-", "-")]
    found = audit.repeated_readings(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()
    assert [(r.n_rows, r.n_distinct) for r in found] == [(6, 5)]


def test_republishing_leaves_tables_unchanged(spark, medium_dir, scratch_dir):
    results = ParquetResults(spark, f"{scratch_dir}/results")
    obs = read_observations(spark, medium_dir)
    publish.publish_rollups(obs, results, f"{scratch_dir}/partials-1")
    first = {t: sorted(map(repr, spark_rows(results.read(t)))) for t in PUBLISHED_AS}
    publish.publish_rollups(obs, results, f"{scratch_dir}/partials-2")
    second = {t: sorted(map(repr, spark_rows(results.read(t)))) for t in PUBLISHED_AS}
    for t in PUBLISHED_AS:
        assert first[t] == second[t], t


def test_publish_scans_the_readings_once(spark, small_dir, scratch_dir):
    plan = publish.daily_partials(read_observations(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_station_counts_are_within_five_percent(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    approx = {r.year: r.stations for r in queries.approx_station_count_by_year(spark, tables_dir).collect()}
    exact_df = (queries.decode_temperature(spark, tables_dir).where(F.col("DATE").isNotNull())
                .groupBy(F.year("DATE").alias("year")).agg(F.count_distinct("STATION").alias("n")))
    exact = {r.year: r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_monthly_medians_are_within_rank_error(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    medians = {(r.year, r.month): r.median_tmp for r in queries.approx_median_tmp_by_month(spark, tables_dir).collect()}
    values: dict = {}
    for r in queries.decode_temperature(spark, tables_dir).select("DATE", "temperature").collect():
        if r.DATE is not None:
            values.setdefault((r.DATE.year, r.DATE.month), []).append(r.temperature)
    assert set(medians) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        target = math.ceil(n / 2)
        slack = math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == medians[key]]
        assert ranks and any(abs(rk - target) <= slack for rk in ranks), key


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_persistence(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    fc = queries.next_day_mean_forecast(spark, tables_dir)
    daily = daily_station_means(read_observations(spark, tables_dir))
    prev = daily.select("STATION", F.date_add("date", 1).alias("date"), F.col("mean_tmp").alias("prev"))
    joined = fc.join(daily, ["STATION", "date"]).join(prev, ["STATION", "date"])
    row = joined.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(F.abs(F.col("predicted_mean_tmp") - F.col("mean_tmp"))).alias("mae"),
                     F.avg(F.abs(F.col("prev") - F.col("mean_tmp"))).alias("persistence")).first()
    assert row.n == fc.count()
    expected_keys = (daily.where((F.col("date") >= "2024-12-01") & (F.col("date") <= "2024-12-31"))
                     .join(prev, ["STATION", "date"]).count())
    assert row.n == expected_keys
    assert row.mae <= row.persistence


def test_forecast_uses_only_earlier_readings(spark, medium_dir):
    obs = read_observations(spark, medium_dir)
    from stationflow.plans.forecast import next_day_mean_forecast
    start = dt.date(2024, 12, 10)
    base = {(r.STATION, r.date): r.predicted_mean_tmp
            for r in next_day_mean_forecast(obs, start, start).collect()}
    # Readings on and after the forecast day are altered; the forecast must not move.
    altered = obs.withColumn("TMP", F.when(F.col("DATE") >= F.lit(dt.datetime(2024, 12, 10, tzinfo=dt.timezone.utc)),
                                           F.lit("+0999,1")).otherwise(F.col("TMP")))
    moved = {(r.STATION, r.date): r.predicted_mean_tmp
             for r in next_day_mean_forecast(altered, start, start).collect()}
    assert base == moved


def test_feed_extract_round_trips_and_replay_is_ordered_json(spark, medium_dir):
    extract = queries.feed_extract_day(spark, medium_dir).collect()
    obs = read_observations(spark, medium_dir)
    listed = [r.STATION for r in obs.where(F.year("DATE") == 2022).select("STATION").distinct().collect()]
    obs = (obs.where(F.col("STATION").isin(listed)
                  & (F.col("DATE") >= F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)))
                  & (F.col("DATE") < F.lit(dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc))))
           .select("STATION", "DATE", "SOURCE", "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "TMP").collect())
    assert sorted(map(repr, map(tuple, extract))) == sorted(map(repr, map(tuple, obs)))
    replay = queries.feed_replay_messages(spark, medium_dir).orderBy("seq").collect()
    assert [r.seq for r in replay] == list(range(1, len(extract) + 1))
    keys = []
    for r in replay:
        obj = json.loads(r.value)
        assert list(obj) == [k for k in ["STATION", "DATE", "SOURCE", "REPORT_TYPE", "CALL_SIGN",
                                         "QUALITY_CONTROL", "TMP"] if k in obj]
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", obj["DATE"])
        assert isinstance(obj.get("SOURCE", 0), int)
        keys.append((obj["DATE"], obj.get("STATION") or "￿"))
    assert keys == sorted(keys)


# Hand-computed rollups over eleven made-up readings (two stations and a
# station without a name), exercising sentinels, signs, seasons and repeats.
GOLDEN_ROWS = [
    ("01001099999", "2019-12-31T23:00:00", 4, 70.5, -8.5, "9.0", "NORTH CAPE, NO", "FM-12", "-0050,1", "-0080,1"),
    ("01001099999", "2020-01-01T00:00:00", 4, 70.5, -8.5, "9.0", "NORTH CAPE, NO", "FM-12", "-0020,1", "-0040,1"),
    ("01001099999", "2020-01-01T00:00:00", 4, 70.5, -8.5, "9.0", "NORTH CAPE, NO", "FM-15", "+0020,1", "+9999,9"),
    ("01001099999", "2020-03-31T23:30:00", 4, 70.5, -8.5, "12.0", "NORTH CAPE, NO", "FM-15", "+0060,1", "+0010,1"),
    ("72503099999", "2020-04-01T00:00:00", 7, 40.75, -73.75, "100.0", "L'ANSE, US", "FM-15", "+0123,5", "+0050,5"),
    ("72503099999", "2020-06-30T12:00:00", 7, 40.75, -73.75, "100.0", "L'ANSE, US", "FM-15", "+0277,3", None),
    ("72503099999", "2020-07-01T12:00:00", 7, 40.75, -73.75, "+9999", "L'ANSE, US", "FM-15", "+0300,5", "+0200,5"),
    ("72503099999", "2020-07-01T13:00:00", None, 40.75, -73.75, "100.0", "L'ANSE, US", "SOD  ", "+9999,9", "+0210,5"),
    ("A0000199999", "2020-09-30T06:00:00", 7, 35.25, -100.5, "500.0", None, "FM-15", "+0200,1", "+0100,1"),
    ("A0000199999", "2020-10-01T06:00:00", 7, 35.25, -100.5, None, None, "FM-15", "+0000,1", "-0020,1"),
    ("A0000199999", "2020-10-01T07:00:00", 7, 35.25, -100.5, "500.0", None, "FM-15", None, "+0010,1"),
]


@pytest.fixture()
def golden(spark):
    from stationflow.schemas import OBSERVATION_SCHEMA
    rows = []
    for st, date, src, lat, lon, elev, name, rt, tmp, dew in GOLDEN_ROWS:
        values = {"STATION": st, "DATE": dt.datetime.fromisoformat(date), "SOURCE": src, "LATITUDE": lat,
                  "LONGITUDE": lon, "ELEVATION": elev, "NAME": name, "REPORT_TYPE": rt, "CALL_SIGN": "99999",
                  "QUALITY_CONTROL": "V020", "TMP": tmp, "DEW": dew}
        rows.append(tuple(values.get(f.name) for f in OBSERVATION_SCHEMA.fields))
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_golden_rollups(golden):
    from stationflow.operators import audit, cleaning, lookups
    from stationflow.plans import rollups
    assert cleaning.valid_temperature(golden).count() == 9
    assert cleaning.valid_elevation(cleaning.valid_temperature(golden)).count() == 7
    assert cleaning.valid_dew(cleaning.valid_temperature(golden)).count() == 7
    assert [tuple(r) for r in rollups.mean_tmp_by_year(golden).collect()] == [(2019, -5.0), (2020, 12.0)]
    assert [tuple(r) for r in rollups.mean_tmp_by_season(golden).collect()] == [
        (2019, "Autumn", -5.0), (2020, "Autumn", 0.0), (2020, "Spring", 20.0),
        (2020, "Summer", 25.0), (2020, "Winter", 2.0)]
    assert [tuple(r) for r in rollups.min_max_tmp_by_year(golden).collect()] == [(2019, -5.0, -5.0), (2020, -2.0, 30.0)]
    elev = {(r.year, r.STATION): (r.mean_tmp, r.mean_elevation)
            for r in rollups.mean_tmp_elevation_by_station_year(golden).collect()}
    assert elev[(2020, "01001099999")] == (2.0, 10.0)
    assert elev[(2020, "72503099999")] == (20.0, 100.0)
    assert elev[(2020, "A0000199999")] == (20.0, 500.0)
    assert [tuple(r) for r in rollups.mean_dew_by_year(golden).collect()] == [(2019, -8.0), (2020, 5.0)]
    jan = [r for r in rollups.mean_tmp_by_month(golden).collect() if (r.year, r.month) == (2020, 1)][0]
    jan_dew = [r for r in rollups.mean_tmp_dew_by_month(golden).collect() if (r.year, r.month) == (2020, 1)][0]
    assert jan.mean_tmp == 0.0 and jan_dew.mean_tmp == -2.0
    assert audit.distinct_stations(golden).count() == 3
    assert [r.mean_tmp for r in rollups.known_elevation_tmp_by_year(golden).collect() if r.year == 2020] == [11.0]
    snap = lookups.hourly_snapshot(golden, dt.date(2020, 1, 1), 365).collect()
    assert len(snap) == 8
    first = [r for r in snap if r.DATE == dt.datetime(2020, 1, 1)][0]
    assert first.REPORT_TYPE == "FM-12"


def test_decoder_edge_cases(spark):
    from stationflow.functions.measures import packed_tenths
    cases = ["+0123,1", "+0123", "-0050,1", "-0000,1", None, "+9999,9", "9999,9", "-9999,9", "abc,1", ",1",
             "12.5,1", "NaN", "", " +0045,1", "++045,1", "+0045,1,extra"]
    df = spark.createDataFrame([(c,) for c in cases], "TMP string")
    got = [r.t for r in df.select((packed_tenths("TMP") / 10).alias("t")).collect()]
    assert got == [12.3, 12.3, -5.0, 0.0, None, None, 999.9, -999.9, None, None, None, None, None, 4.5, None, 4.5]

"""Station jobs, landings and both-layer views on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.plans import hourly_forecast, outages, plausibility, refresh, serving
from stationflow.schemas import ARCHIVE_LINE_SCHEMA, HOURLY_TABLE_SCHEMA, OBSERVATION_SCHEMA, TOPIC_RECORD_SCHEMA
from stationflow.sources import archive, csv_archive
from stationflow.sources.feed_files import scan_feed, write_feed
from stationflow.sources.tables import read_feed_messages
from stationflow.streaming import hourly, replay, upsert
from stationflow.streaming.topics import ParquetTopic

UTC = dt.timezone.utc
HEADER = ",".join(f'"{c}"' for c in ["STATION", "DATE"] + ["X"] * 14)


def _obs(spark, rows):
    """Readings from (station, date, packed temperature)."""
    blank = dict.fromkeys(f.name for f in OBSERVATION_SCHEMA.fields)
    return spark.createDataFrame([{**blank, "STATION": s, "DATE": d, "TMP": t} for s, d, t in rows], OBSERVATION_SCHEMA)


def _line(station, when, tmp):
    return f'"{station}","{when:%Y-%m-%dT%H:%M:%S}","4","1.0","2.0",,,,,,,,,"{tmp}",,'


# Landings ---------------------------------------------------------------------------

def _full_months(lines):
    """What a full computation over the current files gives, in plain Python."""
    newest = {}
    for path, landed_at, _, _ in lines:
        newest[path] = max(newest.get(path, landed_at), landed_at)
    groups = {}
    for path, landed_at, line_no, line in lines:
        if landed_at == newest[path] and line_no > 1:
            fields = line.replace('"', "").split(",")
            groups.setdefault((fields[0], int(fields[1][:4]), int(fields[1][5:7])), []).append(int(fields[13]))
    return {k: (len(v), round(sum(v) / len(v) / 10, 9), min(v) / 10, max(v) / 10) for k, v in groups.items()}


def _published(spark, folder):
    return {(r.STATION, r.year, r.month): (r.n_readings, round(r.mean_tmp, 9), r.min_tmp, r.max_tmp)
            for r in refresh.station_months(spark, folder).collect()}


def _landings():
    """Made-up file versions over five days; corrected versions lose, move and change readings."""
    rng, lines = random.Random(3), []
    for day in range(5):
        for station in rng.sample("ABCDE", 3):
            landed_at = dt.datetime(2025, 1, 1 + day, ord(station) % 24)
            months = rng.sample(range(1, 13), 2)
            rows = [_line(station, dt.datetime(2023 + rng.randrange(2), rng.choice(months), 3), rng.randint(-300, 300))
                    for _ in range(rng.randrange(4))]
            lines += [(f"2023/{station}.csv", landed_at, i + 1, line) for i, line in enumerate([HEADER, *rows])]
    return lines


def test_each_landing_leaves_the_table_of_a_full_computation(spark, scratch_dir):
    landed, folder = _landings(), f"{scratch_dir}/months"
    lines = spark.createDataFrame(landed, ARCHIVE_LINE_SCHEMA)
    for day in range(5):
        until = dt.datetime(2025, 1, 1 + day, 23, 59)
        assert refresh.refresh_station_months(lines, folder, until=until)
        assert _published(spark, folder) == _full_months([row for row in landed if row[1] <= until])
    assert not refresh.refresh_station_months(lines, folder)


def test_a_landing_that_broke_off_is_taken_again(spark, scratch_dir, monkeypatch):
    landed, folder = _landings(), f"{scratch_dir}/months"
    lines = spark.createDataFrame(landed, ARCHIVE_LINE_SCHEMA)
    refresh.refresh_station_months(lines, folder, until=dt.datetime(2025, 1, 2, 23))
    replace = refresh._replace

    def fails_at(target):
        def failing(rows, path, *partitions):
            if path.endswith(target):
                raise OSError("lost")
            replace(rows, path, *partitions)
        return failing

    for target in ("table", "versions"):
        monkeypatch.setattr(refresh, "_replace", fails_at(target))
        with pytest.raises(OSError):
            refresh.refresh_station_months(lines, folder, until=dt.datetime(2025, 1, 4, 23))
    monkeypatch.setattr(refresh, "_replace", replace)
    refresh.refresh_station_months(lines, folder)
    assert _published(spark, folder) == _full_months(landed)


def test_archive_files_keep_odd_lines_and_lose_only_their_first(spark, scratch_dir):
    # Made-up lines: quotes inside a field, a number with a letter, damage, a missing header, a reading in its place.
    at = dt.datetime(2025, 1, 1)
    good = '"A","2023-01-01T00:00:00","4","12.5d","-2","9",ab"c,d"e,,,,,,,"+0010,1",,'
    damaged = '"A","2023-01-01T01:00:00","4","1"x,"-2,,,,,,,,,,,,,'
    landed = [("2023/A.csv", at, 1, HEADER), ("2023/A.csv", at, 2, good), ("2023/A.csv", at, 3, damaged), ("2023/A.csv", at, 4, good),
              ("2023/B.csv", at, 2, good + "\r"), ("2022/C.csv", at, 1, good), ("2022/C.csv", at, 2, ""), ("2022/C.csv", at, 3, good)]
    lines = spark.createDataFrame(landed, ARCHIVE_LINE_SCHEMA)
    written = csv_archive.land_files(lines, f"{scratch_dir}/archive")
    assert {tuple(r) for r in written.collect()} == {("2023/A.csv", 4), ("2023/B.csv", 2), ("2022/C.csv", 3)}
    with open(f"{scratch_dir}/archive/2023/B.csv", newline="") as file:
        assert file.read() == f"\n{good}\r\n"
    rows = csv_archive.scan_observations(spark, csv_archive.archive_glob(f"{scratch_dir}/archive")).collect()
    assert sorted(r.path for r in rows) == ["2022/C.csv", "2023/A.csv", "2023/A.csv", "2023/B.csv"]
    assert {(r.LATITUDE, r.LONGITUDE, r.ELEVATION, r.NAME, r.TMP) for r in rows} == {(None, -2.0, "9", 'ab"c,d"e', "+0010,1")}
    assert sorted(map(tuple, archive.scan_archive(lines).drop("line_no").collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    one_year = csv_archive.scan_observations(spark, csv_archive.archive_glob(f"{scratch_dir}/archive", 2022))
    assert [r.path for r in one_year.collect()] == ["2022/C.csv"]


def test_feed_extract_keeps_line_breaks_and_fractions(spark, scratch_dir):
    from stationflow.schemas import FEED_SCHEMA
    # Made-up readings with whatever a text field may hold.
    rows = [("a\nb", dt.datetime(2024, 1, 1, 5, 0, 0, 250000), 1, " x ", "", 'q"uo"te', "a,b"),
            ("a\r\nb", dt.datetime(2024, 1, 1, 5), None, None, "\r", "\n", "x\\"), ("", None, 3, '"', '""', "#", None)]
    write_feed(spark.createDataFrame(rows, FEED_SCHEMA), f"{scratch_dir}/feed")
    assert sorted(map(tuple, scan_feed(spark, f"{scratch_dir}/feed").collect())) == sorted(rows)


# Stations ---------------------------------------------------------------------------

def test_exactly_the_limit_from_the_median_is_plausible(spark):
    when = dt.datetime(2023, 5, 1)
    rows = [("A", when, t) for t in ("+0100,1", "+0101,1", "+0401,1", "+0402,1", "-9999,9", "abc,1", None)] + [("A", None, "+9000,1")]
    # Median of 10.0, 10.1, 40.1, 40.2 and -999.9 is 10.1.
    far = plausibility.implausible_temperatures(_obs(spark, rows), 30).collect()
    assert {(r.temperature, r.median_tmp) for r in far} == {(40.2, 10.1), (-999.9, 10.1)}
    assert plausibility.implausible_temperatures(_obs(spark, rows), 30.1).count() == 1


def test_a_day_of_silence_is_no_outage_but_a_microsecond_more_is(spark):
    start = dt.datetime(2023, 5, 1, 12)
    day = dt.timedelta(days=1)
    rows = [("A", start, None), ("A", start + day, None), ("A", start + 2 * day + dt.timedelta(microseconds=1), None),
            ("B", start, None), ("B", start, None), ("C", None, None)]
    got = {(r.STATION, r.silent_from, r.silent_to): r.hours for r in outages.station_outages(_obs(spark, rows)).collect()}
    end = start + 2 * day + dt.timedelta(microseconds=1)
    assert got == {("A", start + day, end): pytest.approx(24), ("B", start, None): pytest.approx(48)}


# Both layers --------------------------------------------------------------------------

def test_a_nan_in_the_stored_table_differs(spark):
    value = b'{"STATION":"A","DATE":"2025-03-01 05:10:00","TMP":"+0100,1"}'
    record = spark.createDataFrame([(None, value, "t", 0, 1, dt.datetime(2025, 3, 1), 0)], TOPIC_RECORD_SCHEMA)
    for mean, status in ((10.0005, "same"), (10.01, "different"), (float("nan"), "different")):
        stored = spark.createDataFrame([(1, dt.datetime(2025, 3, 1, 5), mean, 10.0, 10.0)], HOURLY_TABLE_SCHEMA)
        assert [r.status for r in serving.audit_hourly_table(record, stored).collect()] == [status]


def test_no_hour_is_missing_after_the_speed_layer_has_run(spark, small_dir):
    served = queries.speed_layer_end_to_end(spark, small_dir)
    stored = served.withColumn("id", F.lit(1).cast("bigint"))
    statuses = {r.status for r in serving.audit_hourly_table(read_feed_messages(spark, small_dir), stored).collect()}
    assert statuses == {"same", "no readings"}


def test_hourly_forecast_beats_the_day_before_and_looks_only_back(spark, medium_dir):
    start, end = dt.date(2025, 3, 2), dt.date(2025, 4, 1)
    means = hourly_forecast.hourly_means(read_feed_messages(spark, medium_dir)).checkpoint()
    predicted = {r.reported_hour: r.predicted_mean_tmp
                 for r in hourly_forecast.next_day_hourly_forecast(means, start, end).collect()}
    assert len(predicted) == 744 and None not in predicted.values()
    actual = {r.reported_hour: r.mean_tmp for r in means.collect()}
    day = dt.timedelta(days=1)
    scored = [h for h in predicted if h in actual and h - day in actual]
    error = lambda guess: sum(abs(actual[h] - guess(h)) for h in scored) / len(scored)
    assert len(scored) > 600 and error(predicted.get) < 0.9 * error(lambda h: actual[h - day])

    cut = dt.datetime(2025, 3, 11)
    changed = means.where(F.col("reported_hour") < F.lit(cut.replace(tzinfo=UTC))).unionByName(
        spark.createDataFrame([(cut + 5 * day, 99.0)], means.schema))
    again = {r.reported_hour: r.predicted_mean_tmp
             for r in hourly_forecast.next_day_hourly_forecast(changed, start, end).collect()}
    assert all(again[h] == pytest.approx(predicted[h]) for h in predicted if h < cut + day)


# Replay -------------------------------------------------------------------------------

def test_replay_uses_all_partitions_and_streams_resume(spark, scratch_dir):
    # Made-up readings, many at one instant, published in two halves with both streams restarted between them.
    rng = random.Random(7)
    rows = [("A", dt.datetime(2024, 1, 1, rng.randrange(6), rng.choice([0, 0, 30])), f"{rng.randint(-200, 200):+05d},1") for _ in range(400)]
    rows.sort(key=lambda r: r[1])
    raw = ParquetTopic(f"{scratch_dir}/raw", "raw", partitions=4)
    agg = ParquetTopic(f"{scratch_dir}/agg", "agg")
    table = f"{scratch_dir}/table"
    for batch_id, part in enumerate((rows[:150], rows[150:])):
        replay.publish_replay(replay.replay_messages(_obs(spark, part), ["DATE"]), raw, batch_id)
        hourly.start_hourly_stream(spark, raw, agg, f"{scratch_dir}/ck1", available_now=True).awaitTermination()
        upsert.start_hourly_upsert(spark, agg, table, f"{scratch_dir}/ck2", available_now=True).awaitTermination()
    published = raw.read(spark).select("partition", "offset", F.get_json_object(F.col("value").cast("string"), "$.DATE").alias("at")).collect()
    by_partition = {}
    for r in sorted(published):
        by_partition.setdefault(r.partition, []).append(r["at"])
    assert sorted(len(v) for v in by_partition.values()) == [99, 99, 101, 101]
    assert all(v == sorted(v) for v in by_partition.values())
    hours = {}
    for _, when, tmp in rows:
        hours.setdefault(when.replace(minute=0), []).append(int(tmp[:5]))
    got = {r.reported_hour: (r.mean_tmp, r.min_tmp, r.max_tmp) for r in upsert.hourly_table(spark, table).collect()}
    assert got == {h: pytest.approx((sum(v) / len(v) / 10, min(v) / 10, max(v) / 10), rel=1e-6) for h, v in hours.items()}


def test_unkeyed_records_spread_over_the_partitions(spark, scratch_dir):
    topic = ParquetTopic(f"{scratch_dir}/topic", "raw", partitions=4)
    topic.write_batch(spark.range(200).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value")), 0)
    counts = [r["count"] for r in topic.read(spark).groupBy("partition").count().collect()]
    assert len(counts) == 4 and min(counts) > 20

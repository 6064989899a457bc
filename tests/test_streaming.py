"""The speed layer: codecs, the hourly stream, lateness, the hourly table merge."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.schemas import TOPIC_RECORD_SCHEMA
from stationflow.streaming import hourly, messages, upsert
from stationflow.streaming.topics import ParquetTopic
from tests import brute_force as bf

TABLE_SETS = ["sf0.01", "odd"]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_decode_feed_messages_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    expected = {(r["partition"], r["offset"]): bf.decode_feed(r) for r in bf.records(tables_dir, "feed_messages")}
    actual = queries.decode_feed_messages(spark, tables_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        e = expected[(row.partition, row.offset)]
        for f in bf.FEED_FIELDS:
            assert row[f] == e[f], (f, row, e)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_clean_feed_readings_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    decoded = [bf.decode_feed(r) for r in bf.records(tables_dir, "feed_messages")]
    expected = {(r["partition"], r["offset"]): r["temperature"] for r in bf.clean_feed(decoded)}
    actual = {(r.partition, r.offset): r.temperature for r in queries.clean_feed_readings(spark, tables_dir).collect()}
    assert actual == expected


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_hourly_stream_equals_batch_windows(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    decoded = [bf.decode_feed(r) for r in bf.records(tables_dir, "feed_messages")]
    expected = bf.hourly_windows(bf.clean_feed(decoded))
    rows = queries.hourly_stream(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        mean, hi, lo = expected[r.window_start]
        assert r.window_end - r.window_start == dt.timedelta(hours=1)
        assert _close(r.mean_tmp, mean) and _close(r.max_tmp, hi) and _close(r.min_tmp, lo)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_late_feed_readings_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    expected = bf.late(bf.records(tables_dir, "feed_messages"), dt.timedelta(minutes=30))
    actual = [(r.partition, r.offset, r.STATION, r.DATE, r.timestamp, r.watermark)
              for r in queries.late_feed_readings(spark, tables_dir).collect()]
    assert sorted(actual, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_raising_the_allowance_never_adds_late_readings(spark, medium_dir):
    from stationflow.sources.tables import read_feed_messages
    from stationflow.streaming.lateness import late_readings
    records = read_feed_messages(spark, medium_dir)
    tight = {(r.partition, r.offset) for r in late_readings(records, "30 minutes").collect()}
    loose = {(r.partition, r.offset) for r in late_readings(records, "3 hours").collect()}
    assert loose <= tight


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_decode_hourly_messages_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    expected = {(r["partition"], r["offset"]): bf.decode_hourly(r) for r in bf.records(tables_dir, "hourly_messages")}
    rows = queries.decode_hourly_messages(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[(r.partition, r.offset)]
        assert r.reported_hour == e["reported_hour"] and r.window_end == e["window_end"]
        for m in ("mean_tmp", "max_tmp", "min_tmp"):
            assert _close(r[m], e[m]), (m, r, e)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_hourly_upsert_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    versions = [bf.decode_hourly(r) for r in bf.records(tables_dir, "hourly_messages")]
    expected = bf.upsert(bf.records(tables_dir, "hourly_store"), versions)
    rows = queries.hourly_upsert(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.mean_tmp, r.min_tmp, r.max_tmp) == expected[r.reported_hour]


def test_speed_layer_end_to_end_matches_plain_python(spark, medium_dir):
    decoded = [bf.decode_feed(r) for r in bf.records(medium_dir, "feed_messages")]
    windows = bf.hourly_windows(bf.clean_feed(decoded))
    table = bf.upsert(bf.records(medium_dir, "hourly_store"), [])
    for hour, (mean, hi, lo) in windows.items():
        table[hour] = (bf.f32(mean), bf.f32(lo), bf.f32(hi))
    rows = queries.speed_layer_end_to_end(spark, medium_dir).collect()
    assert {r.reported_hour: (r.mean_tmp, r.min_tmp, r.max_tmp) for r in rows} == table


# Four deliveries on one day, with the watermark cases worked out by hand.
DELIVERIES = [
    [("00:10", 100), ("00:50", 200)],
    [("01:00", -50), ("03:00", 50)],
    [("03:10", 70)],
    [("00:20", 600), ("02:10", 10)],
]


def _delivery(spark, readings, first_offset):
    rows = []
    for i, (hhmm, tenths) in enumerate(readings):
        sign = "-" if tenths < 0 else "+"
        value = json.dumps({"STATION": "01001099999", "DATE": f"2022-06-24 {hhmm}:00", "SOURCE": 4,
                            "REPORT_TYPE": "FM-12", "CALL_SIGN": "99999", "QUALITY_CONTROL": "V020",
                            "TMP": f"{sign}{abs(tenths):04d},1"}, separators=(",", ":"))
        rows.append((None, value.encode(), "raw_probes_results", 0, first_offset + i,
                     dt.datetime(2022, 6, 24, 12, 0), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _run_deliveries(spark, scratch_dir, mode, restart_after=None):
    source = ParquetTopic(f"{scratch_dir}/raw", "raw_probes_results")
    sink = ParquetTopic(f"{scratch_dir}/agg", "agg_probes_results")
    checkpoint = f"{scratch_dir}/checkpoint"
    query = hourly.start_hourly_stream(spark, source, sink, checkpoint, output_mode=mode,
                                       trigger_interval="100 milliseconds")
    offset = 0
    for i, readings in enumerate(DELIVERIES):
        _delivery(spark, readings, offset).write.parquet(f"{scratch_dir}/raw/delivery-{i}")
        offset += len(readings)
        query.processAllAvailable()
        if restart_after is not None and i == restart_after:
            query.stop()
            query = hourly.start_hourly_stream(spark, source, sink, checkpoint, output_mode=mode,
                                               trigger_interval="100 milliseconds")
    query.stop()
    rows = hourly.last_emissions(sink.read(spark)).collect()
    return {r.window_start.hour: r.mean_tmp for r in rows}


def test_complete_mode_counts_late_readings(spark, scratch_dir):
    assert _run_deliveries(spark, scratch_dir, "complete") == {0: 30.0, 1: -5.0, 2: 1.0, 3: 6.0}


def test_update_mode_drops_readings_of_closed_windows(spark, scratch_dir):
    assert _run_deliveries(spark, scratch_dir, "update") == {0: 15.0, 1: -5.0, 2: 1.0, 3: 6.0}


def test_window_state_is_kept_in_few_parts(spark, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        _run_deliveries(spark, scratch_dir, "update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(f"{scratch_dir}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == hourly.STATE_PARTITIONS


def test_restart_from_checkpoint_gives_the_same_result(spark, scratch_dir):
    assert _run_deliveries(spark, scratch_dir, "complete", restart_after=1) == {0: 30.0, 1: -5.0, 2: 1.0, 3: 6.0}


def test_broken_messages_add_to_no_window(spark):
    # Made-up message values: truncated, invalid UTF-8, empty, NULL and a bad date.
    values = [b'{"STATION":"a","DATE":"2022-06-24 00:10:00","TMP":"+0100,1"}', b'{"STATION":"a","DATE":"2022-06-2',
              b"\xff\xfe", b"", None, b'{"STATION":"a","DATE":"2022-02-30 00:10:00","TMP":"+0500,1"}',
              b'{"STATION":"a","DATE":"2022-06-24T00:20:00","TMP":"+0300,1","DEW":"+0010,1"}']
    rows = [(None, v, "raw_probes_results", 0, i, dt.datetime(2022, 6, 24), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    decoded = messages.decode_readings(records).orderBy("offset").collect()
    assert [r.STATION for r in decoded] == ["a", None, None, None, None, "a", "a"]
    assert decoded[5].DATE is None and decoded[6].DATE == dt.datetime(2022, 6, 24, 0, 20)
    stats = hourly.hourly_stats(messages.clean_readings(messages.decode_readings(records))).collect()
    assert [(r.mean_tmp, r.max_tmp, r.min_tmp) for r in stats] == [(20.0, 30.0, 10.0)]


def test_replaying_merged_messages_leaves_the_table_unchanged(spark, medium_dir, scratch_dir):
    from stationflow.sources.tables import read_hourly_messages, read_hourly_store
    table = f"{scratch_dir}/hourly"
    upsert.create_table(spark, table, read_hourly_store(spark, medium_dir))
    msgs = read_hourly_messages(spark, medium_dir)
    upsert.merge_batch(msgs, 0, table)
    first = sorted(tuple(r) for r in upsert.hourly_table(spark, table).collect())
    upsert.merge_batch(msgs, 1, table)
    upsert.merge_batch(msgs.where(F.col("offset") < 100), 2, table)
    second = sorted(tuple(r) for r in upsert.hourly_table(spark, table).collect())
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    stored = {r.reported_hour: r.id for r in read_hourly_store(spark, medium_dir).collect()}
    assert all(stored.get(r[1], r[0]) == r[0] for r in first)


def test_realtime_grid_has_24_hours_and_keeps_zero(spark, scratch_dir):
    from stationflow.plans.reports import realtime_day_grid
    rows = [(1, dt.datetime(2025, 3, 9, 7), 0.0, -1.0, 1.0), (2, dt.datetime(2025, 3, 10, 7), 5.0, 4.0, 6.0)]
    table = spark.createDataFrame(rows, "id bigint, reported_hour timestamp, mean_tmp float, min_tmp float, max_tmp float")
    grid = realtime_day_grid(table, dt.date(2025, 3, 12)).collect()
    assert len(grid) == 24
    assert grid[7].display_date == "07:00 - 07:59" and grid[7].mean_tmp == 0.0
    assert sum(r.mean_tmp is None for r in grid) == 23


def test_lateness_with_a_burst_of_equal_arrival_times(spark):
    # Made-up records: most arrive at one instant, event times jump back and forth.
    rows, expected_input = [], []
    base = dt.datetime(2025, 3, 1, 12, 0)
    for i in range(400):
        hour = (i * 7) % 24
        value = json.dumps({"STATION": f"S{i % 3}", "DATE": f"2025-03-01 {hour:02d}:00:00", "TMP": "+0100,1"})
        arrival = base if i % 10 else base + dt.timedelta(minutes=i)
        rows.append((None, value.encode(), "raw_probes_results", i % 2, i, arrival, 0))
        expected_input.append({"value": value.encode(), "partition": i % 2, "offset": i,
                               "timestamp": arrival.replace(tzinfo=dt.timezone.utc)})
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    from stationflow.streaming.lateness import late_readings
    got = sorted((r.partition, r.offset, r.watermark) for r in late_readings(records, "30 minutes", buckets=5).collect())
    want = sorted((p, o, w) for p, o, _, _, _, w in bf.late(expected_input, dt.timedelta(minutes=30)))
    assert got == want and len(got) > 100


def test_sequence_numbers_stay_dense_with_many_equal_rows(spark):
    from stationflow.operators.sequence import with_sequence_number
    df = spark.createDataFrame([(i % 3 if i % 5 else 7,) for i in range(1000)], "k int").repartition(6)
    rows = with_sequence_number(df, ["k"]).collect()
    assert sorted(r.seq for r in rows) == list(range(1, 1001))
    by_seq = [r.k for r in sorted(rows, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)


def test_an_hour_stored_twice_keeps_its_later_insert(spark, scratch_dir):
    from stationflow.plans.reports import realtime_day_grid
    rows = [(1, dt.datetime(2025, 3, 9, 7), 1.0, 0.0, 2.0), (5, dt.datetime(2025, 3, 9, 7), 3.0, 2.0, 4.0)]
    store = spark.createDataFrame(rows, "id bigint, reported_hour timestamp, mean_tmp float, min_tmp float, max_tmp float")
    grid = realtime_day_grid(store, dt.date(2025, 3, 12)).collect()
    assert len(grid) == 24 and grid[7].mean_tmp == 3.0
    table = f"{scratch_dir}/hourly"
    upsert.create_table(spark, table, store)
    assert [(r.id, r.mean_tmp) for r in upsert.hourly_table(spark, table).collect()] == [(5, 3.0)]


def test_a_merge_interrupted_while_replacing_months_is_completed_by_its_replay(spark, medium_dir, scratch_dir,
                                                                              monkeypatch):
    import pathlib

    from stationflow.sources.tables import read_hourly_messages, read_hourly_store
    msgs = read_hourly_messages(spark, medium_dir)
    clean = f"{scratch_dir}/clean"
    upsert.create_table(spark, clean, read_hourly_store(spark, medium_dir))
    upsert.merge_batch(msgs, 0, clean)
    expected = sorted(tuple(r) for r in upsert.hourly_table(spark, clean).collect())

    table = f"{scratch_dir}/interrupted"
    upsert.create_table(spark, table, read_hourly_store(spark, medium_dir))
    real = upsert._write_months

    def crash_midway(df, path):
        # Simulated failure: one touched month is removed and the job dies.
        victim = sorted(p for p in pathlib.Path(path).iterdir() if p.name.startswith("month=2025-03"))[0]
        for f in victim.iterdir():
            f.unlink()
        victim.rmdir()
        raise RuntimeError("made-up failure while replacing months")

    monkeypatch.setattr(upsert, "_write_months", crash_midway)
    with pytest.raises(RuntimeError):
        upsert.merge_batch(msgs, 0, table)
    monkeypatch.setattr(upsert, "_write_months", real)
    upsert.merge_batch(msgs, 0, table)
    assert sorted(tuple(r) for r in upsert.hourly_table(spark, table).collect()) == expected

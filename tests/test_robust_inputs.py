"""Numbers of any size, files in parts, interrupted merges and broken messages lose nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.functions.measures import packed_tenths
from stationflow.plans import rollups
from stationflow.sources import store
from stationflow.sources.tables import read_archive_lines, read_observations
from stationflow.streaming import upsert
from stationflow.streaming.messages import decode_hourly, decode_readings


def _records(spark, values):
    return spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")


def test_measures_of_any_length_decode(spark):
    rows = spark.createDataFrame([("99999999999999999999,1",), ("-0000,1",), ("+0045,1",)], "TMP string")
    assert [r[0] for r in rows.select(packed_tenths("TMP")).collect()] == [1e20, 0.0, 45.0]
    assert str(rows.select(packed_tenths("TMP")).collect()[1][0]) == "0.0"


@pytest.mark.parametrize("elevation", ["1e17", "1e25"])
def test_large_elevations_have_a_mean(spark, small_dir, elevation):
    obs = read_observations(spark, small_dir).where(F.col("TMP") == "+0045,1").limit(3)
    obs = obs.withColumns({"ELEVATION": F.lit(elevation), "STATION": F.lit("1"), "DATE": F.lit(dt.datetime(2022, 1, 1))})
    assert [r.mean_elevation for r in rollups.mean_tmp_elevation_by_station_year(obs).collect()] == [float(elevation)]


def test_ingest_reads_a_table_in_parts_and_versions_over_several_files(spark, small_dir, scratch_dir):
    whole = queries.archive_ingest(spark, small_dir)
    lines = read_archive_lines(spark, small_dir)
    lines.repartition(3).write.parquet(f"{scratch_dir}/archive_lines.parquet")
    key = ["path", "line_no"]
    expected = sorted(map(tuple, whole.select(*key).collect()))
    assert expected and sorted(map(tuple, queries.archive_ingest(spark, scratch_dir).select(*key).collect())) == expected
    first = lines.join(lines.groupBy("path").agg(F.min("landed_at").alias("landed_at")), ["path", "landed_at"], "left_semi")
    first.select(lines.columns).repartition(3).write.parquet(f"{scratch_dir}/parts")
    store.start_archive_ingest(spark, f"{scratch_dir}/parts", f"{scratch_dir}/store", f"{scratch_dir}/checkpoint",
                               max_files_per_trigger=1).awaitTermination()
    assert sorted(map(tuple, store.read_ingested(spark, f"{scratch_dir}/store").select(*key).collect())) == expected


def test_a_new_run_after_an_interrupted_merge_keeps_both_messages(spark, scratch_dir, monkeypatch):
    def message(hour):
        return f'{{"datetime":{{"start":"2025-03-01T{hour}:00:00Z","end":"2025-03-01T{hour}:59:00Z"}},"mean_tmp":1.5,"max_tmp":2,"min_tmp":1}}'

    table = f"{scratch_dir}/hours"
    upsert.create_table(spark, table)
    with monkeypatch.context() as broken:
        broken.setattr(upsert, "_apply_staged", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            upsert.merge_batch(_records(spark, [message("10")]), 0, table)
    upsert.merge_batch(_records(spark, ["", message("11")]), 0, table)
    assert sorted(r.reported_hour.hour for r in upsert.hourly_table(spark, table).collect()) == [10, 11]


def test_only_one_whole_json_object_decodes(spark):
    good = '{"STATION":"x"}'
    values = [good, f" {good} ", f"{good} trailing", f"{good}{good}", f"{good},{good}", "{'STATION':'x'}", '{"STATION":"x"', "[]"]
    assert [r.STATION for r in decode_readings(_records(spark, values)).orderBy("offset").collect()] == ["x", "x"] + [None] * 6


def test_hours_need_a_date_and_measures_must_be_numbers(spark):
    values = ['{"datetime":{"start":"12:00","end":"2025-03-01T13:00:00Z"},"mean_tmp":"1.5","max_tmp":2.5,"min_tmp":-1}']
    row = decode_hourly(_records(spark, values)).first()
    assert (row.reported_hour, row.mean_tmp, row.max_tmp, row.min_tmp) == (None, None, 2.5, -1.0)

"""Sources and sinks on files the tests write: archive CSV files, feed extracts, result stores, topics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from stationflow.operators.lookups import day_slice, order_by_event_time, union_feed_chunks
from stationflow.sources.csv_archive import archive_glob, scan_observations
from stationflow.sources.feed_files import scan_feed, write_feed
from stationflow.sources.results import ParquetResults
from stationflow.streaming.topics import ParquetTopic

HEADER_CORE = ('"STATION","DATE","SOURCE","LATITUDE","LONGITUDE","ELEVATION","NAME","REPORT_TYPE","CALL_SIGN",'
               '"QUALITY_CONTROL","WND","CIG","VIS","TMP","DEW","SLP"')


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_archive_csv_binds_core_columns_by_position(spark, scratch_dir):
    # Made-up archive files: different trailing columns per file, quoted commas, empty fields.
    _write(f"{scratch_dir}/2019/01001099999.csv", [
        HEADER_CORE + ',"GA1","REM"',
        '"01001099999","2019-12-31T23:00:00","4","70.5","-8.5","9.0","NORTH CAPE, NO","FM-12","99999","V020",'
        '"w","c","v","-0050,1","-0080,1","s","GA1-1","REMARK, WITH COMMA"',
    ])
    _write(f"{scratch_dir}/2020/72503099999.csv", [
        HEADER_CORE + ',"MW1"',
        '"72503099999","2020-04-01T00:00:00","7","40.75","-73.75","100.0","L\'ANSE, ""US""","FM-15","KXYZ",'
        '"V030",,,"","+0123,5","+0050,5",,"MW1-x"',
    ])
    rows = {r.STATION: r for r in scan_observations(spark, archive_glob(scratch_dir)).collect()}
    assert set(rows) == {"01001099999", "72503099999"}
    north = rows["01001099999"]
    assert north.DATE == dt.datetime(2019, 12, 31, 23) and north.NAME == "NORTH CAPE, NO"
    assert north.TMP == "-0050,1" and north.SLP == "s"
    lanse = rows["72503099999"]
    assert lanse.NAME == 'L\'ANSE, "US"' and lanse.WND is None and lanse.VIS is None and lanse.SLP is None
    one_year = scan_observations(spark, archive_glob(scratch_dir, 2020)).collect()
    assert [r.STATION for r in one_year] == ["72503099999"]


def test_feed_extract_round_trip_keeps_blanks_empties_and_nulls(spark, scratch_dir):
    rows = [("A,1", dt.datetime(2024, 3, 1, 1, 2, 3), 4, "FM-12", None, "V020", " +0045,1"),
            (None, None, None, "", "99999", 'q"uote', "")]
    df = spark.createDataFrame(rows, "STATION string, DATE timestamp, SOURCE int, REPORT_TYPE string, "
                                     "CALL_SIGN string, QUALITY_CONTROL string, TMP string")
    write_feed(df, f"{scratch_dir}/feed")
    write_feed(df.limit(1), f"{scratch_dir}/feed")
    back = scan_feed(spark, f"{scratch_dir}/feed").collect()
    assert [tuple(r) for r in back] == [rows[0]]
    write_feed(df, f"{scratch_dir}/feed")
    assert sorted(map(repr, (tuple(r) for r in scan_feed(spark, f"{scratch_dir}/feed").collect()))) == \
        sorted(map(repr, rows))


def test_day_slice_with_lists_and_frames(spark, medium_dir):
    from stationflow.sources.tables import read_observations
    obs = read_observations(spark, medium_dir)
    listed = day_slice(obs, ["07777799999", "00000399999"], dt.date(2024, 3, 4))
    framed = day_slice(obs, obs.select("STATION").where(F.col("STATION").isin("07777799999", "00000399999")),
                       dt.date(2024, 3, 4))
    assert sorted(map(repr, listed.collect())) == sorted(map(repr, framed.collect()))
    assert all(r.DATE.date() == dt.date(2024, 3, 1) for r in listed.collect())
    both = union_feed_chunks(listed, framed)
    assert both.count() == 2 * listed.count()
    ordered = [r.DATE for r in order_by_event_time(both).collect()]
    assert ordered == sorted(ordered)


def test_result_store_replaces_tables(spark, scratch_dir):
    store = ParquetResults(spark, f"{scratch_dir}/results")
    store.write("t", spark.range(5))
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3


def test_parquet_topic_offsets_grow_per_partition(spark, scratch_dir):
    topic = ParquetTopic(f"{scratch_dir}/topic", "agg_probes_results", partitions=3)
    batch = spark.createDataFrame([(f"k{i % 4}".encode(), f"v{i}".encode()) for i in range(20)], "key binary, value binary")
    topic.write_batch(batch, 0)
    topic.write_batch(batch, 1)
    topic.write_batch(batch, 1)
    rows = topic.read(spark).collect()
    assert len(rows) == 40
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    first = max(r.offset for r in rows if r.offset < (1 << 33))
    assert all(r.offset > first for r in rows if r.offset >= (1 << 33))


def test_records_for_one_partition_are_still_made_by_several_tasks(spark, scratch_dir):
    @F.udf("string")
    def task():
        return str(TaskContext.get().partitionId())

    topic = ParquetTopic(f"{scratch_dir}/topic", "agg_probes_results")
    records = spark.range(0, 40, 1, 4).select(F.lit(None).cast("binary").alias("key"), task().cast("binary").alias("value"))
    topic.write_batch(records, 0)
    rows = topic.read(spark).collect()
    assert len({bytes(r.value) for r in rows}) == 4
    assert {r.partition for r in rows} == {0} and len({r.offset for r in rows}) == 40


def test_csv_ingest_takes_each_file_once_across_restarts(spark, scratch_dir):
    # Made-up archive files landing over time; one lands again with two more lines.
    from stationflow.sources.csv_archive import start_csv_ingest

    def line(station, when, tmp):
        return (f'"{station}","{when}","4","1.0","2.0","10.0","PLACE, XX","FM-12","99999","V020",'
                f'"w","c","v","{tmp}","+0010,1","s"')

    root, store_path, ck = f"{scratch_dir}/archive", f"{scratch_dir}/store", f"{scratch_dir}/ck"
    _write(f"{root}/2021/A.csv", [HEADER_CORE, line("A", "2021-01-01T00:00:00", "+0010,1")])
    _write(f"{root}/2022/B.csv", [HEADER_CORE, line("B", "2022-01-01T00:00:00", "+0020,1")])
    start_csv_ingest(spark, root, store_path, ck).awaitTermination()
    _write(f"{root}/2021/A.csv", [HEADER_CORE, line("A", "2021-01-01T00:00:00", "+0010,1"),
                                  line("A", "2021-01-02T00:00:00", "+0099,1")])
    _write(f"{root}/2023/C.csv", [HEADER_CORE + ',"REM"', line("C", "2023-05-01T00:00:00", "-0030,1") + ',"x"'])
    start_csv_ingest(spark, root, store_path, ck).awaitTermination()
    start_csv_ingest(spark, root, store_path, ck).awaitTermination()
    rows = sorted((r.STATION, r.year, r.TMP) for r in spark.read.parquet(store_path).collect())
    assert rows == [("A", 2021, "+0010,1"), ("B", 2022, "+0020,1"), ("C", 2023, "-0030,1")]

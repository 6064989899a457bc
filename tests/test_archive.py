"""Archive lines: scan, quarantine, exactly-once ingest and year-partition replacement."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.schemas import ARCHIVE_LINE_SCHEMA
from stationflow.sources import archive, store
from stationflow.sources.tables import read_archive_lines
from tests import brute_force as bf

TABLE_SETS = ["sf0.01", "odd"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _expected_readings(lines):
    out = {}
    for r in lines:
        kind, fields = bf.classify(r["line_no"], r["line"])
        if kind == "reading":
            out[(r["path"], r["line_no"])] = bf.typed(fields)
    return out


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_archive_scan_matches_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    lines = bf.chosen_versions(bf.records(tables_dir, "archive_lines"), latest=True)
    expected = _expected_readings(lines)
    rows = queries.archive_scan(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[(r.path, r.line_no)]
        for c in bf.CORE:
            assert _same(r[c], e[c]), (c, r[c], e[c])


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_every_line_is_a_reading_a_reject_a_header_or_blank(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    lines = bf.chosen_versions(bf.records(tables_dir, "archive_lines"), latest=True)
    kinds = {(r["path"], r["line_no"]): bf.classify(r["line_no"], r["line"])[0] for r in lines}
    rejects = queries.archive_rejects(spark, tables_dir).collect()
    readings = queries.archive_scan(spark, tables_dir).select("path", "line_no").collect()
    assert {(r.path, r.line_no) for r in rejects} == {k for k, v in kinds.items() if v == "reject"}
    assert len(rejects) == sum(v == "reject" for v in kinds.values())
    covered = len(rejects) + len(readings) + sum(v in ("header", "blank") for v in kinds.values())
    assert covered == len(lines)
    by_key = {(r["path"], r["line_no"]): r for r in lines}
    for r in rejects:
        assert r.line == by_key[(r.path, r.line_no)]["line"]
        assert r.landed_at == by_key[(r.path, r.line_no)]["landed_at"].replace(tzinfo=None)


def test_quoting_rules_on_made_up_lines(spark):
    # Made-up archive lines covering quoting, blanks, truncation and bad times.
    header = '"STATION","DATE","SOURCE","LATITUDE","LONGITUDE","ELEVATION","NAME","REPORT_TYPE","CALL_SIGN","QUALITY_CONTROL","WND","CIG","VIS","TMP","DEW","SLP"'
    rest = ',"12.0","L\'ANSE, ""OLD"" TOWN","FM-15","99999","V020","w","c","v","+0123,1",,""'
    lines = [
        header,
        '"A1","2023-01-01T00:00:00","O","1.5","-2"' + rest,
        '"A1","2023-01-01T01:00:00","4","1.5","-2"' + rest + ',"extra","more"\r',
        '',
        '"A1","2023-13-01T00:00:00","4","1.5","-2"' + rest,
        '"A1","2023-01-01 02:00:00","4","1.5","-2"' + rest,
        '"A1","2023-01-01T03:00:00","4","1.5"',
        '"A1","2023-01-01T04:00:00","4","1.5","-2' + rest,
        '\r',
    ]
    import datetime as dt
    rows = [("2023/A1.csv", dt.datetime(2024, 1, 1), i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, ARCHIVE_LINE_SCHEMA)
    kinds = {r.line_no: r._kind for r in archive.classify_lines(df).collect()}
    assert kinds == {1: "header", 2: "reading", 3: "reading", 4: "blank", 5: "reject", 6: "reject",
                     7: "reject", 8: "reject", 9: "blank"}
    got = {r.line_no: r for r in archive.scan_archive(df).collect()}
    assert got[2].SOURCE is None and got[3].SOURCE == 4
    assert got[2].NAME == 'L\'ANSE, "OLD" TOWN'
    assert got[2].TMP == "+0123,1" and got[2].DEW is None and got[2].SLP is None
    assert got[3].DATE == dt.datetime(2023, 1, 1, 1, 0)


def _land_in_batches(spark, lines_df, landing, n_batches):
    """Write landed lines as several landing files, in landing order."""
    versions = sorted({r.landed_at for r in lines_df.select("landed_at").distinct().collect()})
    cuts = [versions[i * len(versions) // n_batches] for i in range(n_batches)] + [None]
    for i in range(n_batches):
        part = lines_df.where(F.col("landed_at") >= F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            part = part.where(F.col("landed_at") < F.lit(cuts[i + 1]))
        yield i, part


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_ingest_takes_each_path_once_across_restarts(spark, data_root, table_set, scratch_dir):
    tables_dir = f"{data_root}/{table_set}"
    lines = bf.records(tables_dir, "archive_lines")
    expected = _expected_readings(bf.chosen_versions(lines, latest=False))
    landing, store_path, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/ck"
    for i, part in _land_in_batches(spark, read_archive_lines(spark, tables_dir), landing, 3):
        part.write.parquet(f"{landing}/landed-{i}")
        for _ in range(2):
            q = store.start_archive_ingest(spark, landing, store_path, checkpoint, max_files_per_trigger=1)
            q.awaitTermination()
    rows = store.read_ingested(spark, store_path).collect()
    assert len(rows) == len(expected)
    assert len({(r.path, r.line_no) for r in rows}) == len(rows)
    for r in rows:
        e = expected[(r.path, r.line_no)]
        assert r.year == (e["DATE"].year if e["DATE"] else None)
        assert r.TMP == e["TMP"] and r.DATE == e["DATE"]
    assert {p.name for p in __import__("pathlib").Path(store_path).iterdir() if p.name.startswith("year=")}


def test_replaying_an_ingest_batch_stores_nothing_twice(spark, medium_dir, scratch_dir):
    lines = read_archive_lines(spark, medium_dir)
    path = f"{scratch_dir}/store"
    store.ingest_batch(lines, 0, path)
    first = store.read_ingested(spark, path).count()
    store.ingest_batch(lines, 0, path)
    store.ingest_batch(lines, 1, path)
    assert store.read_ingested(spark, path).count() == first


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_year_partition_replace_keeps_other_years(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    obs = pq.read_table(f"{tables_dir}/observations.parquet").to_pylist()
    lines = bf.chosen_versions(bf.records(tables_dir, "archive_lines"), latest=True)
    incoming = [v for (p, _), v in _expected_readings(lines).items() if p.startswith("2023/")]
    years = {r["DATE"].year for r in incoming}
    kept = [r for r in obs if (r["DATE"].year if r["DATE"] else None) not in years]
    rows = queries.year_partition_replace(spark, tables_dir).collect()
    assert len(rows) == len(kept) + len(incoming)
    by_year = {}
    for r in rows:
        by_year[r.year] = by_year.get(r.year, 0) + 1
    for y in years:
        assert by_year[y] == sum(1 for r in incoming if r["DATE"].year == y)


def test_year_replace_twice_gives_the_same_store(spark, medium_dir, scratch_dir):
    obs = queries.core_columns(spark, medium_dir)
    path = f"{scratch_dir}/years"
    store.write_year_partitions(obs, path)
    batch = obs.where(F.year("DATE") == 2023).limit(50)
    batch = spark.createDataFrame(batch.collect(), obs.schema)
    store.write_year_partitions(batch, path)
    once = sorted(map(tuple, store.read_year_store(spark, path).collect()), key=repr)
    store.write_year_partitions(batch, path)
    twice = sorted(map(tuple, store.read_year_store(spark, path).collect()), key=repr)
    assert once == twice
    assert sum(1 for r in once if r[-1] == 2023) == 50

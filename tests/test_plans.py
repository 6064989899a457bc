"""Plan properties that keep the jobs scalable: pruning, pushdown, single scans, partial aggregation."""

from __future__ import annotations

import inspect
import re

import pytest

from stationflow import queries
from stationflow.plans import publish
from stationflow.sources.tables import read_observations


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


QUERY_NAMES = [n for n, f in inspect.getmembers(queries, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == queries.__name__
               and n not in ("hourly_stream_update_mode",)]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_no_plan_evaluates_python(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["mean_tmp_by_month", "min_max_tmp_by_day", "mean_dew_by_season",
                                  "approx_median_tmp_by_month", "report_mean_by_month"])
def test_rollups_read_only_the_columns_they_need(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 3 for s in schemas), schemas


@pytest.mark.parametrize("name", ["mean_tmp_by_year", "min_max_tmp_by_city_month", "station_inventory",
                                  "row_counts", "repeated_readings"])
def test_aggregations_combine_before_the_shuffle(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    first_exchange = plan.rfind("Exchange")
    assert first_exchange > 0
    below = plan[first_exchange:]
    assert "Aggregate" in below, "the lowest shuffle should carry partial aggregates"


def test_lookups_push_their_predicates_to_the_scan(spark, small_dir):
    plan = _plan(queries.station_at(spark, small_dir))
    assert "EqualTo(STATION,07777799999)" in plan and "EqualTo(DATE," in plan
    plan = _plan(queries.report_city(spark, small_dir, year=2022))
    assert "GreaterThanOrEqual(DATE" in plan and "EqualTo(NAME," in plan


@pytest.mark.parametrize("name,scans", [("report_facets", 2), ("report_document", 1),
                                        ("next_day_mean_forecast", 0), ("station_year_location", 1)])
def test_readings_are_scanned_once(spark, small_dir, name, scans):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert plan.count("FileScan") == scans


def test_presence_filters_reach_the_scan(spark, small_dir):
    plan = _plan(queries.valid_temperature(spark, small_dir))
    assert "IsNotNull(TMP)" in plan and "StringContains(TMP,+9999)" in plan


def test_repeated_readings_shuffle_no_whole_rows(spark, small_dir):
    plan = _plan(queries.repeated_readings(spark, small_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("REM#" in line or "TMP#" in line for line in shuffles)


def test_daily_partials_sort_no_readings(spark, small_dir):
    plan = _plan(publish.daily_partials(read_observations(spark, small_dir)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan

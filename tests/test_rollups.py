"""Rollups against their reference SQL, on the landed tables and on the odd-rows set."""

from __future__ import annotations

import pytest

from stationflow import queries
from stationflow.plans import rollups_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

ROLLUPS = [
    ("mean_tmp_by_year", rollups_sql.MEAN_TMP_BY_YEAR_SQL),
    ("mean_tmp_by_month", rollups_sql.MEAN_TMP_BY_MONTH_SQL),
    ("mean_tmp_by_day", rollups_sql.MEAN_TMP_BY_DAY_SQL),
    ("mean_tmp_by_season", rollups_sql.MEAN_TMP_BY_SEASON_SQL),
    ("min_max_tmp_by_year", rollups_sql.MIN_MAX_TMP_BY_YEAR_SQL),
    ("min_max_tmp_by_month", rollups_sql.MIN_MAX_TMP_BY_MONTH_SQL),
    ("min_max_tmp_by_day", rollups_sql.MIN_MAX_TMP_BY_DAY_SQL),
    ("min_max_tmp_by_season", rollups_sql.MIN_MAX_TMP_BY_SEASON_SQL),
    ("min_max_tmp_by_city_month", rollups_sql.MIN_MAX_TMP_BY_CITY_MONTH_SQL),
    ("mean_tmp_elevation_by_station_year", rollups_sql.MEAN_TMP_ELEVATION_BY_STATION_YEAR_SQL),
    ("mean_dew_by_year", rollups_sql.MEAN_DEW_BY_YEAR_SQL),
    ("mean_dew_by_month", rollups_sql.MEAN_DEW_BY_MONTH_SQL),
    ("mean_dew_by_day", rollups_sql.MEAN_DEW_BY_DAY_SQL),
    ("mean_dew_by_season", rollups_sql.MEAN_DEW_BY_SEASON_SQL),
    ("mean_tmp_dew_by_month", rollups_sql.MEAN_TMP_DEW_BY_MONTH_SQL),
    ("station_year_location", rollups_sql.STATION_YEAR_LOCATION_SQL),
    ("known_elevation_tmp_by_year", rollups_sql.KNOWN_ELEVATION_TMP_BY_YEAR_SQL),
    ("earliest_days_min_max", rollups_sql.EARLIEST_DAYS_MIN_MAX_SQL),
    ("station_inventory", rollups_sql.STATION_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,sql", ROLLUPS, ids=[n for n, _ in ROLLUPS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rollup_matches_reference_sql(spark, data_root, tables, name, sql):
    tables_dir = f"{data_root}/{tables}"
    df = getattr(queries, name)(spark, tables_dir)
    cols, expected = duckdb_rows(sql, tables_dir, ["observations"])
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


def test_rollups_are_sorted_by_keys_nulls_first(spark, data_root):
    rows = queries.mean_tmp_by_month(spark, f"{data_root}/odd").collect()
    keys = [(r.year is not None, r.year or 0, r.month is not None, r.month or 0) for r in rows]
    assert keys == sorted(keys)


def test_no_python_evaluation_in_rollup_plans(spark, small_dir):
    for name, _ in ROLLUPS:
        plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name,sql", ROLLUPS, ids=[n for n, _ in ROLLUPS])
def test_rollup_sql_does_not_depend_on_the_sql_session_zone(data_root, name, sql):
    tables_dir = f"{data_root}/sf0.001"
    _, utc = duckdb_rows(sql, tables_dir, ["observations"], "UTC")
    _, ist = duckdb_rows(sql, tables_dir, ["observations"], "Asia/Kolkata")
    assert_same_rows(ist, utc, rel=0)

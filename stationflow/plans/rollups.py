"""Temperature and dew-point rollups by period, station and place.

All rollups start from readings whose TMP is present and well-formed.  Every
reading counts with equal weight, repeated rows included.  Periods come from
the UTC instant; readings without an instant form one group whose period keys
are NULL (and whose season is Spring).

Measures are aggregated as integer tenths: ``mean = sum / (count * 10)`` and
``min = min / 10``.  The sums are exact, so a mean is the correctly rounded
mean whatever the partitioning, and partial aggregates (map-side combine,
the publish job's daily partials, streaming state) merge without drift.

Each rollup is a single hash aggregation with a partial (map-side) phase, so
the shuffle carries one row per group and map task, not one per reading; a
station holding a large share of the rows adds no skew to that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import day_key, month_key, season_of, year_key
from stationflow.functions.measures import decimal_value, is_present, number_value, packed_tenths

# Period keys of each grain: output names and the date part each is taken from.
GRAINS: dict[str, tuple[str, ...]] = {
    "year": ("year",),
    "month": ("year", "month"),
    "day": ("date",),
    "season": ("year", "season"),
}


def period_key(name: str, ts: str = "DATE") -> Column:
    """The expression of one period key on an instant column."""
    if name == "year":
        return year_key(ts)
    if name == "month":
        return month_key(ts)
    if name == "date":
        return day_key(ts)
    if name == "season":
        return season_of(month_key(ts))
    raise ValueError(f"unknown period key {name!r}")


def grain_keys(grain: str, ts: str = "DATE") -> list[tuple[str, Column]]:
    """Named key expressions of a grain (``year``, ``month``, ``day`` or ``season``)."""
    return [(name, period_key(name, ts)) for name in GRAINS[grain]]


TENTHS = "_tmp_tenths"
DEW_TENTHS = "_dew_tenths"
_PRESENT = "_present"


def mean_of(tenths: str) -> Column:
    """Exact mean of a tenths column in degrees."""
    return F.sum(tenths) / (F.count(tenths) * 10)


def min_of(tenths: str) -> Column:
    return F.min(tenths) / 10


def max_of(tenths: str) -> Column:
    return F.max(tenths) / 10


def with_temperature_tenths(obs: DataFrame) -> DataFrame:
    """Every reading with the integer tenths of its temperature, NULL where TMP is not usable."""
    return obs.withColumn(TENTHS, packed_tenths("TMP"))


def _only_where(condition: Column, tenths: str = TENTHS) -> Column:
    return F.when(condition, F.col(tenths))


def rollup(readings: DataFrame, keys: Sequence[tuple[str, Column]],
           measures: dict[str, Column], present: Column | None = None) -> DataFrame:
    """Group readings by named key expressions and compute named measures.

    With ``present`` (a column that is non-NULL exactly on the rows that
    belong to the rollup), rows are not filtered before the aggregation:
    measures ignore NULL tenths and groups without a present row are
    dropped afterwards.  The decoding expression is then evaluated once per
    reading instead of once in a pushed-down filter and again in the
    projection.
    """
    grouped = readings.groupBy(*[expr.alias(name) for name, expr in keys])
    aggs = [expr.alias(name) for name, expr in measures.items()]
    if present is None:
        return grouped.agg(*aggs)
    out = grouped.agg(*aggs, F.count(present).alias(_PRESENT))
    return out.where(F.col(_PRESENT) > 0).drop(_PRESENT)


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the rollup's keys, NULLs first (seasons sort by name)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _period_rollup(readings: DataFrame, grain: str, measures: dict[str, Column],
                   present: str = TENTHS) -> DataFrame:
    out = rollup(readings, grain_keys(grain), measures, F.col(present))
    return ordered(out, list(GRAINS[grain]))


def _mean_tmp() -> dict[str, Column]:
    return {"mean_tmp": mean_of(TENTHS)}


def _min_max_tmp() -> dict[str, Column]:
    return {"min_tmp": min_of(TENTHS), "max_tmp": max_of(TENTHS)}


def _tmp(obs: DataFrame) -> DataFrame:
    return with_temperature_tenths(obs)


def _dew(obs: DataFrame) -> DataFrame:
    """Readings where both temperature and dew point are usable carry both tenths; others carry NULLs."""
    with_t = with_temperature_tenths(obs)
    d = F.when(F.col(TENTHS).isNotNull(), packed_tenths("DEW"))
    both = with_t.withColumn(DEW_TENTHS, d)
    return both.withColumn(TENTHS, F.when(F.col(DEW_TENTHS).isNotNull(), F.col(TENTHS)))


def mean_tmp_by_year(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "year", _mean_tmp())


def mean_tmp_by_month(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "month", _mean_tmp())


def mean_tmp_by_day(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "day", _mean_tmp())


def mean_tmp_by_season(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "season", _mean_tmp())


def min_max_tmp_by_year(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "year", _min_max_tmp())


def min_max_tmp_by_month(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "month", _min_max_tmp())


def min_max_tmp_by_day(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "day", _min_max_tmp())


def min_max_tmp_by_season(obs: DataFrame) -> DataFrame:
    return _period_rollup(_tmp(obs), "season", _min_max_tmp())


def min_max_tmp_by_city_month(obs: DataFrame) -> DataFrame:
    """Extremes per (station name as ``ville``, station, year, month); NULL names kept."""
    keys = [("ville", F.col("NAME")), ("STATION", F.col("STATION"))] + grain_keys("month")
    out = rollup(_tmp(obs), keys, _min_max_tmp(), F.col(TENTHS))
    return ordered(out, ["ville", "STATION", "year", "month"])


def mean_tmp_elevation_by_station_year(obs: DataFrame) -> DataFrame:
    """Mean temperature and mean elevation per (year, station) over readings with a present elevation.

    An elevation that is present but does not read as a number still counts
    for ``mean_tmp``; ``mean_elevation`` is NULL when no elevation of the
    group reads.
    """
    readings = _tmp(obs).withColumn(TENTHS, _only_where(is_present("ELEVATION")))
    keys = grain_keys("year") + [("STATION", F.col("STATION"))]
    exact, number = _only_where(F.col(TENTHS).isNotNull(), "_exact"), _only_where(F.col(TENTHS).isNotNull(), "_number")
    readings = readings.withColumns({"_exact": decimal_value("ELEVATION"), "_number": number_value("ELEVATION")})
    out = rollup(readings, keys, {
        "mean_tmp": mean_of(TENTHS),
        "mean_elevation": F.coalesce(F.when(F.count(exact) == F.count(number), F.try_avg(exact).cast("double")), F.avg(number)),
    }, F.col(TENTHS))
    return ordered(out, ["year", "STATION"])


def mean_dew_by_year(obs: DataFrame) -> DataFrame:
    return _period_rollup(_dew(obs), "year", {"mean_dew": mean_of(DEW_TENTHS)}, DEW_TENTHS)


def mean_dew_by_month(obs: DataFrame) -> DataFrame:
    return _period_rollup(_dew(obs), "month", {"mean_dew": mean_of(DEW_TENTHS)}, DEW_TENTHS)


def mean_dew_by_day(obs: DataFrame) -> DataFrame:
    return _period_rollup(_dew(obs), "day", {"mean_dew": mean_of(DEW_TENTHS)}, DEW_TENTHS)


def mean_dew_by_season(obs: DataFrame) -> DataFrame:
    return _period_rollup(_dew(obs), "season", {"mean_dew": mean_of(DEW_TENTHS)}, DEW_TENTHS)


def mean_tmp_dew_by_month(obs: DataFrame) -> DataFrame:
    """Mean temperature and dew point over the same readings (both measures usable)."""
    return _period_rollup(_dew(obs), "month", {
        "mean_tmp": mean_of(TENTHS),
        "mean_dew": mean_of(DEW_TENTHS),
    }, DEW_TENTHS)


def latest_position(condition: Column | None = None) -> Column:
    """Position of the latest reading with a known position; DATE ties go to the greater latitude, then longitude.

    The maximum of a struct compares field by field, which is exactly that
    order; Spark aggregates it sort-based, as struct buffers have no
    fixed-width form.
    """
    known = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    if condition is not None:
        known = known & condition
    return F.max(F.when(known, F.struct("DATE", "LATITUDE", "LONGITUDE")))


def station_year_location(obs: DataFrame) -> DataFrame:
    """Mean temperature and latest position of every station in every year, for the station map."""
    keys = [("station_id", F.col("STATION"))] + grain_keys("year")
    out = rollup(_tmp(obs), keys, {
        "mean_tmp": mean_of(TENTHS),
        "_pos": latest_position(F.col(TENTHS).isNotNull()),
    }, F.col(TENTHS))
    return out.select(
        "station_id", "year", "mean_tmp",
        F.col("_pos.LATITUDE").alias("latitude"),
        F.col("_pos.LONGITUDE").alias("longitude"),
    )


def tmp_rollup_known_elevation(obs: DataFrame, grain: str = "year") -> DataFrame:
    """Mean, lowest and highest temperature over readings that also have a present elevation."""
    readings = _tmp(obs).withColumn(TENTHS, _only_where(is_present("ELEVATION")))
    return _period_rollup(readings, grain, {
        "mean_tmp": mean_of(TENTHS),
        "min_tmp": min_of(TENTHS),
        "max_tmp": max_of(TENTHS),
    })


def known_elevation_tmp_by_year(obs: DataFrame) -> DataFrame:
    return tmp_rollup_known_elevation(obs, "year")


def first_periods(rollup_df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows of a rollup in key order (a top-k on keys, not on a measure)."""
    return ordered(rollup_df, keys).limit(n)


def earliest_days_min_max(obs: DataFrame, n: int = 10) -> DataFrame:
    return first_periods(min_max_tmp_by_day(obs), ["date"], n)


def station_inventory(obs: DataFrame) -> DataFrame:
    """One row per station: its reporting span, report counts, names seen and latest position.

    Readings carry the station's name and position on every row; this
    gathers them into a station dimension.  ``names`` holds the distinct
    non-NULL names, sorted (a renamed station lists both spellings); the
    position is that of the latest report with a known position (ties to the
    greater latitude, then longitude), whether or not its temperature is usable.
    """
    readings = with_temperature_tenths(obs)
    out = readings.groupBy("STATION").agg(
        F.min("DATE").alias("first_report"),
        F.max("DATE").alias("last_report"),
        F.count(F.lit(1)).alias("reports"),
        F.count(TENTHS).alias("usable_tmp"),
        F.sort_array(F.collect_set("NAME")).alias("names"),
        latest_position().alias("_pos"),
    )
    return out.select(
        "STATION", "first_report", "last_report", "reports", "usable_tmp", "names",
        F.col("_pos.LATITUDE").alias("latitude"), F.col("_pos.LONGITUDE").alias("longitude"),
    )

"""Report queries behind the chart, map and real-time pages.

Each report takes a rollup (or the stored hourly table), applies the page's
optional filters as column predicates, sorts on the rollup's keys and then
labels the period for the chart.  Rows with a NULL period are left out.
Filter values are compared exactly (case, white space and quotes matter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.labels import day_label, hour_label, iso_text, month_label, season_label

# The day filter's window when no year is chosen: five years back from as_of.
DAY_REPORT_MONTHS_BACK = 60
# The real-time page shows the day this many days before as_of.
REALTIME_LAG_DAYS = 3


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def readings_in_year(obs: DataFrame, year: int | None) -> DataFrame:
    """Readings of one UTC year, as an instant range the Parquet scan can prune row groups with.

    The reports still test the rollup's year key, so this only narrows the
    scan; ``None`` keeps every reading.
    """
    if year is None:
        return obs
    start, end = _utc_midnight(dt.date(year, 1, 1)), _utc_midnight(dt.date(year + 1, 1, 1))
    return obs.where((F.col("DATE") >= F.lit(start)) & (F.col("DATE") < F.lit(end)))


def readings_after_day(obs: DataFrame, day: dt.date) -> DataFrame:
    """Readings dated after the UTC day ``day`` (from the next midnight on), as a pushable range."""
    return obs.where(F.col("DATE") >= F.lit(_utc_midnight(day + dt.timedelta(days=1))))


def five_years_before(as_of: dt.date) -> dt.date:
    """``as_of`` minus 60 months, with 29 February mapped to 28 February."""
    months = as_of.year * 12 + as_of.month - 1 - DAY_REPORT_MONTHS_BACK
    year, month = divmod(months, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def _year_filter(df: DataFrame, year: int | None) -> DataFrame:
    df = df.where(F.col("year").isNotNull())
    return df if year is None else df.where(F.col("year") == F.lit(year))


def report_station_map(station_year_location: DataFrame, year: int) -> DataFrame:
    """Each station's mean temperature and position for one year, by station."""
    return (station_year_location.where(F.col("year") == F.lit(year))
            .orderBy("station_id")
            .select("station_id", "year", "mean_tmp", "latitude", "longitude"))


def report_mean_by_year(mean_by_year: DataFrame) -> DataFrame:
    return (_year_filter(mean_by_year, None).orderBy("year")
            .select(F.col("year").alias("date"), "mean_tmp"))


def report_mean_by_month(mean_by_month: DataFrame, year: int | None = None) -> DataFrame:
    return (_year_filter(mean_by_month.where(F.col("month").isNotNull()), year)
            .orderBy("year", "month")
            .select(month_label(F.col("month"), F.col("year")).alias("date"), "mean_tmp"))


def _day_filter(df: DataFrame, year: int | None, as_of: dt.date | None) -> DataFrame:
    df = df.where(F.col("date").isNotNull())
    if year is not None:
        return df.where(F.year("date") == F.lit(year))
    as_of = as_of or dt.date.today()
    return df.where(F.col("date") > F.add_months(F.lit(as_of), -DAY_REPORT_MONTHS_BACK))


def report_mean_by_day(mean_by_day: DataFrame, year: int | None = None,
                       as_of: dt.date | None = None) -> DataFrame:
    """Daily means for one year, or else for dates after ``as_of`` minus five years (no upper bound)."""
    return (_day_filter(mean_by_day, year, as_of).orderBy("date")
            .select(day_label(F.col("date")).alias("date"), "mean_tmp"))


def report_mean_by_season(mean_by_season: DataFrame) -> DataFrame:
    return (_year_filter(mean_by_season, None).orderBy("year", "season")
            .select(season_label(F.col("season"), F.col("year")).alias("date"), "mean_tmp"))


def report_min_max_by_season(min_max_by_season: DataFrame) -> DataFrame:
    return (_year_filter(min_max_by_season, None).orderBy("year", "season")
            .select(season_label(F.col("season"), F.col("year")).alias("date"), "min_tmp", "max_tmp"))


def report_min_max_by_day(min_max_by_day: DataFrame, year: int | None = None,
                          as_of: dt.date | None = None) -> DataFrame:
    return (_day_filter(min_max_by_day, year, as_of).orderBy("date")
            .select(day_label(F.col("date")).alias("date"), "min_tmp", "max_tmp"))


def report_min_max_by_month(min_max_by_month: DataFrame, year: int | None = None) -> DataFrame:
    return (_year_filter(min_max_by_month.where(F.col("month").isNotNull()), year)
            .orderBy("year", "month")
            .select(month_label(F.col("month"), F.col("year")).alias("date"), "min_tmp", "max_tmp"))


def report_min_max_by_year(min_max_by_year: DataFrame) -> DataFrame:
    return (_year_filter(min_max_by_year, None).orderBy("year")
            .select(F.col("year").alias("date"), "min_tmp", "max_tmp"))


def report_city(min_max_by_city_month: DataFrame, city: str, year: int | None = None) -> DataFrame:
    """Monthly extremes of one named place; the name is matched exactly."""
    rows = _year_filter(min_max_by_city_month.where(F.col("month").isNotNull()), year)
    return (rows.where(F.col("ville") == F.lit(city))
            .orderBy("STATION", "year", "month")
            .select(F.col("ville").alias("city"), F.col("STATION").alias("station"),
                    month_label(F.col("month"), F.col("year")).alias("date"), "min_tmp", "max_tmp"))


def report_elevation(mean_tmp_elevation: DataFrame, year: int | None = None) -> DataFrame:
    """Yearly mean temperature against mean elevation per station."""
    rows = _year_filter(mean_tmp_elevation.where(F.col("STATION").isNotNull()), year)
    return (rows.orderBy("year", "STATION")
            .select(F.col("year").alias("date"), F.col("STATION").alias("station"),
                    "mean_tmp", "mean_elevation"))


def report_tmp_dew(mean_tmp_dew_by_month: DataFrame, year: int | None = None) -> DataFrame:
    return (_year_filter(mean_tmp_dew_by_month.where(F.col("month").isNotNull()), year)
            .orderBy("year", "month")
            .select(month_label(F.col("month"), F.col("year")).alias("date"), "mean_tmp", "mean_dew"))


def report_hourly(hourly_table: DataFrame) -> DataFrame:
    """The stored hourly table in time order; each measure is read by its own name."""
    return (hourly_table.orderBy("reported_hour")
            .select(iso_text(F.col("reported_hour")).alias("reported_hour"),
                    "mean_tmp", "max_tmp", "min_tmp"))


def report_facets(year_place_pairs: DataFrame, hourly_table: DataFrame) -> DataFrame:
    """Filter values the pages offer, each over its whole unfiltered table.

    ``year_place_pairs`` holds the distinct (``year``, ``ville``) pairs of the
    readings with a usable temperature; both the year and the place facets
    are read from it in one pass (one row per pair becomes up to two facet
    rows), so the readings are aggregated once.
    """
    year_facet = F.when(F.col("year").isNotNull(),
                        F.struct(F.lit("distinct_years").alias("facet"), F.col("year").cast("string").alias("value")))
    city_facet = F.struct(F.lit("distinct_city").alias("facet"), F.col("ville").alias("value"))
    from_readings = (year_place_pairs.select(F.explode(F.array(year_facet, city_facet)).alias("f"))
                     .where(F.col("f").isNotNull()).select("f.facet", "f.value"))
    hours = hourly_table.select(F.lit("distinct_hours").alias("facet"),
                                iso_text(F.col("reported_hour")).alias("value"))
    return from_readings.unionByName(hours).distinct()


def report_document(mean_by_month: DataFrame, year: int) -> DataFrame:
    """One response row: the month report of ``year`` as ``_data`` and every year as ``_meta``.

    Both arrays come from one global aggregation over the month rollup (at
    most twelve rows per year), sorted inside the aggregate so the order does
    not depend on how rows arrive.
    """
    rows = mean_by_month.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    chosen = F.when(F.col("year") == F.lit(year),
                    F.struct(F.col("month").alias("m"),
                             month_label(F.col("month"), F.col("year")).alias("date"),
                             F.col("mean_tmp").alias("mean_tmp")))
    doc = rows.agg(
        F.sort_array(F.collect_list(chosen)).alias("_rows"),
        F.sort_array(F.collect_set(F.col("year"))).alias("_years"),
    )
    return doc.select(
        F.transform("_rows", lambda r: F.struct(r["date"].alias("date"), r["mean_tmp"].alias("mean_tmp")))
        .alias("_data"),
        F.struct(F.col("_years").alias("distinct_years")).alias("_meta"),
    )


def realtime_day_grid(hourly_table: DataFrame, as_of: dt.date, lag_days: int = REALTIME_LAG_DAYS) -> DataFrame:
    """All 24 hours of the UTC day ``as_of - lag_days`` with their stored statistics, gaps NULL.

    The hour grid is generated by Spark (``sequence``/``explode``) and
    left-joined to that day's stored rows; the day filter reaches the scan,
    and adaptive execution broadcasts the (one day) side after measuring it.
    Stored rows of other days are ignored, 0 is a value, and an hour stored
    twice shows its later insert (greater id).
    """
    day = as_of - dt.timedelta(days=lag_days)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    spark = hourly_table.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(hours=1)),
                             F.expr("INTERVAL 1 HOUR"))).alias("reported_hour"))
    in_day = hourly_table.where((F.col("reported_hour") >= F.lit(start)) & (F.col("reported_hour") < F.lit(end)))
    order = [F.col("id")] if "id" in hourly_table.columns else []
    latest = in_day.groupBy("reported_hour").agg(
        F.max(F.struct(*order, "mean_tmp", "min_tmp", "max_tmp")).alias("r"))
    day_rows = latest.select("reported_hour", *[F.col(f"r.{m}").alias(m) for m in ("mean_tmp", "min_tmp", "max_tmp")])
    return (grid.join(day_rows, "reported_hour", "left")
            .orderBy("reported_hour")
            .select("reported_hour", hour_label(F.col("reported_hour")).alias("display_date"),
                    "mean_tmp", "min_tmp", "max_tmp"))

"""The batch job: every rollup from one scan of the readings, published by name.

The readings are scanned once and aggregated to daily partials per
(station, name, position, UTC day): exact sums and counts of temperature
tenths for the three row sets the rollups use (usable temperature; with a
present elevation; with a usable dew point), extremes, elevation sums and the
latest instant.  The partials are written to the run's work folder, which
cuts the lineage and survives executor loss, and every published table is
a small aggregation of them.  Partials never average averages: each table
divides exact sums once.

At scale the partial table has one row per station, name and day, or a few
where a station moves: a small fraction of the readings.  Its aggregation
combines map-side, so the hot station adds no skew to any shuffle.  The
position is a key because the latest one, taken as the greatest struct, would
make Spark sort all readings of a task in memory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import month_key, season_of, year_key
from stationflow.functions.measures import decimal_value, is_present, number_value, packed_tenths

# Published table names and the rollups whose rows they hold.
PUBLISHED_TABLES = [
    "mean_temperatures_by_year",
    "mean_temperatures_by_month",
    "mean_temperatures_by_day",
    "mean_temperatures_by_season",
    "min_max_temperatures_by_year",
    "min_max_temperatures_by_month",
    "min_max_temperatures_by_day",
    "min_max_temperatures_by_season",
    "min_max_temperatures_by_month_and_city",
    "mean_tmp_elevation_by_year",
    "mean_dew_tmp_by_month",
    "grouped_by_year_by_stations",
]


def daily_partials(obs: DataFrame) -> DataFrame:
    """Per (STATION, NAME, position, day): the mergeable sums, counts and extremes of every rollup.

    Rows are not filtered before the aggregation (a pushed-down filter would
    decode every measure twice); the measures ignore unusable readings and
    groups without a usable temperature are dropped afterwards.
    """
    t = packed_tenths("TMP")
    rows = obs.select(
        "STATION", "NAME", "DATE", "LATITUDE", "LONGITUDE",
        F.to_date("DATE").alias("day"),
        t.alias("t"),
        is_present("ELEVATION").alias("has_elev"),
        decimal_value("ELEVATION").alias("elev"),
        number_value("ELEVATION").alias("elev_number"),
        packed_tenths("DEW").alias("d"),
    )
    usable = F.col("t").isNotNull()
    with_elev = usable & F.col("has_elev")
    with_dew = usable & F.col("d").isNotNull()
    partials = rows.groupBy("STATION", "NAME", "LATITUDE", "LONGITUDE", "day").agg(
        F.count("t").alias("n"),
        F.sum("t").alias("s"),
        F.min("t").alias("lo"),
        F.max("t").alias("hi"),
        F.count_if(with_elev).alias("n_e"),
        F.sum(F.when(with_elev, F.col("t"))).alias("s_e"),
        F.count(F.when(with_elev, F.col("elev"))).alias("n_exact"),
        F.try_sum(F.when(with_elev, F.col("elev"))).alias("s_exact"),
        F.count(F.when(with_elev, F.col("elev_number"))).alias("n_el"),
        F.sum(F.when(with_elev, F.col("elev_number"))).alias("s_el"),
        F.count_if(with_dew).alias("n_d"),
        F.sum(F.when(with_dew, F.col("d"))).alias("s_d"),
        F.sum(F.when(with_dew, F.col("t"))).alias("s_td"),
        F.max(F.when(usable, F.col("DATE"))).alias("latest"),
    )
    return partials.where(F.col("n") > 0)


def _mean(s: str, n: str) -> Column:
    return F.sum(s) / (F.sum(n) * 10)


def _keys(grain: str) -> list[Column]:
    day = F.col("day")
    return {
        "year": [year_key(day).alias("year")],
        "month": [year_key(day).alias("year"), month_key(day).alias("month")],
        "day": [day.alias("date")],
        "season": [year_key(day).alias("year"), season_of(month_key(day)).alias("season")],
    }[grain]


def merged_days(partials: DataFrame) -> DataFrame:
    """The partials of all stations together, one row per day, for the tables that name no station."""
    sums = [F.sum(name).alias(name) for name in ("n", "s", "n_d", "s_d", "s_td")]
    return partials.groupBy("day").agg(*sums, F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def tables_from_partials(p: DataFrame, days: DataFrame) -> dict[str, DataFrame]:
    """Every published table as an aggregation of the daily partials, or of ``merged_days``."""
    mean_tmp = _mean("s", "n").alias("mean_tmp")
    min_tmp = (F.min("lo") / 10).alias("min_tmp")
    max_tmp = (F.max("hi") / 10).alias("max_tmp")
    out: dict[str, DataFrame] = {}
    for grain in ("year", "month", "day", "season"):
        out[f"mean_temperatures_by_{grain}"] = days.groupBy(*_keys(grain)).agg(mean_tmp)
        out[f"min_max_temperatures_by_{grain}"] = days.groupBy(*_keys(grain)).agg(min_tmp, max_tmp)
    out["min_max_temperatures_by_month_and_city"] = p.groupBy(
        F.col("NAME").alias("ville"), "STATION", *_keys("month")).agg(min_tmp, max_tmp)
    out["mean_tmp_elevation_by_year"] = p.where(F.col("n_e") > 0).groupBy(*_keys("year"), "STATION").agg(
        _mean("s_e", "n_e").alias("mean_tmp"),
        # Exact where every elevation, and their sum, fits a decimal.
        F.coalesce(F.when(F.sum(F.when(F.col("s_exact").isNotNull(), F.col("n_exact"))) == F.sum("n_el"),
                          F.try_divide(F.try_sum("s_exact"), F.sum("n_el")).cast("double")),
                   F.try_divide(F.sum("s_el"), F.sum("n_el"))).alias("mean_elevation"),
    )
    out["mean_dew_tmp_by_month"] = days.where(F.col("n_d") > 0).groupBy(*_keys("month")).agg(
        _mean("s_td", "n_d").alias("mean_tmp"),
        _mean("s_d", "n_d").alias("mean_dew"),
    )
    places = p.groupBy(F.col("STATION").alias("station_id"), *_keys("year"), "LATITUDE", "LONGITUDE").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("latest").alias("latest"))
    known = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    out["grouped_by_year_by_stations"] = places.groupBy("station_id", "year").agg(
        mean_tmp, F.max(F.when(known, F.struct("latest", "LATITUDE", "LONGITUDE"))).alias("_pos")
    ).select("station_id", "year", "mean_tmp",
             F.col("_pos.LATITUDE").alias("latitude"), F.col("_pos.LONGITUDE").alias("longitude"))
    return out


# Tables are small next to the partials; publishing several at once keeps
# the cluster busy while each small job finishes.
CONCURRENT_WRITES = 4


def publish_rollups(obs: DataFrame, store, partials_path: str,
                    concurrency: int = CONCURRENT_WRITES) -> DataFrame:
    """Compute the daily partials once, publish every table, and return (table_name, row_count).

    ``store`` is a result store with ``write(name, df)`` and ``read(name)``
    (Parquet folders or a JDBC database).  Each table replaces its previous
    contents; the returned counts are read back from the store.
    """
    spark = obs.sparkSession
    daily_partials(obs).write.mode("overwrite").parquet(partials_path)
    partials = spark.read.parquet(partials_path)
    merged_days(partials).write.mode("overwrite").parquet(f"{partials_path}_merged")
    tables = tables_from_partials(partials, spark.read.parquet(f"{partials_path}_merged"))

    def publish_one(name: str) -> tuple[str, int]:
        store.write(name, tables[name])
        return name, store.read(name).count()

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        counts = list(pool.map(publish_one, PUBLISHED_TABLES))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

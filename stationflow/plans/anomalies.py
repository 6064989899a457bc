"""How much warmer or colder a station's month was than is normal for that station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.plans.rollups import TENTHS, grain_keys, mean_of, rollup, with_temperature_tenths


def station_month_means(obs: DataFrame) -> DataFrame:
    """Mean temperature per station, year and month of the readings that have an instant."""
    keys = [("STATION", F.col("STATION")), *grain_keys("month")]
    means = rollup(with_temperature_tenths(obs), keys, {"mean_tmp": mean_of(TENTHS)}, F.col(TENTHS))
    return means.where(F.col("year").isNotNull())


def station_month_anomalies(obs: DataFrame) -> DataFrame:
    """Each station month against the station's normal for that calendar month.

    The normal is the mean of the monthly means of all years, so a year with
    many readings weighs no more than another.  The readings are reduced to
    one row per station and month first; the second step looks at the years of
    one station's calendar month.
    """
    years = Window.partitionBy("STATION", "month")
    normal = station_month_means(obs).withColumns({
        "normal_tmp": F.avg("mean_tmp").over(years),
        "n_years": F.count("mean_tmp").over(years),
    })
    return normal.select("STATION", "year", "month", "mean_tmp", "normal_tmp", "n_years",
                         (F.col("mean_tmp") - F.col("normal_tmp")).alias("anomaly"))

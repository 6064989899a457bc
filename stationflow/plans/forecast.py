"""Next-day mean temperature forecast per station: climatology plus damped anomaly persistence.

For a station and a target day ``t``:

    forecast(t) = clim(t) + phi * (mean(t - 1) - clim(t - 1))

* ``mean(d)`` is the station's daily mean temperature;
* ``clim(d)`` is the station's mean of daily means within +/- 15 days of
  the day of year of ``d``, over the history (days before the forecast
  period); every day of history contributes to the 31 day-of-year keys
  around its own, a fixed fan-out, so the climatology is one aggregation;
* ``phi`` is the station's lag-one regression coefficient of daily anomalies
  over the history, clipped to [0, 1] (0 turns the forecast into
  climatology, 1 into climatology-adjusted persistence).

Where a station has no climatology for the day the forecast falls back to
the previous day's mean.  Everything the model uses is dated before the
forecast period, so the forecast of ``t`` uses only readings before ``t``.
All steps are aggregations and equi-joins keyed by station (and day), so a
station with many readings weighs one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.plans.rollups import TENTHS, mean_of, rollup, with_temperature_tenths
from stationflow.session import checkpoint_root

CLIMATE_HALF_WINDOW_DAYS = 15
_YEAR_DAYS = 366


def daily_station_means(obs: DataFrame) -> DataFrame:
    """Each station's mean temperature per UTC day (exact tenths, divided once)."""
    keys = [("STATION", F.col("STATION")), ("date", F.to_date("DATE"))]
    daily = rollup(with_temperature_tenths(obs), keys, {"mean_tmp": mean_of(TENTHS)}, F.col(TENTHS))
    return daily.where(F.col("date").isNotNull())


def _doy(c: str) -> F.Column:
    return F.dayofyear(c)


def climatology(history: DataFrame, half_window: int = CLIMATE_HALF_WINDOW_DAYS) -> DataFrame:
    """Per (STATION, day of year): the mean of daily means within +/- ``half_window`` days of year."""
    shifts = F.sequence(F.lit(-half_window), F.lit(half_window))
    spread = history.select(
        "STATION", "mean_tmp",
        F.explode(shifts).alias("_shift"),
        _doy("date").alias("_doy"),
    ).select(
        "STATION", "mean_tmp",
        (F.pmod(F.col("_doy") - 1 + F.col("_shift"), F.lit(_YEAR_DAYS)) + 1).alias("doy"),
    )
    return spread.groupBy("STATION", "doy").agg(F.avg("mean_tmp").alias("clim"))


def anomaly_persistence(history: DataFrame, clim: DataFrame) -> DataFrame:
    """Per station: ``phi``, the lag-one regression coefficient of daily anomalies, clipped to [0, 1]."""
    anomalies = (history.withColumn("doy", _doy("date"))
                 .join(clim, ["STATION", "doy"])
                 .select("STATION", "date", (F.col("mean_tmp") - F.col("clim")).alias("a")))
    prior = anomalies.select("STATION", F.date_add("date", 1).alias("date"), F.col("a").alias("a_prev"))
    pairs = anomalies.join(prior, ["STATION", "date"])
    fitted = pairs.groupBy("STATION").agg(
        F.try_divide(F.sum(F.col("a") * F.col("a_prev")), F.sum(F.col("a_prev") * F.col("a_prev"))).alias("raw"))
    return fitted.select("STATION", F.least(F.greatest(F.coalesce("raw", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                         .alias("phi"))


def next_day_mean_forecast(obs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Forecast of every (station, day) in ``[start, end]`` that has a daily mean on the day and the day before.

    The daily means (one row per station and day) are computed once and
    checkpointed to the shared checkpoint folder; the climatology, the
    persistence fit, the targets and the previous days all read that small
    table instead of rescanning the readings.
    """
    checkpoint_root(obs.sparkSession)
    daily = daily_station_means(obs).checkpoint(eager=True)
    history = daily.where(F.col("date") < F.lit(start))
    clim = climatology(history)
    phi = anomaly_persistence(history, clim)
    targets = daily.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))).select("STATION", "date")
    previous = daily.select("STATION", F.date_add("date", 1).alias("date"), F.col("mean_tmp").alias("prev"))
    rows = targets.join(previous, ["STATION", "date"])
    clim_t = clim.select("STATION", "doy", F.col("clim").alias("clim_t"))
    clim_p = clim.select("STATION", "doy", F.col("clim").alias("clim_p"))
    rows = (rows.withColumn("doy", _doy("date"))
            .join(clim_t, ["STATION", "doy"], "left")
            .withColumn("doy", _doy(F.date_sub("date", 1)))
            .join(clim_p, ["STATION", "doy"], "left")
            .join(phi, "STATION", "left"))
    anomaly = F.col("prev") - F.col("clim_p")
    predicted = F.when(
        F.col("clim_t").isNotNull() & F.col("clim_p").isNotNull(),
        F.col("clim_t") + F.coalesce(F.col("phi"), F.lit(0.0)) * anomaly,
    ).otherwise(F.col("prev"))
    return rows.select("STATION", "date", predicted.alias("predicted_mean_tmp"))

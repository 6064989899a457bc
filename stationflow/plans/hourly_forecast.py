"""Next-day forecast of the hourly mean temperature over all stations, from the live readings.

For hour ``h`` of day ``d``:

    forecast = usual(d, h) + carry(d) * (mean(d - 1, h) - usual(d, h))

* ``usual(d, h)`` is the mean of that hour of the day over all days before
  ``d``, drawn towards the mean of all hours before ``d`` while few days are
  known;
* ``carry(d)`` is the share of the previous day's departure from the usual
  that has carried over to the next day so far: the least-squares slope over
  all days before ``d``, kept between 0 and 1.

Both are running sums over the days, so every day has a model of its own that
knows nothing of that day or later.  The readings are reduced to one row per
hour first; what follows is as long as the calendar, whatever the number of
stations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.measures import packed_tenths
from stationflow.streaming.hourly import hourly_stats
from stationflow.streaming.messages import decode_readings

#: The mean of all hours counts as much as this many days of the hour in question.
PRIOR_DAYS = 7


def hourly_means(feed_records: DataFrame) -> DataFrame:
    """Mean temperature of every UTC hour over all stations, as the hourly stream computes it."""
    readings = decode_readings(feed_records, keep=()).select("DATE", packed_tenths("TMP").alias("tmp_tenths"))
    return hourly_stats(readings).select(F.col("datetime.start").alias("reported_hour"), "mean_tmp")


def next_day_hourly_forecast(hourly: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A forecast for every hour of the UTC days from ``start`` to ``end``, both included.

    It is NULL only where nothing at all is known before that day.
    """
    targets = hourly.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_add("HOUR", h, F.col("date").cast("timestamp"))))
        .alias("reported_hour"), F.lit(True).alias("wanted"))
    hours = (hourly.join(targets, "reported_hour", "full_outer")
             .withColumns({"day": F.unix_date(F.to_date("reported_hour")), "hour": F.hour("reported_hour")}))

    # Sums of all days before each day.  There is one row a day, so one task can hold them.
    before = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    all_hours = (hours.groupBy("day").agg(F.sum("mean_tmp").alias("s"), F.count("mean_tmp").alias("n"))
                 .select("day", F.try_divide(F.sum("s").over(before), F.sum("n").over(before)).alias("overall")))
    same_hour = Window.partitionBy("hour").orderBy("day")
    earlier = same_hour.rangeBetween(Window.unboundedPreceding, -1)
    usual = ((F.coalesce(F.sum("mean_tmp").over(earlier), F.lit(0.0)) + PRIOR_DAYS * F.col("overall"))
             / (F.count("mean_tmp").over(earlier) + PRIOR_DAYS))
    known = (hours.join(all_hours, "day")
             .withColumn("usual", usual)
             .withColumn("departure", F.max("mean_tmp").over(same_hour.rangeBetween(-1, -1)) - F.col("usual")))

    outcome = F.col("mean_tmp") - F.col("usual")
    carried = (known.groupBy("day").agg(F.sum(outcome * F.col("departure")).alias("both"),
                                        F.sum(F.when(outcome.isNotNull(), F.col("departure") ** 2)).alias("square"))
               .select("day", F.try_divide(F.sum("both").over(before), F.sum("square").over(before)).alias("slope")))
    carry = F.least(F.greatest(F.coalesce("slope", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return (known.join(carried, "day").where("wanted")
            .select("reported_hour", (F.col("usual") + F.coalesce(carry * F.col("departure"), F.lit(0.0))).alias("predicted_mean_tmp")))

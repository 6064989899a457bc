"""Times when a station stayed silent for more than a day.

Two reports of one UTC day are never more than 24 hours apart.  So a longer
silence runs from the last report of one day to the first of the station's
next day with reports, and the first and last report of each day are all that
has to be compared: one small row per station and day, however much a station
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_PAUSE_HOURS = 24


def reporting_days(obs: DataFrame) -> DataFrame:
    """First and last report of every station on every UTC day on which it reported."""
    return (obs.select("STATION", "DATE").where(F.col("DATE").isNotNull())
            .groupBy("STATION", F.to_date("DATE").alias("day"))
            .agg(F.min("DATE").alias("first"), F.max("DATE").alias("last")))


def _micros(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def station_outages(obs: DataFrame) -> DataFrame:
    """One row per station and silence of more than 24 hours, with its length in hours.

    A silence that lasts up to the latest report of all stations has no
    ``silent_to``.
    """
    latest = obs.agg(F.max("DATE")).scalar()
    following = F.lead("first").over(Window.partitionBy("STATION").orderBy("day"))
    silences = (reporting_days(obs)
                .select("STATION", F.col("last").alias("silent_from"), following.alias("silent_to"))
                .withColumn("_micros", _micros(F.col("silent_from"), F.coalesce(F.col("silent_to"), latest))))
    hour = 3_600_000_000
    return (silences.where(F.col("_micros") > LONGEST_PAUSE_HOURS * hour)
            .select("STATION", "silent_from", "silent_to", (F.col("_micros") / hour).alias("hours")))

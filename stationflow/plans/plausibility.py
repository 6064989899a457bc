"""Readings that decode but cannot be true for their station and month.

A station's median temperature in a calendar month is taken from the counts
of its distinct values: the readings are counted per value before they move,
so a station with a large share of all readings brings a few thousand rows at
most.  The values too far from the median are found in that small table too,
and only they are joined with the readings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import month_key
from stationflow.functions.measures import packed_tenths

GROUP = ["STATION", "month"]


def value_counts(obs: DataFrame) -> DataFrame:
    """How often each station reported each temperature (``tenths``) in each calendar month, all years together."""
    t = packed_tenths("TMP")
    counted = (obs.select("STATION", month_key("DATE").alias("month"), t.alias("tenths"))
               .groupBy(*GROUP, "tenths").agg(F.count(F.lit(1)).alias("n")))
    return counted.where(F.col("month").isNotNull() & F.col("tenths").isNotNull())


def with_median(counts: DataFrame) -> DataFrame:
    """Add ``double_median``, twice the exact median of each group in tenths, so that it is a whole number."""
    group = Window.partitionBy(*GROUP)
    placed = (counts.withColumn("_upto", F.sum("n").over(group.orderBy("tenths")))
              .withColumn("_all", F.sum("n").over(group)))

    def value_at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col("tenths"))).over(group)

    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return (placed.withColumn("double_median", value_at(lower) + value_at(upper))
            .drop("_upto", "_all"))


def is_far(limit: float | Decimal) -> Column:
    """Whether a value lies more than ``limit`` degrees from the median, compared in whole numbers."""
    return F.abs(F.col("tenths") * 2 - F.col("double_median")) > F.lit(float(Decimal(str(limit)) * 20))


def implausible_values(obs: DataFrame, limit: float | Decimal) -> DataFrame:
    """The distinct values that lie more than ``limit`` degrees from their group's median."""
    return with_median(value_counts(obs)).where(is_far(limit))


def implausible_temperatures(obs: DataFrame, limit: float | Decimal = 30) -> DataFrame:
    """One row per reading more than ``limit`` degrees from its station's median in that calendar month.

    Readings without an instant or a usable temperature are left out; repeated
    readings count, and are listed, each time.
    """
    far = implausible_values(obs, limit).select(
        F.col("STATION").alias("_station"), F.col("month").alias("_month"), F.col("tenths").alias("_tenths"),
        (F.col("double_median") / 20).alias("median_tmp"))
    readings = obs.select("STATION", "DATE", "TMP", month_key("DATE").alias("month"), packed_tenths("TMP").alias("tenths"))
    same = (F.col("STATION").eqNullSafe(F.col("_station")) & (F.col("month") == F.col("_month"))
            & (F.col("tenths") == F.col("_tenths")))
    return readings.join(far, same).select("STATION", "DATE", "TMP", (F.col("tenths") / 10).alias("temperature"), "median_tmp")

"""Warm spells: days in a row on which a station was unusually warm for the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import month_key
from stationflow.functions.measures import packed_tenths
from stationflow.plans.plausibility import GROUP, implausible_values

USUAL_PERCENT = 90
LEAST_DAYS = 3


def daily_highs(obs: DataFrame, limit: float = 30) -> DataFrame:
    """Each station's highest plausible reading of every UTC date, in tenths."""
    far = implausible_values(obs, limit).select(*[F.col(c).alias(f"_{c}") for c in (*GROUP, "tenths")])
    readings = obs.select("STATION", F.to_date("DATE").alias("date"), month_key("DATE").alias("month"), packed_tenths("TMP").alias("tenths"))
    listed = (F.col("STATION").eqNullSafe(F.col("_STATION")) & (F.col("month") == F.col("_month"))
              & (F.col("tenths") == F.col("_tenths")))
    highs = readings.join(far, listed, "left_anti").groupBy("STATION", "date", "month").agg(F.max("tenths").alias("high"))
    return highs.where(F.col("date").isNotNull() & F.col("high").isNotNull())


def warm_spells(obs: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Runs of at least ``least_days`` warm days on consecutive dates.

    A day is warm if its high is above the station's limit for the calendar
    month: the lowest high that at least nine days in ten don't exceed.  What is
    compared are days, so a station brings one row a day, however much it reports.
    """
    month = Window.partitionBy(*GROUP)
    usual = 100 * F.count(F.lit(1)).over(month.orderBy("high")) >= USUAL_PERCENT * F.count(F.lit(1)).over(month)
    warm = (daily_highs(obs).withColumn("_usual", usual)
            .withColumn("limit", F.min(F.when(F.col("_usual"), F.col("high"))).over(month))
            .where(F.col("high") > F.col("limit")))
    # Dates in a row keep their distance from their place among the warm days.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("STATION").orderBy("date")))
    return (warm.withColumn("_run", run).groupBy("STATION", "_run")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
                 (F.max("high") / 10).alias("max_tmp"), (F.sum(F.col("high") - F.col("limit")) / (F.count(F.lit(1)) * 10)).alias("mean_excess"))
            .where(F.col("n_days") >= least_days).drop("_run"))

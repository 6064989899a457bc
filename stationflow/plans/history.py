"""The history of every station's name and position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["NAME", "LATITUDE", "LONGITUDE"]


def _stretches(rows: DataFrame, *slices: Column) -> DataFrame:
    """Rows that follow each other with the same place, as one; an unknown value is the one before it.

    With ``slices``, each slice of a station is looked at by itself.
    """
    time = Window.partitionBy("STATION", *slices).orderBy("DATE")
    known = rows.select("STATION", "DATE", "n_reports", *[F.last(c, ignorenulls=True).over(time).alias(c) for c in PLACE],
                        *[s.alias(f"_slice{i}") for i, s in enumerate(slices)])
    keys = ["STATION", *[f"_slice{i}" for i in range(len(slices))]]
    time = Window.partitionBy(*keys).orderBy("DATE")
    place = F.struct(*PLACE)
    changed = (~place.eqNullSafe(F.lag(place).over(time))).cast("int")
    numbered = known.withColumn("_changed", changed).withColumn("_stretch", F.sum("_changed").over(time))
    return (numbered.groupBy(*keys, "_stretch", *PLACE).agg(F.min("DATE").alias("DATE"), F.sum("n_reports").alias("n_reports"))
            .select("STATION", "DATE", *PLACE, "n_reports"))


def station_history(obs: DataFrame) -> DataFrame:
    """One row per station and stretch of time with the same name and position.

    Of several reports at one instant the greatest value of each column counts;
    where none is known, the one before stays.  Every month is reduced to its
    own stretches first, so that a busy station is spread over many tasks; the
    few rows left are then joined across the months.
    """
    instants = obs.where(F.col("DATE").isNotNull()).groupBy("STATION", "DATE").agg(
        F.max("NAME").alias("NAME"), *[F.max(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in PLACE[1:]],
        F.count(F.lit(1)).alias("n_reports"))
    stretches = _stretches(_stretches(instants, F.trunc("DATE", "month")))
    valid_to = F.lead("DATE").over(Window.partitionBy("STATION").orderBy("DATE"))
    return stretches.select("STATION", F.col("DATE").alias("valid_from"), valid_to.alias("valid_to"), *PLACE, "n_reports")

"""Approximate aggregates for the station map and robust monthly statistics.

Both are mergeable sketches, so they aggregate map-side like the exact
rollups and the shuffle carries one sketch per group and task:

* distinct stations per year with HyperLogLog++ (``approx_count_distinct``);
* the monthly median with a Greenwald-Khanna quantile summary
  (``percentile_approx``), taken on integer tenths so the answer is one of
  the group's own readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.plans.rollups import TENTHS, grain_keys, ordered, rollup, with_temperature_tenths

# Relative standard deviation of the distinct-count sketch: a 1% standard
# error keeps estimates well inside a 5% bound.
STATION_COUNT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / accuracy, here 0.01% of n.
MEDIAN_ACCURACY = 10_000


def approx_station_count_by_year(obs: DataFrame, rsd: float = STATION_COUNT_RSD) -> DataFrame:
    """Estimated number of distinct stations with a usable temperature per non-NULL year."""
    readings = with_temperature_tenths(obs)
    usable = F.col(TENTHS).isNotNull()
    out = rollup(readings, grain_keys("year"),
                 {"stations": F.approx_count_distinct(F.when(usable, F.col("STATION")), rsd)}, F.col(TENTHS))
    return ordered(out.where(F.col("year").isNotNull()), ["year"])


def approx_median_tmp_by_month(obs: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median temperature per (year, month) with non-NULL keys."""
    readings = with_temperature_tenths(obs)
    out = rollup(readings, grain_keys("month"),
                 {"_median_tenths": F.percentile_approx(TENTHS, 0.5, accuracy)}, F.col(TENTHS))
    out = out.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return ordered(out.select("year", "month", (F.col("_median_tenths") / 10).alias("median_tmp")),
                   ["year", "month"])

"""Station-month temperatures kept current as archive files land.

A file can land again in a corrected version, whose readings then replace all
of those before.  A lowest or highest value cannot be taken out of a table
again, so the readings of every file version are kept as a few rows: count,
sum and extremes per station and month.  A landing adds the rows of the
versions that are new, and the published years it touches are put together
again from the rows of the current versions.  Neither looks at the lines of
other files.

Below the job's folder lie

* ``months/year=Y/run=N``: the rows of the versions that run N took;
* ``table/year=Y``: the published table;
* ``versions/run=N``: the versions taken, written last.

A run that broke off is not in ``versions``, so the next one has its number,
takes the same versions and writes over what it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.plans.rollups import TENTHS, grain_keys, with_temperature_tenths
from stationflow.session import use_utc
from stationflow.sources.archive import classify_lines, readings_of
from stationflow.sources.fs import exists

VERSION = ["path", "landed_at"]
GROUP = ["STATION", "year", "month"]
_VERSIONS_SCHEMA = "path string, landed_at timestamp, run int"
_MONTHS_SCHEMA = ("path string, landed_at timestamp, STATION string, month int, n_readings bigint, "
                  "sum_tenths double, min_tenths double, max_tenths double, year int, run int")
_TABLE_SCHEMA = "STATION string, month int, n_readings bigint, mean_tmp double, min_tmp double, max_tmp double, year int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before its first write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write the partitions that the rows belong to; others stay.  Files get an even size, whatever a year's share."""
    (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("path").agg(F.max("landed_at").alias("landed_at"))


def months_of_versions(lines: DataFrame) -> DataFrame:
    """Count, sum and extremes of the usable temperatures of each file version, station and month."""
    readings = readings_of(classify_lines(lines), keep=VERSION)
    t = F.col(TENTHS)
    grouped = (with_temperature_tenths(readings)
               .groupBy(*VERSION, "STATION", *[key.alias(name) for name, key in grain_keys("month")])
               .agg(F.count(t).alias("n_readings"), F.sum(t).alias("sum_tenths"),
                    F.min(t).alias("min_tenths"), F.max(t).alias("max_tenths")))
    return grouped.where(F.col("n_readings") > 0)


def refresh_station_months(lines: DataFrame, folder: str, until: dt.datetime | None = None) -> bool:
    """Take the file versions that landed since the last run; False if there were none.

    ``lines`` are all lines of the landing folder.  With ``until``, versions
    that landed later are left for a later run.  A version older than one
    already taken for its path is noted but changes nothing.
    """
    spark = use_utc(lines.sparkSession)
    taken = _read(spark, f"{folder}/versions", _VERSIONS_SCHEMA)
    landed = lines.select(*VERSION).distinct()
    if until is not None:
        landed = landed.where(F.col("landed_at") <= F.lit(until))
    # Read from the files once: everything below works with this list, one row per file version.
    new = landed.join(taken, VERSION, "left_anti").persist()
    try:
        earliest = new.agg(F.min("landed_at")).first()[0]
        if earliest is None:
            return False
        run = (taken.agg(F.max("run")).first()[0] or 0) + 1
        current = _latest(taken.select(*VERSION).unionByName(new))
        fresh = current.join(new, VERSION, "left_semi")
        # The earliest landing is a plain value, so the scan can skip what landed before.
        recent = lines.where(F.col("landed_at") >= F.lit(earliest)).join(fresh, VERSION, "left_semi")
        _replace(months_of_versions(recent).withColumn("run", F.lit(run)), f"{folder}/months", "year", "run")
        _publish(spark, folder, current, fresh)
        _replace(new.withColumn("run", F.lit(run)), f"{folder}/versions", "run")
        return True
    finally:
        new.unpersist()


def _publish(spark: SparkSession, folder: str, current: DataFrame, fresh: DataFrame) -> None:
    """Put the years together again that any version of the fresh paths has readings in.

    A group whose readings are all withdrawn stays as a row with no readings,
    which readers leave out, so that its year is written over too.
    """
    months = _read(spark, f"{folder}/months", _MONTHS_SCHEMA)
    years = [row.year for row in months.join(fresh.select("path"), "path", "left_semi").select("year").distinct().collect()]
    if not years:
        return
    rows = months.where(F.col("year").isin(years)).join(current.withColumn("_current", F.lit(True)), VERSION, "left")
    counts = lambda name: F.when(F.col("_current"), F.col(name))
    table = rows.groupBy(*GROUP).agg(
        F.coalesce(F.sum(counts("n_readings")), F.lit(0)).alias("n_readings"),
        (F.sum(counts("sum_tenths")) / (F.sum(counts("n_readings")) * 10)).alias("mean_tmp"),
        (F.min(counts("min_tenths")) / 10).alias("min_tmp"),
        (F.max(counts("max_tenths")) / 10).alias("max_tmp"))
    _replace(table, f"{folder}/table", "year")


def station_months(spark: SparkSession, folder: str) -> DataFrame:
    """The published table: readings, mean, lowest and highest temperature per station, year and month."""
    return (_read(spark, f"{folder}/table", _TABLE_SCHEMA).where(F.col("n_readings") > 0)
            .select(*GROUP, "n_readings", "mean_tmp", "min_tmp", "max_tmp"))

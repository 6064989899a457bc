"""Cleaning rules of the batch and speed layers.

The batch job keeps a reading only if its temperature is present, and the
dew-point and elevation rollups additionally need those fields present.
Presence is the only test the filters make; decoding is a separate step that
drops (instead of failing on) present values that are malformed, and
``bad_measures`` sets those rows aside so that none is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import month_key, season_of
from stationflow.functions.measures import (
    malformed_decimal,
    malformed_packed,
    packed_tenths,
    present_filter,
)
from stationflow.schemas import CORE_COLUMNS


def core_columns(df: DataFrame) -> DataFrame:
    """The sixteen core reading columns, in file order; trailing ones dropped."""
    return df.select(*CORE_COLUMNS)


def valid_temperature(df: DataFrame) -> DataFrame:
    """Rows whose TMP is present (not NULL, no ``+9999``); nothing else is tested."""
    return df.where(present_filter("TMP"))


def valid_elevation(df: DataFrame) -> DataFrame:
    """Rows whose ELEVATION is present; its text is not otherwise checked."""
    return df.where(present_filter("ELEVATION"))


def valid_dew(df: DataFrame) -> DataFrame:
    """Rows whose DEW is present; TMP is not tested."""
    return df.where(present_filter("DEW"))


def decode_temperature(df: DataFrame) -> DataFrame:
    """Rows with a usable TMP, plus ``temperature`` in degrees Celsius."""
    t = packed_tenths("TMP")
    return df.where(t.isNotNull()).withColumn("temperature", t / 10)


def decode_dew(df: DataFrame) -> DataFrame:
    """Rows with a usable DEW, plus ``dew_point`` in degrees Celsius; TMP is not tested."""
    d = packed_tenths("DEW")
    return df.where(d.isNotNull()).withColumn("dew_point", d / 10)


def season_of_reading(df: DataFrame) -> DataFrame:
    """Add the calendar-quarter ``season`` of each reading's UTC month."""
    return df.withColumn("season", season_of(month_key("DATE")))


def bad_measures(df: DataFrame) -> DataFrame:
    """Rows with at least one present but malformed TMP, DEW or ELEVATION, flagged per measure."""
    flagged = df.select(
        "*",
        malformed_packed("TMP").alias("bad_tmp"),
        malformed_packed("DEW").alias("bad_dew"),
        malformed_decimal("ELEVATION").alias("bad_elevation"),
    )
    return flagged.where(F.col("bad_tmp") | F.col("bad_dew") | F.col("bad_elevation"))


def quarantine_bad_measures(df: DataFrame, path: str) -> DataFrame:
    """Write the malformed-measure rows to their own Parquet location and read them back."""
    spark = df.sparkSession
    rows = bad_measures(df)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

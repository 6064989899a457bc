"""Audits of a batch run: counts per cleaning rule, repeated reports, station lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from stationflow.functions.calendar import year_key
from stationflow.functions.measures import is_present, malformed_decimal, malformed_packed, packed_tenths
from stationflow.schemas import OBSERVATION_SCHEMA


def row_counts(obs: DataFrame) -> DataFrame:
    """One row of counts before and after each cleaning rule, in a single pass.

    ``station_years`` counts distinct (station, UTC year) pairs among readings
    with a usable temperature and a present elevation; a NULL year counts as
    one value.
    """
    tmp_valid = packed_tenths("TMP").isNotNull()
    tmp_elev_valid = tmp_valid & is_present("ELEVATION")
    return obs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_present("TMP")).alias("tmp_present"),
        F.count_if(malformed_packed("TMP")).alias("tmp_malformed"),
        F.count_if(tmp_valid).alias("tmp_valid"),
        F.count_if(is_present("DEW")).alias("dew_present"),
        F.count_if(malformed_packed("DEW")).alias("dew_malformed"),
        F.count_if(tmp_elev_valid).alias("tmp_elevation_valid"),
        F.count_if(tmp_elev_valid & malformed_decimal("ELEVATION")).alias("elevation_malformed"),
        F.count_distinct(F.when(tmp_elev_valid, F.struct(F.col("STATION"), year_key("DATE").alias("year"))))
        .alias("station_years"),
    )


def row_digest(fields: list[StructField]) -> Column:
    """SHA-256 of the values of some columns, the same only if all of them are, NULL equal to NULL.

    Each value is preceded by its length, so that no two rows give one text.
    """
    def written(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            value = value + F.lit(0.0)  # -0.0 equals 0.0 but is written differently
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[written(field) for field in fields]), 256))


def repeated_readings(obs: DataFrame) -> DataFrame:
    """Station instants reported more than once, with how many distinct rows they hold.

    Two aggregations, each combining map-side before its shuffle: exact
    copies (all columns, NULL equal to NULL) collapse to one row with a
    count, then the distinct rows are counted per station instant.  A huge
    group of copies is thus reduced before it moves, and a station instant
    with many distinct rows arrives as one partial row per task.  Rows are
    told apart by a digest, so their 28 columns are never shuffled.
    """
    others = [f for f in OBSERVATION_SCHEMA.fields if f.name not in ("STATION", "DATE")]
    dated = obs.where(F.col("DATE").isNotNull()).select("STATION", "DATE", row_digest(others).alias("_row"))
    copies = dated.groupBy("STATION", "DATE", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_instant = copies.groupBy("STATION", "DATE").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return per_instant.where(F.col("n_rows") >= 2)


def distinct_stations(obs: DataFrame) -> DataFrame:
    """Every distinct STATION value, compared exactly, before any cleaning."""
    return obs.select("STATION").distinct()

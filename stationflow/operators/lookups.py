"""Lookups that feed the replay: one station at one instant, hourly snapshots, day slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import CORE_COLUMNS, FEED_COLUMNS


def _utc(value: dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def station_at(obs: DataFrame, station: str, instant: dt.datetime) -> DataFrame:
    """All reports of one station at one exact instant; repeats kept, nothing cleaned.

    Both predicates are plain comparisons, so they reach the Parquet scan as
    pushed filters and skip row groups by their statistics.
    """
    return (obs.where((F.col("STATION") == F.lit(station)) & (F.col("DATE") == F.lit(_utc(instant))))
            .select(*CORE_COLUMNS))


def _first_by_nulls_last(columns: list[str]) -> Column:
    """A struct whose minimum picks the row that sorts first on ``columns``, NULLs last."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def hourly_snapshot(obs: DataFrame, start: dt.datetime | dt.date, days: int = 365) -> DataFrame:
    """One uncleaned report per station and exact hour in ``[start, start + days]``.

    Candidates are reports exactly on the hour; among the reports of one
    station and hour the first in order of the remaining core columns
    (ascending, NULLs last) is kept.  That choice is an aggregation on
    (STATION, DATE), so it combines map-side before the shuffle.
    """
    lo = _utc(start)
    hi = lo + dt.timedelta(days=days)
    rest = [c for c in CORE_COLUMNS if c not in ("STATION", "DATE")]
    candidates = obs.where(
        F.col("STATION").isNotNull()
        & (F.col("DATE") >= F.lit(lo)) & (F.col("DATE") <= F.lit(hi))
        & (F.col("DATE") == F.date_trunc("hour", F.col("DATE")))
    )
    chosen = candidates.groupBy("STATION", "DATE").agg(F.min(_first_by_nulls_last(rest)).alias("_first"))
    return chosen.select("STATION", "DATE", *[F.col(f"_first.{c}").alias(c) for c in rest])


def day_slice(obs: DataFrame, stations: DataFrame | Iterable[str] | None, as_of: dt.date,
              lag_days: int = 3) -> DataFrame:
    """The seven feed columns of the listed stations on the UTC day ``as_of - lag_days``.

    ``stations`` is a list of ids or a one-column DataFrame of them; a
    DataFrame is applied as a semi-join, which the adaptive planner
    broadcasts when the list turns out small and shuffles otherwise.  None
    takes all stations.
    """
    day = as_of - dt.timedelta(days=lag_days)
    lo = _utc(day)
    hi = lo + dt.timedelta(days=1)
    in_day = obs.where((F.col("DATE") >= F.lit(lo)) & (F.col("DATE") < F.lit(hi)))
    if stations is None:
        picked = in_day
    elif isinstance(stations, DataFrame):
        picked = in_day.join(stations.select("STATION").distinct(), "STATION", "left_semi")
    else:
        picked = in_day.where(F.col("STATION").isin(list(stations)))
    return picked.select(*FEED_COLUMNS)


def union_feed_chunks(*chunks: DataFrame) -> DataFrame:
    """Concatenate extracts of several station groups, keeping duplicates."""
    out = chunks[0]
    for chunk in chunks[1:]:
        out = out.unionByName(chunk)
    return out


def order_by_event_time(feed: DataFrame) -> DataFrame:
    """Interleave all stations' readings by event time (ties by the other feed fields)."""
    rest = [c for c in FEED_COLUMNS if c != "DATE"]
    return feed.orderBy(F.col("DATE").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])

"""Calendar keys of a reading's instant, in the session's (UTC) zone.

Seasons are calendar quarters, the same in both hemispheres: months 1-3 are
Winter, 7-9 Summer, 10-12 Autumn and everything else (months 4-6, or a NULL
instant) Spring.  Seasons sort by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by calendar quarter.
WINTER_MONTHS = (1, 2, 3)
SUMMER_MONTHS = (7, 8, 9)
AUTUMN_MONTHS = (10, 11, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_key(ts: Column | str) -> Column:
    return F.year(_col(ts))


def month_key(ts: Column | str) -> Column:
    return F.month(_col(ts))


def day_key(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def season_of(month: Column) -> Column:
    """Season name of a month number; NULL months fall into Spring."""
    return (F.when(month.isin(*WINTER_MONTHS), "Winter")
            .when(month.isin(*SUMMER_MONTHS), "Summer")
            .when(month.isin(*AUTUMN_MONTHS), "Autumn")
            .otherwise("Spring"))

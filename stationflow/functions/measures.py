"""Presence tests and decoders for packed measures and elevation text.

A packed measure such as ``TMP`` or ``DEW`` is text like ``-0050,1``: a signed
number of tenths of a degree, a comma, then a quality flag that is ignored.

* present: not NULL and not containing the missing-value marker ``+9999``
  anywhere (so ``-9999,9`` and ``9999,9`` are present);
* well-formed: the text before the first comma (all of it if there is none),
  trimmed of white space, is an optional sign followed by ASCII digits only.

Decoded values are kept as whole tenths in doubles, which hold any number of
digits.  Sums of whole numbers are exact up to 2**53, so means do not depend on
how rows fall into partitions; a degree value is
``tenths / 10`` and a mean is ``sum(tenths) / (count * 10)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "+9999"

_PACKED_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL_NUMBER = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_filter(c: Column | str) -> Column:
    """Presence as a filter predicate; its ``IsNotNull`` part reaches the Parquet scan."""
    c = _col(c)
    return c.isNotNull() & ~c.contains(MISSING_MARKER)


def is_present(c: Column | str) -> Column:
    """NULL-safe presence test as a value: not NULL and without the ``+9999`` marker."""
    return F.coalesce(present_filter(c), F.lit(False))


def _packed_digits(c: Column) -> Column:
    return F.regexp_extract(F.substring_index(c, ",", 1), _PACKED_NUMBER, 1)


def packed_tenths(c: Column | str) -> Column:
    """Whole tenths of a present, well-formed packed measure; NULL otherwise."""
    c = _col(c)
    digits = _packed_digits(c)
    return F.when(is_present(c) & (digits != ""), digits.cast("double") + F.lit(0.0))


def malformed_packed(c: Column | str) -> Column:
    """True for a present packed measure that does not decode."""
    c = _col(c)
    return is_present(c) & packed_tenths(c).isNull()


# Elevations are summed as exact decimals so that means do not depend on the
# order in which partial sums meet; 20 integer and 18 fraction digits.  Groups
# with a number beyond that are summed as doubles instead.
ELEVATION_DECIMAL = "decimal(38,18)"


def decimal_value(c: Column | str) -> Column:
    """A present elevation text read as an exact decimal number, or NULL if it does not read."""
    c = _col(c)
    digits = F.regexp_extract(c, _DECIMAL_NUMBER, 1)
    return F.when(is_present(c) & (digits != ""), digits.try_cast(ELEVATION_DECIMAL))


def number_value(c: Column | str) -> Column:
    """A present elevation text read as a double, whatever its size, or NULL if it does not read."""
    c = _col(c)
    digits = F.regexp_extract(c, _DECIMAL_NUMBER, 1)
    return F.when(is_present(c) & (digits != ""), digits.try_cast("double"))


def malformed_decimal(c: Column | str) -> Column:
    """True for a present elevation text that is not a decimal number."""
    c = _col(c)
    return is_present(c) & number_value(c).isNull()

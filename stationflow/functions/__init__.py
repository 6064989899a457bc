"""Column expressions shared by batch and streaming jobs (all JVM-side)."""

from stationflow.functions.calendar import day_key, month_key, season_of, year_key
from stationflow.functions.measures import (
    decimal_value,
    number_value,
    is_present,
    malformed_decimal,
    malformed_packed,
    packed_tenths,
)

__all__ = [
    "day_key", "month_key", "season_of", "year_key",
    
    "decimal_value", "number_value", "is_present", "malformed_decimal", "malformed_packed", "packed_tenths",
]

"""Weather-station analytics on Spark.

Cleans packed NOAA-style station readings, rolls them up by day, month,
season, year, station and place, keeps hourly statistics current from a
message stream, and serves labelled report queries over the results.
"""

__version__ = "0.1.0"

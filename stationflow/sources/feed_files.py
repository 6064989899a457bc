"""The seven-column feed extract as CSV: written with a header, read back with a fixed schema.

Every field comes back as it was: blanks at either end, quotes, commas, line
breaks and fractions of a second stay, a NULL is written as an empty field and
an empty text as ``""``.  Times are written as ``YYYY-MM-DD HH:MM:SS`` in UTC,
with a fraction where there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import FEED_COLUMNS, FEED_SCHEMA

FEED_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
}

# On reading, an unquoted empty field is NULL and a quoted one (``""``) is the
# empty text; a marker that never occurs in data keeps the two apart.
# A field may hold line breaks, of which only ``\n`` outside quotes ends a row.
_READ_OPTIONS = dict(FEED_CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true", lineSep="\n")


def write_feed(df: DataFrame, path: str) -> None:
    """Replace the extract at ``path`` with the seven feed columns of ``df``."""
    rows = df.select(*FEED_COLUMNS).withColumn("DATE", F.col("DATE").cast("string"))
    rows.write.mode("overwrite").options(**FEED_CSV_OPTIONS).csv(path)


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract with the fixed seven-column schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).options(**_READ_OPTIONS).csv(path)

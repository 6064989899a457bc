"""Column lists and schemas of the readings, messages and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen core columns of an archive reading, in file order.
CORE_COLUMNS = [
    "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
    "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP",
    "DEW", "SLP",
]

# The twelve optional trailing columns of an archive file.
TRAILING_COLUMNS = [
    "GA1", "GA2", "GA3", "GA4", "GF1", "MA1", "MW1", "MW2", "MW3", "OC1", "REM", "EQD",
]

_CORE_TYPES = {
    "DATE": TimestampType(),
    "SOURCE": IntegerType(),
    "LATITUDE": DoubleType(),
    "LONGITUDE": DoubleType(),
}

CORE_SCHEMA = StructType(
    [StructField(c, _CORE_TYPES.get(c, StringType()), True) for c in CORE_COLUMNS]
)

OBSERVATION_SCHEMA = StructType(
    CORE_SCHEMA.fields + [StructField(c, StringType(), True) for c in TRAILING_COLUMNS]
)

# The seven fields of a feed reading (CSV extract and raw-topic JSON).
FEED_COLUMNS = [
    "STATION", "DATE", "SOURCE", "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "TMP",
]

FEED_SCHEMA = StructType(
    [StructField(c, _CORE_TYPES.get(c, StringType()), True) for c in FEED_COLUMNS]
)

# One raw line of a landed archive CSV file.
ARCHIVE_LINE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("landed_at", TimestampType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
])

# A message record as a topic source delivers it.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# The stored hourly table.
HOURLY_TABLE_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("reported_hour", TimestampType(), False),
    StructField("mean_tmp", FloatType(), False),
    StructField("min_tmp", FloatType(), False),
    StructField("max_tmp", FloatType(), False),
])

RAW_TOPIC = "raw_probes_results"
RAW_TOPIC_PARTITIONS = 6
HOURLY_TOPIC = "agg_probes_results"

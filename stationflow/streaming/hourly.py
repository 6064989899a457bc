"""The hourly statistics stream: raw readings in, one aggregate per UTC hour out.

Readings from the raw topic are decoded and cleaned exactly as in batch, then
aggregated in tumbling one-hour windows across all stations.  The state per
window is an exact integer sum and count of temperature tenths plus the
extremes, so the emitted mean is the same however the records fall into
micro-batches or across restarts.

In ``complete`` mode (the default) every trigger re-emits every window: the
30-minute watermark is declared but closes nothing, so late readings always
count and state is never evicted (it holds one row per hour, 24 a day).  In
``update`` mode the watermark bounds the state and readings for windows that
have already closed are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.measures import packed_tenths
from stationflow.session import shuffle_partitions_at_most
from stationflow.streaming.messages import decode_hourly, decode_readings, encode_hourly
from stationflow.streaming.topics import read_messages, write_messages

WINDOW = "60 minutes"
LATENESS = "30 minutes"
TRIGGER_INTERVAL = "5 seconds"
#: The window state has 24 rows a day, while opening and committing a part of it costs the same for every
#: micro-batch however little it holds; so it is kept in few parts.
STATE_PARTITIONS = 8


def with_lateness(readings: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Declare the event-time watermark on DATE."""
    return readings.withWatermark("DATE", delay)


def hourly_stats(readings: DataFrame, width: str = WINDOW) -> DataFrame:
    """Tumbling ``[start, end)`` windows on DATE with mean, max and min temperature.

    Expects ``tmp_tenths``, NULL for readings without a usable temperature:
    those count in no measure, and a window without any usable reading is
    dropped after the aggregation.  Readings without an instant belong to no
    window.
    """
    stats = (readings.groupBy(F.window("DATE", width).alias("datetime"))
             .agg((F.sum("tmp_tenths") / (F.count("tmp_tenths") * 10)).alias("mean_tmp"),
                  (F.max("tmp_tenths") / 10).alias("max_tmp"),
                  (F.min("tmp_tenths") / 10).alias("min_tmp"),
                  F.count("tmp_tenths").alias("_readings")))
    return (stats.where(F.col("datetime").isNotNull() & (F.col("_readings") > 0))
            .drop("_readings"))


def hourly_stats_of_records(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Raw-topic records to hourly windows (decode, watermark, aggregate).

    Messages are decoded once; unusable temperatures become NULL tenths
    rather than being filtered out before the aggregation, which would make
    Spark parse every message twice.
    """
    decoded = decode_readings(records, keep=())
    readings = decoded.select("DATE", packed_tenths("TMP").alias("tmp_tenths"))
    return hourly_stats(with_lateness(readings, lateness))


def start_hourly_stream(spark: SparkSession, source, sink, checkpoint: str,
                        output_mode: str = "complete", available_now: bool = False,
                        trigger_interval: str = TRIGGER_INTERVAL,
                        lateness: str = LATENESS) -> StreamingQuery:
    """Run the speed-layer job from a raw topic to an aggregate topic.

    ``source`` and ``sink`` are topics (Kafka or Parquet record folders).
    Offsets and window state live in ``checkpoint``; a restarted query
    resumes from it.  Malformed messages decode to NULL and add to no window.
    """
    stats = hourly_stats_of_records(read_messages(spark, source), lateness)
    with shuffle_partitions_at_most(spark, STATE_PARTITIONS):
        return write_messages(encode_hourly(stats), sink, checkpoint, output_mode=output_mode,
                              available_now=available_now, trigger_interval=trigger_interval)


def last_emissions(records: DataFrame) -> DataFrame:
    """The latest emitted version of every window on an aggregate topic.

    Versions of one window share a key and thus a topic partition, so the
    greatest offset is the latest; the choice is a per-window aggregation.
    """
    decoded = decode_hourly(records).where(F.col("reported_hour").isNotNull())
    latest = decoded.groupBy("reported_hour").agg(
        F.max(F.struct("partition", "offset", "window_end", "mean_tmp", "max_tmp", "min_tmp")).alias("v"))
    return latest.select(
        F.col("reported_hour").alias("window_start"),
        F.col("v.window_end").alias("window_end"),
        F.col("v.mean_tmp").alias("mean_tmp"),
        F.col("v.max_tmp").alias("max_tmp"),
        F.col("v.min_tmp").alias("min_tmp"),
    )

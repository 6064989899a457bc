"""Lateness audit of the raw topic: readings that arrive behind a watermark on event time.

Readings are taken in arrival order (record timestamp, then partition, then
offset).  A reading's watermark is the greatest event time among all
readings strictly before it, minus the allowance; a reading is late when its
event time is earlier than its watermark.

The running maximum is computed without moving all readings into one task:
the readings are range-partitioned on their arrival order (timestamp,
partition, offset, unique per record), so every bucket is a contiguous,
equally sized slice of the order even when arrivals come in bursts.  Each
bucket's maximum is a plain aggregation, a prefix maximum runs over the
bucket table (one row per bucket), and within a bucket a window gives the
running maximum of the earlier readings in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root
from stationflow.streaming.messages import clean_readings, decode_readings

ALLOWANCE = "30 minutes"
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def late_readings(records: DataFrame, allowance: str = ALLOWANCE, buckets: int | None = None) -> DataFrame:
    """Readings whose event time is behind the watermark at their arrival.

    ``buckets`` defaults to the session's shuffle partition count.
    """
    keep = ("partition", "offset", "timestamp")
    readings = clean_readings(decode_readings(records, keep), keep)
    spark = records.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    readings = (readings.where(F.col("DATE").isNotNull())
                .select("partition", "offset", "timestamp", "STATION", "DATE")
                .repartitionByRange(n, *ARRIVAL_ORDER)
                .withColumn("_bucket", F.spark_partition_id()))
    # Both the bucket maxima and the in-bucket running maxima read these rows;
    # checkpointing them (to the shared checkpoint folder) fixes the bucket of
    # every reading and parses each message once instead of once per branch.
    checkpoint_root(spark)
    readings = readings.checkpoint(eager=True)
    per_bucket = readings.groupBy("_bucket").agg(F.max("DATE").alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(before).alias("_prior_max"))
    order = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(
        Window.unboundedPreceding, -1)
    with_inside = readings.withColumn("_inside_max", F.max("DATE").over(order))
    # One row per bucket, so the size is bounded by the bucket count.
    joined = with_inside.join(F.broadcast(prefix), "_bucket")
    high = F.greatest(F.col("_prior_max"), F.col("_inside_max"))
    watermark = high - F.expr(f"INTERVAL {allowance}")
    return (joined.withColumn("watermark", watermark)
            .where(F.col("watermark").isNotNull() & (F.col("DATE") < F.col("watermark")))
            .select("partition", "offset", "STATION", "DATE", "timestamp", "watermark"))

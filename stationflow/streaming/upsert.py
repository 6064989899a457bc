"""Merging hourly aggregate messages into the stored hourly table.

The table has one row per ``reported_hour`` with an ``id``, the three
measures as float, and the (partition, offset) of the message that last set
them.  Each micro-batch is merged in one step:

* candidates are decoded messages with an hour and all three measures
  (the table allows no NULL); per hour the greatest (partition, offset) wins;
* a winner replaces the measures of a stored hour only if it is newer than
  the version stored, so replaying messages that were already merged, or a
  batch after a restart, changes nothing;
* new hours get ids after the current greatest id; stored rows keep theirs.

The table is Parquet partitioned by month of ``reported_hour``; a merge
rewrites only the months the batch touches.  The merged months are first
staged (the table cannot be overwritten while it is read) and then swapped
in with a dynamic partition overwrite.  Readers may briefly see a month
being replaced; the merge itself is repeatable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from stationflow.schemas import HOURLY_TABLE_SCHEMA
from stationflow.sources.fs import children, delete, exists
from stationflow.streaming.messages import decode_hourly

TABLE_SCHEMA = StructType(
    HOURLY_TABLE_SCHEMA.fields + [
        StructField("src_partition", IntegerType(), True),
        StructField("src_offset", LongType(), True),
        StructField("month", StringType(), True),
    ]
)

_MEASURES = ["mean_tmp", "min_tmp", "max_tmp"]


def _month_of(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def _write_months(df: DataFrame, path: str) -> None:
    (df.select(*[f.name for f in TABLE_SCHEMA.fields])
     .repartition("month")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("month")
     .parquet(path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, including the version columns."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def hourly_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as served: reported_hour and the three measures (plus id)."""
    return read_table(spark, path).select(*[f.name for f in HOURLY_TABLE_SCHEMA.fields])


def create_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the table if absent, optionally seeded with stored rows (id, hour, measures)."""
    try:
        read_table(spark, path).limit(1).count()
        return
    except AnalysisException:
        pass
    rows = initial if initial is not None else spark.createDataFrame([], HOURLY_TABLE_SCHEMA)
    rows = latest_per_hour(rows)
    seeded = rows.select(
        F.col("id").cast("bigint"), "reported_hour",
        *[F.col(m).cast("float").alias(m) for m in _MEASURES],
        F.lit(None).cast("int").alias("src_partition"),
        F.lit(None).cast("bigint").alias("src_offset"),
        _month_of(F.col("reported_hour")).alias("month"),
    ).where(F.col("reported_hour").isNotNull())
    _write_months(seeded, path)


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """One stored row per hour: where an hour appears twice, the later insert (greater id) wins."""
    best = rows.groupBy("reported_hour").agg(F.max(F.struct("id", *_MEASURES)).alias("r"))
    return best.select(F.col("r.id").alias("id"), "reported_hour", *[F.col(f"r.{m}").alias(m) for m in _MEASURES])


def winners(messages: DataFrame) -> DataFrame:
    """Per hour, the newest complete version among aggregate messages."""
    decoded = decode_hourly(messages).where(
        F.col("reported_hour").isNotNull() & F.col("mean_tmp").isNotNull()
        & F.col("max_tmp").isNotNull() & F.col("min_tmp").isNotNull())
    best = decoded.groupBy("reported_hour").agg(
        F.max(F.struct("partition", "offset", *_MEASURES)).alias("w"))
    return best.select(
        "reported_hour",
        F.col("w.partition").alias("w_partition"), F.col("w.offset").alias("w_offset"),
        *[F.col(f"w.{m}").cast("float").alias(f"w_{m}") for m in _MEASURES],
    )


def _apply_staged(spark: SparkSession, staging: str, path: str) -> None:
    _write_months(spark.read.schema(TABLE_SCHEMA).parquet(staging), path)
    delete(spark, staging)


def merge_batch(messages: DataFrame, batch_id: int, path: str) -> None:
    """Merge one batch of aggregate-topic records into the table at ``path``.

    The merged rows of the touched months are first written completely to a
    staging folder of this batch, and only then swapped into the table.  A
    committed staging folder that an interrupted merge has left, of whatever
    batch, is applied first, so a failure while months are being replaced
    cannot lose stored hours.  The batch is then merged as usual: the stored
    versions make a repeat harmless.
    """
    spark = messages.sparkSession
    staging = f"{path}/_staging/{batch_id:020d}"
    for left in sorted(children(spark, f"{path}/_staging")):
        if exists(spark, f"{left}/_SUCCESS"):
            _apply_staged(spark, left, path)
    new = winners(messages).withColumn("month", _month_of(F.col("reported_hour")))
    new = new.persist()
    try:
        if new.limit(1).count() == 0:
            return
        table = read_table(spark, path)
        months = new.select("month").distinct()
        current = table.join(months, "month", "left_semi")
        max_id = table.agg(F.max("id")).first()[0] or 0
        joined = current.join(new, ["reported_hour", "month"], "full_outer")
        newer = F.col("w_offset").isNotNull() & (
            F.col("src_offset").isNull()
            | (F.struct("w_partition", "w_offset") > F.struct("src_partition", "src_offset")))
        values = [
            "reported_hour",
            *[F.when(newer, F.col(f"w_{m}")).otherwise(F.col(m)).alias(m) for m in _MEASURES],
            F.when(newer, F.col("w_partition")).otherwise(F.col("src_partition")).alias("src_partition"),
            F.when(newer, F.col("w_offset")).otherwise(F.col("src_offset")).alias("src_offset"),
            "month",
        ]
        kept = joined.where(F.col("id").isNotNull()).select("id", *values)
        # New hours are numbered in time order after the greatest id; a batch
        # adds at most one row per hour it covers, so this ordering is small.
        added = joined.where(F.col("id").isNull()).select(
            (F.lit(max_id) + F.row_number().over(Window.orderBy("reported_hour"))).cast("bigint").alias("id"),
            *values)
        merged = kept.unionByName(added)
        merged.write.mode("overwrite").parquet(staging)
        _apply_staged(spark, staging, path)
    finally:
        new.unpersist()


def start_hourly_upsert(spark: SparkSession, source, table_path: str, checkpoint: str,
                        available_now: bool = False, trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Consume the aggregate topic and merge each micro-batch into the table.

    The checkpoint keeps the consumer's progress; the version columns make a
    replayed batch harmless, so a restart neither loses nor double-applies a
    message.
    """
    create_table(spark, table_path)
    writer = (source.read_stream(spark).writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()

"""Message topics: a Kafka topic, or a folder of Parquet record files with the same columns.

Both deliver records as ``key, value, topic, partition, offset, timestamp,
timestampType``.  ``ParquetTopic`` serves deployments without a broker (and
local runs): each micro-batch is written to its own sub-folder (replaced if
the batch is replayed), and offsets grow with the batch within each partition
(they are not contiguous, as on a compacted topic).

Records are spread over the topic's partitions by a hash of their key, like
Kafka's default partitioner, or of their value if they have none.  Records
that have a place in an order are dealt to the partitions in turn instead, so
that all partitions move through the order together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import TOPIC_RECORD_SCHEMA
from stationflow.sources.fs import exists, make_dirs

# A batch has 2**33 offsets in each partition.
_OFFSET_BITS = 33


def _in_turn(position: str, partitions: int) -> Column:
    """The partition of a record at a 1-based place of the order."""
    return F.pmod(F.col(position) - 1, F.lit(partitions)).cast("int")


class KafkaTopic:
    """A Kafka topic (needs the spark-sql-kafka connector on the classpath).

    ``partitions`` is the topic's number of partitions, needed to publish in order.
    """

    def __init__(self, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None, partitions: int = 1):
        self.servers = bootstrap_servers
        self.topic = topic
        self.partitions = partitions
        self.options = dict(options or {})

    def read_stream(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.servers)
                  .option("subscribe", self.topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load()

    def read(self, spark: SparkSession) -> DataFrame:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", self.servers)
                  .option("subscribe", self.topic)
                  .option("startingOffsets", "earliest"))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load()

    def write_batch(self, records: DataFrame, batch_id: int, position: str | None = None) -> None:
        """Append (key, value) records; ``position`` names the column with their place in the order to keep."""
        columns = ["key", "value"]
        if position:
            columns.append("partition")
            records = (records.withColumn("partition", _in_turn(position, self.partitions))
                       .repartition(self.partitions, "partition").sortWithinPartitions("partition", position))
        (records.select(*columns).write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers)
         .option("topic", self.topic)
         .save())


class ParquetTopic:
    """A topic kept as Parquet record files below ``path``."""

    def __init__(self, path: str, name: str, partitions: int = 1, max_files_per_trigger: int | None = None):
        self.path = path.rstrip("/")
        self.name = name
        self.partitions = partitions
        self.max_files_per_trigger = max_files_per_trigger

    def _ensure(self, spark: SparkSession) -> None:
        if not exists(spark, self.path):
            make_dirs(spark, self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        self._ensure(spark)
        reader = (spark.readStream.schema(TOPIC_RECORD_SCHEMA)
                  .option("recursiveFileLookup", "true")
                  .option("maxFileAge", "3650d"))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        self._ensure(spark)
        return spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def write_batch(self, records: DataFrame, batch_id: int, position: str | None = None) -> None:
        """Append one batch of (key, value) records; a replayed batch id replaces its own folder.

        ``position`` names a column with each record's place in the batch, from
        1 without gaps.  It gives the partition and the offset, so such records
        are written by as many tasks as there are.
        """
        base = F.lit(batch_id).cast("bigint") * F.lit(1 << _OFFSET_BITS)
        if position:
            spread, partition, offset = records, _in_turn(position, self.partitions), base + F.col(position)
        else:
            # A shuffle also for one partition: coalesce() would run all that makes the records, state too, in one task.
            spread = records.repartition(self.partitions, F.coalesce("key", "value"))
            partition = F.spark_partition_id()
            offset = base + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
        out = spread.select(
            "key", "value",
            F.lit(self.name).alias("topic"),
            partition.alias("partition"),
            offset.alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        out.write.mode("overwrite").parquet(f"{self.path}/{batch_id:020d}")


def read_messages(spark: SparkSession, source) -> DataFrame:
    """Subscribe to a topic as a stream of records, from its earliest retained offset."""
    return source.read_stream(spark)


def write_messages(messages: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                   available_now: bool = False, trigger_interval: str = "5 seconds"):
    """Publish a streaming frame of (key, value) records to a topic, one write per micro-batch.

    Offsets and any operator state live in ``checkpoint``; a restarted query
    resumes from it.  Each micro-batch is handed to ``sink.write_batch`` with
    its batch id, so a replayed batch replaces (Parquet topic) or repeats
    (Kafka, at-least-once) its own records.
    """
    writer = (messages.writeStream
              .outputMode(output_mode)
              .foreachBatch(lambda df, batch_id: sink.write_batch(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()

"""The year-partitioned reading store and the exactly-once archive ingest.

The store is Parquet partitioned by ``year`` (the UTC year of DATE; NULL for
readings without an instant), so year filters prune whole folders and a
year can be replaced without touching the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from stationflow.functions.calendar import year_key
from stationflow.schemas import ARCHIVE_LINE_SCHEMA, CORE_SCHEMA
from stationflow.session import use_utc
from stationflow.sources.archive import classify_lines, readings_of

STORE_SCHEMA = StructType(CORE_SCHEMA.fields + [StructField("year", IntegerType(), True)])

INGESTED_SCHEMA = StructType(
    [StructField("path", StringType(), False), StructField("line_no", IntegerType(), False)]
    + CORE_SCHEMA.fields
    + [StructField("year", IntegerType(), True), StructField("ingest_batch", LongType(), True)]
)

REGISTRY_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("landed_at", TimestampType(), False),
    StructField("ingest_batch", LongType(), True),
])


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", year_key("DATE"))


def _dynamic_overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def write_year_partitions(readings: DataFrame, path: str) -> None:
    """Store readings by year, replacing the years present and keeping all others.

    Dynamic partition overwrite replaces exactly the ``year=`` folders that
    the incoming rows touch; running it again with the same rows gives the
    same store.  Rows are brought together by year before, in as many parts of
    even size as a year needs, so that no task writes a file for every year.
    """
    rows = readings if "year" in readings.columns else with_year(readings)
    rows = rows.select(*[f.name for f in STORE_SCHEMA.fields]).hint("rebalance", "year")
    _dynamic_overwrite(rows, path, "year")


def read_year_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


# ---------------------------------------------------------------------------
# Exactly-once ingest of landed archive files


def _registry_path(store_path: str) -> str:
    # A folder name starting with "_" is hidden from readers of the store.
    return f"{store_path.rstrip('/')}/_ingested_paths"


def ingest_batch(batch: DataFrame, batch_id: int, store_path: str) -> None:
    """Ingest one micro-batch of landed lines into the store, idempotently.

    A path is taken in one landed version: the one that an earlier batch has
    recorded, or else the earliest in this batch.  Lines of that version may
    arrive over several batches; those already stored are skipped.  The batch's rows go to the partitions
    ``year=Y/ingest_batch=<id>`` by dynamic overwrite, and its paths to the
    registry the same way, store first.  A replay of the same batch id after
    a failure recomputes the same rows and overwrites the same partitions,
    so no line is ever stored twice.
    """
    spark = use_utc(batch.sparkSession)
    registry_path = _registry_path(store_path)
    try:
        seen = (spark.read.schema(REGISTRY_SCHEMA).parquet(registry_path)
                .where(F.col("ingest_batch") < F.lit(batch_id)).select("path", F.col("landed_at").alias("taken")))
    except AnalysisException:
        seen = spark.createDataFrame([], "path string, taken timestamp")
    first = batch.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    new_versions = first.join(seen, "path", "left_anti")
    continued = batch.select("path", "landed_at").distinct().join(seen, "path").where("landed_at = taken").select("path", "landed_at")
    lines = batch.join(new_versions.unionByName(continued), ["path", "landed_at"], "left_semi")
    if not continued.isEmpty():
        stored = (spark.read.schema(INGESTED_SCHEMA).parquet(store_path)
                  .where(F.col("ingest_batch") < F.lit(batch_id)).select("path", "line_no"))
        lines = lines.join(stored, ["path", "line_no"], "left_anti")
    readings = readings_of(classify_lines(lines))
    rows = with_year(readings).withColumn("ingest_batch", F.lit(batch_id).cast("bigint"))
    _dynamic_overwrite(rows.select(*[f.name for f in INGESTED_SCHEMA.fields]),
                       store_path, "year", "ingest_batch")
    _dynamic_overwrite(new_versions.withColumn("ingest_batch", F.lit(batch_id).cast("bigint")),
                       registry_path, "ingest_batch")


def start_archive_ingest(spark: SparkSession, landing_path: str, store_path: str, checkpoint: str,
                         glob: str | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Start the ingest stream from a landing folder of line records to the store.

    The file source's checkpoint remembers which landing files were read,
    and the store's path registry which archive paths were taken, so a stop
    and restart at any point resumes without loss or repeats.
    """
    use_utc(spark)
    reader = (spark.readStream.schema(ARCHIVE_LINE_SCHEMA)
              .option("maxFileAge", "3650d")
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, store_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, store_path: str) -> DataFrame:
    """The store's readings: path, line_no, the 16 core columns and year."""
    try:
        rows = spark.read.schema(INGESTED_SCHEMA).parquet(store_path)
    except AnalysisException:
        rows = spark.createDataFrame([], INGESTED_SCHEMA)
    return rows.drop("ingest_batch")

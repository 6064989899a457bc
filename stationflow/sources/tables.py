"""Readers for the tables a deployment lands as Parquet, one file or folder per table.

Every reader passes a declared schema (no inference pass) and pins the session
to UTC, so period keys are UTC calendar periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.schemas import (
    ARCHIVE_LINE_SCHEMA,
    HOURLY_TABLE_SCHEMA,
    OBSERVATION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from stationflow.session import use_utc
from stationflow.sources.fs import is_directory


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive readings: 16 core columns and 12 optional trailing ones."""
    return read_table(spark, tables_dir, "observations", OBSERVATION_SCHEMA)


def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed archive CSV files, one row per line and file version."""
    return read_table(spark, tables_dir, "archive_lines", ARCHIVE_LINE_SCHEMA)


def read_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw reading topic."""
    return read_table(spark, tables_dir, "feed_messages", TOPIC_RECORD_SCHEMA)


def read_hourly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the hourly aggregate topic."""
    return read_table(spark, tables_dir, "hourly_messages", TOPIC_RECORD_SCHEMA)


def read_hourly_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly statistics table."""
    return read_table(spark, tables_dir, "hourly_store", HOURLY_TABLE_SCHEMA)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema):
    """A table read as a stream of its files: a folder as is, a single file through a name filter."""
    use_utc(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", "3650d")
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)

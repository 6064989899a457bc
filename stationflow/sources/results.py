"""Result stores: named tables replaced on each publish and readable back by name.

``ParquetResults`` keeps one Parquet folder per table below a root folder;
``JdbcResults`` writes tables of a database through Spark's JDBC writer
(batched inserts per task), e.g. the serving database of the report pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class ParquetResults:
    """Tables as Parquet folders ``<root>/<table_name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class JdbcResults:
    """Tables of a JDBC database, each replaced with ``mode("overwrite")``."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def write(self, name: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, name, mode="overwrite", properties=self.properties)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with a result."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a stored result table; filters on it are pushed to the database."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))

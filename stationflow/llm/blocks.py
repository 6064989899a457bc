"""Comparing the members of groups in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Rows with the columns ``blocks``, ``one`` and ``two``, repeated so that any two members of a group meet.

    A group of more than ``most`` rows is dealt over blocks of about that size,
    and every pair of blocks is a task of its own; small groups stay whole.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    return (rows.join(sizes, group)
            .withColumn("_own", F.pmod(F.xxhash64(member), "blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("_own", "_other")).withColumn("two", F.greatest("_own", "_other"))
            .drop("_own", "_other"))

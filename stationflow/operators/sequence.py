"""Dense 1-based positions in a global order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted by the order (the
shuffle of ``orderBy``), each row is tagged with its partition and its
position inside it, the tagged rows are checkpointed so the layout is fixed,
and a table of per-partition counts (one row per partition, so its size is
bounded by the partition count and safe to broadcast) turns local positions
into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def with_sequence_number(df: DataFrame, order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """Add ``name``: each row's 1-based position when ``df`` is sorted by ``order``."""
    checkpoint_root(df.sparkSession)
    # A unique last sort key lets the range partitioner split runs of equal
    # keys (e.g. many identical rows) over several partitions.
    tiebreak = F.monotonically_increasing_id().alias("_tiebreak")
    tagged = (df.select("*", tiebreak).orderBy(*order, "_tiebreak").drop("_tiebreak")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_local").alias("_first_local"),
    )
    starts = counts.select(
        "_part", "_first_local",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    numbered = tagged.join(F.broadcast(starts), "_part")
    return numbered.withColumn(
        name, F.col("_start") + (F.col("_local") - F.col("_first_local")) + 1
    ).drop("_part", "_local", "_first_local", "_start")

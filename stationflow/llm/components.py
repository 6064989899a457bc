"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import work_dir


def least_reached(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first item that each item reaches along the pairs."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared work folder and read again: no lineage, and a size the planner knows."""
    path = work_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The least id reachable from each id that has an edge.

    ``edges`` has two id columns; direction, repeats and loops do not matter.
    Returns id and component_id.  In each round every node joins the lowest of
    its neighbours and itself, and what then is one node becomes one.  Nodes
    are ordered by a hash that is different for every id, so that a share of
    them goes each time, also on a long chain of ascending ids.  Minima are
    formed before any shuffle, so a node with very many edges is no burden.
    """
    a, b = edges.columns[:2]
    ids = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    nodes = ids.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.xxhash64("id").alias("node"))
    edges = stored(ids.where("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    joins: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent")))
        joins.append(parent)
        for side in ("a", "b"):
            edges = (edges.join(parent.withColumnRenamed("node", side), side)
                     .drop(side).withColumnRenamed("parent", side))
        edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    roots = nodes.withColumn("root", F.col("node"))
    for parent in joins:
        roots = (roots.join(parent.select(F.col("node").alias("root"), "parent"), "root", "left")
                 .select("id", F.coalesce("parent", "root").alias("root")))
    roots = stored(roots)
    return roots.join(roots.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("id", "component_id")

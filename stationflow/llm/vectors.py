"""Near duplicates among embeddings, by one-bit codes of randomly rotated vectors.

A rotated unit vector is well described by the signs of its components and one
stored factor, its inner product with the vector of these signs.  Signs times
another rotated vector, divided by the factor, estimate the cosine of the two
without bias, and the factor also bounds the error.  Only pairs whose bound
reaches the limit are computed exactly, in double precision.

Signs also bring vectors together: those that agree in a group of signs meet in
a cell.  Cells are kept to about CELL vectors by taking more signs for larger
tables, and there are as many groups of signs as it takes to find RECALL of the
pairs right at the limit; more similar ones are found more surely.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.blocks import in_block_pairs
from stationflow.llm.components import connected_components, least_reached
from stationflow.session import checkpoint_root

LEAST_COSINE = 0.9
CELL = 512
RECALL = 0.995
#: The error of an estimate stays within so many standard deviations.
DEVIATIONS = 4.0
#: Vectors compared in one task; larger cells are compared in pairs of blocks.
BLOCK = 4096
#: Rows compared with all others of a task at once.
ROWS = 512
SEED = 20240607

CELLS = "cell bigint, vec_id bigint, place int, signs binary, vector binary"


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of vectors with so many components, always the same for a number."""
    square = np.random.Generator(np.random.PCG64([SEED, size, number])).standard_normal((size, size))
    orthogonal, upper = np.linalg.qr(square)
    return orthogonal * np.sign(np.diag(upper))


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, however long or short they are."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def sign_groups(rows: int, cosine: float) -> tuple[int, int]:
    """Signs in a group, and groups, for a table of so many rows."""
    signs = max(0, ceil(log2(max(1, rows) / CELL)))
    agree = (1 - acos(cosine) / pi) ** signs
    return signs, 1 if agree >= RECALL else ceil(log(1 - RECALL) / log(1 - agree))


def cells_of(units: np.ndarray, signs: int, groups: int) -> np.ndarray:
    """The cell of each vector in each group of signs."""
    size = units.shape[1]
    positive = np.concatenate([units @ rotation(size, 1 + i) >= 0 for i in range(max(1, -(-signs * groups // size)))], axis=1)
    weights = np.int64(1) << np.arange(signs, dtype=np.int64)
    return np.stack([positive[:, i * signs:(i + 1) * signs] @ weights for i in range(groups)], axis=1)


def linked_pairs(units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of vectors with at least this cosine, by estimate first."""
    size = units.shape[1]
    turned = units @ rotation(size, 0)
    codes = np.where(turned >= 0, np.float32(1), np.float32(-1))
    factor = np.minimum(1, np.abs(turned).sum(axis=1) / size ** 0.5)
    error = DEVIATIONS * np.sqrt(1 - factor ** 2) / factor / max(1, size - 1) ** 0.5 + 1e-5
    turned = turned.astype(np.float32)
    left, right = [], []
    for at in range(0, len(units), ROWS):
        estimate = codes[at:at + ROWS] @ turned[at:].T / (factor[at:at + ROWS, None] * size ** 0.5)
        i, j = np.nonzero(estimate + error[at:at + ROWS, None] >= cosine)
        i, j = i[i < j] + at, j[i < j] + at
        for part in range(0, len(i), 1 << 16):
            a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            close = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            left.append(a[close])
            right.append(b[close])
    nothing = np.zeros(0, dtype=np.int64)
    return np.concatenate([nothing, *left]), np.concatenate([nothing, *right])


def similar_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row for each row of ``table``: vec_id; n_links, the other rows
    found linked with it; component_id, the least id reachable along links; and
    kept, whether that is its own.  A vector that is null, empty or zero, or has
    a null, infinite or undefined component, links with nothing; nor do vectors
    of different lengths, or rows with a null id.  Rows with equal ids count as
    one vector when linked.  Other columns are not read.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    table = table.select(F.col(id_column).cast("bigint").alias("vec_id"),
                         F.col(vector_column).cast("array<double>").alias("vector"))
    signs, groups = sign_groups(table.count(), cosine)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    def deal(batches):
        for batch in batches:
            size = np.asarray(pc.list_value_length(batch.column("vector")))
            for length in np.unique(size):
                rows = batch.filter(pa.array(size == length))
                units = unit(np.asarray(rows.column("vector").flatten()).reshape(-1, length))
                cells = cells_of(units, signs, groups)
                vectors, own = [u.tobytes() for u in units], [c.tobytes() for c in cells]
                for place in range(groups):
                    yield pa.RecordBatch.from_pydict({
                        "cell": (int(length) * groups + place << signs) + cells[:, place], "vec_id": rows.column("vec_id"),
                        "place": pa.array(np.full(len(cells), place, np.int32)),
                        "signs": pa.array(own, pa.binary()), "vector": pa.array(vectors, pa.binary())})

    def compare(cell: pa.Table) -> pa.Table:
        ids, place = np.asarray(cell.column("vec_id")), cell.column("place")[0].as_py()
        one, two, own = (np.asarray(cell.column(c)) for c in ("one", "two", "own"))
        units = np.frombuffer(b"".join(cell.column("vector").to_pylist())).reshape(len(ids), -1)
        cells = np.frombuffer(b"".join(cell.column("signs").to_pylist()), np.int64).reshape(len(ids), -1)
        left, right = linked_pairs(units, cosine)
        label = least_reached(len(ids), left, right)
        # A pair counts where it meets first: in no earlier group of signs, and in one pair of blocks.
        first = ~(cells[left, :place] == cells[right, :place]).any(axis=1) & (ids[left] != ids[right])
        first &= (one[left] == two[left]) | (own[left] != own[right])
        links = np.bincount(np.concatenate([left[first], right[first]]), minlength=len(ids))
        some = (links > 0) | (label != np.arange(len(ids)))
        return pa.table({"vec_id": ids[some], "links": links[some], "reached": ids[label[some]]})

    cells = in_block_pairs(usable.dropDuplicates(["vec_id"]).mapInArrow(deal, CELLS), "cell", "vec_id", BLOCK)
    cells = cells.withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    found = cells.groupBy("cell", "one", "two").applyInArrow(compare, "vec_id bigint, links bigint, reached bigint").checkpoint()
    reached = connected_components(found.select("vec_id", "reached")).withColumnRenamed("id", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (table.select("vec_id").join(links, "vec_id", "left").join(reached, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))

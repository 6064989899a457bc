"""Applying a function to the texts of a table, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handed on at once; a longer text comes alone.
SLICE_BYTES = 4 << 20


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so that no other column of a table can clash."""
    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most so many bytes of text, or of one row."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            reached = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, reached + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def map_texts(docs: DataFrame, work: Callable[[pa.Array, pa.Array], dict], schema: str) -> DataFrame:
    """One output row for each row of a table made by ``id_and_text``.

    ``work`` gets ids and texts and returns the further columns, in the order of the schema.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = part.column("doc_id")
            columns = {"doc_id": ids} | work(ids, part.column("text"))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, schema)

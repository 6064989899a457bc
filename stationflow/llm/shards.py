"""Comparing all texts of a table with each other without bringing any two together.

Texts are dealt over shards by their ids.  What a shard wants to know about the
others travels as hashes: each shard sorts its own distinct hashes, cuts them
into ranges and sends every range as one packed message to the task in charge of
that range; this task compares what all shards sent and answers each in the same
way.  A hash that a third of all texts share is thus sent once by each shard and
not once by each text, and a range holds about as much as a shard.

Shards are dealt by key, so a task that runs again finds the same texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import id_and_text

#: Bytes of text in a shard, on average.
SHARD_BYTES = 6 << 20

MESSAGE = "range int, shard int, hashes binary, ids binary"
#: A null id counts as the largest.
NULL_ID = np.iinfo(np.int64).max


def shard_count(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Shards for the texts of a table, at least one for each shuffle partition."""
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(-(-total // shard_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(docs: DataFrame, count: int) -> DataFrame:
    """Shard, doc_id and text of every row."""
    return id_and_text(docs).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.fill_null(NULL_ID), dtype=np.int64)


def one_array(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def messages(shard: int, hashes: np.ndarray, ids: np.ndarray | None, ranges: int) -> pa.Table:
    """Ascending hashes, and a document for each if given, in one message for each range of hashes."""
    which = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(which, prepend=-1))
    ends = np.append(cuts[1:], len(hashes))
    return pa.table({
        "range": pa.array(which[cuts], pa.int32()), "shard": pa.array(np.full(len(cuts), shard), pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        "ids": pa.array([b"" if ids is None else ids[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, ids and senders of all messages to one task, sorted by hash."""
    parts = [np.frombuffer(m, dtype=np.uint64) for m in table.column("hashes").to_pylist()]
    hashes = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype=np.int64)
    senders = np.repeat(np.asarray(table.column("shard"), dtype=np.int32), [len(p) for p in parts])
    order = np.argsort(hashes)
    return hashes[order], ids[order] if len(ids) else ids, senders[order]


def answers(hashes: np.ndarray, senders: np.ndarray) -> pa.Table:
    """The chosen hashes, back to their senders in one message each."""
    order = np.argsort(senders, kind="stable")
    hashes, senders = hashes[order], senders[order]
    cuts = np.flatnonzero(np.diff(senders, prepend=-1))
    ends = np.append(cuts[1:], len(hashes))
    return pa.table({"shard": pa.array(senders[cuts], pa.int32()),
                     "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def starts_of_equals(hashes: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return np.flatnonzero(new)


def distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[starts_of_equals(hashes)]


def with_least_id(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, and the least id of each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts_of_equals(hashes)
    return hashes[starts], np.minimum.reduceat(ids[order], starts) if len(starts) else ids[:0]


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is among sorted ones."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(among, values)
    return among[np.minimum(at, len(among) - 1)] == values


def answered(table: pa.Table) -> np.ndarray:
    """All hashes that a shard got back, sorted."""
    return np.sort(np.frombuffer(b"".join(table.column("hashes").to_pylist()), dtype=np.uint64))


def spans_of(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of covered items in each text, numbered from its first item, with the end not included."""
    edge = np.zeros(len(covered) + 1, dtype=bool)
    edge[first] = True
    before = np.concatenate([[False], covered[:-1]]) & ~edge[:-1] if len(covered) else covered
    after = np.concatenate([covered[1:], [False]]) & ~edge[1:] if len(covered) else covered
    start, end = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
    offsets = np.searchsorted(start, first)
    base = first[np.searchsorted(first, start, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def found_elsewhere(asked: DataFrame) -> DataFrame:
    """To each shard, those of its hashes that another shard has sent too."""
    def compare(table: pa.Table) -> pa.Table:
        hashes, _, senders = received(table)
        again = np.zeros(len(hashes), dtype=bool)
        same = hashes[1:] == hashes[:-1]
        again[1:] |= same
        again[:-1] |= same
        return answers(hashes[again], senders[again])

    return asked.groupBy("range").applyInArrow(compare, "shard int, hashes binary")


def found_earlier(asked: DataFrame) -> DataFrame:
    """To each shard, those of its hashes that another shard has sent with a smaller id."""
    def compare(table: pa.Table) -> pa.Table:
        hashes, ids, senders = received(table)
        starts = starts_of_equals(hashes)
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(starts, append=len(hashes))) if len(starts) else ids
        later = least < ids
        return answers(hashes[later], senders[later])

    return asked.groupBy("range").applyInArrow(compare, "shard int, hashes binary")


def per_shard(texts: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return work(key[0].as_py(), table)

    return texts.groupBy("shard").applyInArrow(run, schema)


def per_shard_with(texts: DataFrame, replies: DataFrame, work: Callable[[int, pa.Table, pa.Table], pa.Table],
                   schema: str) -> DataFrame:
    """Each shard's texts together with the answers it got."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table, reply: pa.Table) -> pa.Table:
        return work(key[0].as_py(), table, reply)

    return texts.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(run, schema)

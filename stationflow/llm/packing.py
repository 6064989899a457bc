"""Packing token sequences of documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence.  Only how many pieces
there are of each length matters for packing them well, and that histogram has
no more entries than a sequence has tokens, however many documents there are:

1. every task cuts, counts and numbers its pieces by length;
2. on the driver, lengths are placed longest first, each into the pack with the
   most room; packs of equal content are one pattern with a count;
3. the k-th piece of a length takes the k-th place that the patterns have for it.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import id_and_text, slices
from stationflow.llm.bpe import loaded, read_vocabulary
from stationflow.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task int, place bigint"


@dataclass
class Places:
    """Places for pieces, by length: from the ``first``-th piece on, one in each sequence from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Packing patterns for so many pieces of each length: how often each is used, and its (length, times) entries.

    Lengths are placed longest first.  A piece goes to the pack with the most
    room, together with as many more of its length as fit, or opens a new pack.
    Packs with equal content change together, so the work depends on the number
    of lengths and not on that of pieces.
    """
    patterns: list[tuple[int, int, tuple[tuple[int, int], ...]]] = []  # minus the room, minus the count, content

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if patterns and -patterns[0][0] >= length:
                room, count, content = heapq.heappop(patterns)
                room, count = -room, -count
            else:
                room, count, content = capacity, max(1, left // (capacity // length)), ()
            times = min(room // length, max(1, left // count))
            used = min(count, left // times)
            if used < count and content:
                heapq.heappush(patterns, (-room, used - count, content))
            heapq.heappush(patterns, (times * length - room, -used, (*content, (length, times))))
            left -= used * times
    return [(-count, content) for _, count, content in sorted(patterns, key=lambda p: (p[2], p[1]))]


def places_of(patterns: list[tuple[int, tuple[tuple[int, int], ...]]]) -> Places:
    """The places that patterns have, with sequences numbered from 0."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for count, content in patterns:
        offset = 0
        for length, times in content:
            for _ in range(times):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += count
                offset += length
        sequence += count
    rows.sort()
    return Places(*np.array(rows, dtype=np.int64).reshape(-1, 4).T)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the token ids of every whole text, each numbered among those of its task and length."""
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        coder, taken, task = loaded(source.value), np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for part in slices(batches):
            ids, at = coder.encode_batch(part.column("text").to_pylist())
            tokens = np.diff(at) + 1
            pieces = -(-tokens // capacity)
            document = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, tokens[document] - start)
            with_ends = np.insert(ids, at[1:], np.uint32(END_OF_DOCUMENT)).astype("<u4")
            begin = at[document] + document + start
            sums = [zlib.crc32(with_ends[a:a + n]) for a, n in zip(begin.tolist(), length.tolist())]
            order = np.argsort(length, kind="stable")
            place = np.empty(len(length), dtype=np.int64)
            ordered = length[order]
            begins = np.searchsorted(ordered, ordered)
            place[order] = taken[ordered] + np.arange(len(ordered)) - begins
            taken += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(document)), "start": start, "length": length,
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": tokens[document],
                "task": np.full(len(length), task, dtype=np.int32), "place": place})

    return id_and_text(docs).mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: doc_id; start, the document's
    tokens before the piece; length; ids_crc32, the checksum of its ids as
    little-endian 32-bit integers; doc_tokens, with the end-of-document id; and
    its sequence_id and offset there.  A null or empty text is one piece of that
    id alone; rows with equal or null ids are packed as documents of their own;
    other columns are not read.  An empty table gives no sequences.

    The pieces, a few numbers for each document, are kept in the checkpoint
    folder, so that a lost executor cannot renumber them halfway.
    """
    checkpoint_root(docs.sparkSession)
    pieces = cut_documents(docs, vocabulary, capacity).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    before = per_task.select("length", "task", (F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")) - F.col("pieces")).alias("before"))
    histogram = {row.length: row.pieces for row in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    places = places_of(shortest_pack_first(histogram, capacity))
    # Places by length and number as one ascending key.
    most = max(histogram.values(), default=0) + 1
    keys = places.length * most + places.first

    def locate(batches):
        for batch in batches:
            rank = np.asarray(batch.column("place")) + np.asarray(batch.column("before"))
            at = np.searchsorted(keys, np.asarray(batch.column("length")) * most + rank, side="right") - 1
            kept = {name: batch.column(name) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            yield pa.RecordBatch.from_pydict(kept | {
                "sequence_id": places.sequence[at] + rank - places.first[at], "offset": places.offset[at]})

    return pieces.join(before, ["length", "task"]).mapInArrow(
        locate, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")

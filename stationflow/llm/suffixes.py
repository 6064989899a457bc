"""Suffix-array deduplication: byte strings that an earlier document has too.

Equal strings of LEAST_BYTES bytes are found in suffix arrays, each over a shard
of text.  So that equal strings meet in one shard, text is dealt by content: the
16-byte string of the lowest hash in a window of LEAST_BYTES bytes is its seed,
and neighbouring windows with one seed form a run that travels as a whole.

1. Shards of documents compare seeds; windows whose seed no other document has
   are unique and stay where they are.
2. They compare the remaining runs by hash.  A run that an earlier document has
   in full is repeated; where all runs of a seed are equal, nothing is left to do.
3. Only runs that differ from others of their seed, as at the ends of a match,
   travel as text.  Their suffix arrays show which of their windows are repeated.

A suffix array is made by the refinement of Larsson and Sadakane: suffixes
ordered by their first bytes are ordered by twice as many in each step, and only
groups that are still equal are sorted again.  Order beyond LEAST_BYTES is of no
use here, so refinement ends there, and neighbours with equal ranks have a
common prefix of at least that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationflow.llm import shards
from stationflow.llm.batches import id_and_text
from stationflow.llm.bpe import ragged
from stationflow.llm.hashing import mixed, sliding, utf8_bytes

LEAST_BYTES = 50
SEED_BYTES = 16
#: Windows in a run at most: the first and the last of them then cover it, and a bit for each fits a 64-bit mask.
RUN_WINDOWS = 48
#: Bytes of text in a shard, on average.
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 1 << 17
#: Suffix arrays made for the text that one task gets, dealt by seed; a byte takes up to a hundred in the making.
PARTS = 16

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
SCHEMA = ("doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
REPLY = "shard int, kind int, hashes binary, masks binary"
REPEATED, WANTED, PARTLY = 0, 1, 2


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each byte, it and the next seven as one number that sorts like them; zeros follow the end."""
    one = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    two = one[:-1] << np.uint64(8) | one[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return (four[:-4] << np.uint64(32) | four[4:])[:len(data)]


class Runs:
    """The runs of a shard: first window, number of windows, seed, document and a hash of the text."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8_bytes(texts)
        # A few documents at a time, so that the arrays with a number for each byte stay in the processor's cache.
        blocks = self.offsets // BLOCK_BYTES
        cuts = self.offsets[np.flatnonzero(np.diff(blocks, prepend=-1))].tolist() + [len(self.data)]
        parts = [runs_of(self.data[a:b], self.offsets[(self.offsets >= a) & (self.offsets <= b)] - a) for a, b in zip(cuts, cuts[1:])]
        join = lambda i, kind: np.concatenate([np.zeros(0, dtype=kind), *(part[i] for part in parts)])
        sizes = [len(part[0]) for part in parts]
        self.start = join(0, np.int64) + np.repeat(np.array(cuts[:-1], dtype=np.int64), sizes)
        self.count, self.seed, self.hash = join(1, np.int64), join(2, np.uint64), join(3, np.uint64)
        self.document = np.searchsorted(self.offsets, self.start, side="right") - 1


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, seed and hash of each run of some documents."""
    windows = len(data) - LEAST_BYTES + 1
    if windows <= 0:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    keys = eight_bytes(data)
    seeds = sliding(np.minimum, mixed(keys[:-8] * _FACTOR + keys[8:])[:len(data) - SEED_BYTES + 1],
                    LEAST_BYTES - SEED_BYTES + 1)
    # A window is whole if it ends within the document in which it starts.
    whole = np.ones(windows + 1, dtype=bool)
    for at in offsets[1:].tolist():
        whole[max(0, at - LEAST_BYTES + 1):at] = False
    whole[-1] = False
    new = whole[:-1].copy()
    new[1:] &= (seeds[1:] != seeds[:-1]) | ~whole[:-2]
    start = np.flatnonzero(new)
    stops = np.flatnonzero(~whole)
    end = np.minimum(np.append(start[1:], windows), stops[np.searchsorted(stops, start)])
    parts = -(-(end - start) // RUN_WINDOWS)
    first = np.repeat(start, parts) + RUN_WINDOWS * ragged(np.zeros(len(parts), np.int64), parts)
    count = np.minimum(RUN_WINDOWS, np.repeat(end, parts) - first)
    hashes = np.zeros(len(first), dtype=np.uint64)
    for at in (first, first + count - 1):
        for step in (*range(0, LEAST_BYTES - 8, 8), LEAST_BYTES - 8):
            hashes = mixed(hashes * _FACTOR + keys[at + step])
    # Lowest hashes are low numbers; mixed again, they spread over all ranges.
    return first, count, mixed(seeds[first]), mixed(hashes + count.astype(np.uint64))


def ranks_of(data: np.ndarray) -> np.ndarray:
    """At each byte, a number that is equal for equal strings of LEAST_BYTES bytes; refined like a suffix array."""
    keys = eight_bytes(data)
    order = np.argsort(keys)
    ranks = np.empty(len(data), dtype=np.int64)
    # A group's rank is the place of its first suffix, so that later groups keep theirs.
    starts = shards.starts_of_equals(keys[order])
    ranks[order] = np.repeat(starts, np.diff(starts, append=len(order)))
    depth = 8
    while depth < LEAST_BYTES:
        step = min(depth, LEAST_BYTES - depth)
        alone = np.bincount(ranks, minlength=len(ranks))[ranks] == 1
        open_ = np.flatnonzero(~alone)
        next_ = ranks[np.minimum(open_ + step, len(data) - 1)]
        pairs = ranks[open_] << 32 | next_
        order = np.argsort(pairs)
        ordered = pairs[order]
        groups, inner = shards.starts_of_equals(ordered >> 32), shards.starts_of_equals(ordered)
        first = groups[np.searchsorted(groups, inner, side="right") - 1]
        refined = (ordered[inner] >> 32) + inner - first
        fresh = np.empty(len(open_), dtype=np.int64)
        fresh[order] = np.repeat(refined, np.diff(inner, append=len(order)))
        ranks = ranks.copy()
        ranks[open_] = fresh
        depth += step
    return ranks


def repeated_windows(data: np.ndarray, length: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each run of the given text, a mask of its windows that a run with a smaller id has too."""
    begin = np.cumsum(length) - length
    count = length - LEAST_BYTES + 1
    at, run = ragged(begin, count), np.repeat(np.arange(len(length)), count)
    ranks = ranks_of(data)[at]
    least = np.full(len(data), shards.NULL_ID)
    np.minimum.at(least, ranks, ids[run])
    found = np.flatnonzero(least[ranks] < ids[run])
    masks = np.zeros(len(length), dtype=np.uint64)
    np.bitwise_or.at(masks, run[found], np.uint64(1) << (at[found] - begin[run[found]]).astype(np.uint64))
    return masks


def replies(kind: int, senders: np.ndarray, hashes: np.ndarray, masks: np.ndarray | None = None) -> pa.Table:
    order = np.argsort(senders, kind="stable")
    senders, hashes = senders[order], hashes[order]
    cuts = np.flatnonzero(np.diff(senders, prepend=-1))
    ends = np.append(cuts[1:], len(senders))
    packed = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
    return pa.table({"shard": pa.array(senders[cuts], pa.int32()), "kind": pa.array(np.full(len(cuts), kind), pa.int32()),
                     "hashes": packed(hashes), "masks": packed(hashes[:0] if masks is None else masks[order])})


def unpacked(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def compare_runs(table: pa.Table) -> pa.Table:
    """Which runs an earlier document has in full, and which must be compared as text."""
    hashes, ids = unpacked(table, "hashes"), unpacked(table, "ids", np.int64)
    seeds = unpacked(table, "seeds")
    senders = np.repeat(np.asarray(table.column("shard")), [len(h) // 8 for h in table.column("hashes").to_pylist()])
    order = np.lexsort((ids, hashes, seeds))
    hashes, ids, seeds, senders = hashes[order], ids[order], seeds[order], senders[order]
    same_seed = np.concatenate([[False], seeds[1:] == seeds[:-1]])
    new_text = ~(same_seed & np.concatenate([[False], hashes[1:] == hashes[:-1]]))
    starts = np.flatnonzero(new_text)
    least = np.repeat(ids[starts], np.diff(starts, append=len(ids)))
    groups = np.flatnonzero(~same_seed)
    texts = np.add.reduceat(new_text, groups, dtype=np.int64)
    several = np.repeat(texts > 1, np.diff(groups, append=len(ids)))
    repeated = least < ids
    # Of equal ids with equal text only one need be compared, but each must hear of the result.
    wanted = several & ~repeated
    return pa.concat_tables([replies(REPEATED, senders[repeated], hashes[repeated]),
                             replies(WANTED, senders[wanted], hashes[wanted])])


def compare_texts(table: pa.Table) -> pa.Table:
    """Which windows of the received runs an earlier document has."""
    hashes, ids = unpacked(table, "hashes"), unpacked(table, "ids", np.int64)
    length = unpacked(table, "lengths", np.uint8).astype(np.int64)
    senders = np.repeat(np.asarray(table.column("shard")), [len(h) // 8 for h in table.column("hashes").to_pylist()])
    data, begin = unpacked(table, "texts", np.uint8), np.cumsum(length) - length
    part, masks = unpacked(table, "parts", np.uint8), np.zeros(len(ids), dtype=np.uint64)
    for i in range(PARTS):
        own = np.flatnonzero(part == i)
        if len(own):
            masks[own] = repeated_windows(data[ragged(begin[own], length[own])], length[own], ids[own])
    found = masks > 0
    return replies(PARTLY, senders[found], hashes[found], masks[found])


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every string of LEAST_BYTES bytes or more that a document with a smaller id has too.

    Texts are compared as UTF-8.  Returns one row for each row of ``docs``:
    doc_id, n_bytes, n_removed, the maximal spans cut (bytes from 0, end not
    included) and the bytes kept, which may end within a character.  A null
    text is empty.  A null id counts as larger than all others; rows with equal
    ids never cut from each other, and repeats within a document stay.  Other
    columns are not read.
    """
    docs = id_and_text(docs)
    count = shards.shard_count(docs, SHARD_BYTES)
    texts = shards.dealt(docs, count)

    def by_range(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        which = ((seeds >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(which, prepend=-1))
        return which[cuts], cuts, np.append(cuts[1:], len(seeds))

    def seeds(shard: int, table: pa.Table) -> pa.Table:
        return shards.messages(shard, shards.distinct(Runs(shards.one_array(table.column("text"))).seed), None, count)

    def distinct_runs(runs: Runs, ids: np.ndarray, among: np.ndarray) -> np.ndarray:
        """One run for each text among the chosen ones, that of the least id, sorted by seed."""
        chosen = np.flatnonzero(among)
        order = chosen[np.lexsort((ids[chosen], runs.hash[chosen]))]
        one = order[shards.starts_of_equals(runs.hash[order])]
        return one[np.argsort(runs.seed[one])]

    def run_hashes(shard: int, table: pa.Table, reply: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")))
        ids = shards.ids_of(table.column("doc_id"))[runs.document]
        order = np.argsort(runs.seed)
        starts = shards.starts_of_equals(runs.seed[order])
        inside = np.zeros(len(order), dtype=bool)
        if len(starts):
            several = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
            inside[order] = np.repeat(several, np.diff(starts, append=len(order)))
        shared = inside | shards.contained(runs.seed, shards.answered(reply))
        one = distinct_runs(runs, ids, shared)
        which, cuts, ends = by_range(runs.seed[one])
        packed = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
        return pa.table({"range": which, "shard": np.full(len(cuts), shard, np.int32), "seeds": packed(runs.seed[one]),
                         "hashes": packed(runs.hash[one]), "ids": packed(ids[one])})

    def run_texts(shard: int, table: pa.Table, reply: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")))
        ids = shards.ids_of(table.column("doc_id"))[runs.document]
        wanted = shards.answered(reply.filter(pc.equal(reply["kind"], WANTED)))
        one = distinct_runs(runs, ids, shards.contained(runs.hash, wanted))
        which, cuts, ends = by_range(runs.seed[one])
        length = runs.count[one] + LEAST_BYTES - 1
        data, bounds = runs.data[ragged(runs.start[one], length)], np.concatenate([[0], np.cumsum(length)])
        packed = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
        return pa.table({"range": which, "shard": np.full(len(cuts), shard, np.int32), "hashes": packed(runs.hash[one]),
                         "ids": packed(ids[one]), "lengths": packed(length.astype(np.uint8)),
                         "parts": packed((runs.seed[one] % np.uint64(PARTS)).astype(np.uint8)),
                         "texts": pa.array([data[bounds[a]:bounds[b]].tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    def cut(_, table: pa.Table, reply: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")))
        ids = shards.ids_of(table.column("doc_id"))[runs.document]
        of_kind = lambda kind: reply.filter(pc.equal(reply["kind"], kind))
        whole = shards.contained(runs.hash, shards.answered(of_kind(REPEATED)))
        known, least = shards.with_least_id(runs.hash, ids)
        if len(known):
            whole |= least[np.searchsorted(known, runs.hash)] < ids
        every = (np.uint64(1) << runs.count.astype(np.uint64)) - np.uint64(1)
        masks = np.where(whole, every, np.uint64(0))
        partly, found = unpacked(of_kind(PARTLY), "hashes"), unpacked(of_kind(PARTLY), "masks")
        if len(partly):
            order = np.argsort(partly)
            partly, found = partly[order], found[order]
            there = shards.contained(runs.hash, partly)
            masks[there] |= found[np.searchsorted(partly, runs.hash[there])]
        some = np.flatnonzero(masks)
        depth = np.zeros(len(runs.data) + 1, dtype=np.int32)
        for bit in range(RUN_WINDOWS):
            at = runs.start[some[(masks[some] >> np.uint64(bit) & np.uint64(1)).astype(bool)]] + bit
            depth[at] += 1
            depth[at + LEAST_BYTES] -= 1
        covered = np.cumsum(depth[:-1], dtype=np.int32) > 0
        return pa.table({
            "doc_id": table.column("doc_id"), "n_bytes": np.diff(runs.offsets),
            "n_removed": np.diff(np.concatenate([[0], np.cumsum(covered)])[runs.offsets]),
            "spans": shards.spans_of(covered, runs.offsets),
            "kept": pa.array([runs.data[a:b][~covered[a:b]].tobytes() for a, b in zip(runs.offsets[:-1], runs.offsets[1:])],
                             pa.binary())})

    asked = shards.per_shard(texts, seeds, shards.MESSAGE)
    hashed = shards.per_shard_with(texts, shards.found_elsewhere(asked), run_hashes,
                                   "range int, shard int, seeds binary, hashes binary, ids binary")
    compared = hashed.groupBy("range").applyInArrow(compare_runs, REPLY)
    sent = shards.per_shard_with(texts, compared, run_texts,
                                 "range int, shard int, hashes binary, ids binary, lengths binary, parts binary, texts binary")
    partly = sent.groupBy("range").applyInArrow(compare_texts, REPLY)
    return shards.per_shard_with(texts, compared.unionByName(partly), cut, SCHEMA)

"""N-gram Jaccard join: documents whose sets of word shingles are nearly the same.

Shingles are ordered by how many shards have them, rare ones first.  Two sets as
similar as asked for share one of their first shingles, where "first" is about a
quarter of the set, and two of them if one more is counted in.  The join treats
sets by size:

- a large set is found through the inverted list of each of its first shingles;
- a small set is entered under every pair of its first shingles.  That makes
  more entries but far shorter lists.  Sets are small as long as the pairs cost
  less than scanning lists of LIST_LENGTH entries.

Documents that meet in a list are candidates.  They are gathered with the
candidates of their candidates, and there compared exactly: from one document on
along its links, always with those not reached yet.  In a group of many alike
documents nearly all are reached from the first few, so it is never compared
pair by pair; and of all links only those that reach a document are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import shards
from stationflow.llm.batches import id_and_text
from stationflow.llm.blocks import in_block_pairs
from stationflow.llm.components import connected_components, least_reached
from stationflow.llm.hashing import mixed, run_hashes, split_words, word_hashes
from stationflow.session import checkpoint_root

SHINGLE_WORDS = 5
#: Documents link when PERCENT * union <= 100 * intersection.
PERCENT = 75
LIST_LENGTH = 2
#: Documents compared in one task; larger groups are compared in pairs of blocks.
BLOCK = 4096

COUNTS = "shard int, range int, hashes binary, counts binary"
SETS = ("doc_id bigint, n_shingles bigint, same_as bigint, shared binary, "
        "range int, shard int, hashes binary, ids binary")


def first_shingles(size: np.ndarray, common: int) -> np.ndarray:
    """How many first shingles of a set hold ``common`` of those it shares with any similar set."""
    return np.minimum(size, size - -(-PERCENT * size // 100) + common)


def largest_small_set() -> int:
    sizes = np.arange(1, 1000)
    pairs = first_shingles(sizes, 2) * (first_shingles(sizes, 2) - 1) // 2
    return int(sizes[pairs <= first_shingles(sizes, 1) * (1 + LIST_LENGTH)].max())


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, in a row; and the offsets of the texts' sets."""
    words = split_words(texts)
    hashes = word_hashes(words, fold_case=True)
    count = np.diff(words.first)
    runs = run_hashes(hashes, SHINGLE_WORDS)
    document = np.repeat(np.arange(len(texts)), count)
    whole = np.flatnonzero(document[:len(runs)] == document[len(document) - len(runs):])
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    lone = [mixed(run_hashes(hashes[words.first[i]:words.first[i + 1]], int(count[i])) + np.uint64(count[i]))[0] for i in short]
    shingles = np.concatenate([runs[whole], np.array(lone, dtype=np.uint64)])
    document = np.concatenate([document[whole], short])
    if len(short):
        order = np.argsort(document, kind="stable")
        shingles, document = shingles[order], document[order]
    ends = np.searchsorted(document, np.arange(len(texts) + 1)).tolist()
    for start, end in zip(ends[:-1], ends[1:]):
        shingles[start:end].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[new], np.searchsorted(document[new], np.arange(len(texts) + 1))


def addressed(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash and its lower half, as one number: enough to tell shingles apart when counting shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def rarest_first(size: np.ndarray, owner: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The order of shingles by set, then rarity, then place in the set.

    All three are packed into one number, which sorts much faster than three keys do.
    """
    bits = np.uint64(int(size.max(initial=0)).bit_length())
    place = (np.arange(len(owner)) - offsets[owner]).astype(np.uint64)
    packed = np.sort((owner.astype(np.uint64) << np.uint64(8) | rarity) << bits | place)
    return offsets[owner] + (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def entries(shingles: np.ndarray, offsets: np.ndarray, rarity: np.ndarray, known: np.ndarray,
            chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Under which hashes the chosen sets are entered, and the set of each entry.

    ``known`` tells which shingles another document has: no other leads to a candidate.
    """
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    order = rarest_first(size, owner, offsets, rarity)
    place = np.arange(len(order)) - offsets[owner]
    small = largest_small_set()
    keys, owners = [], []
    use = known[order] & chosen[owner]
    single = use & (place < first_shingles(size, 1)[owner]) & ((size > small) | (size == 1))[owner]
    keys.append(shingles[order][single])
    owners.append(owner[single])
    # A set a third larger than a small one can still be similar to it.
    paired = np.flatnonzero(use & (place < first_shingles(size, 2)[owner]) & ((size > 1) & (size * PERCENT <= small * 100))[owner])
    ordered = shingles[order]
    for step in range(1, int(first_shingles(np.array([small * 100 // PERCENT]), 2)[0])):
        left, right = paired[:-step], paired[step:]
        together = owner[left] == owner[right]
        keys.append(mixed(ordered[left[together]] * np.uint64(3) + mixed(ordered[right[together]])))
        owners.append(owner[left[together]])
    return np.concatenate(keys), np.concatenate(owners)


def links_within(ids: np.ndarray, size: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links along which every document is reached that any chain of links reaches."""
    links = []
    shingles, length = np.concatenate(sets), np.array([len(s) for s in sets])
    left = np.arange(len(ids))
    while len(left) > 1:
        reached = [left[0]]
        left, shingles = left[1:], shingles[length[left[0]]:]
        while reached and len(left):
            one = reached.pop()
            owner = np.repeat(np.arange(len(left)), length[left])
            both = np.bincount(owner[shards.contained(shingles, sets[one])], minlength=len(left))
            linked = 100 * both >= PERCENT * (size[one] + size[left] - both)
            if linked.any():
                links += [(int(ids[one]), int(ids[other])) for other in left[linked]]
                reached += left[linked].tolist()
                shingles, left = shingles[~linked[owner]], left[~linked]
    return links


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles, directly or through others.

    Returns one row for each row of ``docs``: doc_id, n_shingles and
    component_id, the least id of its group.  A text of fewer words than a
    shingle is one shingle; a text without words, or a null one, has none and is
    a group of its own.  Rows with equal ids count as one document when linked.
    A row with a null id takes part in no group and has a null component_id.
    Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = id_and_text(docs)
    count = shards.shard_count(docs)
    texts = shards.dealt(docs, count)

    def ask(shard: int, table: pa.Table) -> pa.Table:
        hashes = shards.distinct(shingle_sets(shards.one_array(table.column("text")))[0])
        which = (addressed(hashes, count) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(which, prepend=-1))
        halves = hashes.astype(np.uint32)
        return pa.table({"range": which[cuts], "shard": np.full(len(cuts), shard, np.int32), "hashes": pa.array(
            [halves[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(which)))], pa.binary())})

    def count_shards(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(m, dtype=np.uint32) for m in table.column("hashes").to_pylist()]
        every = np.sort(np.concatenate(parts))
        starts = shards.starts_of_equals(every)
        times = np.diff(starts, append=len(every))
        several = every[starts][times > 1]
        # The exact number matters little for a common shingle; a byte holds its logarithm.
        level = np.minimum(255, 16 * np.log2(times[times > 1])).astype(np.uint8)
        found = [np.sort(p[shards.contained(p, several)]) for p in parts]
        return pa.table({
            "shard": table.column("shard"), "range": pa.array(np.full(len(parts), key[0].as_py(), np.int32)),
            "hashes": pa.array([f.tobytes() for f in found], pa.binary()),
            "counts": pa.array([level[np.searchsorted(several, f)].tobytes() for f in found], pa.binary())})

    def enter(shard: int, table: pa.Table, reply: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(shards.one_array(table.column("text")))
        ids, size = shards.ids_of(table.column("doc_id")), np.diff(offsets)
        owner = np.repeat(np.arange(len(size)), size)
        keys = [np.uint64(r) << np.uint64(32) | np.frombuffer(h, np.uint32).astype(np.uint64)
                for r, h in zip(reply.column("range").to_pylist(), reply.column("hashes").to_pylist())]
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        levels = np.frombuffer(b"".join(reply.column("counts").to_pylist()), np.uint8)
        order = np.argsort(keys)
        keys, levels = keys[order], levels[order]
        by_hash = np.argsort(shingles)
        elsewhere, rarity = np.zeros(len(shingles), dtype=bool), np.zeros(len(shingles), dtype=np.uint8)
        if len(keys):
            # In this order neighbours are looked up close to each other.
            own = addressed(shingles[by_hash], count)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found = keys[at] == own
            elsewhere[by_hash], rarity[by_hash] = found, np.where(found, levels[at], 0)
        # Of equal sets in the shard one stands for all: that of the least id.
        sums = np.zeros(len(size), dtype=np.uint64)
        np.add.at(sums, owner, mixed(shingles + np.uint64(1)))
        sums = mixed(sums + size.astype(np.uint64))
        known, least = shards.with_least_id(sums, ids)
        same_as = least[np.searchsorted(known, sums)]
        stands = (same_as == ids) & (size > 0) & (ids != shards.NULL_ID)
        starts = shards.starts_of_equals(shingles[by_hash])
        inside = np.empty(len(by_hash), dtype=bool)
        if len(by_hash):
            standing = np.add.reduceat(stands[owner[by_hash]], starts, dtype=np.int64)
            inside[by_hash] = np.repeat(standing > 1, np.diff(starts, append=len(by_hash)))
        shared = elsewhere | inside
        hashes, entered = entries(shingles, offsets, rarity, shared, stands)
        order = np.argsort(hashes)
        sent = shards.messages(shard, hashes[order], ids[entered[order]], max(1, count // 4))
        candidate = np.zeros(len(size), dtype=bool)
        candidate[entered] = True
        sets = pa.table({
            "doc_id": table.column("doc_id"), "n_shingles": size, "same_as": np.where(size > 0, same_as, ids),
            "shared": pa.array([shingles[a:b][shared[a:b]].tobytes() if c else None
                                for a, b, c in zip(offsets[:-1], offsets[1:], candidate)], pa.binary())})
        return pa.concat_tables([sets, sent], promote_options="default").select(
            ["doc_id", "n_shingles", "same_as", "shared", "range", "shard", "hashes", "ids"])

    def candidates(table: pa.Table) -> pa.Table:
        # All members of a list lead to its first one; of what is connected within the range, one link each is enough.
        hashes, ids, _ = shards.received(table)
        starts = shards.starts_of_equals(hashes)
        known, which = np.unique(ids, return_inverse=True)
        label = least_reached(len(known), which, np.repeat(which[starts], np.diff(starts, append=len(ids))))
        linked = label != np.arange(len(known))
        return pa.table({"a": known[linked], "b": known[label[linked]]})

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(table.column("candidates")), kind="stable")
        groups = np.asarray(table.column("candidates"))[order]
        ids, size = np.asarray(table.column("doc_id"))[order], np.asarray(table.column("n_shingles"))[order]
        sets = table.column("shared").to_pylist()
        starts = shards.starts_of_equals(groups)
        links = [link for a, b in zip(starts, np.append(starts[1:], len(groups)))
                 for link in links_within(ids[a:b], size[a:b], [np.frombuffer(sets[i], np.uint64) for i in order[a:b]])]
        return pa.table(np.array(links, dtype=np.int64).reshape(-1, 2).T.tolist() if links else [pa.array([], pa.int64())] * 2, names=["a", "b"])

    asked = shards.per_shard(texts, ask, "range int, shard int, hashes binary")
    counted = asked.groupBy("range").applyInArrow(count_shards, COUNTS)
    entered = shards.per_shard_with(texts, counted, enter, SETS).checkpoint()
    sets = entered.where("range is null").select("doc_id", "n_shingles", "same_as", "shared")
    met = (entered.where("range is not null").select("range", "shard", "hashes", "ids")
           .groupBy("range").applyInArrow(candidates, "a bigint, b bigint"))
    groups = connected_components(met).withColumnRenamed("component_id", "candidates")
    members = in_block_pairs(
        sets.where("shared is not null").dropDuplicates(["doc_id"]).join(groups.withColumnRenamed("id", "doc_id"), "doc_id"),
        "candidates", "doc_id", BLOCK)
    # Small groups share a task with others.
    members = members.select(
        "candidates", "doc_id", "n_shingles", "shared", "one", "two", (F.col("blocks") > 1).alias("large"),
        F.when(F.col("blocks") > 1, F.col("candidates")).otherwise(F.pmod(F.xxhash64("candidates"), F.lit(4 * count))).alias("task"))
    links = members.groupBy("task", "large", "one", "two").applyInArrow(compare, "a bigint, b bigint")
    copies = sets.where("same_as <> doc_id").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    found = connected_components(links.union(copies)).withColumnRenamed("id", "doc_id")
    return (sets.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

"""Dealing documents to shards so that linked ones lie together and every shard gets as many.

Balanced label propagation: documents begin in a shard by a hash of their id.
Round by round, a linked document that has more neighbours in another shard
asks to move there.  A shard lets in as many as its quota has room for.  The
first of a group of neighbours stays, so that two sides don't change places for
ever.  Single documents take no part and no room.  At last, shards that have too
many documents hand on single ones, which cuts no link, to those with too few.

Only ids and shards are shuffled, never texts.  Requests are counted by shard
and a hash of the id before room is given out, so no task has to see all
documents of a shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.components import stored
from stationflow.operators.sequence import with_sequence_number

#: Requests to a shard are let in or turned away in so many lots.
LOTS = 4096
MOST_ROUNDS = 4


def equal_text_links(texts: DataFrame, most: int) -> DataFrame:
    """A link from every document to the first with the same ``text_key``; columns ``doc`` and ``other``.

    A group of more than ``most`` documents is linked in as many parts as it takes.
    """
    sizes = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    members = (texts.join(sizes, "text_key")
               .withColumn("part", F.pmod(F.xxhash64("doc", F.lit(2)), F.ceil(F.col("copies") / most))))
    first = members.groupBy("text_key", "part").agg(F.min("doc").alias("other"))
    return members.join(first, ["text_key", "part"]).where("doc <> other").select("doc", "other").distinct()


def _begin(doc: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(doc), F.lit(shards)).cast("int")


def _requests(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Documents that have more neighbours in another shard than in their own, with that shard."""
    votes = (links.join(labels.select(F.col("doc").alias("other"), "shard"), "other")
             .groupBy("doc", "shard").agg(F.count(F.lit(1)).alias("votes"), F.min("other").alias("first")))
    wishes = votes.groupBy("doc").agg(F.max(F.struct("votes", (-F.col("shard")).alias("shard"))).alias("most"),
                                      F.min("first").alias("first"))
    at_home = votes.select("doc", "shard", F.col("votes").alias("home"))
    return (wishes.join(labels, "doc").join(at_home, ["doc", "shard"], "left")
            .where((F.col("first") < F.col("doc")) & (F.col("most.votes") > F.coalesce("home", F.lit(0))))
            .select("doc", (-F.col("most.shard")).alias("wanted")))


def propagate(links: DataFrame, shards: int, quota: int) -> DataFrame:
    """The shard of every linked document after they have moved together, at most ``quota`` in one; ``doc`` and ``shard``."""
    both = stored(links.union(links.select("other", "doc")).distinct())
    labels = stored(both.select("doc").distinct().select("doc", _begin(F.col("doc"), shards).alias("shard")))
    lot = F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(LOTS))
    for _ in range(MOST_ROUNDS):
        requests = stored(_requests(labels, both))
        if requests.isEmpty():
            break
        # One row for each shard, and for each shard and lot.
        sizes = labels.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
        room = sizes.select(F.col("shard").alias("wanted"), (quota - F.col("size")).alias("room"))
        queue = Window.partitionBy("wanted").orderBy("lot")
        let_in = (requests.groupBy("wanted", lot.alias("lot")).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("upto", F.sum("n").over(queue)).join(F.broadcast(room), "wanted", "left")
                  .where(F.col("upto") <= F.coalesce("room", F.lit(quota))).select("wanted", "lot"))
        moves = requests.withColumn("lot", lot).join(F.broadcast(let_in), ["wanted", "lot"], "left_semi")
        labels = stored(labels.join(moves, "doc", "left").select("doc", F.coalesce("wanted", "shard").alias("shard")))
    return labels


def _chosen(value: Column, options: list[tuple[int, Column]]) -> Column:
    """The option with the greatest bound that does not exceed the value."""
    result = F.lit(None)
    for bound, option in sorted(options, key=lambda o: o[0]):
        result = F.when(value >= bound, option).otherwise(result)
    return result


def even_out(rows: DataFrame, shards: int) -> DataFrame:
    """Give every row a ``slot`` in its shard, without gaps, and move the last ones of shards with too many rows.

    ``rows`` have a ``shard`` and are numbered in the order of ``single`` and
    ``near``.  Numbers of rows then differ by one at most.
    """
    numbered = with_sequence_number(rows, ["shard", "single", "near"])
    counts = dict.fromkeys(range(shards), 0) | {r.shard: r["count"] for r in numbered.groupBy("shard").count().collect()}
    total = sum(counts.values())
    largest = sorted(counts, key=lambda shard: (-counts[shard], shard))
    quota = {shard: total // shards + (place < total % shards) for place, shard in enumerate(largest)}
    starts = list(accumulate(counts.values(), initial=1))
    surplus = list(accumulate((max(0, counts[s] - quota[s]) for s in counts), initial=0))
    free = list(accumulate((max(0, quota[s] - counts[s]) for s in counts), initial=0))
    numbers = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    of_shard = lambda values: numbers(values)[F.col("shard")]

    slot = F.col("seq") - of_shard(starts)
    handed_on = F.when(slot >= of_shard(quota[s] for s in counts), of_shard(surplus) + slot - of_shard(quota[s] for s in counts))
    open_shards = [s for s in counts if quota[s] > counts[s]]
    placed = numbered.withColumns({"_slot": slot, "_place": handed_on})
    new_shard = _chosen(F.col("_place"), [(free[s], F.lit(s)) for s in open_shards])
    new_slot = _chosen(F.col("_place"), [(free[s], F.col("_place") + (counts[s] - free[s])) for s in open_shards])
    moved = F.col("_place").isNotNull()
    return (placed.withColumn("slot", F.when(moved, new_slot).otherwise(F.col("_slot")).cast("bigint"))
            .withColumn("shard", F.when(moved, new_shard).otherwise(F.col("shard")).cast("int"))
            .drop("seq", "_slot", "_place"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard, with equal texts together as far as even shards allow.

    ``docs`` needs doc_id and text; others are not read.  Returns one row for
    each row of ``docs``: doc_id, size (the text's bytes and 1), text_crc32,
    shard from 0, and slot, the place in the shard from 0 without gaps.
    Numbers of documents differ by one at most.  A null text is taken for an
    empty one.  Rows with one id, or none, are moved together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc")))
    quota = max(1, texts.count() // shards)
    labels = propagate(equal_text_links(texts, quota), shards, quota)
    linked = F.col("shard").isNotNull()
    rows = texts.join(labels, "doc", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("shard", _begin(F.col("doc"), shards)).alias("shard"),
        (~linked).alias("single"), F.when(linked, F.col("text_key")).otherwise(F.col("doc")).alias("near"))
    return even_out(rows, shards).select("doc_id", "size", "text_crc32", "shard", "slot")

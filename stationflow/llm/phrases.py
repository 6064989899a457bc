"""Mining word sequences that occur together more often than their parts would lead to expect.

The texts are seen as a weighted de Bruijn graph: a node is a run of three
words, and the run of four words over two overlapping nodes is an edge.  Only
edges are counted in the texts.  A shorter run is continued by a word each time
it occurs, except at the end of a piece of text.  So a run cut short there is
counted under its own name, and the count of every shorter run is the flow
through it: the sum of the edges that begin with it, and of the ends.

In the order of their words, all edges that begin with one run follow each
other.  They are dealt to tasks by ranges of that order, so that a run of any
frequency is spread evenly, and each task adds up all lengths in one pass.
Runs over a border between two ranges are put together afterwards.

A word that is itself too rare for a phrase ends a piece too, which changes no
count that matters and leaves far fewer edges.  Tasks know the other words from
a bitmap of fixed size; a rare word that shares a bit with one of them is
counted needlessly, but right.

A run on a path without branches has a continuation that occurs as often.
Such paths are compacted: of runs that (nearly) always occur within a longer
one only the longer one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.components import stored
from stationflow.llm.hashing import mixed, split_words, utf8_bytes, word_hashes

LONGEST = 4
RUN = [f"w{i + 1}" for i in range(LONGEST)]
#: Texts without a language are of this one.
UNKNOWN_LANGUAGE = "und"
#: Bytes of text whose edges are counted together before they are sorted.  A task needs about 60 times as
#: much memory, as a short word takes two bytes of text and a dozen numbers.
COUNTED_BYTES = 1 << 20
#: Size of the bitmap of words, of which Spark builds parts of so many bits.
WORD_BITS, PART_BITS = 1 << 25, 1 << 15

# Lower-case letters for A-Z; everything that ends a piece of text becomes a line feed.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8)] = 10


def _folded(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data])])


def _hashed_words(batch: pa.RecordBatch):
    """The words of a batch, their hashes by language, and which of them end a piece."""
    words = split_words(_folded(batch["text"]))
    languages = split_words(pa.array([f"<{lang}>".replace(" ", "_") for lang in batch["lang"].to_pylist()]))
    of_language = word_hashes(languages)[languages.first[:-1]]
    hashes = mixed(word_hashes(words) + np.repeat(of_language, np.diff(words.first))).view(np.int64)
    hashes[hashes == 0] = 1
    breaks = np.zeros(len(words.data) + 1, dtype=np.int32)
    np.cumsum(words.data == 10, out=breaks[1:])
    last = np.ones(len(words), dtype=bool)
    last[:-1] = breaks[words.start[1:]] != breaks[words.end[:-1]]
    ends = words.first[1:][np.diff(words.first) > 0] - 1
    last[ends] = True
    return words, hashes, last


def _edges(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The run of up to four words at every frequent word, with 0 for those beyond the piece's end, and its frequency."""
    for batch in slices(batches, most=COUNTED_BYTES):
        _, hashes, last = _hashed_words(batch)
        bits = hashes & (WORD_BITS - 1)
        known = (frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
        last[:-1] |= ~known[1:]
        hashes, last = hashes[known], last[known]
        if not len(hashes):
            continue
        after = np.flatnonzero(last)
        left = after[np.searchsorted(after, np.arange(len(hashes)))] - np.arange(len(hashes)) + 1
        runs = [hashes]
        for i in range(1, LONGEST):
            following = np.zeros(len(hashes), dtype=np.int64)
            following[:-i] = hashes[i:]
            runs.append(np.where(left > i, following, 0))
        whole = runs[0].view(np.uint64).copy()
        for run in runs[1:]:
            whole = mixed(whole * np.uint64(0xD6E8FEB86659FD93) + run.view(np.uint64))
        _, at, counts = np.unique(whole, return_index=True, return_counts=True)
        # Runs that begin alike take less room next to each other.
        order = np.lexsort((runs[1][at], runs[0][at]))
        at, counts = at[order], counts[order]
        yield pa.RecordBatch.from_arrays([pa.array(run[at]) for run in runs] + [pa.array(counts)], names=[*RUN, "n"])


def _flows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all runs from sorted edges: those of ``least`` and more, and all that may go on in another task."""
    def rows(keys: list[np.ndarray], sums: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
        columns = [key[keep] for key in keys]
        columns += [np.zeros(int(keep.sum()), dtype=np.int64)] * (LONGEST - len(keys))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in [*columns, sums[keep]]], names=[*RUN, "n"])

    # For each length the run that is not complete yet, and whether it is the task's first.
    open_runs: list[tuple[list[int], int, bool] | None] = [None] * LONGEST
    for batch in batches:
        if not batch.num_rows:
            continue
        words = [batch[name].to_numpy() for name in RUN]
        counts = batch["n"].to_numpy()
        changes = np.zeros(batch.num_rows, dtype=bool)
        changes[0] = True
        for length in range(1, LONGEST + 1):
            column = words[length - 1]
            changes[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(changes)
            keys, sums = [word[starts] for word in words[:length]], np.add.reduceat(counts, starts)
            border = np.zeros(len(starts), dtype=bool)
            held = open_runs[length - 1]
            if held is None:
                border[0] = True
            elif [int(key[0]) for key in keys] == held[0]:
                sums[0] += held[1]
                border[0] = held[2]
            else:
                keys = [np.concatenate([[value], key]) for value, key in zip(held[0], keys)]
                sums, border = np.concatenate([[held[1]], sums]), np.concatenate([[held[2]], border])
            open_runs[length - 1] = ([int(key[-1]) for key in keys], int(sums[-1]), bool(border[-1]))
            keep = (border | (sums >= least)) & (keys[-1] != 0)
            keep[-1] = False
            yield rows(keys, sums, keep)
    for held in open_runs:
        if held is not None and held[0][-1]:
            yield rows([np.array([value]) for value in held[0]], np.array([held[1]]), np.array([True]))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of each language with its hash and frequency."""
    for batch in slices(batches, most=COUNTED_BYTES):
        words, hashes, _ = _hashed_words(batch)
        distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        data, start, end = words.data.tobytes(), words.start[at], words.end[at]
        document = np.searchsorted(words.first, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct), batch["lang"].take(pa.array(document)),
             pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()).cast(pa.string()), pa.array(counts)],
            names=["hash", "lang", "word", "n"])


def _part(first: int, length: Column | int) -> list[Column]:
    """The words of a run from one place on, so many of them, as a run of its own."""
    return [F.coalesce(F.get(F.slice(F.array(*RUN), F.lit(first + 1), F.lit(length)), F.lit(i)), F.lit(0)).alias(name)
            for i, name in enumerate(RUN)]


def word_bitmap(hashes: DataFrame) -> np.ndarray:
    """The lower bits of all values of the column ``hash`` as a bitmap of fixed size."""
    bit = F.col("hash").bitwiseAND(F.lit(WORD_BITS - 1))
    parts = (hashes.groupBy(F.shiftright(bit, 15).alias("part"))
             .agg(F.bitmap_construct_agg(bit % PART_BITS).alias("bits")).collect())
    bitmap = np.zeros(WORD_BITS // 8, dtype=np.uint8)
    for part, bits in parts:
        bitmap[part * PART_BITS // 8:(part + 1) * PART_BITS // 8] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def frequent_runs(texts: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """All runs of one to four words that occur ``least`` times, as hashes ``w1`` to ``w4``, with ``length`` and ``n``."""
    frequent = word_bitmap(vocabulary.where(F.col("n") >= least))
    edges = texts.mapInArrow(lambda batches: _edges(batches, frequent), ", ".join(f"{name} bigint" for name in [*RUN, "n"]))
    flows = (edges.repartitionByRange(*RUN).sortWithinPartitions(*RUN)
             .mapInArrow(lambda batches: _flows(batches, least), edges.schema))
    length = sum((F.col(name) != 0).cast("int") for name in RUN)
    return (flows.groupBy(*RUN).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .withColumn("length", length))


def mine_phrases(docs: DataFrame, least: int = 30, absorbed: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each language.

    ``docs`` needs columns ``text`` and ``lang``; others are not read.  A-Z are
    lower-cased, and no phrase goes beyond a mark of punctuation or a line's
    end.  A phrase occurs ``least`` times or more (``a``).  Cut in two parts
    that occur ``l`` and ``r`` times, it scores 2,000,000 a / (l + r), rounded
    down; the weakest cut counts, the first of several.  A phrase goes if a
    longer one around it occurs at least ``absorbed`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, by rank from 1.  Equal scores are ranked by ``a``, then by phrase.
    Null texts have no words, and texts without a language are ``und``.
    Repeated documents count each time.  An empty table has no phrases.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    vocabulary = stored(texts.mapInArrow(_vocabulary, "hash bigint, lang string, word string, n bigint")
                        .groupBy("hash", "lang").agg(F.first("word").alias("word"), F.sum("n").alias("n")))
    runs = stored(frequent_runs(texts, vocabulary, least))
    phrases = runs.where("length > 1")

    # Paths without branches: the most frequent of the runs with one word more, on either side.
    around = [phrases.where(F.col("length") == length + 1).select(*_part(first, length), F.col("n").alias("longer"))
              for length in range(2, LONGEST) for first in (0, 1)]
    longer = around[0]
    for more in around[1:]:
        longer = longer.unionByName(more)
    longer = longer.groupBy(*RUN).agg(F.max("longer").alias("longer"))
    kept = (phrases.join(longer, RUN, "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < absorbed * F.col("n").cast("decimal(20,0)"))))

    def named(prefix: str, parts: list[Column]) -> Column:
        return F.struct(*parts).alias(prefix)

    cuts = [kept.where(F.col("length") == length).select(
                F.struct(*RUN).alias("phrase"), F.col("n").alias("a"), F.lit(cut).alias("cut"),
                named("left", _part(0, cut)), named("right", _part(cut, length - cut)))
            for length in range(2, LONGEST + 1) for cut in range(1, length)]
    all_cuts = cuts[0]
    for more in cuts[1:]:
        all_cuts = all_cuts.unionByName(more)
    counted = lambda side, name: runs.select(F.struct(*RUN).alias(side), F.col("n").alias(name))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").cast("bigint")
    scored = (all_cuts.join(counted("left", "l"), "left").join(counted("right", "r"), "right")
              .groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")))

    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = (scored.select("*", F.posexplode(F.array(*[F.col(f"phrase.{name}") for name in RUN])).alias("at", "hash"))
               .join(vocabulary.select("hash", "lang", "word"), "hash")
               .groupBy("phrase", "a", "weakest", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

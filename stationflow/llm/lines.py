"""Line deduplication: lines that an earlier document has already, up to a few edits.

Edits are counted in words for lines of LEAST_WORDS words or more, so that a
replaced word is one edit however long it is, and in characters for shorter
ones.  Each line of words is first written as a string with one sign for each
word, so that both kinds are handled alike.

How many edits still make a near copy depends on the length class of the
shorter line.  Of two lines with at most 2h + 1 edits between them, either the
left or the right half has h at most.  If that half is cut into h + 1 segments,
the edits leave one of them whole, and as many edits lie before it, seen from
the line's end, as segments; so it has moved by no more places than that.  Every
distinct line is entered under a few neighbouring substrings of each segment
and under others as many places apart, so that for every such move two of them
meet.  Most lines meet no other and are done.

The rest may be in large groups of copies of one text, so not all pairs are
compared.  An edit changes RUN_SIGNS runs of so many signs at most.  So two near
copies share one of the few rarest runs of each, and lines with edits of their
own, which make rare runs, meet few others.  Every line is first compared with
the earlier line under each of its runs that has the fewest runs of its own: the
common text, if there is one.  Only lines that are no near copies of it are
compared with all earlier lines under their runs that are of about the same
length and have about the same words.  The edit distance looks at the diagonals
within the limit alone.

Everything is an expression or a join.  Texts are shuffled once, by document;
a line that very many documents share is one row after the first aggregation.
"""

from __future__ import annotations

import json
from functools import reduce
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import id_and_text
from stationflow.llm.components import stored

#: Shorter lines go only if they are repeated exactly: an edit makes another line of them.
LEAST_CHARACTERS = 20
#: From this number of words on, edits are counted in words.
LEAST_WORDS = 8
#: Least number of words of each class, and the word edits up to which its lines are near copies.  Classes
#: with the same edits are apart because lines of about one length have longer segments in common.
WORD_CLASSES = ((LEAST_WORDS, 1), (12, 1), (16, 1), (24, 1), (32, 3), (48, 3), (64, 3), (96, 3), (128, 5), (192, 5),
                (256, 7), (512, 9), (1024, 13), (2048, 19), (4096, 27), (8192, 39))
#: The same for lines of fewer words, in characters.
CHARACTER_CLASSES = ((LEAST_CHARACTERS, 1), (26, 1), (34, 1), (44, 1), (58, 1), (80, 1))
#: Signs in a run.  The shortest lines of every class have more runs than their edits can change.
RUN_SIGNS = 3
NULL_ID = 2**63 - 1


def substrings(number: int, least: int, edits: int) -> tuple[list[list[int]], list[list[int]]]:
    """What lines of a class are entered and looked up under: tag, start and size of substrings, for ``substr``."""
    own, wanted = [], []
    most = edits // 2
    size = least // 2 // (most + 1)
    for i in range(most + 1):
        near = min(isqrt(2 * i + 1), size)
        length = size - near + 1
        apart = [near * j + near - 1 - i for j in range(ceil((2 * i + 1) / near))]
        for places, moves in ((own, range(near)), (wanted, apart)):
            for at in (size * i + move for move in moves):
                places.append([2 * (1000 * number + i), at + 1, length])
                places.append([2 * (1000 * number + i) + 1, -at - length, length])
    return own, wanted


def line_keys(signs: Column, classes: tuple[tuple[int, int], ...], first_number: int) -> Column:
    """Hashes of the substrings that a line is entered and looked up under.

    A line that is hardly longer than those of the class below is looked up there too.
    """
    keys = F.lit(None)
    table = lambda places: F.from_json(F.lit(json.dumps(places)), "array<array<int>>")
    below: list[list[int]] = []
    for number, (least, edits) in enumerate(classes):
        entered, sought = substrings(first_number + number, least, edits)
        own = entered + [place for place in sought if place not in entered]
        keys = F.when(F.length(signs) >= least, table(own + below)).otherwise(keys)
        if below:
            keys = F.when(F.length(signs) >= least + classes[number - 1][1], table(own)).otherwise(keys)
        below = sought
    return F.transform(keys, lambda p: F.xxhash64(p[0], signs.substr(p[1], p[2])))


def edits_allowed(size: Column) -> Column:
    """The edits up to which a line of this size is a near copy of one that is no shorter; see ``with_signs``."""
    return reduce(lambda below, c: F.when(size >= c[0], c[1]).otherwise(below), WORD_CLASSES, F.lit(1))


def with_signs(lines: DataFrame) -> DataFrame:
    """Add what lines are compared by.

    ``signs``: a sign for each word, or the characters themselves if there are
    few words, two bytes each.  A word's sign is one of 51,200 by its hash, so
    that a line may rarely count as one edit nearer than it is.
    ``size``: the number of words, or less than zero by the number of characters.
    """
    # Characters from U+1000 to U+D7FF have four hexadecimal digits and none is half of another.
    codes = F.transform(F.split("line", " "), lambda word: F.pmod(F.xxhash64(word), F.lit(0xC800)) + 0x1000)
    by_words = F.size("codes") >= LEAST_WORDS
    return (lines.withColumn("codes", codes)
            .withColumn("signs", F.when(by_words, F.unhex(F.array_join(F.transform("codes", F.hex), "")))
                        .otherwise(F.encode("line", "UTF-16BE")))
            .withColumn("size", F.when(by_words, F.size("codes")).otherwise(-F.length("line")))
            .drop("codes"))


def runs(length: int) -> Column:
    """Hashes of the different runs of so many signs."""
    last = (F.length("signs") / 2).cast("int") - length
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda at: F.hash(
        F.substring("signs", 2 * at + 1, F.lit(2 * length)))))


def lines_that_meet(lines: DataFrame) -> DataFrame:
    """The distinct lines that share a substring with another, with what tells whether two may be near copies.

    ``edits``: the edits allowed.  ``kinds``: 64 bits that say whether the
    different signs of each of so many kinds are odd in number.  ``runs``: the
    hashes of all runs of RUN_SIGNS signs.
    """
    # One aggregate for all columns: both uses below then read the same shuffled rows.
    distinct = (with_signs(lines.where(F.length("line") >= LEAST_CHARACTERS)).groupBy("hash")
                .agg(F.min(F.struct("doc", "size", "signs")).alias("line")).select("hash", "line.*"))
    written = distinct.select("hash", "size", F.decode("signs", "UTF-16BE").alias("signs"))
    keys = F.when(F.col("size") > 0, line_keys(F.col("signs"), WORD_CLASSES, 100)).otherwise(
        line_keys(F.col("signs"), CHARACTER_CLASSES, 0))
    others = Window.partitionBy("key").orderBy("hash")
    met = (written.select("hash", F.explode(keys).alias("key"))
           .select("hash", F.lag("hash").over(others).alias("before"), F.lead("hash").over(others).alias("after"))
           .where("before <> hash or after <> hash").select("hash").distinct())
    kinds = F.aggregate(runs(1), F.lit(0).cast("bigint"), lambda bits, sign: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(sign, F.lit(64)))))
    # Not a semi join, which Spark would move before the aggregate, so that all words were read again.
    return stored(distinct.join(met, "hash").withColumn("edits", edits_allowed(F.col("size")))
                  .withColumn("kinds", kinds).withColumn("runs", runs(RUN_SIGNS)))


def under_rare_runs(lines: DataFrame) -> DataFrame:
    """Each line once for each of its rarest runs that another has too, with the number of runs of its own."""
    counted = (lines.select("hash", F.explode("runs").alias("run"))
               .withColumn("times", F.count("*").over(Window.partitionBy("run"))))
    shared = (counted.where("times > 1").groupBy("hash")
              .agg(F.sort_array(F.collect_list(F.struct("times", "run"))).alias("shared")))
    # One more than the edits can change, and another because some characters are two signs.
    needed = RUN_SIGNS * F.col("edits") + 2 - F.col("own")
    return stored(lines.withColumn("n_runs", F.size("runs")).drop("runs").join(shared, "hash")
                  .withColumn("own", F.col("n_runs") - F.size("shared"))
                  .withColumn("run", F.explode(F.slice("shared", F.lit(1), F.greatest(needed, F.lit(0)))["run"]))
                  .drop("n_runs", "shared"))


def near_lines(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that are near copies of a line that first occurs in an earlier document."""
    lines = lines_that_meet(lines)
    entries = under_rare_runs(lines)
    most = F.least("edits", "earlier_edits")
    apart = F.abs(F.col("size") - F.col("earlier_size"))
    changed = F.bit_count(F.col("kinds").bitwiseXOR(F.col("earlier_kinds")))
    # A word replaced changes two kinds at most, one added or left out one; a character may be two signs.
    near = ((F.col("earlier_doc") < F.col("doc")) & (apart <= most)
            & (changed <= F.when(F.col("size") > 0, 2 * most - apart).otherwise(4 * most))
            & F.expr("levenshtein(decode(signs, 'UTF-16BE'), decode(earlier_signs, 'UTF-16BE'), least(edits, earlier_edits)) >= 0"))
    earlier = lambda rows: rows.select([F.col(name).alias(f"earlier_{name}") for name in rows.columns])

    before = Window.partitionBy("run").orderBy("doc", "hash").rowsBetween(Window.unboundedPreceding, -1)
    plainest = entries.select("hash", F.min(F.struct("own", "hash")).over(before)["hash"].alias("earlier_hash"))
    found = stored(plainest.where("earlier_hash is not null").distinct().join(lines, "hash")
                   .join(earlier(lines), "earlier_hash").where(near).select("hash").distinct())
    # One earlier near copy is enough, so a semi join need not make a row for each.
    more = (entries.join(found, "hash", "left_anti")
            .join(earlier(entries), (F.col("run") == F.col("earlier_run")) & near, "left_semi").select("hash").distinct())
    return found.union(more).withColumn("near", F.lit(True))


def without(lines: Column, places: Column) -> Column:
    """An array without the elements at the given places, which are in order and count from 0."""
    starts = F.concat(F.array(F.lit(-1)), places)
    # The array is bound to a name by the outer function, so that it is made once and not for each piece.
    return F.transform(F.array(lines), lambda all_lines: F.flatten(F.zip_with(
        starts, F.concat(places, F.array(F.size(all_lines))),
        lambda before, after: F.slice(all_lines, before + 2, after - before - 1))))[0]


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same rows and columns, the text without repeated lines, and their number as ``_n_dropped``.

    What is dropped, and from which rows, is said at ``drop_repeated_lines``.
    """
    split = F.split("text", "\n", -1)
    known_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    lines = (id_and_text(docs).select(known_id.alias("doc"), F.xxhash64("text").alias("text_hash"),
                                      F.posexplode(split).alias("place", "line"))
             .where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("hash", F.xxhash64("line")))
    distinct = lines.groupBy("hash").agg(F.min("doc").alias("first"), F.count("*").alias("times"))
    near = near_lines(lines.select("doc", "line", "hash"))
    repeated = distinct.join(near, "hash", "left").where("near or times > 1")
    dropped = (lines.select("hash", "doc", "text_hash", "place").join(repeated, "hash").where("near or doc > first")
               .groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"))
               .agg(F.sort_array(F.collect_set("place")).alias("_places")))
    left = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(without(split, F.col("_places")), "\n"))
    return (docs.withColumn("_doc", known_id).withColumn("_text_hash", F.xxhash64("text"))
            .join(dropped, ["_doc", "_text_hash"], "left").withColumn("text", left)
            .withColumn("_n_dropped", F.when(F.col("_places").isNull(), 0).otherwise(F.size("_places")).cast("bigint"))
            .select(*docs.columns, "_n_dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop every line that repeats a line of a document with a smaller id, or nearly does.

    Lines without a letter or digit always stay.  Lines of LEAST_CHARACTERS or
    more also go if they are near copies: as many edits apart as WORD_CLASSES
    allows the shorter line, or one character if both have fewer than
    LEAST_WORDS words.  Lines are judged on the input, not on what is left.
    Returns one row for each row of ``docs``: doc_id, n_lines, n_dropped, the
    text left, and text_hash, which tells by the text given which of several
    rows with one id it is.  A null text stays null and has no lines.  A null id
    counts as larger than all others; rows with equal ids never drop lines of
    each other, and repeats within a document stay.  Other columns are not read.
    """
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("bigint")
    texts = id_and_text(docs).withColumn("n_lines", size).withColumn("text_hash", F.xxhash64("text"))
    return cut_repeated_lines(texts).select("doc_id", "n_lines", F.col("_n_dropped").alias("n_dropped"), "text", "text_hash")

"""Substring deduplication: passages of many words that an earlier document has too.

Search by seeds: in every run of LEAST_WORDS words, the six-word string of the
lowest hash is its seed.  Equal runs have equal seeds, and neighbouring runs
mostly share one, so there are far fewer seeds than words.

1. Shards compare their seeds; only those found elsewhere matter from here on.
2. All runs with such a seed are looked up by their hashes, with the least id
   that has each.
3. Runs found earlier are joined where they overlap, which gives the maximal
   repeated passages; their words are cut out.

Runs are always those of the input, also where they lie in passages that are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm import shards
from stationflow.llm.batches import id_and_text
from stationflow.llm.bpe import ragged
from stationflow.llm.hashing import Words, mixed, run_hashes, sliding, split_words, word_hashes

LEAST_WORDS = 13
SEED_WORDS = 6

SCHEMA = ("doc_id bigint, n_words bigint, n_removed bigint, passages array<struct<start: bigint, end: bigint>>, "
          "kept string")


class Runs:
    """Runs of so many words within single documents: seed, hash and document of each, by its first word."""

    def __init__(self, texts: pa.Array, length: int):
        self.words = split_words(texts)
        hashes = word_hashes(self.words)
        document = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        count = max(0, len(hashes) - length + 1)
        self.first = np.flatnonzero(document[:count] == document[len(document) - count:])
        self.document = document[self.first]
        self._hashes, self._length = hashes, length

    def seeds(self) -> np.ndarray:
        seed_words = min(SEED_WORDS, self._length)
        lowest = sliding(np.minimum, run_hashes(self._hashes, seed_words), self._length - seed_words + 1)
        # Lowest hashes are low numbers; mixed again, they spread over all ranges.
        return mixed(lowest[self.first])

    def hashes(self) -> np.ndarray:
        return run_hashes(self._hashes, self._length)[self.first]


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    length = words.end - words.start + 1
    chosen = np.flatnonzero(kept)
    out = words.data[np.minimum(ragged(words.start[chosen], length[chosen]), len(words.data) - 1)]
    ends = np.cumsum(length[chosen])
    out[ends - 1] = 0x20
    per_text = np.concatenate([[0], np.cumsum(kept)])[words.first]
    bounds = np.concatenate([[0], ends])[per_text]
    data = out.tobytes()
    return pa.array([data[a:b - 1].decode() if b > a else "" for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
                    pa.string())


def cut_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Cut every passage of at least ``least_words`` words that a document with a smaller id has too.

    Returns one row for each row of ``docs``: doc_id, n_words, n_removed, the
    passages cut (word numbers from 0) and the kept words, joined by single
    spaces.  A null or empty text has no words.  A null id counts as larger than
    all others; rows with equal ids never cut from each other, and repeats
    within a document stay.  Other columns are not read.
    """
    docs = id_and_text(docs)
    count = shards.shard_count(docs)
    texts = shards.dealt(docs, count)

    def seeds(shard: int, table: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")), least_words)
        return shards.messages(shard, shards.distinct(runs.seeds()), None, count)

    def extended(shard: int, table: pa.Table, reply: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")), least_words)
        shared = shards.contained(runs.seeds(), shards.answered(reply))
        ids = shards.ids_of(table.column("doc_id"))[runs.document[shared]]
        return shards.messages(shard, *shards.with_least_id(runs.hashes()[shared], ids), count)

    def cut(_, table: pa.Table, reply: pa.Table) -> pa.Table:
        runs = Runs(shards.one_array(table.column("text")), least_words)
        hashes, ids = runs.hashes(), shards.ids_of(table.column("doc_id"))[runs.document]
        known, least = shards.with_least_id(hashes, ids)
        repeated = shards.contained(hashes, shards.answered(reply))
        if len(known):
            repeated |= least[np.searchsorted(known, hashes)] < ids
        words = runs.words
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        depth[runs.first[repeated]] += 1
        depth[runs.first[repeated] + least_words] -= 1
        covered = np.cumsum(depth[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": np.diff(words.first), "n_removed": removed,
                         "passages": shards.spans_of(covered, words.first), "kept": joined(words, ~covered)})

    asked = shards.per_shard(texts, seeds, shards.MESSAGE)
    compared = shards.per_shard_with(texts, shards.found_elsewhere(asked), extended, shards.MESSAGE)
    return shards.per_shard_with(texts, shards.found_earlier(compared), cut, SCHEMA)

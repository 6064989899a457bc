"""Shards of linked documents, on texts made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from stationflow.llm.balance import shard_documents


def _placed(spark, rows, shards=8):
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id bigint, text string, shard int, slot string").repartition(4)
    placed = shard_documents(docs, shards).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    counts = [len(slots[shard]) for shard in range(shards)]
    assert set(slots) <= set(range(shards)) and sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter(
        (doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc_id, text in rows)
    return {row.doc_id: row.shard for row in placed}


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"group {i % 60}" if i < 300 else f"single é {i}") for i in range(803)]
    shard_of = _placed(spark, rows)
    together = defaultdict(set)
    for i, text in rows:
        together[text].add(shard_of[i])
    assert all(len(found) == 1 for found in together.values())


def test_a_group_larger_than_a_shard_fills_few_of_them(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(1200)]
    shard_of = _placed(spark, rows)
    share = Counter(shard_of[i] for i, text in rows if text == "copy").most_common()
    assert len(share) == 3


@pytest.mark.parametrize("rows", [
    [], [(None, None)], [(1, "a"), (1, "a"), (1, "b"), (None, ""), (None, None), (2, None)] * 3, [(i, "same") for i in range(40)],
], ids=["empty", "nulls", "repeated", "all equal"])
def test_odd_tables_are_dealt_evenly(spark, rows):
    _placed(spark, rows)

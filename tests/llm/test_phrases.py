"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import phrases
from stationflow.llm.phrases import mine_phrases

PIECE = re.compile("[.,;:!?\x0A-\x0D]")
WORD = re.compile("[^\x20\x09]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def _mined(rows, least, absorbed, most):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in PIECE.split((text or "").translate(LOWER)):
            found = WORD.findall(piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    phrases = {run: a for run, a in counts.items() if len(run) > 2 and a >= least}
    within = {(run[0], *run[i:i + n]) for run, a in phrases.items() for n in range(2, len(run) - 1)
              for i in range(1, len(run) - n + 1) if 100 * a >= absorbed * counts[(run[0], *run[i:i + n])]}
    ranked = defaultdict(list)
    for run, a in phrases.items():
        if run not in within:
            parts = [(counts[run[:cut + 1]], counts[(run[0], *run[cut + 1:])]) for cut in range(1, len(run) - 1)]
            score, _, left, right = min((2000000 * a // (l + r), cut, l, r) for cut, (l, r) in enumerate(parts))
            ranked[run[0]].append((-score, -a, " ".join(run[1:]).encode(), left, right))
    return {(lang, rank + 1, phrase.decode(), -a, l, r, words[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most])}


def _rows():
    rng = random.Random(11)
    vocabulary = ["of", "the", "The", "été", "x", "%", " ", "new", "york", "city"]
    texts = []
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), "in the long run" if i % 2 else "as far as")
        texts.append(("".join(word + rng.choice([" ", " ", " ", "\t", ". ", "\n"]) for word in words), rng.choice(["en", "fr", None])))
    return texts + [(None, "en"), ("", None), (" \n.", "de"), ("of the " * 5000, "en"), ("of the " * 5000, "en")]


@pytest.mark.parametrize("least,most", [(5, 2000), (30, 10)])
def test_mined_phrases_equal_plain_counts(spark, least, most):
    rows = _rows()
    # Columns with names that the job uses itself must not matter.
    docs = spark.createDataFrame([(*row, 1, "w") for row in rows], "text string, lang string, n int, w1 string").repartition(5)
    got = [tuple(r) for r in mine_phrases(docs, least=least, most=most).collect()]
    assert len(got) == len(set(got)) and set(got) == _mined(rows, least, 80, most)


def test_a_run_over_many_ranges_is_counted_once(spark):
    # One pair of words begins most runs; ranges of the order divide it.
    rng = random.Random(2)
    rows = [("hot pair " + " ".join(f"{rng.randrange(10**9)}" for _ in range(2)), "en") for _ in range(3000)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    assert {tuple(r) for r in mine_phrases(docs).collect()} == _mined(rows, 30, 80, 2000)


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counting_short_words_takes_little_memory():
    text = " ".join(random.Random(5).choices("abcdefgh", k=50_000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 80, "lang": ["en"] * 80})
    all_words = np.full(phrases.WORD_BITS // 8, 255, dtype=np.uint8)
    tracemalloc.start()
    try:
        counted = sum(sum(edges["n"].to_pylist()) for edges in phrases._edges(iter([batch]), all_words))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 80 * 50_000
    assert peak < 150_000_000

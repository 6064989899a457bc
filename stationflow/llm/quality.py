"""Quality rules: compression bands over whole documents and fixed chunks, and plain counts.

Text that repeats itself compresses far better than prose of its length, and
random strings or encoded data far worse.  Longer texts compress better in any
case, so each band of lengths has its own limits; chunks of fixed length show
long documents of which only a part is repetitive or incompressible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from stationflow.llm.batches import id_and_text, map_texts
from stationflow.llm.hashing import mixed, run_hashes, split_words, word_hashes

#: From so many bytes on: the lowest and the highest ratio of plain to compressed size that prose has.
#: Prose in European languages lies between 1.0 and 1.9 at 256 bytes, and 2.3 and 2.9 at 64 KB.
BANDS = ((0, 0.0, 2.6), (256, 0.95, 2.8), (512, 1.2, 3.1), (1024, 1.4, 3.4), (4096, 1.5, 3.8), (16384, 1.6, 4.4), (65536, 1.6, 5.5))
CHUNK_BYTES = 4096
#: The share of a document's chunks that may lie outside the band of their length.
CHUNKS_OUTSIDE = 0.2
LEVEL = 3

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WORDS = 8

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, ratio double, chunks_outside double, in_band boolean")


def within(size: int, ratio: float) -> bool:
    """Whether a text of so many bytes may have this ratio."""
    _, low, high = next(b for b in reversed(BANDS) if size >= b[0])
    return low <= ratio <= high


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside their band, and the verdict.  An empty text is within."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(text) / len(compressor.compress(text))
    outside = 0.0
    if len(text) > CHUNK_BYTES:
        parts = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        outside = sum(not within(len(p), len(p) / len(compressor.compress(p))) for p in parts) / len(parts)
    return ratio, outside, within(len(text), ratio) and outside <= CHUNKS_OUTSIDE


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, symbols and words in repeated runs of each text."""
    words = split_words(texts)
    size = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    ends = np.cumsum(size)
    places = lambda marked: np.diff(np.searchsorted(np.flatnonzero(marked), np.concatenate([[0], ends])))
    first = words.first
    n_words = np.diff(first)
    later_bytes = np.concatenate([[0], np.cumsum(words.end - words.start)])[first]
    document = np.repeat(np.arange(len(texts)), n_words)
    runs = run_hashes(word_hashes(words), REPEAT_WORDS)
    whole = np.flatnonzero(document[:len(runs)] == document[REPEAT_WORDS - 1:]) if len(runs) else np.zeros(0, np.int64)
    keys = mixed(runs[whole] + mixed(document[whole].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    depth[whole[again]] += 1
    depth[whole[again] + REPEAT_WORDS] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])[first]
    return {"n_words": n_words, "word_chars": np.diff(later_bytes) - places((words.data & 0xC0) == 0x80),
            "n_symbols": places(SYMBOLS[words.data]), "n_repeat_words": np.diff(covered)}


def score_documents(docs: DataFrame) -> DataFrame:
    """Counts and compression verdict of every whole text.

    Returns one row for each row of ``docs``: doc_id; n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words; ratio, chunks_outside and
    in_band, the verdict.  A null or empty text has counts of zero, ratio 1 and
    is in band.  Rows with equal or null ids stay apart; other columns are not read.
    """
    def work(_, texts: pa.Array) -> dict:
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        found = counts(texts)
        strings = texts.fill_null("").to_pylist()
        verdicts = [compression(s.encode(), compressor) for s in strings]
        return {"n_words": found["n_words"], "word_chars": found["word_chars"], "n_symbols": found["n_symbols"],
                "n_dup_lines": pa.array([repeated_lines(s) for s in strings], pa.int64()),
                "n_repeat_words": found["n_repeat_words"],
                "ratio": pa.array([v[0] for v in verdicts], pa.float64()),
                "chunks_outside": pa.array([v[1] for v in verdicts], pa.float64()),
                "in_band": pa.array([v[2] for v in verdicts], pa.bool_())}

    return map_texts(id_and_text(docs), work, SCHEMA)

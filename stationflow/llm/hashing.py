"""Vectorised word splitting and hashing over whole batches of texts.

A word is a maximal run of characters other than the space and the five ASCII
control characters from tab to carriage return.  In UTF-8 those six characters
are single bytes that occur in no other character, so words are found on the
raw bytes of an Arrow string column, without making Python strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(
    1, 1 << 63, 256, dtype=np.uint64)
#: Bytes hashed at once, so that the working arrays stay in the processor's cache.
_BLOCK = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, _BLOCK + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 4 * _BLOCK:
            _powers[base] = known
    return known[:count]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each text starts (and the last ends)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """All words of a batch: byte spans, and for each text the index of its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    data, offsets = utf8_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SEPARATOR[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; fold_case lowers A-Z first."""
    out = np.empty(len(words), dtype=np.uint64)
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    at = 0
    while at < len(words):
        origin = words.start[at]
        stop = max(at + 1, int(np.searchsorted(words.end, origin + _BLOCK, side="right")))
        span = words.data[origin:words.end[stop - 1]]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(values[span] * powers(_BASE, len(span)), out=sums[1:])
        start, end = words.start[at:stop] - origin, words.end[at:stop] - origin
        out[at:stop] = (sums[end] - sums[start]) * powers(_INVERSE, len(span))[start]
        at = stop
    return mixed(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive word hashes, by its first word."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:i + count]
    return mixed(out)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every run of so many consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values

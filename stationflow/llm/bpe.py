"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

The vocabulary file is a ``tokenizers`` JSON file of the word-end kind: texts
are composed (NFC), lower-cased and cut into pieces at white space and between
letters, digits and other characters; the bytes of a piece are merged by rank,
its last part carrying an end-of-word mark.  Ids equal those of that library,
strings of special tokens in a text included.

White space never takes part in a token, so a batch of texts is encoded through
its distinct space-free strings, and these through their distinct pieces.  All
pieces of like length are merged side by side: the parts of a piece and the rank
of each adjacent pair lie in one row each; again and again the lowest rank of
the row is looked up, its boundary deleted and the two neighbouring ranks
refreshed.  Pieces of very many bytes, where repeated scans would take quadratic
time, keep their pairs in a heap instead and give the same parts.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from stationflow.llm.hashing import split_words, word_hashes

#: White space as Unicode defines it, other than the six ASCII characters that already part words.
OTHER_SPACE = re.compile("[\x85\xa0  -     　]")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|[\x1c-\x1f]+|\n")
WORD_END = "</w>"
#: Pieces of more bytes than this are merged with a heap.
SCAN_AT_MOST = 48
#: Pieces merged side by side, so that their rows stay in the processor's cache.
ROWS = 4096
#: Distinct strings whose ids a process remembers before it starts anew.
REMEMBERED = 600_000
NEVER = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, .. for length[0] values, then the same for the next, in one array."""
    total = int(length.sum())
    first = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - first, length)


class WordBpe:
    """Encoder and decoder for one vocabulary; ``source`` is the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.inner = np.array([ids[c] for c in byte_characters()], dtype=np.int64)
        self.last = np.array([ids[c + WORD_END] for c in byte_characters()], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = np.append(keys[order], -1), np.append(order, NEVER).astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        nothing = np.zeros(0, dtype=np.int64)
        self.memory = np.zeros(0, dtype=np.uint64), nothing, nothing, np.zeros(0, dtype="<u4")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, or NEVER."""
        wanted = left << 32 | right
        at = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[at] == wanted, self.rank[at], NEVER)

    def merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Final parts of pieces of one length, a row each; freed places hold -1."""
        done = np.full_like(parts, -1)
        rows, columns = np.arange(len(parts)), np.arange(parts.shape[1])
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            over = lowest == NEVER
            if over.any():
                done[rows[over], :parts.shape[1]] = parts[over]
                keep = ~over
                rows, parts, ranks, at, lowest = rows[keep], parts[keep], ranks[keep], at[keep], lowest[keep]
            if not len(rows):
                return done
            each, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, at] = self.merged[lowest]
            parts = parts[columns[:width + 1] != at[:, None] + 1].reshape(len(rows), width)
            ranks = ranks[columns[:width] != at[:, None]].reshape(len(rows), width - 1)
            has = at > 0
            ranks[each[has], at[has] - 1] = self.ranks(parts[each[has], at[has] - 1], parts[each[has], at[has]])
            has = at < width - 1
            ranks[each[has], at[has]] = self.ranks(parts[each[has], at[has]], parts[each[has], at[has] + 1])
        done[rows, :1] = parts
        return done

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Final parts of one long piece."""
        part, count = parts.tolist(), len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        first = self.ranks(parts[:-1], parts[1:])
        waiting = [(int(first[i]), int(i), part[i], part[i + 1]) for i in np.flatnonzero(first != NEVER)]
        heapq.heapify(waiting)

        def offer(left: int) -> None:
            if left >= 0 and after[left] < count:
                right = part[after[left]]
                at = int(np.searchsorted(self.keys[:-1], part[left] << 32 | right))
                if self.keys[at] == part[left] << 32 | right:
                    heapq.heappush(waiting, (int(self.rank[at]), left, part[left], right))

        while waiting:
            rank, left, a, b = heapq.heappop(waiting)
            right = after[left]
            if right >= count or part[left] != a or part[right] != b:
                continue
            part[left], part[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return np.array([p for p in part if p >= 0], dtype=np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has."""
        joined = np.frombuffer("".join(pieces).encode(), dtype=np.uint8)
        length = np.fromiter((len(p) if p.isascii() else len(p.encode()) for p in pieces), np.int64, len(pieces))
        end = np.cumsum(length)
        parts = self.inner[joined]
        parts[end - 1] = self.last[joined[end - 1]]
        order = np.argsort(length, kind="stable")
        found = np.full(len(parts), -1, dtype=np.int64)
        start = end - length
        at = 0
        while at < len(order):
            size = int(length[order[at]])
            if size > SCAN_AT_MOST:
                one = order[at]
                ids = self.merge_long(parts[start[one]:end[one]])
                found[start[one]:start[one] + len(ids)] = ids
                at += 1
                continue
            stop = min(at + ROWS, int(np.searchsorted(length[order], size, side="right")))
            places = start[order[at:stop]][:, None] + np.arange(size)
            found[places] = self.merge_rows(parts[places])
            at = stop
        used = found >= 0
        counts = np.add.reduceat(used, start) if len(pieces) else np.zeros(0, np.int64)
        return found[used], counts

    def folded(self, text: str | None) -> str:
        """A text composed and lower-cased, with plain spaces; strings of special tokens stay and stand alone."""
        if not text:
            return ""
        if self.special_split is not None and self.special_split.search(text):
            return "".join(f" \0{self.special[plain]} " if i % 2 else self.folded(plain).replace("\0", "\0\0")
                           for i, plain in enumerate(self.special_split.split(text)))
        # Lower-casing maps each character by itself: a capital sigma at a word's end is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text if text.isascii() else OTHER_SPACE.sub(" ", text)

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (unsigned 32-bit), and the offsets at which each text's ids start and the last ends."""
        with_special = [self.special_split is not None and bool(t) and bool(self.special_split.search(t)) for t in texts]
        words = split_words(pa.array([self.folded(t) for t in texts], pa.large_string()))
        hashes = word_hashes(words)
        if any(with_special):
            # Only in these texts does a word that starts with a NUL and a digit name a special token.
            hashes ^= np.repeat(np.array(with_special, np.uint64), np.diff(words.first))
        order = np.argsort(hashes)
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(new) - 1
        start, count, ids = self._ids_of(hashes[order[new]], order[new], words, with_special)
        lengths = count[which]
        out = ids[ragged(start[which], lengths)]
        return out, np.concatenate([[0], np.cumsum(lengths)])[words.first]

    def _ids_of(self, wanted: np.ndarray, one: np.ndarray, words, with_special: list[bool]):
        """Where the ids of each distinct word start, how many it has, and the array that holds them."""
        known, start, count, ids = self.memory
        at = np.searchsorted(known, wanted)
        there = np.append(known, wanted[-1:] + np.uint64(1))[at] == wanted
        missing = np.flatnonzero(~there)
        if len(missing):
            if len(known) > REMEMBERED:
                known, start, count, ids = (x[:0] for x in self.memory)
                missing, at = np.arange(len(wanted)), np.zeros(len(wanted), dtype=np.int64)
            more, each = self._encode_strings(words, one[missing], with_special)
            start = np.insert(start, at[missing], len(ids) + np.cumsum(each) - each)
            count = np.insert(count, at[missing], each)
            known = np.insert(known, at[missing], wanted[missing])
            self.memory = known, start, count, np.concatenate([ids, more.astype("<u4")])
            at = np.searchsorted(known, wanted)
        _, start, count, ids = self.memory
        return start[at], count[at], ids

    def _encode_strings(self, words, one: np.ndarray, with_special: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen words in a row, and how many each has."""
        length = words.end[one] - words.start[one] + 1
        spread = np.full(int(length.sum()), 0x0A, dtype=np.uint8)
        ends = np.cumsum(length) - 1
        keep = np.ones(len(spread), dtype=bool)
        keep[ends] = False
        spread[keep] = words.data[ragged(words.start[one], length - 1)]
        text = spread.tobytes().decode()
        index: dict[str, int] = {"\n": 0}
        codes = np.fromiter((index.setdefault(p, len(index)) for p in PIECES.findall(text)), np.int64)
        ids, count = self.encode_pieces(list(index)[1:])
        start, count = np.concatenate([[0], np.cumsum(count) - count]), np.concatenate([[0], count])
        breaks = np.flatnonzero(codes == 0)
        sums = np.concatenate([[0], np.cumsum(count[codes])])
        out, each = ids[ragged(start[codes], count[codes])], np.diff(sums[breaks], prepend=0)
        if any(with_special):
            out, each = self._with_special(words, one, with_special, out, each)
        return out, each

    def _with_special(self, words, one, with_special, ids, each):
        """The same, with the words that stand for special tokens or hold doubled NULs put right."""
        text_of = np.searchsorted(words.first, one, side="right") - 1
        parts = np.split(ids, np.cumsum(each)[:-1])
        for i in np.flatnonzero(np.array(with_special)[text_of]):
            word = words.data[words.start[one[i]]:words.end[one[i]]].tobytes().decode()
            if re.fullmatch("\0[0-9]+", word):
                parts[i] = np.array([int(word[1:])])
            elif "\0" in word:
                parts[i] = self.encode_pieces(PIECES.findall(word.replace("\0\0", "\0")))[0]
        return np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)

    def decode(self, token_ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces, as the library decodes without a decoder section."""
        return " ".join(map(self.tokens.__getitem__, token_ids.tolist()))


@lru_cache(maxsize=2)
def loaded(source: str) -> WordBpe:
    """One encoder for each vocabulary and Python process."""
    return WordBpe(source)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()

"""Secret scans: credentials in texts, by their form and by the entropy of their characters.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Keys of no known form stand out by their entropy: over
every candidate string runs a window of fixed width, whose Shannon entropy is
kept up to date from the counts of the character that enters and the one that
leaves.  Each character class has its own limit, as hexadecimal digits cannot
reach the entropy of mixed letters.  Strings of known harmless kinds are let be.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.batches import id_and_text, map_texts

ASSIGNED = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: Shortest value that counts as assigned, and shortest access key id.
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 6, 20
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: For each class: its characters, and the entropy in bits from which a window of it counts.
CLASSES = (("hex", re.compile(r"[0-9a-fA-F]+"), 3.0), ("alphanumeric", re.compile(r"[0-9A-Za-z]+"), 3.7),
           ("base64", re.compile(r"[0-9A-Za-z+/_=-]+"), 3.9))
#: Harmless strings of high entropy: UUIDs, dates and numbers joined by dashes, paths and names of plain words.
ALLOWED = (re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"), re.compile(r"[0-9_/=+-]+"),
           re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[/_=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[/_=+-]*"))

_TERM = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str) -> list[tuple[int, int]]:
    """Joined windows of high entropy in one candidate string; its class is the narrowest that holds all of it."""
    limit = next(limit for _, characters, limit in CLASSES if characters.fullmatch(text))
    count: dict[str, int] = {}
    total, spans = 0.0, []
    for i, entering in enumerate(text):
        n = count.get(entering, 0)
        count[entering] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW - 1:
            start = i - WINDOW + 1
            if log2(WINDOW) - total / WINDOW >= limit:
                if spans and spans[-1][1] >= start:
                    spans[-1] = spans[-1][0], i + 1
                else:
                    spans.append((start, i + 1))
            leaving = text[start]
            n = count[leaving]
            count[leaving] = n - 1
            total -= _TERM[n] - _TERM[n - 1]
    return spans


def joined(spans: list[tuple[int, int, str]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that sorted spans cover without a gap."""
    starts, ends = [], []
    for start, end, _ in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every finding, by start and then in the order of KINDS."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_KEY]
    found += [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]
    starts, ends = joined(sorted(found))
    for m in CANDIDATE.finditer(text):
        if any(kind.fullmatch(m[0]) for kind in ALLOWED):
            continue
        for start, end in random_spans(m[0]):
            start, end = start + m.start(), end + m.start()
            covering = bisect_right(starts, start) - 1
            if covering < 0 or ends[covering] < end:
                found.append((start, end, "entropy"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every secret in every whole text.

    Returns one row for each row of ``docs``: doc_id and findings, an array of
    kind, start and end in characters, the end not included, sorted by start.
    A null or empty text has none.  What lies wholly in strings found by their
    form is not reported again for its entropy; what reaches beyond them is, as
    another secret may be joined to them.  Rows with equal or null ids stay
    apart; other columns are not read.
    """
    finding = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(_, texts: pa.Array) -> dict:
        found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] if t else [] for t in texts.to_pylist()]
        return {"findings": pa.array(found, finding)}

    return map_texts(id_and_text(docs), work, "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint>>")


def without_secrets(text: str, mark: str = "[secret]") -> str:
    """The text with each finding, or run of overlapping ones, replaced by a mark."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with all secrets masked; a null text stays null."""
    column = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            texts = pa.array([t and without_secrets(t) for t in batch.column(column).to_pylist()], pa.string())
            yield batch.set_column(column, batch.schema.field(column).name, texts)

    return docs.mapInArrow(run, docs.schema)

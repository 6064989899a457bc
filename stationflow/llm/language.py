"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For each language
a bounded sample of labelled texts becomes a raw-content zstandard dictionary;
a text is encoded with every dictionary in turn and gets the language of the
smallest result.  Where the runner-up comes close, the text is rejected.

Case, digits and punctuation tell little about a language and are folded away
first.  Long texts are encoded in chunks, as a compressor finds more and more of a long
text in the text itself and less in the dictionary.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import id_and_text, map_texts

#: Texts that a dictionary is made of, and the characters taken from each.
TEXTS_PER_LANGUAGE = 64
CHARACTERS_PER_TEXT = 1500
#: Texts that all dictionaries together are made of: with more than 200 languages each gets fewer, but one at least.
TEXTS = 200 * TEXTS_PER_LANGUAGE

CHUNK_BYTES = 2048
LEVEL = 6
#: Compressed with the runner-up's dictionary, an accepted text is larger by at least this share.
LEAST_MARGIN = 0.01
UNDETERMINED = "und"
OTHER = re.compile(r"[\W\d_]+")


def folded(text: str) -> str:
    """Lower-case letters with single spaces for all else."""
    return OTHER.sub(" ", text.lower())


def has_letter(text: str) -> bool:
    """Whether there is a letter; signs such as ½, ② and Ⅷ are numbers."""
    return any(map(str.isalpha, text))


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (doc_id, text, lang); rows with a null are passed over.

    Takes at most TEXTS_PER_LANGUAGE texts a language, or an equal share of
    TEXTS if there are many languages, spread evenly by a hash of their ids:
    first the ids are chosen, then only their texts are read.
    """
    known = labelled.where("doc_id is not null and text is not null and lang is not null")
    languages = known.select("lang").distinct().count()
    most = max(1, min(TEXTS_PER_LANGUAGE, TEXTS // max(1, languages)))
    ranked = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("mixed"))
    chosen = (ranked.groupBy("lang", F.pmod("mixed", F.lit(most)).alias("slot"))
              .agg(F.min("mixed").alias("mixed"))
              .groupBy("lang").agg(F.collect_list("mixed").alias("mixed")).collect())
    wanted = [value for row in chosen for value in row.mixed]
    if not wanted:
        return {}
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - CHARACTERS_PER_TEXT + 1))
    samples = (known.where(F.xxhash64("doc_id").isin(wanted))
               .select("lang", "doc_id", F.col("text").substr(start.cast("int"), F.lit(CHARACTERS_PER_TEXT)).alias("text"))
               .groupBy("lang", "doc_id").agg(F.min("text").alias("text")).collect())
    texts: dict[str, dict[int, str]] = {row.lang: {} for row in chosen}
    for row in samples:
        if row.lang in texts and has_letter(row.text):
            texts[row.lang][row.doc_id] = folded(row.text)
    # Raw content of under eight bytes is no dictionary.
    joined = {lang: " ".join(own[i] for i in sorted(own)).encode() for lang, own in texts.items()}
    return {lang: sample for lang, sample in joined.items() if len(sample) >= 8}


def best_language(text: str, encoders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language of the smallest encoding, and by what share the runner-up's is larger."""
    data = folded(text).encode()
    parts = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    sizes = sorted((sum(len(encoder.compress(p)) for p in parts), lang) for lang, encoder in encoders.items())
    margin = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
    return sizes[0][1], margin


def encoders_of(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    return {lang: zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=prepared(sample))
            for lang, sample in samples.items()}


def identified(text: str | None, encoders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """Language and margin of a text, or ``und`` and 0 if there is no telling."""
    return best_language(text, encoders) if text and encoders and has_letter(text) else (UNDETERMINED, 0.0)


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language of every whole text, by dictionaries from ``learn_languages``.

    Returns one row for each row of ``docs``: doc_id, lang_pred, score and
    accepted.  The score rises with the runner-up's distance, from 0 to 1.  A
    null text, or one without a letter, is ``und`` with score 0 and is not
    accepted; so is every text if no language was learned.  Rows with equal or
    null ids stay apart; other columns are not read.
    """
    def work(_, texts: pa.Array) -> dict:
        encoders = encoders_of(samples)
        found = [identified(t, encoders) for t in texts.to_pylist()]
        return {"lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([margin / (margin + LEAST_MARGIN) for _, margin in found], pa.float64()),
                "accepted": pa.array([margin >= LEAST_MARGIN for _, margin in found], pa.bool_())}

    return map_texts(id_and_text(docs), work, "doc_id bigint, lang_pred string, score double, accepted boolean")


_prepared: dict[int, zstandard.ZstdCompressionDict] = {}


def prepared(sample: bytes) -> zstandard.ZstdCompressionDict:
    """The sample as a dictionary, indexed once for each Python process."""
    key = zlib.crc32(sample)
    known = _prepared.get(key)
    if known is None or known.as_bytes() != sample:
        known = _prepared[key] = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
    return known


def keep_identified(docs: DataFrame, samples: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is plain, with all their columns.

    What ``identify_languages`` does not accept goes: null texts, texts without
    a letter, and those that two languages' dictionaries fit almost equally well.
    If no language was learned, nothing can be told and all rows stay.
    """
    if not samples:
        return docs
    column = docs.columns.index(text_column)

    def run(batches):
        encoders = encoders_of(samples)
        for batch in batches:
            kept = [identified(t, encoders)[1] >= LEAST_MARGIN for t in batch.column(column).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

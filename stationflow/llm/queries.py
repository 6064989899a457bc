"""Jobs over the corpus tables of one folder, each a function of the session and that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    balance,
    language,
    lines,
    packing,
    passages,
    phrases,
    quality,
    secret_scan,
    similar,
    suffixes,
    tokens,
    vectors,
)

VOCABULARY_FILE = "word_bpe_49k.json"

#: Share of words in repeated runs from which a document fails, in percent, and its least number of words.
MOST_REPEATED, LEAST_WORDS = 30, 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    encoded = tokens.encode_documents(table(spark, tables_dir, "documents"), vocabulary_path())
    return encoded.select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary_path())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are long, varied and regular enough to train on, with the counts behind it."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (quality.score_documents(table(spark, tables_dir, "documents"))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("in_band")).alias("kept"), "ratio", "chunks_outside"))


def held_out() -> F.Column:
    """A quarter of the documents, by a checksum of their ids, that no language is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    samples = language.learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return (language.identify_languages(docs, samples)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("findings", lambda f: f.kind != "entropy")), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"), count("entropy").alias("n_entropy"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    cut = passages.cut_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                      F.size("passages").alias("n_passages"))


def unrepeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes or more that an earlier one has."""
    cut = suffixes.cut_repeated_strings(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near duplicates: each with the first of its group."""
    return similar.similar_documents(table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near duplicates: links of each, and the first of its group."""
    return vectors.similar_vectors(table(spark, tables_dir, "embeddings"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that occur earlier, up to an edit."""
    left = lines.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight shards with as many documents each, equal texts together."""
    placed = balance.shard_documents(table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to four words of every language."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))

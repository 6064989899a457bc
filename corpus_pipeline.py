"""From raw documents to training sequences, in five stages.

Each stage reads what the one before has written, so a run that breaks off has
lost one stage at most, and each stage can be looked at by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import language, lines, packing, secret_scan, similar
from stationflow.llm.queries import table, vocabulary_path
from stationflow.session import work_dir


def recounted(docs: DataFrame) -> DataFrame:
    """Documents with the number of characters of their present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is plain."""
    return language.keep_identified(docs, language.learn_languages(docs.select("doc_id", "text", "lang")))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occur earlier; those of which nothing is left go."""
    left = lines.cut_repeated_lines(docs).where("_n_dropped = 0 or trim(text) <> ''")
    return recounted(left.select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    others = similar.similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passwords, keys and tokens masked."""
    return recounted(secret_scan.mask_secrets(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

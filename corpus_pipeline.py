"""Prepares a folder's documents for training a language model, stage by stage.

``run(spark, folder)`` applies all of ``STAGES`` to the table ``documents``.
Each stage takes ``(spark, docs, folder)``; what it returns is written as
Parquet and read again as the next stage's ``docs``, so a lost executor costs
no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import bpe, languages, leaks, lines, simhash
from opinio.llm.queries import vocabulary_file
from opinio.session import materialize
from opinio.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled documents teach."""
    return languages.in_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take later copies of repeated line runs out of the texts; documents of which nothing is left go."""
    rest = lines.without_repeated_lines(docs, removed="_removed")
    rest = rest.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).drop("_removed")
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.without_near_copies(docs, words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, their number, and the text that they decode to."""
    return bpe.encode(docs, vocabulary_file(), lambda ids, decode: (len(ids), ids, decode(ids)),
                      "n_tokens int, ids array<int>, decoded string")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs

"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads the whole ``documents``,
``pages`` or ``benchmark`` table below the folder and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import alignment, bpe, counts, exact, languages, leaks, lines, pages, passages, personal, resampling, sharding, simhash
from opinio.sources.tables import read_table


def vocabulary_file() -> str:
    """The tokenizer file that token jobs use, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of all those with the same text."""
    return exact.exact_copies(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""

    def digests(ids: np.ndarray, decode: Callable[[np.ndarray], str]) -> tuple[int, str, str]:
        written = str(ids.tolist())[1:-1].replace(",", "")
        return len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(decode(ids).encode()).hexdigest()

    return bpe.encode(read_table(spark, folder, "documents"), vocabulary_file(), digests,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word pieces of every document, to plan a corpus by its token count."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", counts.piece_count(F.col("text"), vocabulary_file(), spark).alias("n_tokens"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.fit(docs.where(~held_out))
    found = languages.language_of(F.col("text"), model, spark)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of runs that an earlier document, or place, has too, and the size of these runs."""
    return lines.without_copied_runs(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and their similarity."""
    return leaks.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    rows = read_table(spark, folder, "pages").select("page_id", "url", pages.main_text_of(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts by kind and a digest of the base spans."""
    found = personal.personal_data(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal.KINDS))
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: F.get(names, s["kind"]))
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal.KINDS]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(personal.KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages that occur elsewhere too, and a digest of the rest."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard of every document and its place there, with what one shard more would change."""
    docs, text = read_table(spark, folder, "documents"), F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.numbered(sharding.sharded(rows, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the texts of ``benchmark``, and the rank of those drawn by it."""
    return resampling.draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = alignment.align(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links")
    return alignment.with_support(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

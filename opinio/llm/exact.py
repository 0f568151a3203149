"""Exact de-duplication of texts, safe against very large groups of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that do not count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"


def exact_copies(docs: DataFrame, salts: int = 16, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the row that stays for its text.

    Texts are equal when they are identical without white space; a null text
    is empty. Of equal texts the longest original stays, then the smallest
    ``doc_id``. Copies are combined in three stages that each compare whole
    contents: within a task before the shuffle, within one of ``salts`` parts
    of a digest's rows, and over the parts. No task sees a whole group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for
    each input row. A null ``doc_id`` loses ties; rows that repeat a
    ``doc_id`` are all counted and share its ``kept``. An empty table gives an
    empty result; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.char_length(text).alias("length"), F.regexp_replace(text, IGNORED, "").alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    # ~x falls as x grows and never overflows.
    best = F.struct(F.col("length"), F.bitwise_not("doc_id").alias("id"))
    parts = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
             .groupBy("digest", "salt", "content").agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("n")))
    groups = parts.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    winners = groups.select(*_identity(), F.bitwise_not("best.id").alias("keep_id"), "group_size")
    members = rows.select("doc_id", F.sha2("content", 256).alias("text_sha256"), *_identity())
    return members.join(winners, ["digest", "check", "size"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _identity() -> list[Column]:
    """What names a content once whole contents have been compared."""
    return [F.col("digest"), F.xxhash64("content").alias("check"), F.length("content").alias("size")]

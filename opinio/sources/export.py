"""Export of one source's articles as CSV for offline review."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Text goes through CSV unchanged: white space at the edges stays, '' is not NULL.
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\u0000"}


def articles_of_media(article: DataFrame, media: DataFrame, media_name: str) -> DataFrame:
    """``(url, content, published_at_utc)`` of every article of the media named ``media_name``.

    Names match ignoring case and every matching source is exported; a name
    without a match fails the job with an error naming it.
    """
    ids = media.where(F.lower("name") == F.lower(F.lit(media_name))).select(F.col("id").alias("media_id"))
    if ids.limit(1).count() == 0:
        raise ValueError(f"unknown media name: {media_name}")
    return article.join(F.broadcast(ids), "media_id", "left_semi").select(
        "url", "content", F.col("published_at").alias("published_at_utc"))


def export_articles_csv(article: DataFrame, media: DataFrame, media_name: str, folder: str) -> tuple[str, int]:
    """Write the articles of one source as CSV with a header; return ``(path, row count)``.

    The rows are written once to a staging folder, counted from the written
    files, and the folder is renamed to carry the media name and the count
    (``data_<name>_<count>``), so count and content always agree. Newlines
    and quotes inside text are quoted.
    """
    rows = articles_of_media(article, media, media_name)
    spark = rows.sparkSession
    slug = re.sub(r"[^a-z0-9]+", "_", media_name.lower()).strip("_")
    staging = f"{folder.rstrip('/')}/_staging_{slug}"
    rows.write.mode("errorifexists").options(**CSV_WRITE).csv(staging)
    count = spark.read.options(**CSV_READ).csv(staging).count()
    final = f"{folder.rstrip('/')}/data_{slug}_{count}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    src.getFileSystem(conf).rename(src, jvm.org.apache.hadoop.fs.Path(final))
    return final, count

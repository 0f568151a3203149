"""Dummy data: same seed, same rows; the laws of the generated values hold."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import spark_rows
from opinio.operators.synth import synth_articles


def test_seeded_and_lawful(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    media = spark.read.parquet(f"{folder}/media.parquet")
    catalog = spark.read.parquet(f"{folder}/product_catalog.parquet")
    a1, s1 = synth_articles(media, catalog, per_media=7, seed=11, now="2025-07-01 00:00:00")
    a2, s2 = synth_articles(media.repartition(3), catalog, per_media=7, seed=11, now="2025-07-01 00:00:00")
    assert spark_rows(a1) == spark_rows(a2) and spark_rows(s1) == spark_rows(s2)
    assert a1.count() == 7 * media.count()
    per = s1.groupBy("article_id").agg(F.count("*").alias("n"), F.countDistinct("sentiment_id").alias("d"))
    assert per.where("n < 1 or n > 3 or n != d").count() == 0
    assert s1.where("confident_score_raw < 0.5 or confident_score_raw > 1.0 "
                    "or confident_score_raw != confident_score_scaled").count() == 0
    now = dt.datetime(2025, 7, 1)
    bounds = a1.agg(F.min("published_at").alias("lo"), F.max("published_at").alias("hi")).first()
    assert now - dt.timedelta(days=90) <= bounds["lo"] and bounds["hi"] <= now
    row = a1.join(media.select(F.col("id").alias("media_id"), "website_url"), "media_id").first()
    words = row["content"].split()[:10]
    assert row["url"] == row["website_url"] + "/" + (" ".join(words) + f" {row['media_id']}").lower().replace(" ", "-")

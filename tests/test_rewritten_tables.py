"""Jobs see tables that are rewritten in place, read folders as streams, and do not depend on the session's time zone."""

from __future__ import annotations

import tempfile

from opinio.operators.ingest import stored_matches
from opinio.plans import queries as Q
from opinio.sources.tables import Tables
from opinio.sources.catalog import sentiment_table
from opinio.sources.export import CSV_READ, CSV_WRITE


def test_a_rewritten_catalog_is_seen(spark, data_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/product_catalog.parquet"
    catalog = spark.read.parquet(f"{data_dir}/sf0.001/product_catalog.parquet")
    catalog.write.parquet(path)
    assert sentiment_table(spark.read.parquet(path)).count() == 9
    catalog.where("pos <= 2").write.mode("overwrite").parquet(path)
    assert sentiment_table(spark.read.parquet(path)).count() == 5


def test_streams_read_folders_like_single_files(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    items = spark.read.parquet(f"{data_dir}/sf0.001/scraped_item.parquet")
    items.repartitionByRange(3, "seq").write.parquet(f"{folder}/scraped_item.parquet")
    parts, whole = (Tables(spark, f).stream("scraped_item") for f in (folder, f"{data_dir}/sf0.001"))
    assert parts.schema == whole.schema
    assert Q.stream_dedupe_items(spark, folder).count() == Q.stream_dedupe_items(spark, f"{data_dir}/sf0.001").count() > 0


def test_csv_keeps_empty_text_and_white_space(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    texts = ["", None, "  edges\t", 'a "b",\nc']
    spark.createDataFrame(list(enumerate(texts)), "id int, text string").write.options(**CSV_WRITE).csv(path)
    back = spark.read.options(**CSV_READ).schema("id int, text string").csv(path)
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_stored_posts_match_by_whole_keys(spark):
    batch = spark.createDataFrame([("u", "text"), ("ut", "ext"), ("u", None), ("v", "new")], "url string, content string")
    stored = spark.createDataFrame([("u", "text"), ("u", None), ("w", "new")], "url string, content string")
    assert [tuple(r) for r in stored_matches(batch, stored, ["url", "content"]).collect()] == [("u", "text")]

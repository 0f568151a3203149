"""Streaming jobs end with the same rows as their batch jobs, across several batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from opinio.operators import ingest as G
from opinio.plans import queries as Q
from opinio.streaming import jobs as ST


def _split_into_files(spark, df, folder, name, parts, order):
    """Write ``df`` as several files named like the table, one per range of ``order``."""
    rows = df.orderBy(order).collect()
    step = max(1, len(rows) // parts + 1)
    for k in range(0, len(rows), step):
        chunk = spark.createDataFrame(rows[k:k + step], df.schema)
        tmp = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "part")
        chunk.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}-{k:08d}.parquet"))


def _stream(spark, folder, name, schema):
    return (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_stream_ingest_equals_batch_after_restart(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    items = spark.read.parquet(f"{sf}/scraped_item.parquet")
    media = spark.read.parquet(f"{sf}/media.parquet")
    article = spark.read.parquet(f"{sf}/article.parquet")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = items.where("seq <= 400")
    _split_into_files(spark, first, src, "scraped_item", 3, "seq")
    ST.stream_ingest_items(_stream(spark, src, "scraped_item", items.schema), media, article, out, out + "/ckpt")
    # A second run of the same query picks up where the first stopped.
    _split_into_files(spark, items.where("seq > 400"), src, "scraped_item_late", 2, "seq")
    ST.stream_ingest_items(_stream(spark, src, "scraped_item", items.schema), media, article, out, out + "/ckpt")
    got = ST.ingested(spark, out)
    want = G.ingest_items(items, media, article)[0]
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    marks = spark.read.parquet(f"{out}/marks").groupBy("id").agg(F.max("last_scraped_at").alias("last_scraped_at"))
    assert spark_rows(marks) == spark_rows(G.advance_marks(media, want).select("id", "last_scraped_at"))


def _append(spark, folder, rows, schema):
    """One more file of a stream's input."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_smallest_seq_wins_in_any_order_and_after_a_restart(spark, tmp_path):
    day = dt.datetime(2024, 5, 1, 0, 0, 0, 7)
    row = lambda seq, url="u", content="x", day=day: (seq, url, content, day, 1)
    batches = [[row(9), row(12), row(30, None), row(31, None)], [row(5), row(7), row(40, content=None)], [row(8), row(33, content=None)],
               [row(20, day=day.replace(microsecond=8)), row(21, day=None), row(2)]]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in batches:
        _append(spark, source, rows, ST.DEDUPE_SCHEMA)
        stream = spark.readStream.schema(ST.DEDUPE_SCHEMA).parquet(source)
        ST.stream_dedupe_items(stream, out, str(tmp_path / "checkpoint"))
    assert sorted(r.seq for r in ST.deduped(spark, out).collect()) == [2, 20, 21, 30, 31, 33]
    # A batch writes no more than its own rows.
    assert spark.read.parquet(f"{out}/batch_id=2").count() == 1


def test_streamed_ingest_takes_items_in_any_order(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    items = "seq bigint, url string, content string, published_at timestamp_ntz, media_id bigint"
    media = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id bigint, last_scraped_at timestamp")
    article = spark.createDataFrame([(1, "u", "stored", day)], "media_id bigint, url string, content string, published_at timestamp_ntz")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in ([(9, "u", "x", day, 1), (8, "u", "stored", day, 1)], [(4, "u", "x", day, 1), (3, "u", None, day, 1), (2, "u", "x", dt.datetime(2023, 1, 1), 1)]):
        _append(spark, source, rows, items)
        ST.stream_ingest_items(spark.readStream.schema(items).parquet(source), media, article, out, str(tmp_path / "checkpoint"))
    assert [(r.seq, r.content, r.is_analyzed) for r in ST.ingested(spark, out).collect()] == [(4, "x", False)]
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(3, "missing content")]


def test_stream_dedupe_equals_batch(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    items = spark.read.parquet(f"{sf}/scraped_item.parquet")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, items, src, "scraped_item", 4, "seq")
    ST.stream_dedupe_items(_stream(spark, src, "scraped_item", items.schema), out + "/rows", out + "/ckpt")
    got = ST.deduped(spark, out + "/rows")
    items.createOrReplaceTempView("items_all")
    want = spark.sql("""
        SELECT seq, url, content, published_at, media_id FROM items_all
        WHERE url IS NULL OR seq IN (
          SELECT min(seq) FROM items_all WHERE url IS NOT NULL GROUP BY url, content, published_at)
    """)
    assert spark_rows(got) == spark_rows(want)


def test_stream_timeseries_equals_batch_in_any_order(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    scores = spark.read.parquet(f"{sf}/article_sentiment.parquet")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Arrival order deliberately unrelated to the score id.
    _split_into_files(spark, scores, src, "article_sentiment", 4, "confident_score_raw")
    t = Q._t(spark, sf)
    ST.stream_timeseries(_stream(spark, src, "article_sentiment", scores.schema), t.article, t.media,
                         t.product_catalog, out, out + "/ckpt")
    got = ST.current_series(spark, out)
    want = Q.sentiment_timeseries(spark, sf)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_small_files_share_a_batch_and_keys_share_an_entry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("opinio.streaming.state.GROUPS", 3)
    row = lambda seq, url: (seq, url, "x", dt.datetime(2024, 5, 1), 1)
    for seq in range(6, 0, -1):
        _append(spark, str(tmp_path / "scraped_item.parquet"), [row(seq, "a"), row(seq + 10, f"b{seq}")], ST.DEDUPE_SCHEMA)
    out = str(tmp_path / "out")
    query = ST.stream_dedupe_items(Q._t(spark, str(tmp_path)).stream("scraped_item"), out, str(tmp_path / "checkpoint"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    assert [n for n in os.listdir(out) if n.startswith("batch_id=")] == ["batch_id=0"]
    assert sorted(r.seq for r in ST.deduped(spark, out).collect()) == [1, *range(11, 17)]

"""Setting up the tables, the scheduled run from crawl to chart, rescoring and opening posts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from opinio.operators import backlog as B
from opinio.operators import ingest as G
from opinio.plans import jobs as J
from opinio.plans import queries as Q
from opinio.sources.files import catalog_rows, load_catalogs
from opinio.sources.tables import Tables


def test_catalog_documents_become_tables(spark, tmp_path):
    products = [{"name": "Ax", "website_url": "", "logo_url": " ", "sentiments": ["pos_ax", "neg_ax"]},
                {"name": "AX", "sentiments": ["pos_other"]}, {"name": "Bo", "website_url": "w", "sentiments": ["pos_bo", "POS_AX"]}]
    media = [{"name": "Forum", "website_url": "", "logo_url": ""}, {"name": "forum"}, {"name": "Feed"}]
    files = [tmp_path / "products.json", tmp_path / "media.json"]
    files[0].write_text(json.dumps({"products": products}, indent=1))
    files[1].write_text(json.dumps({"media": media}))
    tables = load_catalogs(spark, *map(str, files))
    assert sorted(map(tuple, catalog_rows(tables).collect()), key=str) == sorted([
        ("product", 1, "Ax", None, None, " "), ("product", 3, "Bo", None, "w", None),
        ("sentiment", 1, "pos_ax", 1, None, None), ("sentiment", 2, "neg_ax", 1, None, None),
        ("sentiment", 3, "pos_bo", 3, None, None), ("sentiment", 4, "oot", None, None, None),
        ("media", 1, "Forum", None, "", None), ("media", 3, "Feed", None, None, None)], key=str)
    assert sorted((r.table_name, r.id) for r in tables["refused"].collect()) == [("media", 2), ("product", 2)]
    J.setup(spark, str(tmp_path / "out"), *map(str, files))
    assert spark.read.parquet(str(tmp_path / "out" / "product.parquet")).count() == 2
    with pytest.raises(ValueError, match="products"):
        load_catalogs(spark, str(files[1]), str(files[1]))


POST = ('<div class="j-thread-post"><span class="j-post-author"><a>ann</a></span><span class="j-post-author">{date}</span>'
        '<div class="jive-rendered-content"><p>{text}</p></div></div><ul><li class="reply"><div class="jive-rendered-content"><p>re</p></div></li></ul>')


def test_opening_posts_that_are_not_stored(spark):
    day, when = "Mar 7, 2025 12:11 AM", dt.datetime(2025, 3, 7, 0, 11)
    pages = [(5, 1, "u", POST.format(date=day, text="new")), (4, 1, "u", POST.format(date=day, text="new")), (3, 2, "u", POST.format(date=day, text="new")),
             (6, 1, "u", POST.format(date=day, text="stored")), (7, 1, "u", POST.format(date="yesterday", text="x")), (8, 1, "u", "<li class=reply></li>")]
    pages = spark.createDataFrame(pages, "page_id long, media_id long, url string, html string")
    article = spark.createDataFrame([(9, "u", "stored", when)], "media_id long, url string, content string, published_at timestamp_ntz")
    new, rejected = G.missing_starters(pages, article)
    assert sorted(map(tuple, new.collect())) == [(3, 2, "u", "ann", "new", when), (4, 1, "u", "ann", "new", when)]
    assert [tuple(r) for r in rejected.collect()] == [(7, "u", "missing published_at")]


def test_rescoring_replaces_scores_of_analysed_articles_only(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    J.rescore(t, str(tmp_path / "out"))
    after = Tables(spark, str(tmp_path / "out"), t.folder)
    done = t.article.where("is_analyzed and content is not null").select(F.col("id").alias("article_id"))
    new = after.article_sentiment.join(done, "article_id", "left_semi")
    assert new.count() == done.count() == new.select("article_id").distinct().count()
    others = [x.article_sentiment.join(done, "article_id", "left_anti") for x in (t, after)]
    assert spark_rows(others[0]) == spark_rows(others[1].select(*others[0].columns))
    assert after.article_sentiment.groupBy("id").count().where("count > 1").count() == 0
    best = Q.best_label(spark, t.folder).select(F.col("id").alias("article_id"), F.col("confident_score").alias("best"))
    assert new.join(best, "article_id").where("abs(confident_score_raw - best) > 1e-9").count() == 0


def test_rescored_articles_tell_what_changed(spark, monkeypatch):
    scores = spark.createDataFrame([(1, 4, 0.5, 0.5), (2, 4, -2.0, 1.0), (3, 1, 0.1, 0.1)], "article_id long, sentiment_id long, confident_score_raw double, confident_score_scaled double")
    monkeypatch.setattr(B, "score_batch", lambda *_: (scores, None))
    stored = spark.createDataFrame([(1, 4), (1, 4), (2, 5), (2, 4), (8, 1)], "article_id long, sentiment_id long")
    article = spark.createDataFrame([(1, True, "x")], "id long, is_analyzed boolean, content string")
    got = {r.article_id: (r.old_sentiment_ids, r.changed) for r in B.rescore(article, stored, None, None).collect()}
    assert got == {1: ([4], False), 2: ([4, 5], True), 3: ([], True)}

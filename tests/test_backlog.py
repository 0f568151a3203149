"""Backlog selection by media names, limits and product name lookup."""

from __future__ import annotations

import pytest

from opinio.operators import backlog as B
from opinio.plans import queries as Q

ARTICLE = "id long, media_id long, content string, is_analyzed boolean"
MEDIA = "id long, name string"


def _tables(spark):
    media = spark.createDataFrame([(1, "Harbor"), (2, "HARBOR"), (3, "Ops"), (4, "Other")], MEDIA)
    article = spark.createDataFrame([
        (10, 1, "a", False), (11, 2, "b", False), (12, 3, "c", False), (13, 4, None, False),
        (14, 4, "d", None), (15, 3, "e", True)], ARTICLE)
    return article, media


def test_filters_by_names(spark):
    article, media = _tables(spark)
    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(B.backlog_filtered(article, media, "", "")) == [10, 11, 12, 13]
    assert ids(B.backlog_filtered(article, media, "harbor, ,", "")) == [12, 13]
    assert ids(B.backlog_filtered(article, media, "", "Ops")) == [12]
    assert ids(B.backlog_filtered(article, media, "ops", "OPS,Other")) == [13]
    with pytest.raises(ValueError, match="Nowhere"):
        B.backlog_filtered(article, media, "Nowhere", "")


def test_limit_orders_by_id(spark):
    article, _ = _tables(spark)
    assert [r["id"] for r in B.backlog_limit(B.scan_backlog(article), 2).collect()] == [10, 11]
    assert B.backlog_limit(B.scan_backlog(article), 100).count() == 4


def test_product_lookup(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = Q.product_lookup(spark, folder, ["nimbra", " Nimbra", "", "CORVEL", "nimbra"]).orderBy("position").collect()
    assert [r["product_id"] for r in rows] == [1, None, None, 2, 1]


def test_unknown_labels_are_quarantined(spark, data_dir):
    catalog = spark.read.parquet(f"{data_dir}/sf0.001/product_catalog.parquet")
    pred = spark.createDataFrame([(1, "pos_nimbra", 0.7), (2, "bogus", 0.9), (3, "oot", float("-inf"))],
                                 "id long, label string, confident_score double")
    matched, bad = B.label_to_sentiment(pred, catalog)
    assert sorted((r["id"], r["sentiment_id"]) for r in matched.collect()) == [(1, 1), (3, 9)]
    assert [(r["id"], r["reason"]) for r in bad.collect()] == [(2, "unknown label")]

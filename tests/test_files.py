"""Labelled CSV and catalog JSON readers, and the product parameter of result-page urls."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from opinio.functions.text import product_from_url
from opinio.sources.catalog import load_sentiment_catalog
from opinio.sources.files import read_labelled_csv, read_media_catalog_json, read_product_catalog_json


def test_labelled_csv_multiline_and_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as f:
        # Made-up labelled posts for the test.
        f.write('id,content,sentiment\n1,"two\nlines, and ""quotes""",pos_a\n2,plain,oot\n')
    rows = read_labelled_csv(spark, good).collect()
    assert [(r["content"], r["sentiment"]) for r in rows] == [('two\nlines, and "quotes"', "pos_a"), ("plain", "oot")]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as f:
        f.write("text,sentiment\nx,oot\n")
    with pytest.raises(ValueError, match="content"):
        read_labelled_csv(spark, bad)


def test_catalog_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = os.path.join(folder, "products.json")
    with open(products, "w") as f:
        json.dump({"products": [
            {"name": "Alpha", "website_url": "", "logo_url": None, "description": "d",
             "sentiments": ["pos_alpha", "neg_alpha"]},
            {"name": "Beta", "website_url": "https://b", "logo_url": "", "description": "e",
             "sentiments": ["pos_beta", "neg_beta"]}]}, f, indent=2)
    cat = read_product_catalog_json(spark, products)
    assert [(r["pos"], r["name"]) for r in cat.collect()] == [(1, "Alpha"), (2, "Beta")]
    names = [(r["id"], r["product_id"], r["name"]) for r in load_sentiment_catalog(cat).orderBy("id").collect()]
    assert names == [(1, 1, "pos_alpha"), (2, 1, "neg_alpha"), (3, 2, "pos_beta"), (4, 2, "neg_beta"), (5, None, "oot")]
    media = os.path.join(folder, "media.json")
    with open(media, "w") as f:
        json.dump({"media": [{"name": "M", "website_url": "https://m", "logo_url": ""}]}, f)
    assert read_media_catalog_json(spark, media).first()["id"] == 1
    with pytest.raises(ValueError, match="products"):
        read_product_catalog_json(spark, media)


def test_product_from_url(spark):
    df = spark.createDataFrame([("https://x/result.html?product=nimbra&x=1",), ("https://x/result.html",), ("::bad",)],
                               "u string")
    assert [r["p"] for r in df.select(product_from_url("u").alias("p")).collect()] == ["NIMBRA", None, None]

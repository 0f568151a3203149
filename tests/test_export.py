"""CSV exports round-trip text with newlines and quotes; names carry source and count."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from opinio.sources.export import export_articles_csv


def test_article_export_round_trip(spark):
    media = spark.createDataFrame([(1, "Harbor Forum"), (2, "HARBOR FORUM"), (3, "Other")], "id long, name string")
    # Made-up posts with awkward text for the test.
    rows = [(10, 1, 'line one\nline "two", end', "u1", dt.datetime(2025, 1, 2, 3, 4)),
            (11, 2, None, "u2", None), (12, 3, "other", "u3", dt.datetime(2025, 1, 1))]
    article = spark.createDataFrame(rows, "id long, media_id long, content string, url string, published_at timestamp_ntz")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, count = export_articles_csv(article, media, "harbor forum", folder)
    assert count == 2 and os.path.basename(path) == "data_harbor_forum_2"
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(
        "url string, content string, published_at_utc timestamp_ntz").csv(path)
    got = sorted(back.collect(), key=lambda r: r["url"])
    assert got[0]["content"] == 'line one\nline "two", end' and got[0]["published_at_utc"] == dt.datetime(2025, 1, 2, 3, 4)
    assert got[1]["content"] is None
    with pytest.raises(ValueError, match="Nowhere"):
        export_articles_csv(article, media, "Nowhere", folder)

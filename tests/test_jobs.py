"""Whole jobs write snapshots that a rerun continues from."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opinio.operators.features import FeatureModel
from opinio.plans import jobs as J
from opinio.sources.tables import Tables


def test_score_rerun_scores_only_the_rest(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    J.score(Tables(spark, base), first, max_articles=40)
    t1 = Tables(spark, first, base)
    orig = spark.read.parquet(f"{base}/article_sentiment.parquet").count()
    added_1 = t1.article_sentiment.count() - orig
    assert 0 < added_1 <= 40
    flagged_1 = t1.article.where("is_analyzed").count()
    J.score(t1, second)
    t2 = Tables(spark, second, first, base)
    new_ids = t2.article_sentiment.where(F.col("id") > spark.read.parquet(
        f"{base}/article_sentiment.parquet").agg(F.max("id")).first()[0])
    # No article is stored twice across the two runs; ids stay unique.
    assert new_ids.groupBy("article_id").count().where("count > 1").count() == 0
    assert t2.article_sentiment.groupBy("id").count().where("count > 1").count() == 0
    assert t2.article.where("is_analyzed").count() > flagged_1


def test_ingest_rerun_adds_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    J.ingest(Tables(spark, base), first)
    t1 = Tables(spark, first, base)
    added = t1.article.count() - spark.read.parquet(f"{base}/article.parquet").count()
    assert added > 0
    assert t1.article.groupBy("id").count().where("count > 1").count() == 0
    J.ingest(t1, second)
    assert Tables(spark, second, first, base).article.count() == t1.article.count()


def test_a_stopped_scoring_run_is_scored_again(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fitted = os.path.join(out, "fitted")
    FeatureModel(Tables(spark, base).labelled_post, Tables(spark, base).product_catalog).centroid_model().save(fitted)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(J.B, "mark_analysed", stop)
        with pytest.raises(RuntimeError):
            J.score(Tables(spark, base), f"{out}/first", saved_model=fitted)
    assert os.path.isdir(f"{out}/first/article_sentiment.parquet")
    J.score(Tables(spark, f"{out}/first", base), f"{out}/second", saved_model=fitted)
    J.score(Tables(spark, base), f"{out}/whole", saved_model=fitted)
    again, whole = Tables(spark, f"{out}/second", f"{out}/first", base), Tables(spark, f"{out}/whole", base)
    assert again.article_sentiment.count() == whole.article_sentiment.count() > Tables(spark, base).article_sentiment.count()
    assert again.article.where("is_analyzed").count() == whole.article.where("is_analyzed").count()

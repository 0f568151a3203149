"""How the centroid model is fitted from stored features."""

from __future__ import annotations

import os
import re

import pytest

from compare import spark_rows
from opinio.operators.features import FeatureModel, centroid_weights
from opinio.sources.tables import Tables


@pytest.fixture
def features(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    return FeatureModel(t.labelled_post, t.product_catalog)


def test_centroids_take_the_stored_vocabulary(features, monkeypatch):
    expected = spark_rows(centroid_weights(features.corpus, features.tfidf, features.df))
    monkeypatch.setattr(FeatureModel, "df", None)
    features.__dict__.pop("df")
    assert expected and spark_rows(features.centroids()) == expected


def test_sums_of_weights_share_one_shuffle_of_the_features(spark, features):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = features.centroids()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_post = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(classifier#\d+, post_id#", line)]
    assert len([line for line in by_post if "ReusedExchange" not in line]) == 1, by_post

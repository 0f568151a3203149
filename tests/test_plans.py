"""Plan shapes the scoring and series jobs rely on at scale."""

from __future__ import annotations

import os

from opinio.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_joins_are_broadcast_and_shuffles_keyed_by_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.best_label(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Phrases meet the vocabulary and the weights through broadcast joins:
    # no shuffle join keyed by a term, so no hot phrase can make a hot task.
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan
    # Article-side shuffles are keyed by the article id.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    article_side = [line for line in exchanges if "hashpartitioning(id#" in line]
    assert 1 <= len(article_side) <= 3, exchanges


def test_series_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(Q.sentiment_timeseries(spark, os.path.join(data_dir, "sf0.01")))
    # The article scan reads only the columns the series needs (never the text)
    # and the date filter reaches the Parquet reader.
    assert "IsNotNull(published_at)" in plan
    assert "content:string" not in plan

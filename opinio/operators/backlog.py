"""The backlog of unanalysed articles and the scoring run over it.

A scoring run takes the backlog (optionally restricted by media names and
capped to the first ``max_articles`` by id), computes the best label of every
article with a linear model, maps it to a sentiment id and stores
``(article_id, sentiment_id, raw, scaled)``. Storing refuses pairs that are
already stored; articles whose score was stored are then flagged analysed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.text import clean_text, scale_score
from opinio.operators.model import LinearModel
from opinio.operators.scoring import best_label
from opinio.session import materialize
from opinio.sources.catalog import sentiment_table


def scan_backlog(article: DataFrame) -> DataFrame:
    """``(id, content, media_id)`` of articles with ``is_analyzed = false`` (NULL excluded)."""
    return article.where(F.col("is_analyzed") == F.lit(False)).select("id", "content", "media_id")


def _names(spec: str | None) -> list[str]:
    return [p for p in (spec or "").split(",") if p.strip()]


def resolve_media_names(media: DataFrame, names: list[str]) -> DataFrame:
    """``(name, media_id)`` for names matched to media names ignoring case.

    Every matching media id counts. A name without any match fails the job
    with an error naming it (the name list is a job parameter, so checking
    it brings back at most that many rows).
    """
    spark = media.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "name string")
    ids = wanted.join(F.broadcast(media.select(F.col("id").alias("media_id"), F.lower("name").alias("lname"))),
                      F.lower(wanted["name"]) == F.col("lname")).select("name", "media_id")
    unknown = [r["name"] for r in wanted.join(ids, "name", "left_anti").collect()]
    if unknown:
        raise ValueError(f"unknown media name(s): {', '.join(unknown)}")
    return ids


def backlog_filtered(article: DataFrame, media: DataFrame, exclude: str | None = "", only: str | None = "") -> DataFrame:
    """Backlog rows not from excluded media and, if ``only`` is given, from included media."""
    rows = scan_backlog(article)
    ex, on = _names(exclude), _names(only)
    if ex:
        ids = resolve_media_names(media, ex).select("media_id").distinct()
        rows = rows.join(F.broadcast(ids), "media_id", "left_anti")
    if on:
        ids = resolve_media_names(media, on).select("media_id").distinct()
        rows = rows.join(F.broadcast(ids), "media_id", "left_semi")
    return rows.select("id", "content", "media_id")


def backlog_limit(backlog: DataFrame, n: int | None = 100) -> DataFrame:
    """The first ``n`` rows by id (all rows when ``n`` is None); a top-n sort, not a full sort."""
    return backlog if n is None else backlog.orderBy("id").limit(n)


def backlog_by_media(article: DataFrame, media: DataFrame) -> DataFrame:
    """``(media_id, name, n, oldest, newest)`` of the backlog per source, unknown ids included."""
    rows = article.where(F.col("is_analyzed") == F.lit(False))
    agg = rows.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("published_at").alias("oldest"), F.max("published_at").alias("newest"))
    names = F.broadcast(media.select(F.col("id").alias("media_id"), "name"))
    return agg.join(names, "media_id", "left").select("media_id", "name", "n", "oldest", "newest")


def predict_best(articles: DataFrame, model: LinearModel, catalog: DataFrame, clean: bool = True) -> DataFrame:
    """``(id, label, confident_score)`` for articles with content, scored by a linear model.

    With ``clean`` (the default) articles are cleaned exactly like training
    posts before scoring; ``clean=False`` scores the raw text.
    """
    rows = articles.where(F.col("content").isNotNull()).select("id", "content").repartition("id")
    docs = rows.select("id", (clean_text("content") if clean else F.col("content")).alias("clean"))
    return best_label(docs, model, catalog, "id")


def label_to_sentiment(pred: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map label names to sentiment ids: ``(matched, quarantine)``.

    matched: the prediction rows plus ``sentiment_id`` (exact name match);
    quarantine: ``(id, label, reason)`` for labels without a sentiment.
    """
    sent = F.broadcast(sentiment_table(catalog).select(F.col("name").alias("label"), F.col("id").alias("sentiment_id")))
    matched = pred.join(sent, "label")
    bad = pred.join(sent, "label", "left_anti").select("id", "label", F.lit("unknown label").alias("reason"))
    return matched, bad


def score_batch(backlog: DataFrame, model: LinearModel, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score backlog rows: ``(scores, not_scored)``.

    scores: ``(article_id, sentiment_id, confident_score_raw, confident_score_scaled)``;
    not_scored: ``(article_id, reason)`` for NULL content and unknown labels.
    The predictions are stored once, as both results rest on them.
    """
    best = materialize(predict_best(backlog, model, catalog), "predictions")
    matched, bad = label_to_sentiment(best, catalog)
    scores = matched.select(
        F.col("id").alias("article_id"), "sentiment_id",
        F.col("confident_score").alias("confident_score_raw"),
        scale_score("confident_score").alias("confident_score_scaled"),
    )
    not_scored = backlog.where(F.col("content").isNull()).select(
        F.col("id").alias("article_id"), F.lit("missing content").alias("reason")).unionByName(
        bad.select(F.col("id").alias("article_id"), "reason"))
    return scores, not_scored


def append_article_sentiment(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of a score batch that keep the (article_id, sentiment_id) key unique: ``(kept, refused)``.

    A row is refused when the pair is already stored or an earlier batch row
    (smaller article_id) has it.
    """
    pair = ["article_id", "sentiment_id"]
    values = ["confident_score_raw", "confident_score_scaled"]
    # A pair repeated inside the batch keeps one row (the smallest scores, so
    # the choice is deterministic); the other copies are refused.
    first = batch.groupBy(*pair).agg(F.min(F.struct(*values)).alias("_v"), F.count(F.lit(1)).alias("_n"))
    new = first.select(*pair, *[F.col(f"_v.{c}").alias(c) for c in values], "_n")
    existing = stored.select(*pair)
    kept = new.join(existing, pair, "left_anti")
    already = new.join(existing, pair, "left_semi")
    refused = (
        already.select(*pair, *values, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_x"))
        .drop("_x")
        .unionByName(kept.where(F.col("_n") > 1).select(
            *pair, *values, F.explode(F.array_repeat(F.lit(1), (F.col("_n") - 1).cast("int"))).alias("_x")).drop("_x"))
        .withColumn("reason", F.lit("duplicate key"))
    )
    return kept.drop("_n"), refused


def mark_analysed(article: DataFrame, kept: DataFrame, now=None) -> DataFrame:
    """New article snapshot: flagged analysed when a score row was kept; others unchanged."""
    done = kept.select(F.col("article_id").alias("id")).distinct().withColumn("_done", F.lit(True))
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    joined = article.join(done, "id", "left")
    flag = F.col("_done").isNotNull()
    cols = []
    for c in article.columns:
        if c == "is_analyzed":
            cols.append(F.when(flag, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(flag, ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def rescore(article: DataFrame, stored: DataFrame, model: LinearModel, catalog: DataFrame) -> DataFrame:
    """New scores of all analysed articles with content, beside what is stored for them.

    ``(article_id, old_sentiment_ids, sentiment_id, confident_score_raw,
    confident_score_scaled, changed)``; ``changed`` is false where exactly the
    new sentiment was stored.
    """
    rows = article.where(F.col("is_analyzed") & F.col("content").isNotNull())
    new, _ = score_batch(rows, model, catalog)
    # An article has no more distinct sentiments than the catalog.
    old = stored.groupBy("article_id").agg(F.sort_array(F.collect_set("sentiment_id")).alias("old_sentiment_ids"))
    ids = F.coalesce("old_sentiment_ids", F.array().cast("array<bigint>"))
    return new.join(old, "article_id", "left").select(
        "article_id", ids.alias("old_sentiment_ids"), "sentiment_id", "confident_score_raw", "confident_score_scaled",
        (ids != F.array("sentiment_id")).alias("changed"))

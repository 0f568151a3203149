"""Whole jobs: read a table folder, write new table snapshots and reports.

Tables are Parquet folders named ``<table>.parquet``. A job never overwrites
a table it reads: it writes new snapshots under its output folder, tables
first and reports after, and the high-water marks of the sources last, so a
run that fails part-way leaves the old marks and a rerun starts from them.
A later run reads ``Tables(spark, output, original)``: the new snapshots
where they exist, the original tables otherwise. The tables of a run that
was stopped before it had written all of them don't count.

Run from the command line::

    python -m opinio.plans.jobs score --tables DIR --out DIR [--exclude "A,B"] [--only "C"] [--max-articles N] \\
        [--saved-model DIR]
    python -m opinio.plans.jobs train|evaluate --tables DIR --out DIR [--train-csv FILE --test-csv FILE]
    python -m opinio.plans.jobs ingest|crawl|crawl_stream|catalogs|series|evaluate|train|dedupe|checks|listings|tweets|synth \\
        --tables DIR --out DIR
    python -m opinio.plans.jobs crawl_to_chart|rescore|backfill_starters --tables DIR --out DIR [--saved-model DIR]
    python -m opinio.plans.jobs setup --tables DIR --out DIR --products-json FILE --media-json FILE
    python -m opinio.plans.jobs delete_media --media-ids 4,7 --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import backlog as B
from opinio.operators import evaluate as E
from opinio.operators import ingest as G
from opinio.operators import integrity as I
from opinio.operators import reports as R
from opinio.operators import training as TR
from opinio.operators.features import FeatureModel
from opinio.operators.model import LinearModel
from opinio.operators.posts import post_index
from opinio.session import build_session, materialize
from opinio.sources import catalog as C
from opinio.sources import html as H
from opinio.sources.files import load_catalogs, read_labelled_posts
from opinio.sources.tables import Tables, is_unfinished, path_exists, published_together, table_path
from opinio.streaming import jobs as ST


def write(df: DataFrame, folder: str, name: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table_path(folder, name))


def _now(now) -> F.Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def append_articles(article: DataFrame, new_rows: DataFrame, order: str, now=None) -> DataFrame:
    """The article table plus ``new_rows`` with new dense ids after the largest id."""
    numbered = I.surrogate_ids(new_rows, article, order=order).withColumnRenamed("new_id", "id")
    ts = _now(now)
    added = numbered.select(
        "id", "media_id", "content", "url", F.lit(False).alias("is_analyzed"), "published_at",
        ts.alias("inserted_at"), ts.alias("updated_at"))
    return article.unionByName(added, allowMissingColumns=True)


def setup(spark: SparkSession, out: str, products: str, media: str) -> None:
    """Product, sentiment and media tables of a new system from its two JSON catalog documents, with refused entries."""
    tables = load_catalogs(spark, products, media)
    with published_together(spark, out):
        for name, df in tables.items():
            write(df, out, "refused_names" if name == "refused" else name)


def catalogs(t: Tables, out: str) -> None:
    """Product, sentiment and media tables from the raw catalogs, with refused duplicates."""
    product, refused_products = C.load_product_catalog(t.product_catalog)
    media, refused_media = C.load_media_catalog(t.media)
    write(product, out, "product")
    write(C.load_sentiment_catalog(t.product_catalog), out, "sentiment")
    write(media, out, "media_normalised")
    write(refused_products.unionByName(refused_media, allowMissingColumns=True), out, "refused_names")


def _index(t: Tables) -> DataFrame:
    """The digests of the stored posts: those that an earlier ingest wrote beside ``article``, or new ones."""
    found = t.beside("article", "post_index")
    return materialize(post_index(t.article), "post-index") if found is None else found


def ingest(t: Tables, out: str, now=None) -> None:
    """Append new scraped items to article; quarantine rejects; then advance the marks."""
    index = _index(t)
    new, quarantine = G.ingest_items(t.scraped_item, t.media, t.article, index)
    with published_together(t.spark, out):
        write(append_articles(t.article, new, "seq", now), out, "article")
        write(index.unionByName(post_index(new)), out, "post_index")
        write(quarantine, out, "quarantine")
        write(G.advance_marks(t.media, new), out, "media")


def _store_crawl(t: Tables, out: str, index: DataFrame, new: DataFrame, quarantine: DataFrame, skipped: DataFrame, now) -> None:
    """Append new replies to article and write the reports; then advance the marks."""
    new = materialize(new.withColumn("_order", F.struct("page_id", "pos")), "new-replies")
    with published_together(t.spark, out):
        write(append_articles(t.article, new, "_order", now), out, "article")
        write(index.unionByName(post_index(new)), out, "post_index")
        write(quarantine, out, "quarantine")
        write(skipped, out, "listing_skipped")
        write(G.advance_marks(t.media, new), out, "media")


def crawl(t: Tables, out: str, now=None) -> None:
    """New listing rows -> their thread replies -> validated, fresh, not stored -> article."""
    index = _index(t)
    kept, skipped = G.take_while_new(H.extract_listing_rows(t.listing_page), G.listing_mark(t.media))
    new, quarantine = G.crawl_replies(kept, t.thread_page, t.media, t.article, index)
    _store_crawl(t, out, index, new, quarantine, skipped, now)


def crawl_stream(t: Tables, out: str, now=None, progress: str | None = None) -> None:
    """As ``crawl``, but over pages that still arrive, in any order.

    The folder ``progress`` holds the rows of the pages parsed so far. After a
    stop, run it again with that folder and a new ``out``: only pages that were
    not parsed yet are read. The next crawl takes a new one.
    """
    index, progress = _index(t), progress or f"{out.rstrip('/')}/parsed"
    ST.parse_pages(t.stream("listing_page"), t.stream("thread_page"), progress)
    _store_crawl(t, out, index, *ST.crawled(t.spark, progress, t.media, t.article, index), now)


def backfill_starters(t: Tables, out: str, now=None) -> None:
    """Append the opening posts of all threads, which a crawl leaves out, to article; quarantine rejects."""
    index = _index(t)
    new, quarantine = G.missing_starters(t.thread_page, t.article, index)
    new = materialize(new, "starters")
    with published_together(t.spark, out):
        write(append_articles(t.article, new, "page_id", now), out, "article")
        write(index.unionByName(post_index(new)), out, "post_index")
        write(quarantine, out, "quarantine")


def _model(t: Tables, saved_model: str | None, kind: str = "centroid") -> LinearModel:
    """The model in the folder ``saved_model``, or one fitted to the labelled posts."""
    if saved_model:
        return LinearModel.load(t.spark, saved_model)
    fm = FeatureModel(t.labelled_post, t.product_catalog)
    return fm.centroid_model() if kind == "centroid" else TR.train_linear_svm(fm)


def _with_scores(scores: DataFrame, numbered_by: DataFrame, new: DataFrame, now) -> DataFrame:
    """``scores`` plus new ones, with ids after the largest of ``numbered_by``."""
    numbered, ts = I.surrogate_ids(new, numbered_by, order="article_id").withColumnRenamed("new_id", "id"), _now(now)
    return scores.unionByName(numbered.select(
        "id", "article_id", "sentiment_id", "confident_score_raw", "confident_score_scaled", ts.alias("inserted_at"), ts.alias("updated_at")))


def score(t: Tables, out: str, model_kind: str = "centroid", exclude: str = "", only: str = "",
          max_articles: int | None = None, now=None, saved_model: str | None = None) -> None:
    """Score the backlog, append new scores, flag scored articles analysed, report the rest.

    ``saved_model`` is the folder of a model that ``train`` saved; without it
    a model is fitted first.
    """
    model = _model(t, saved_model, model_kind)
    rows = B.backlog_limit(B.backlog_filtered(t.article, t.media, exclude, only), max_articles)
    scores, not_scored = B.score_batch(rows, model, t.product_catalog)
    kept, refused = B.append_article_sentiment(scores, t.article_sentiment)
    stored = _with_scores(t.article_sentiment, t.article_sentiment, kept, now)
    with published_together(t.spark, out):
        write(stored, out, "article_sentiment")
        write(B.mark_analysed(t.article, kept, now), out, "article")
        write(not_scored.unionByName(refused.select("article_id", "reason")), out, "not_scored")


def rescore(t: Tables, out: str, now=None, saved_model: str | None = None) -> None:
    """Score all analysed articles anew and replace their stored scores, so that all rest on one model."""
    model = _model(t, saved_model)
    new = materialize(B.rescore(t.article, t.article_sentiment, model, t.product_catalog), "rescored")
    rest = t.article_sentiment.join(new.select("article_id"), "article_id", "left_anti")
    with published_together(t.spark, out):
        write(_with_scores(rest, t.article_sentiment, new, now), out, "article_sentiment")
        write(new, out, "rescored")


def _part(t: Tables, out: str, name: str, run) -> Tables:
    """The tables after a part of a longer run: done now, or before the run was stopped."""
    attempt = 1
    while path_exists(t.spark, folder := f"{out.rstrip('/')}/{name}-{attempt}", written=False) and is_unfinished(t.spark, folder):
        attempt += 1
    if not path_exists(t.spark, folder, written=False):
        run(folder)
    return Tables(t.spark, folder, *t.folders)


def crawl_to_chart(t: Tables, out: str, period: str = "day", now=None, saved_model: str | None = None) -> Tables:
    """The scheduled run: crawl new replies, score all that is not analysed, and write the series behind the chart.

    Each part reads what the one before wrote and writes a folder of its own
    below ``out``. After a stop, run it again with the same ``out``: finished
    parts are kept, and the one that was cut off starts anew. The next run takes these tables
    (``--previous``) and a new ``out``.
    """
    crawled = _part(t, out, "crawl", lambda folder: crawl(t, folder, now))
    scored = _part(crawled, out, "score", lambda folder: score(crawled, folder, now=now, saved_model=saved_model))

    def chart(folder: str) -> None:
        with published_together(t.spark, folder):
            series(scored, folder, period)

    return _part(scored, out, f"series-{period}", chart)


def series(t: Tables, out: str, period: str = "day") -> None:
    """The sentiment series per product, one folder per period start."""
    aws, orphans = R.article_with_sentiment(t.article_sentiment, t.article, t.media, t.product_catalog)
    write(R.sentiment_timeseries(aws, period), out, f"sentiment_{period}", partition_by="period_start")
    write(orphans, out, "scores_without_article")


def evaluate(t: Tables, out: str, model_kind: str = "svm", posts: DataFrame | None = None) -> None:
    """Metrics and confusion counts on the held-out posts, confusion partitioned by classifier; posts left out."""
    fm = FeatureModel(t.labelled_post if posts is None else posts, t.product_catalog)
    model = fm.centroid_model() if model_kind == "centroid" else TR.train_linear_svm(fm)
    pred = TR.test_predictions(fm, model)
    write(E.micro_prf(pred), out, "metrics")
    write(E.confusion_matrix(pred), out, "confusion", partition_by="classifier")
    write(fm.dropped, out, "dropped_posts")


def train(t: Tables, out: str, posts: DataFrame | None = None) -> None:
    """Fit the per-product SVMs, store them with vocabulary and idf, and report the posts left out with the reason."""
    fm = FeatureModel(t.labelled_post if posts is None else posts, t.product_catalog)
    TR.train_linear_svm(fm).save(f"{out.rstrip('/')}/model")
    write(fm.dropped, out, "dropped_posts")


def dedupe(t: Tables, out: str) -> None:
    """Keep the first stored post of each (url, content, published_at); report what was dropped."""
    report, kept = I.first_wins_dedupe(t.article)
    write(kept, out, "article")
    write(report.where(F.col("dropped") > 0), out, "dedupe_report")


def delete_media(t: Tables, out: str, media_ids: list[int]) -> None:
    """New snapshots of media, article and article_sentiment after a cascaded delete."""
    media, article, scores = I.cascade_delete(t.media, t.article, t.article_sentiment, media_ids)
    with published_together(t.spark, out):
        write(article, out, "article")
        write(scores, out, "article_sentiment")
        write(media, out, "media")


def checks(t: Tables, out: str) -> None:
    """Constraint reports: orphans, unique keys, NOT NULL counts, over-long values."""
    write(I.fk_orphans(t.article, t.media, t.article_sentiment, t.product_catalog), out, "fk_orphans")
    write(I.unique_violations(t.media, t.article_sentiment, t.product_catalog), out, "unique_violations")
    write(I.not_null_violations({"media": t.media, "article": t.article, "article_sentiment": t.article_sentiment}),
          out, "not_null_violations")
    write(I.length_violations({"media": t.media, "article": t.article}), out, "length_violations")


def listings(t: Tables, out: str) -> None:
    """New listing rows of every chain (cross-chain repeats kept) and urls by number of chains."""
    kept, skipped = G.take_while_new(H.extract_listing_rows(t.listing_page), G.listing_mark(t.media))
    write(kept, out, "listing_rows")
    write(G.chains_per_url(kept), out, "listing_url_chains")
    write(skipped, out, "listing_skipped")


def tweets(t: Tables, out: str) -> int:
    """Flat tweets as CSV with a header; returns the row count written."""
    from opinio.sources.tweets import flatten_tweets, write_tweets_csv

    return write_tweets_csv(flatten_tweets(t.tweet), f"{out.rstrip('/')}/tweets_csv")


def synth(t: Tables, out: str, per_media: int = 100, seed: int = 0) -> None:
    """Dummy articles and their scores as two tables with consistent ids."""
    from opinio.operators.synth import synth_articles

    articles, scores = synth_articles(t.media, t.product_catalog, per_media, seed)
    write(articles, out, "article")
    numbered = I.surrogate_ids(scores.withColumn("_o", F.col("article_id") * F.lit(100) + F.col("sentiment_id")),
                               scores.sparkSession.range(0).withColumnRenamed("id", "id"), order="_o")
    write(numbered.withColumnRenamed("new_id", "id").drop("_o"), out, "article_sentiment")


JOBS = {"catalogs": catalogs, "ingest": ingest, "crawl": crawl, "crawl_stream": crawl_stream, "score": score, "series": series,
        "evaluate": evaluate, "train": train, "dedupe": dedupe, "checks": checks, "listings": listings,
        "tweets": tweets, "synth": synth, "backfill_starters": backfill_starters}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opinio.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "delete_media", "setup", "rescore", "crawl_to_chart"]))
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--previous", action="append", default=[], help="fallback folders for missing tables")
    parser.add_argument("--out", required=True, help="folder for new snapshots and reports")
    parser.add_argument("--progress", default=None, help="folder with the parsed pages of a stopped run (crawl_stream)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--exclude", default="")
    parser.add_argument("--only", default="")
    parser.add_argument("--max-articles", type=int, default=None)
    parser.add_argument("--model", choices=("centroid", "svm"), default=None)
    parser.add_argument("--saved-model", default=None, help="folder of a model that the train job saved (score)")
    parser.add_argument("--train-csv", default=None, help="labelled CSV to learn from instead of labelled_post")
    parser.add_argument("--test-csv", default=None, help="labelled CSV to evaluate on")
    parser.add_argument("--products-json", default=None, help="catalog document {products: [...]} (setup)")
    parser.add_argument("--media-json", default=None, help="catalog document {media: [...]} (setup)")
    parser.add_argument("--period", choices=R.PERIODS, default="day")
    parser.add_argument("--media-ids", default="", help="comma-separated media ids (delete_media)")
    args = parser.parse_args(argv)
    spark: SparkSession = build_session(args.master, f"opinio-{args.job}")
    t = Tables(spark, args.tables, *args.previous)
    posts = read_labelled_posts(spark, args.train_csv, args.test_csv) if args.train_csv and args.test_csv else None
    if args.job == "score":
        score(t, args.out, args.model or "centroid", args.exclude, args.only, args.max_articles,
              saved_model=args.saved_model)
    elif args.job == "setup":
        setup(spark, args.out, args.products_json, args.media_json)
    elif args.job == "rescore":
        rescore(t, args.out, saved_model=args.saved_model)
    elif args.job == "crawl_to_chart":
        crawl_to_chart(t, args.out, args.period, saved_model=args.saved_model)
    elif args.job == "series":
        series(t, args.out, args.period)
    elif args.job == "evaluate":
        evaluate(t, args.out, args.model or "svm", posts)
    elif args.job == "train":
        train(t, args.out, posts)
    elif args.job == "delete_media":
        delete_media(t, args.out, [int(x) for x in args.media_ids.split(",") if x.strip()])
    elif args.job == "crawl_stream":
        crawl_stream(t, args.out, dt.datetime.now(dt.timezone.utc), args.progress)
    elif args.job in ("ingest", "crawl"):
        JOBS[args.job](t, args.out, dt.datetime.now(dt.timezone.utc))
    else:
        JOBS[args.job](t, args.out)
    spark.stop()


if __name__ == "__main__":
    main()

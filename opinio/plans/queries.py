"""Ready-made queries over a folder of the system's tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. Jobs that also
write tables (scoring runs, ingests, snapshots) live in ``opinio.plans.jobs``
and ``opinio.streaming``; the queries here return the rows those jobs write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from opinio.functions.text import (
    ENGLISH_STOP_WORDS, clean_text, clean_words, first_n_words, remove_stopwords, sentiment_parts, word_tokens,
)
from opinio.operators import backlog as B
from opinio.operators import evaluate as E
from opinio.operators import features as FT
from opinio.operators import reports as R
from opinio.operators import scoring as S
from opinio.sources import catalog as C
from opinio.plans import jobs as J
from opinio.sources.tables import Tables, table_path
from opinio.operators import ingest as G
from opinio.operators import synth as SY
from opinio.operators.model import LinearModel
from opinio.session import fresh_path
from opinio.sources import export as X
from opinio.streaming import jobs as ST


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _features(t: Tables) -> FT.FeatureModel:
    return FT.FeatureModel(t.labelled_post, t.product_catalog)


def _aws(t: Tables) -> DataFrame:
    return R.article_with_sentiment(t.article_sentiment, t.article, t.media, t.product_catalog)[0]


# ------------------------------------------------------------------ catalog

def load_product_catalog(spark, folder):
    return C.load_product_catalog(_t(spark, folder).product_catalog)[0]


def load_sentiment_catalog(spark, folder):
    return C.load_sentiment_catalog(_t(spark, folder).product_catalog)


def load_media_catalog(spark, folder):
    return C.load_media_catalog(_t(spark, folder).media)[0]


def sentiment_parts_query(spark, folder):
    s = C.load_sentiment_catalog(_t(spark, folder).product_catalog)
    return s.select("id", "name", sentiment_parts("name").alias("p")).select("id", "name", "p.polarity", "p.product_key")


def product_lookup(spark, folder, names=("Nimbra", "corvel", "TASKON", " Verdi", "", "unknown", "nimbra")):
    t = _t(spark, folder)
    inputs = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, input string")
    prod = F.broadcast(t.product_catalog.select(F.upper("name").alias("_u"), F.col("pos").cast("bigint").alias("product_id")))
    return inputs.join(prod, (F.upper("input") == F.col("_u")) & (F.col("input") != ""), "left").select(
        "position", "input", "product_id")


# ------------------------------------------------------------------ text

def clean_text_query(spark, folder):
    return _t(spark, folder).article.select("id", clean_text("content").alias("clean"))


def word_tokens_query(spark, folder):
    a = _t(spark, folder).article
    return a.select("id", F.posexplode(word_tokens("content")).alias("p", "token")).select(
        "id", (F.col("p") + 1).cast("int").alias("pos"), "token")


def remove_stopwords_query(spark, folder, stop_words=ENGLISH_STOP_WORDS):
    a = _t(spark, folder).article.where(F.col("content").isNotNull())
    return a.select("id", F.array_join(remove_stopwords(clean_words("content"), stop_words), " ").alias("words"))


def slug_urls(spark, folder):
    t = _t(spark, folder)
    a = t.article.where(F.col("content").isNotNull())
    m = F.broadcast(t.media.select(F.col("id").alias("media_id"), "website_url"))
    title = F.concat(F.array_join(first_n_words("content", 10), " "), F.lit(" "), F.col("media_id").cast("string"))
    return a.join(m, "media_id").select(
        "id", title.alias("title"),
        F.concat(F.col("website_url"), F.lit("/"), F.replace(F.lower(title), F.lit(" "), F.lit("-"))).alias("slug_url"))


# ------------------------------------------------------------------ features

def training_corpus(spark, folder):
    return _features(_t(spark, folder)).corpus


def label_distribution(spark, folder):
    c = _features(_t(spark, folder)).corpus
    return c.groupBy("classifier", "split", "label").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(spark, folder):
    return _features(_t(spark, folder)).tf


def document_frequency(spark, folder):
    return _features(_t(spark, folder)).df


def idf_table(spark, folder):
    return _features(_t(spark, folder)).idf


def tfidf_features(spark, folder):
    return _features(_t(spark, folder)).tfidf


def vocabulary_index(spark, folder):
    return FT.vocabulary_index(_features(_t(spark, folder)).df)


def sorted_classes(spark, folder):
    c = _features(_t(spark, folder)).corpus.where(F.col("split") == "train").select("classifier", "label").distinct()
    labels = c.groupBy("classifier").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    return labels.select("classifier", F.posexplode("labels").alias("ord", "label")).select(
        "classifier", "label", F.col("ord").cast("int").alias("ord"))


def article_features(spark, folder):
    t = _t(spark, folder)
    return FT.article_features(t.article, _features(t).idf)


def centroid_weights(spark, folder):
    return _features(_t(spark, folder)).centroids()


# ------------------------------------------------------------------ scoring

def _centroid_model(t: Tables):
    return _features(t).centroid_model()


def _article_docs(t: Tables) -> DataFrame:
    rows = t.article.where(F.col("content").isNotNull()).select("id", "content").repartition("id")
    return rows.select("id", clean_text("content").alias("clean"))


def decision_scores(spark, folder):
    t = _t(spark, folder)
    return S.decision_scores(_article_docs(t), _centroid_model(t))


def best_label(spark, folder):
    t = _t(spark, folder)
    return S.best_label(_article_docs(t), _centroid_model(t), t.product_catalog)


def top_prediction_rank(spark, folder, k=3):
    t = _t(spark, folder)
    return S.top_prediction_rank(_article_docs(t), _centroid_model(t), t.product_catalog, k)


def label_to_sentiment(spark, folder):
    t = _t(spark, folder)
    return B.label_to_sentiment(best_label(spark, folder), t.product_catalog)[0].select("id", "label", "sentiment_id")


def test_predictions(spark, folder):
    t = _t(spark, folder)
    fm = _features(t)
    model = _centroid_model(t)
    test = fm.corpus.where(F.col("split") == "test")
    pred = S.own_prediction(test.select("classifier", "post_id", "clean"), model, "post_id")
    return test.select("classifier", "post_id", F.col("label").alias("true_label")).join(
        pred, ["classifier", "post_id"]).select("classifier", "post_id", "true_label", "pred_label", "score")


def micro_prf(spark, folder):
    return E.micro_prf(test_predictions(spark, folder))


def confusion_matrix(spark, folder):
    return E.confusion_matrix(test_predictions(spark, folder))


def confusion_normalised(spark, folder):
    return E.confusion_normalised(E.confusion_matrix(test_predictions(spark, folder)))


# ------------------------------------------------------------------ backlog

def scan_backlog(spark, folder):
    return B.scan_backlog(_t(spark, folder).article)


def backlog_filtered(spark, folder, exclude="Ops Tavern, ,harbor forum", only=""):
    t = _t(spark, folder)
    return B.backlog_filtered(t.article, t.media, exclude, only)


def backlog_limit(spark, folder, n=100):
    return B.backlog_limit(B.scan_backlog(_t(spark, folder).article), n)


def backlog_by_media(spark, folder):
    t = _t(spark, folder)
    return B.backlog_by_media(t.article, t.media)


def _centroid_run(t: Tables, exclude="", only="", max_articles=None):
    rows = B.backlog_limit(B.backlog_filtered(t.article, t.media, exclude, only), max_articles)
    return B.score_batch(rows, _centroid_model(t), t.product_catalog)


def score_backlog_centroid(spark, folder, exclude="", only="", max_articles=None):
    return _centroid_run(_t(spark, folder), exclude, only, max_articles)[0]


def append_article_sentiment(spark, folder):
    t = _t(spark, folder)
    batch = _centroid_run(t)[0]
    return B.append_article_sentiment(batch, t.article_sentiment)[0]


def mark_analysed(spark, folder):
    t = _t(spark, folder)
    kept = B.append_article_sentiment(_centroid_run(t)[0], t.article_sentiment)[0]
    return B.mark_analysed(t.article, kept).select("id", "is_analyzed")


# ------------------------------------------------------------------ reports

def article_with_sentiment(spark, folder):
    return _aws(_t(spark, folder)).select(
        "score_id", "article_id", "media", "product", "sentiment", "published_at", "raw", "scaled")


def sentiment_timeseries(spark, folder, period="day"):
    return R.sentiment_timeseries(_aws(_t(spark, folder)), period)


def sentiment_rollup(spark, folder, period="month"):
    """Monthly (or weekly, yearly) series rolled up from the daily series."""
    return R.rollup_series(R.sentiment_timeseries(_aws(_t(spark, folder)), "day"), period)


def result_page_series(spark, folder, urls=None):
    """The yearly scores that result pages draw, for a list of page urls (by default one for each product)."""
    t = _t(spark, folder)
    if urls is None:
        names = t.product_catalog.orderBy("pos").select(F.lower("name").alias("name")).collect()
        urls = [f"https://charts.example.org/result_page.html?productName={r['name']}" for r in names]
    asked = spark.createDataFrame(list(enumerate(urls, 1)), "position int, url string")
    return R.result_page_series(asked, sentiment_timeseries(spark, folder, "year"), t.product_catalog)[0]


def confidence_share(spark, folder, threshold=0.6):
    return R.confidence_share(_aws(_t(spark, folder)), threshold)


def media_sentiment_monthly(spark, folder):
    return R.media_sentiment_monthly(_aws(_t(spark, folder)))


def top_negative_threads(spark, folder, k=10):
    t = _t(spark, folder)
    return R.top_negative_threads(_aws(t), t.article, k)


def approx_score_quantiles(spark, folder):
    return R.approx_score_quantiles(_aws(_t(spark, folder)))


def mention_detection(spark, folder):
    t = _t(spark, folder)
    return R.mention_detection(t.article, t.product_catalog)


def product_mentions_daily(spark, folder):
    t = _t(spark, folder)
    return R.product_mentions_daily(t.article, t.product_catalog)


def thread_activity(spark, folder):
    return R.thread_activity(_t(spark, folder).article)


def count_by_media(spark, folder):
    t = _t(spark, folder)
    return R.count_by_media(t.article, t.media)


def duplicate_posts_report(spark, folder):
    return R.duplicate_posts_report(_t(spark, folder).article)


def distinct_labels(spark, folder):
    return R.distinct_labels(_t(spark, folder).article_sentiment)


# ------------------------------------------------------------------ pages


# ------------------------------------------------------------------ integrity


# ------------------------------------------------------------------ ingest

def validate_scraped_items(spark, folder):
    return G.validate(_t(spark, folder).scraped_item).select("seq", "reject_reason")


def ingest_scraped_items(spark, folder):
    t = _t(spark, folder)
    return G.ingest_items(t.scraped_item, t.media, t.article)[0]


def late_items_report(spark, folder):
    t = _t(spark, folder)
    return G.late_items_report(t.scraped_item, t.media)


def advance_media_marks(spark, folder):
    t = _t(spark, folder)
    new, _ = G.ingest_items(t.scraped_item, t.media, t.article)
    return G.advance_marks(t.media, new).select("id", "last_scraped_at")


def backfill_thread_starters(spark, folder):
    """The opening posts of threads that are still to be stored as articles."""
    t = _t(spark, folder)
    return G.missing_starters(t.thread_page, t.article)[0]


def rescore_history(spark, folder):
    """What a new model makes of all analysed articles, beside their stored sentiments."""
    t = _t(spark, folder)
    return B.rescore(t.article, t.article_sentiment, _centroid_model(t), t.product_catalog)


def crawl_to_chart(spark, folder, period="day"):
    """The sentiment series after a whole scheduled run: crawl, score, chart."""
    out = J.crawl_to_chart(_t(spark, folder), fresh_path(spark, "crawl-to-chart"), period).folder
    rows = spark.read.parquet(table_path(out, f"sentiment_{period}"))
    return rows.select("product", F.col("period_start").cast("timestamp_ntz").alias("period_start"), "n_pos", "n_neg", "net", "net_score", "avg_score")


def reply_dedupe_across_threads(spark, folder):
    """Replies that were scraped again on other pages of their source, to review what a re-scrape brought."""
    t = _t(spark, folder)
    return G.repeated_replies(t.thread_page.unionByName(t.thread_refetch))


# ------------------------------------------------------------------ tweets, export, synth


def export_articles_csv(spark, folder, media_name="Harbor Forum"):
    t = _t(spark, folder)
    path, _ = X.export_articles_csv(t.article, t.media, media_name, fresh_path(spark, "export"))
    return spark.read.options(**X.CSV_READ).schema(
        "url string, content string, published_at_utc timestamp_ntz").csv(path)


def synth_articles(spark, folder, per_media=100, seed=7):
    t = _t(spark, folder)
    articles, scores = SY.synth_articles(t.media, t.product_catalog, per_media, seed)
    return scores.join(articles.select(F.col("id").alias("article_id"), "media_id", "url", "published_at"),
                       "article_id").select("media_id", "url", "published_at", "sentiment_id",
                                            "confident_score_raw", "confident_score_scaled")


# ------------------------------------------------------------------ trained model


# ------------------------------------------------------------------ streams

def stream_ingest_items(spark, folder):
    t = _t(spark, folder)
    out = fresh_path(spark, "stream-ingest")
    ST.stream_ingest_items(t.stream("scraped_item"), t.media, t.article, out, out + "/_checkpoint")
    return ST.ingested(spark, out)


def stream_dedupe_items(spark, folder):
    out = fresh_path(spark, "stream-dedupe")
    ST.stream_dedupe_items(_t(spark, folder).stream("scraped_item"), out + "/rows", out + "/_checkpoint")
    return ST.deduped(spark, out + "/rows")


def stream_crawl_ingest(spark, folder):
    """The new replies of a crawl whose listing and thread pages arrive as streams."""
    t = _t(spark, folder)
    out = fresh_path(spark, "stream-crawl")
    ST.parse_pages(t.stream("listing_page"), t.stream("thread_page"), out)
    return ST.crawled(spark, out, t.media, t.article)[0]


def stream_score_backlog(spark, folder):
    t = _t(spark, folder)
    out = fresh_path(spark, "stream-score")
    ST.stream_score_backlog(t.stream("article"), _centroid_model(t), t.product_catalog,
                            t.article_sentiment, out, out + "/_checkpoint")
    return ST.read_output(spark, out + "/scores", ST.SCORE_SCHEMA)


def stream_timeseries(spark, folder):
    t = _t(spark, folder)
    out = fresh_path(spark, "stream-series")
    ST.stream_timeseries(t.stream("article_sentiment"), t.article, t.media, t.product_catalog,
                         out, out + "/_checkpoint")
    return ST.current_series(spark, out)

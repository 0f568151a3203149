"""Read-side reports: the chart read model, sentiment time series and summaries.

The read model joins stored scores to their article (a shuffle join on the
article id, both sides pruned to the few columns needed) and to the small
sentiment/product/media dimensions (broadcast). De-duplication of repeated
(article, sentiment) pairs is grouped on keys that start with the article id,
so it reuses the join's partitioning instead of shuffling again. Final
aggregates per (product, period) are tiny and aggregated map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.text import clean_words, product_from_url
from opinio.sources.catalog import load_product_catalog, local_dimension, sentiment_dimension

PERIODS = ("day", "week", "month", "year")


def article_with_sentiment(article_sentiment: DataFrame, article: DataFrame, media: DataFrame,
                           catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each stored score with its article, source, product and sentiment: ``(rows, orphans)``.

    rows: ``(score_id, article_id, media, product, sentiment, published_at, raw, scaled)``;
    scores whose article is missing are left out and returned as orphans
    ``(score_id, article_id)``.
    """
    scores = article_sentiment.select(
        F.col("id").alias("score_id"), "article_id", "sentiment_id",
        F.col("confident_score_raw").alias("raw"), F.col("confident_score_scaled").alias("scaled"))
    arts = article.select(F.col("id").alias("article_id"), "media_id", "published_at")
    names = F.broadcast(media.select(F.col("id").alias("media_id"), F.col("name").alias("media")))
    dims = F.broadcast(sentiment_dimension(catalog).select("sentiment_id", "sentiment", "product", "polarity"))
    joined = scores.join(arts, "article_id").join(names, "media_id", "left").join(dims, "sentiment_id", "left")
    rows = joined.select("score_id", "article_id", "media", "product", "sentiment", "published_at", "raw",
                         "scaled", "polarity", "sentiment_id")
    orphans = scores.join(arts, "article_id", "left_anti").select("score_id", "article_id")
    return rows, orphans


def first_per_pair(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest score_id of each (article_id, sentiment_id).

    One aggregation (``min_by``) keyed by the pair; after the join on the
    article id the rows are already clustered by it, so no new shuffle.
    """
    pair = ["article_id", "sentiment_id"]
    others = [c for c in rows.columns if c not in pair]
    return rows.groupBy(*pair).agg(F.min_by(F.struct(*others), F.col("score_id")).alias("_r")).select(
        *pair, "_r.*")


def scored_rows(aws: DataFrame, require_product: bool = True) -> DataFrame:
    """Rows counted by the series: product known, date known, scaled not NaN, pairs once."""
    rows = aws.where(F.col("published_at").isNotNull() & ~F.isnan("scaled"))
    if require_product:
        rows = rows.where(F.col("product").isNotNull())
    return first_per_pair(rows)


def _signed(col: str = "scaled"):
    return (F.when(F.col("polarity") == "pos", F.col(col))
            .when(F.col("polarity") == "neg", -F.col(col)))


def period_start(ts, period: str):
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    return F.date_trunc(period, ts).cast("timestamp_ntz")


def sentiment_timeseries(aws: DataFrame, period: str = "day") -> DataFrame:
    """``(product, period_start, n_pos, n_neg, net, net_score, avg_score)`` per product and period."""
    rows = scored_rows(aws)
    pos = F.col("polarity") == "pos"
    neg = F.col("polarity") == "neg"
    agg = rows.groupBy("product", period_start(F.col("published_at"), period).alias("period_start")).agg(
        F.count_if(pos).alias("n_pos"),
        F.count_if(neg).alias("n_neg"),
        F.coalesce(F.sum(_signed()), F.lit(0.0)).alias("net_score"),
    )
    return agg.select(
        "product", "period_start", "n_pos", "n_neg", (F.col("n_pos") - F.col("n_neg")).alias("net"),
        "net_score",
        F.try_divide(F.col("net_score"), (F.col("n_pos") + F.col("n_neg")).cast("double")).alias("avg_score"),
    )


def rollup_series(daily: DataFrame, period: str) -> DataFrame:
    """A coarser series from a daily one: counts and score sums add up, the average is recomputed.

    Reading the stored daily table (one row per product and day) instead of
    the scores makes weekly, monthly and yearly views cheap to refresh.
    """
    agg = daily.groupBy("product", period_start(F.col("period_start"), period).alias("period_start")).agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"), F.sum("net_score").alias("net_score"))
    return agg.select(
        "product", "period_start", "n_pos", "n_neg", (F.col("n_pos") - F.col("n_neg")).alias("net"), "net_score",
        F.try_divide(F.col("net_score"), (F.col("n_pos") + F.col("n_neg")).cast("double")).alias("avg_score"))


def confidence_share(aws: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``(product, sentiment, n, share)``: share of predictions with scaled > threshold."""
    rows = first_per_pair(aws.where(~F.isnan("scaled")))
    return rows.groupBy("product", "sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("scaled") > F.lit(threshold)).cast("double")).alias("share"),
    )


def media_sentiment_monthly(aws: DataFrame) -> DataFrame:
    """``(media, product, month, n_pos, n_neg, avg_signed)`` per source, product and month."""
    rows = scored_rows(aws).where(F.col("media").isNotNull())
    return rows.groupBy("media", "product", F.trunc(F.col("published_at").cast("date"), "month").alias("month")).agg(
        F.count_if(F.col("polarity") == "pos").alias("n_pos"),
        F.count_if(F.col("polarity") == "neg").alias("n_neg"),
        F.avg(_signed()).alias("avg_signed"),
    )


def top_negative_threads(aws: DataFrame, article: DataFrame, k: int = 10) -> DataFrame:
    """``(product, rank, url, n_neg)``: per product the k threads with most negative scores.

    ``row_number() <= k`` lets Spark keep only k rows per product in each
    task before the shuffle (window group limit).
    """
    neg = scored_rows(aws).where(F.col("polarity") == "neg")
    urls = article.select(F.col("id").alias("article_id"), "url")
    counts = neg.join(urls, "article_id").groupBy("product", "url").agg(F.count(F.lit(1)).alias("n_neg"))
    w = Window.partitionBy("product").orderBy(F.col("n_neg").desc(), F.col("url"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "product", F.col("rank").cast("int").alias("rank"), "url", "n_neg")


def approx_score_quantiles(aws: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(product, month, p25, p50, p75, p95)`` of scaled confidence, approximate.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy) and merges sketches across tasks.
    """
    rows = scored_rows(aws)
    q = F.percentile_approx("scaled", [0.25, 0.5, 0.75, 0.95], accuracy)
    return rows.groupBy("product", F.trunc(F.col("published_at").cast("date"), "month").alias("month")).agg(
        q.alias("q")).select("product", "month", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def product_aliases(catalog: DataFrame) -> DataFrame:
    """``(alias, product)``: one row per alias word of each product."""
    return catalog.select(F.explode("aliases").alias("alias"), F.col("name").alias("product")).distinct()


def mention_detection(article: DataFrame, catalog: DataFrame, extra_cols: tuple[str, ...] = (),
                      text_col: str = "content", id_col: str = "id") -> DataFrame:
    """``(id, product)`` for every article whose clean words include an alias of the product.

    An article's distinct words are looked up in a stored table of aliases,
    which Spark broadcasts if its size allows it, so any number of products
    costs one join. Only matches are shuffled, to report each pair once.
    """
    aliases = local_dimension(product_aliases(catalog))
    rows = article.where(F.col(text_col).isNotNull())
    words = rows.select(id_col, *extra_cols, F.explode(F.array_distinct(clean_words(text_col))).alias("alias"))
    return words.join(aliases, "alias").select(id_col, *extra_cols, "product").distinct()


def product_mentions_daily(article: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(product, day, n_articles, n_media)`` from mentions with a publication date."""
    mentions = mention_detection(article.where(F.col("published_at").isNotNull()), catalog,
                                 ("media_id", "published_at"))
    return mentions.groupBy("product", F.to_date("published_at").alias("day")).agg(
        F.countDistinct("id").alias("n_articles"), F.countDistinct("media_id").alias("n_media"))


def thread_activity(article: DataFrame) -> DataFrame:
    """``(url, n_posts, n_texts, first_post, last_post, media_ids)`` per thread url."""
    return article.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("content").alias("n_texts"),
        F.min("published_at").alias("first_post"),
        F.max("published_at").alias("last_post"),
        F.sort_array(F.collect_set("media_id")).alias("media_ids"),
    )


def count_by_media(article: DataFrame, media: DataFrame) -> DataFrame:
    """``(media_id, name, n)``: articles per media row, 0 when none; unknown ids not counted."""
    counts = article.groupBy("media_id").agg(F.count(F.lit(1)).alias("n"))
    return media.select(F.col("id").alias("media_id"), "name").join(counts, "media_id", "left").select(
        "media_id", "name", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def duplicate_posts_report(article: DataFrame, min_chars: int = 20) -> DataFrame:
    """``(first_id, n, n_media, n_urls)`` per content text stored two or more times."""
    rows = article.where(F.col("content").isNotNull() & (F.length("content") >= min_chars))
    return rows.groupBy("content").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("media_id").alias("n_media"),
        F.countDistinct("url").alias("n_urls"),
    ).where(F.col("n") >= 2).select("first_id", "n", "n_media", "n_urls")


def distinct_labels(article_sentiment: DataFrame) -> DataFrame:
    """``(article_id, sentiment_ids, n_rows)``: sorted distinct sentiment ids per article."""
    return article_sentiment.groupBy("article_id").agg(
        F.sort_array(F.collect_set("sentiment_id")).alias("sentiment_ids"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def result_page_series(urls: DataFrame, yearly: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Yearly net sentiment for result-page requests ``(position, url)``: ``(rows, refused)``.

    The url's parameter productName names the product, ignoring case; a url
    without one, or with one that the catalog lacks, is refused.
    """
    products = load_product_catalog(catalog)[0].select(F.col("name").alias("product"), F.upper("name").alias("_asked"))
    asked = urls.withColumn("_asked", product_from_url("url", "productName")).join(products, "_asked", "left").drop("_asked")
    rows = asked.join(yearly, "product").select(
        "position", "product", F.year("period_start").alias("year"), F.col("net").alias("score"))
    return rows, asked.where("product is null").select("position", "url")

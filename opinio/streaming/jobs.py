"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a stream (a file source, so new files are
picked up as they land). Progress lies in the streaming checkpoint; every
batch writes its output under ``<output>/batch_id=<n>`` with overwrite, so a
batch replayed after a failure replaces its own partial output instead of
adding a second copy. What decides about later items, such as the lowest
number that a post has had so far, lies in Spark's state store (see
``state``), so ingest and de-duplication never read what they wrote before.

With ``availableNow`` a run processes everything present and stops, which
is how a scheduled incremental job runs; the same code runs continuously
with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinio.operators import backlog as B
from opinio.operators import ingest as I
from opinio.operators import reports as R
from opinio.operators.model import LinearModel
from opinio.operators.posts import REPLY_KEY, key_digest, post_index
from opinio.session import materialize
from opinio.sources.catalog import local_dimension
from opinio.sources.html import extract_listing_rows, extract_thread_replies
from opinio.streaming.state import lowest, lowest_so_far


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def earlier_batches(spark: SparkSession, out: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when none)."""
    if not _path_exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", out).parquet(out)
    if "batch_id" not in rows.columns:
        return spark.createDataFrame([], schema)
    cols = [c.split()[0] for c in schema.split(",")]
    return rows.where(F.col("batch_id") < batch_id).select(*cols)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch's rows to its own partition folder (a replay overwrites it)."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def read_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written so far by a streaming job."""
    return earlier_batches(spark, out, 1 << 62, schema)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  max_wait_seconds: int | None = None, mode: str = "append") -> StreamingQuery:
    """Process everything available in ``stream`` with ``process`` and stop."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .outputMode(mode).trigger(availableNow=True).start())
    query.awaitTermination(max_wait_seconds)
    return query


# ---------------------------------------------------------------- ingest

INGEST_SCHEMA = ("seq bigint, media_id bigint, url string, content string, published_at timestamp_ntz, "
                 "is_analyzed boolean")


def stream_ingest_items(items: DataFrame, media: DataFrame, article: DataFrame, out: str,
                        checkpoint: str) -> StreamingQuery:
    """Ingest a stream of scraped items, in any order; the end state equals the batch ingest of all items.

    Writes ``<out>/articles`` (new rows; :func:`ingested` gives those that
    stand), ``<out>/quarantine`` (rejected items with reason) and
    ``<out>/marks`` (media snapshot with advanced marks, one per completed
    batch). Staleness uses the marks at the start of the run. The digests of
    the posts stored by then are taken once.
    """
    spark = media.sparkSession
    start_media = local_dimension(media)
    index = materialize(post_index(article).select("post_key"), "post-index")
    # Rejected items have no repeats to look for: each one is its own.
    key = F.when(F.col("reject_reason").isNull(), F.col("post_key")).otherwise(F.col("seq").cast("string"))
    tagged = I.fresh_items(items, local_dimension(I.media_marks(media))).withColumn("post_key", key)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/items", batch_id)
        rows = spark.read.parquet(f"{out}/items/batch_id={batch_id}")
        known = I.stored_matches(rows, index, ["post_key"])
        new = rows.where("reject_reason is null").join(known, "post_key", "left_anti")
        write_batch(new.drop("reject_reason").withColumn("is_analyzed", F.lit(False)), f"{out}/articles", batch_id)
        write_batch(rows.where("reject_reason is not null").select("seq", "reject_reason"), f"{out}/quarantine", batch_id)
        before = spark.read.parquet(f"{out}/marks/batch_id={batch_id - 1}") if batch_id else start_media
        new = spark.read.parquet(f"{out}/articles/batch_id={batch_id}")
        write_batch(I.advance_marks(before, new), f"{out}/marks", batch_id)

    return run_available(lowest_so_far(tagged, "post_key", "seq"), process, checkpoint, mode="update")


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """The new articles of :func:`stream_ingest_items` so far, each post by its smallest seq."""
    return lowest(read_output(spark, f"{out}/articles", f"{INGEST_SCHEMA}, post_key string"), "post_key", "seq")


# ---------------------------------------------------------------- dedupe

DEDUPE_SCHEMA = "seq bigint, url string, content string, published_at timestamp_ntz, media_id bigint"


def stream_dedupe_items(items: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Drop re-emitted items: per (url, content, published_at) the smallest seq wins, in any order of arrival.

    Rows with NULL url pass through; NULLs in content or published_at compare
    equal. An item goes to ``out`` if its seq is the smallest of its key up to
    then; :func:`deduped` gives those that stand.
    """
    key = F.when(F.col("url").isNull(), F.col("seq").cast("string")).otherwise(key_digest(*REPLY_KEY))
    rows = items.select("seq", "url", "content", "published_at", "media_id", key.alias("post_key"))
    return run_available(lowest_so_far(rows, "post_key", "seq"), lambda batch, n: write_batch(batch, out, n), checkpoint, mode="update")


def deduped(spark: SparkSession, out: str) -> DataFrame:
    """The items that :func:`stream_dedupe_items` has kept so far."""
    return lowest(read_output(spark, out, f"{DEDUPE_SCHEMA}, post_key string"), "post_key", "seq")


# ---------------------------------------------------------------- crawl

LISTING_SCHEMA = "page_id bigint, listing bigint, page_no int, pos int, url string, date_text string, last_activity timestamp_ntz"
REPLY_SCHEMA = "page_id bigint, media_id bigint, url string, pos int, author string, content string, published_at timestamp_ntz"


def parse_pages(listing_pages: DataFrame, thread_pages: DataFrame, out: str) -> None:
    """Parse streams of fetched pages, each page once, in any order of arrival.

    A later page may hold the row at which a listing chain stops, or lead to a
    thread that came before it. So the rows of all pages are kept, and
    :func:`crawled` decides about them once the pages are there.
    """
    for pages, parse, name in ((listing_pages, extract_listing_rows, "listing_rows"), (thread_pages, extract_thread_replies, "replies")):
        run_available(pages, lambda batch, n, parse=parse, name=name: write_batch(parse(batch), f"{out}/{name}", n), f"{out}/_{name}")


def crawled(spark: SparkSession, out: str, media: DataFrame, article: DataFrame,
            index: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(new replies, quarantine, skipped listing rows)`` of the pages that :func:`parse_pages` parsed, as in a batch crawl.

    ``media`` and ``article`` are those from before the crawl; ``index`` is
    the ``post_index`` of ``article`` if there is one.
    """
    kept, skipped = I.take_while_new(read_output(spark, f"{out}/listing_rows", LISTING_SCHEMA), I.listing_mark(media))
    replies = read_output(spark, f"{out}/replies", REPLY_SCHEMA).join(kept.select("url").distinct(), "url", "left_semi")
    return *I.new_replies(replies, media, article, index), skipped


# ---------------------------------------------------------------- scoring

SCORE_SCHEMA = "article_id bigint, sentiment_id bigint, confident_score_raw double, confident_score_scaled double"


def stream_score_backlog(articles: DataFrame, model: LinearModel, catalog: DataFrame,
                         stored_scores: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Score unanalysed articles as they arrive and store their best sentiment.

    Writes ``<out>/scores`` (stored rows), ``<out>/analysed`` (ids flagged
    analysed) and ``<out>/not_scored`` (articles left in the backlog with a
    reason). An article that arrives again is not scored again, and a pair
    stored before the run is refused like in the batch job.
    """
    base = stored_scores.select("article_id", "sentiment_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        scores, not_scored = B.score_batch(materialize(batch, "arrived"), model, catalog)
        kept, _ = B.append_article_sentiment(scores, base)
        write_batch(kept, f"{out}/scores", batch_id)
        write_batch(kept.select(F.col("article_id").alias("id")).distinct(), f"{out}/analysed", batch_id)
        write_batch(not_scored, f"{out}/not_scored", batch_id)

    backlog = B.scan_backlog(articles).select("id", "content", F.col("id").cast("string").alias("article"))
    return run_available(lowest_so_far(backlog, "article", "id"), process, checkpoint, mode="update")


# ---------------------------------------------------------------- series

PAIR_SCHEMA = ("score_id bigint, article_id bigint, sentiment_id bigint, product string, polarity string, "
               "published_at timestamp_ntz, scaled double")


def stream_timeseries(scores: DataFrame, article: DataFrame, media: DataFrame, catalog: DataFrame,
                      out: str, checkpoint: str) -> StreamingQuery:
    """Daily sentiment per product from a stream of stored scores.

    The counted rows (one per (article, sentiment) pair, smallest score id)
    are kept under ``<out>/pairs``: each batch writes the pairs it changes.
    The series of the days a batch touches is recomputed from the pairs of
    those days and written under ``<out>/series``; the current series is,
    per (product, period_start), the row of the latest batch that wrote it.
    Arrival order and batch sizes do not change the end result.
    """
    spark = scores.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, _ = R.article_with_sentiment(batch, article, media, catalog)
        rows = rows.where(F.col("published_at").isNotNull() & ~F.isnan("scaled") & F.col("product").isNotNull())
        rows = rows.select("score_id", "article_id", "sentiment_id", "product", "polarity", "published_at", "scaled")
        earlier = earlier_batches(spark, f"{out}/pairs", batch_id, PAIR_SCHEMA)
        pair = ["article_id", "sentiment_id"]
        both = earlier.join(rows.select(*pair).distinct(), pair, "left_semi").unionByName(rows)
        best = both.groupBy(*pair).agg(F.min_by(F.struct(*[c for c in rows.columns if c not in pair]),
                                                F.col("score_id")).alias("r")).select(*pair, "r.*")
        write_batch(best, f"{out}/pairs", batch_id)
        days = best.select("product", R.period_start(F.col("published_at"), "day").alias("period_start")).distinct()
        touched = latest_pairs(spark, f"{out}/pairs", batch_id + 1, days)
        write_batch(R.sentiment_timeseries(touched, "day"), f"{out}/series", batch_id)

    return run_available(scores, process, checkpoint)


def latest_pairs(spark: SparkSession, path: str, before: int = 1 << 62, days: DataFrame | None = None) -> DataFrame:
    """Current counted pairs: per (article, sentiment) the version of the latest batch.

    With ``days`` (product, period_start), only pairs of those days are read
    back: a pair's day never changes, so filtering before taking the latest
    version keeps each batch's work proportional to the days it touches.
    """
    rows = spark.read.option("basePath", path).parquet(path).where(F.col("batch_id") < before)
    if days is not None:
        rows = rows.withColumn("_day", R.period_start(F.col("published_at"), "day")).join(
            F.broadcast(days.withColumnRenamed("period_start", "_day")), ["product", "_day"], "left_semi").drop("_day")
    pair = ["article_id", "sentiment_id"]
    cols = [c.split()[0] for c in PAIR_SCHEMA.split(",")]
    return rows.groupBy(*pair).agg(F.max_by(F.struct(*[c for c in cols if c not in pair]), F.col("batch_id"))
                                   .alias("r")).select(*pair, "r.*")


def current_series(spark: SparkSession, out: str) -> DataFrame:
    """The live series: per (product, period_start) the row of the latest batch that wrote it."""
    rows = spark.read.option("basePath", f"{out}/series").parquet(f"{out}/series")
    cols = ["n_pos", "n_neg", "net", "net_score", "avg_score"]
    return rows.groupBy("product", "period_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")).select("product", "period_start", "r.*")

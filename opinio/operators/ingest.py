"""Incremental ingest of scraped posts into the article table.

A crawl run validates each scraped item (lenient: a bad item is quarantined
with a reason and the run goes on), drops items that are not newer than the
high-water mark of their source, skips items already stored, appends the
rest and finally advances each source's mark. Listing pages are read newest
first and a chain is followed only until its first stale row.

Marks are one row per source (a small dimension, broadcast). A batch is
matched with the stored posts by digests, which an ingest keeps in a table of
their own (see ``posts``), so no stored text is read to find repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.operators.posts import POST_KEY, REPLY_KEY, key_digest, post_index
from opinio.session import materialize
from opinio.sources.catalog import DEFAULT_MARK
from opinio.sources.html import extract_thread_replies, extract_thread_starters


def media_marks(media: DataFrame) -> DataFrame:
    """``(media_id, mark)``: each source's last_scraped_at read as naive (UTC wall-clock) time."""
    mark = F.coalesce(F.col("last_scraped_at"), F.to_timestamp(F.lit(DEFAULT_MARK)))
    return media.select(F.col("id").alias("media_id"), mark.cast("timestamp_ntz").alias("mark"))


def validate(items: DataFrame) -> DataFrame:
    """Items plus ``reject_reason``: 'missing content', else 'missing published_at', else NULL.

    The empty string is not missing.
    """
    reason = (F.when(F.col("content").isNull(), F.lit("missing content"))
              .when(F.col("published_at").isNull(), F.lit("missing published_at")))
    return items.withColumn("reject_reason", reason)


def split_valid(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` of :func:`validate`; together they equal the input."""
    tagged = validate(items)
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"), tagged.where(
        F.col("reject_reason").isNotNull())


def stored_matches(batch_keys: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values of ``batch_keys`` that already occur in ``stored``.

    The stored table is semi-joined with the batch keys; Spark broadcasts
    these if their size allows it.
    """
    return stored.select(*keys).join(batch_keys.select(*keys).distinct(), keys, "left_semi").distinct()


def stale_items(accepted: DataFrame, media: DataFrame) -> DataFrame:
    """Accepted items of known sources with published_at <= mark, with the mark."""
    return accepted.join(F.broadcast(media_marks(media)), "media_id").where(F.col("published_at") <= F.col("mark"))


def late_items_report(items: DataFrame, media: DataFrame) -> DataFrame:
    """``(seq, media_id, published_at, mark, lag_seconds)`` of valid items dropped as stale."""
    accepted, _ = split_valid(items)
    late = stale_items(accepted, media)
    lag = F.unix_timestamp(F.col("mark").cast("timestamp")) - F.unix_timestamp(F.col("published_at").cast("timestamp"))
    return late.select("seq", "media_id", "published_at", "mark", lag.cast("bigint").alias("lag_seconds"))


def fresh_items(items: DataFrame, marks: DataFrame) -> DataFrame:
    """Items without those not newer than their source's mark, with ``reject_reason`` and ``post_key``.

    Rejected are missing content or date, unknown or missing source and missing url.
    """
    tagged = validate(items).join(F.broadcast(marks), "media_id", "left")
    reason = (F.coalesce(F.col("reject_reason"),
                         F.when(F.col("media_id").isNull(), F.lit("missing media"))
                         .when(F.col("mark").isNull(), F.lit("unknown media"))
                         .when(F.col("url").isNull(), F.lit("missing url"))))
    tagged = tagged.withColumn("reject_reason", reason)
    fresh = F.col("reject_reason").isNotNull() | (F.col("published_at") > F.col("mark"))
    return tagged.where(fresh).select("seq", *POST_KEY, "reject_reason", key_digest(*POST_KEY).alias("post_key"))


def ingest_items(items: DataFrame, media: DataFrame, article: DataFrame,
                 index: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """New, valid, non-duplicate items: ``(new rows, quarantine)``.

    new rows: ``(seq, media_id, url, content, published_at, is_analyzed)``
    with is_analyzed false. quarantine: ``(seq, reject_reason)``, see
    :func:`fresh_items`. Of items with equal (media_id, url, content,
    published_at), the smallest seq wins, and a key already stored in
    ``article`` is skipped; ``index`` is its ``post_index`` if there is one.
    """
    tagged = fresh_items(items, media_marks(media))
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")
    first = tagged.where(F.col("reject_reason").isNull()).groupBy("post_key").agg(
        F.min_by(F.struct("seq", *POST_KEY), "seq").alias("first"))
    known = stored_matches(first, post_index(article) if index is None else index, ["post_key"])
    new = first.join(known, "post_key", "left_anti").select("first.*", F.lit(False).alias("is_analyzed"))
    return new, quarantine


def advance_marks(media: DataFrame, ingested: DataFrame) -> DataFrame:
    """New media snapshot: mark = max(old mark, newest ingested published_at as UTC)."""
    newest = ingested.groupBy("media_id").agg(F.max("published_at").cast("timestamp").alias("_newest"))
    joined = media.join(F.broadcast(newest.withColumnRenamed("media_id", "id")), "id", "left")
    mark = F.greatest(F.col("last_scraped_at"), F.col("_newest"))
    return joined.withColumn("last_scraped_at", F.coalesce(mark, F.col("last_scraped_at"))).drop("_newest")


# ---------------------------------------------------------------- listings

def listing_mark(media: DataFrame, media_id: int = 1):
    """The mark (naive datetime) of the source the listing chains belong to; one value."""
    row = media_marks(media).where(F.col("media_id") == media_id).select("mark").first()
    if row is None:
        raise ValueError(f"no media with id {media_id}")
    return row["mark"]


def missing_field() -> Column:
    """Why a listing row without link or date is of no use."""
    return F.when(F.col("url").isNull(), F.lit("missing link")).otherwise(F.lit("missing date"))


def take_while_new(rows: DataFrame, mark) -> tuple[DataFrame, DataFrame]:
    """Per listing chain, rows before the first stale one: ``(kept, skipped)``.

    Rows are ordered by (page_no, pos) within a listing. Rows without url or
    date are skipped and reported. The stop row is the first remaining row
    with last_activity <= mark; everything from it on is dropped, newer or
    not. The stop position per chain is one grouped minimum (a row per
    chain), broadcast back; no ordered window over a whole chain is needed.
    """
    bad = rows.where(F.col("url").isNull() | F.col("last_activity").isNull())
    good = rows.where(F.col("url").isNotNull() & F.col("last_activity").isNotNull()).withColumn(
        "mark", F.lit(mark).cast("timestamp_ntz"))
    pos = F.struct(F.col("page_no"), F.col("pos"))
    stops = good.where(F.col("last_activity") <= F.col("mark")).groupBy("listing").agg(F.min(pos).alias("_stop"))
    kept = good.join(F.broadcast(stops), "listing", "left").where(F.col("_stop").isNull() | (pos < F.col("_stop")))
    skipped = bad.select("page_id", "listing", "page_no", "pos", "url", "last_activity", missing_field().alias("reason"))
    return kept.select("listing", "page_no", "pos", "url", "last_activity"), skipped


def require_fields(rows: DataFrame, mode: str = "failfast") -> tuple[DataFrame, DataFrame]:
    """Listing rows with both link and date: ``(rows, dropped)``.

    ``failfast`` fails the job naming the first bad row (smallest page_id,
    then pos); ``drop`` removes bad rows and reports them with the ``reason``.
    """
    ok = F.col("url").isNotNull() & F.col("last_activity").isNotNull()
    bad = rows.where(~ok).withColumn("reason", missing_field())
    if mode == "failfast":
        first = bad.orderBy("page_id", "pos").select("page_id", "pos", "url", "last_activity").limit(1).collect()
        if first:
            r = first[0]
            what = "link" if r["url"] is None else "date"
            raise ValueError(f"listing row page_id={r['page_id']} pos={r['pos']} has no readable {what}")
    elif mode != "drop":
        raise ValueError(f"unknown mode {mode!r}")
    return rows.where(ok).select("page_id", "pos", "url", "last_activity"), bad


def chains_per_url(rows: DataFrame) -> DataFrame:
    """``(url, n_chains)``: in how many listing chains each url appears."""
    return rows.groupBy("url").agg(F.countDistinct("listing").alias("n_chains"))


def crawl_replies(kept_urls: DataFrame, thread_page: DataFrame, media: DataFrame, article: DataFrame,
                  index: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replies of the kept thread urls that are valid, newer than the mark and not stored.

    Only the pages of these urls are parsed, once; a url repeated in the
    listings yields its replies once. Returns :func:`new_replies`.
    """
    pages = thread_page.join(kept_urls.select("url").distinct(), "url", "left_semi")
    return new_replies(materialize(extract_thread_replies(pages), "replies"), media, article, index)


def new_replies(replies: DataFrame, media: DataFrame, article: DataFrame,
                index: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(new rows (page_id, pos, media_id, url, content, published_at), quarantine)`` of parsed replies.

    ``index`` is the ``post_index`` of ``article`` if there is one.
    """
    tagged = validate(replies).withColumn("reply_key", key_digest(*REPLY_KEY))
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).select("page_id", "pos", "url", "reject_reason")
    fresh = tagged.where(F.col("reject_reason").isNull()).join(F.broadcast(media_marks(media)), "media_id").where(
        F.col("published_at") > F.col("mark"))
    known = stored_matches(fresh, post_index(article) if index is None else index, ["reply_key"])
    new = fresh.join(known, "reply_key", "left_anti").select("page_id", "pos", "media_id", "url", "content", "published_at")
    return new, quarantine


def missing_starters(thread_page: DataFrame, article: DataFrame, index: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Opening posts that are not stored yet: ``(page_id, media_id, url, author, content, published_at)``, and a quarantine.

    Marks don't apply, as a crawl leaves opening posts out whatever their age.
    Of equal ones, the one with the smallest page_id stays. ``index`` is the
    ``post_index`` of ``article`` if there is one.
    """
    tagged = materialize(validate(extract_thread_starters(thread_page)), "starters")
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).select("page_id", "url", "reject_reason")
    columns = ["page_id", "media_id", "url", "author", "content", "published_at"]
    valid = tagged.where(F.col("reject_reason").isNull()).select(
        *columns, key_digest(*POST_KEY).alias("post_key"), key_digest(*REPLY_KEY).alias("reply_key"))
    first = valid.groupBy("post_key", "reply_key").agg(F.min_by(F.struct(*columns), "page_id").alias("first"))
    known = stored_matches(first, post_index(article) if index is None else index, ["reply_key"])
    return first.join(known, "reply_key", "left_anti").select("first.*"), quarantine


def rejected_rows(listing: DataFrame, replies: DataFrame, items: DataFrame, posts: DataFrame) -> DataFrame:
    """``(source, row_id, pos, reason)`` of every input row that no job can use, with the first reason that applies.

    ``listing`` and ``replies`` are rows taken from pages, ``items`` scraped
    items, ``posts`` the labelled posts ``(post_id, reason)`` that training drops.
    """
    missing = (F.when(F.col("url").isNull(), "url_selectors not found")
               .when(F.col("date_text").isNull(), "info_selectors not found")
               .when(F.col("last_activity").isNull(), "cannot_parse_date"))
    parts = [
        ("listing_page", listing.withColumn("reason", missing), "page_id", F.col("pos")),
        ("thread_page", validate(replies).withColumnRenamed("reject_reason", "reason"), "page_id", F.col("pos")),
        ("scraped_item", validate(items).withColumnRenamed("reject_reason", "reason"), "seq", F.lit(0)),
        ("labelled_post", posts, "post_id", F.lit(0)),
    ]
    rows = [df.where("reason is not null").select(
        F.lit(source).alias("source"), F.col(key).cast("bigint").alias("row_id"), pos.cast("int").alias("pos"), "reason")
        for source, df, key, pos in parts]
    return reduce(DataFrame.unionByName, rows)


def repeated_replies(pages: DataFrame) -> DataFrame:
    """Replies that occur on two or more pages of one source, each by its first occurrence.

    ``(page_id, pos, media_id, author, content, published_at, n, n_pages,
    n_urls, last_fetched_at)``; first is the earliest by fetched_at, page_id
    and pos. Texts are grouped by their digests, so none is shuffled whole.
    """
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    replies = materialize(extract_thread_replies(pages), "replies").withColumn("_text", F.sha2("content", 256))
    groups = replies.drop("content").join(fetched, "page_id").groupBy("media_id", "author", "_text", "published_at").agg(
        F.min(F.struct("fetched_at", "page_id", "pos")).alias("_first"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("page_id").alias("n_pages"), F.countDistinct("url").alias("n_urls"),
        F.max("fetched_at").alias("last_fetched_at"))
    first = groups.where("n_pages > 1").select("_first.page_id", "_first.pos", "media_id", "author", "published_at",
                                               "n", "n_pages", "n_urls", "last_fetched_at")
    texts = replies.select("page_id", "pos", "content").dropDuplicates(["page_id", "pos"])
    return first.join(texts, ["page_id", "pos"]).select(
        "page_id", "pos", "media_id", "author", "content", "published_at", "n", "n_pages", "n_urls", "last_fetched_at")

"""Reports on unusable and repeated input, and result-page requests, on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from opinio.operators.ingest import rejected_rows, repeated_replies
from opinio.operators.reports import result_page_series

DAY = dt.datetime(2025, 3, 7)
REPLY = ('<li class="reply"><span class="j-post-author"><a>{}</a></span><span class="j-post-author">Mar 7, 2025 12:11 AM</span>'
         '<div class="jive-rendered-content"><p>{}</p></div></li>')


def test_rejected_rows_have_their_first_reason(spark):
    listing = spark.createDataFrame([(1, 1, None, None, None), (1, 2, "u", None, None), (1, 3, "u", "never", None), (1, 4, "u", "d", DAY)],
                                    "page_id long, pos int, url string, date_text string, last_activity timestamp_ntz")
    replies = spark.createDataFrame([(2, 1, None, None), (2, 2, "", None), (2, 3, "", DAY)],
                                    "page_id long, pos int, content string, published_at timestamp_ntz")
    items = spark.createDataFrame([(7, None, DAY), (8, "x", DAY)], "seq long, content string, published_at timestamp_ntz")
    posts = spark.createDataFrame([(9, "empty text")], "post_id long, reason string")
    assert sorted(map(tuple, rejected_rows(listing, replies, items, posts).collect())) == [
        ("labelled_post", 9, 0, "empty text"), ("listing_page", 1, 1, "url_selectors not found"),
        ("listing_page", 1, 2, "info_selectors not found"), ("listing_page", 1, 3, "cannot_parse_date"),
        ("scraped_item", 7, 0, "missing content"), ("thread_page", 2, 1, "missing content"),
        ("thread_page", 2, 2, "missing published_at")]


def test_repeated_replies_need_two_pages_of_one_source(spark):
    # Made-up forum posts.
    ann, bob = REPLY.format("ann", "hello"), REPLY.format("bob", "twice here")
    pages = spark.createDataFrame([
        (5, 1, "u", ann, DAY + dt.timedelta(1)), (6, 1, "v", ann + ann, DAY), (7, 2, "w", ann, DAY), (8, 1, "u", bob + bob, DAY)],
        "page_id long, media_id long, url string, html string, fetched_at timestamp")
    (row,) = repeated_replies(pages).collect()
    assert (row.page_id, row.media_id, row.author, row.content) == (6, 1, "ann", "hello")
    assert (row.n, row.n_pages, row.n_urls, row.last_fetched_at) == (3, 2, 2, DAY + dt.timedelta(1))


def test_result_pages_name_their_product(spark):
    page = "https://charts.example.org/result_page.html?productName="
    urls = spark.createDataFrame([(1, page + "alpha"), (2, page), (3, page + "unknown"), (4, page + "ALPHA")], "position int, url string")
    catalog = spark.createDataFrame([(1, "Alpha", "", "", "")], "pos int, name string, website_url string, logo_url string, description string")
    yearly = spark.createDataFrame([("Alpha", DAY.replace(month=1, day=1), 5)], "product string, period_start timestamp_ntz, net long")
    rows, refused = result_page_series(urls, yearly, catalog)
    assert sorted(map(tuple, rows.collect())) == [(1, "Alpha", 2025, 5), (4, "Alpha", 2025, 5)]
    assert sorted(r.position for r in refused.collect()) == [2, 3]

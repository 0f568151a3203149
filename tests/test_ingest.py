"""Validation, staleness, duplicates and listing take-while rules on small literal rows."""

from __future__ import annotations

import datetime as dt

import pytest

from opinio.operators import ingest as G

ITEM = "seq long, url string, content string, published_at timestamp_ntz, media_id long, scraped_at timestamp"
MEDIA = "id long, name string, website_url string, logo_url string, last_scraped_at timestamp"
ARTICLE = "id long, media_id long, content string, url string, is_analyzed boolean, published_at timestamp_ntz"

MARK = dt.datetime(2025, 1, 1, 12, 0)
T0 = dt.datetime(2025, 1, 2, 8, 0)
NOW = dt.datetime(2025, 2, 1)


def _media(spark):
    return spark.createDataFrame([(1, "Src", "https://s", "", MARK), (2, "Other", "https://o", "l", None)], MEDIA)


def test_validate_reasons_and_totals(spark):
    items = spark.createDataFrame([
        (1, "u", None, T0, 1, NOW), (2, "u", "", T0, 1, NOW), (3, "u", "x", None, 1, NOW), (4, "u", None, None, 1, NOW),
    ], ITEM)
    got = {r["seq"]: r["reject_reason"] for r in G.validate(items).collect()}
    assert got == {1: "missing content", 2: None, 3: "missing published_at", 4: "missing content"}
    accepted, rejected = G.split_valid(items)
    assert accepted.count() + rejected.count() == items.count()


def test_ingest_stale_duplicates_and_stored(spark):
    items = spark.createDataFrame([
        (1, "u1", "a", T0, 1, NOW),
        (2, "u1", "a", T0, 1, NOW),            # repeat of seq 1: the first seq wins
        (3, "u2", "b", MARK, 1, NOW),          # equal to the mark: stale
        (4, "u3", "c", T0, 1, NOW),            # already stored
        (5, "u4", "d", T0, 99, NOW),           # unknown source
        (6, None, "e", T0, 1, NOW),            # no url
        (7, "u5", "", T0, 2, NOW),             # empty text is valid; source 2 has the default mark
    ], ITEM)
    article = spark.createDataFrame([(10, 1, "c", "u3", True, T0)], ARTICLE)
    new, quarantine = G.ingest_items(items, _media(spark), article)
    assert sorted(r["seq"] for r in new.collect()) == [1, 7]
    assert {r["seq"]: r["reject_reason"] for r in quarantine.collect()} == {5: "unknown media", 6: "missing url"}
    assert all(r["is_analyzed"] is False for r in new.collect())


def test_late_report_and_marks(spark):
    items = spark.createDataFrame([(1, "u", "a", dt.datetime(2024, 12, 31, 12, 0), 1, NOW), (2, "u", "b", T0, 1, NOW)],
                                  ITEM)
    late = G.late_items_report(items, _media(spark)).collect()
    assert [(r["seq"], r["lag_seconds"]) for r in late] == [(1, 86400)]
    new, _ = G.ingest_items(items, _media(spark), spark.createDataFrame([], ARTICLE))
    marks = {r["id"]: r["last_scraped_at"] for r in G.advance_marks(_media(spark), new).collect()}
    assert marks[1].replace(tzinfo=None) == T0 or marks[1] == T0


LISTING = "page_id long, listing long, page_no int, pos int, url string, last_activity timestamp_ntz"


def test_take_while_new_stops_at_first_stale_row(spark):
    new, old = dt.datetime(2025, 3, 1), dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([
        (1, 1, 1, 1, "a", new), (1, 1, 1, 2, None, new), (1, 1, 1, 3, "b", new),
        (2, 1, 2, 1, "c", old), (2, 1, 2, 2, "d", new),          # stop at c; d is lost although newer
        (3, 2, 1, 1, "e", new), (3, 2, 1, 2, "f", MARK),         # equal to the mark stops
        (4, 3, 1, 1, "g", new),                                   # chain without stale row: all kept
    ], LISTING)
    kept, skipped = G.take_while_new(rows, MARK)
    assert sorted(r["url"] for r in kept.collect()) == ["a", "b", "e", "g"]
    assert [r["reason"] for r in skipped.collect()] == ["missing link"]


def test_require_fields_modes(spark):
    rows = spark.createDataFrame([(2, 1, 1, 3, "x", None), (1, 1, 1, 5, None, T0), (1, 1, 1, 1, "ok", T0)], LISTING)
    with pytest.raises(ValueError, match="page_id=1 pos=5"):
        G.require_fields(rows, "failfast")
    kept, dropped = G.require_fields(rows, "drop")
    assert [r["url"] for r in kept.collect()] == ["ok"] and dropped.count() == 2

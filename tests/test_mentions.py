"""Product mentions and incomplete listing rows on made-up rows."""

from __future__ import annotations

import pytest

from opinio.operators.ingest import require_fields
from opinio.operators.reports import mention_detection


def test_mentions_of_many_products(spark):
    word = lambda k: "w" + "".join(chr(97 + int(d)) for d in str(k))
    catalog = [(f"P{k}", [word(k), word(k) + "x"]) for k in range(10_000)] + [("Twin", [word(7)])]
    catalog = spark.createDataFrame(catalog, "name string, aliases array<string>")
    posts = [(1, f"{word(7).upper()}, {word(7)}x and {word(9999)}!"), (2, "nothing"), (3, None), (4, ""), (5, f"{word(3)}-{word(4)}")]
    found = mention_detection(spark.createDataFrame(posts, "id long, content string"), catalog).collect()
    assert sorted(map(tuple, found)) == [(1, "P7"), (1, "P9999"), (1, "Twin"), (5, "P3"), (5, "P4")]


def test_incomplete_listing_rows_tell_what_is_missing(spark):
    rows = spark.createDataFrame([(1, 1, "u", "d"), (1, 2, None, None), (2, 1, "v", None)], "page_id long, pos int, url string, last_activity string")
    kept, dropped = require_fields(rows, "drop")
    assert [(r.page_id, r.pos) for r in kept.collect()] == [(1, 1)]
    assert sorted((r.page_id, r.pos, r.reason) for r in dropped.collect()) == [(1, 2, "missing link"), (2, 1, "missing date")]
    with pytest.raises(ValueError, match="page_id=1 pos=2 has no readable link"):
        require_fields(rows)

"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("media", "product_catalog", "article", "article_sentiment", "scraped_item", "thread_page",
          "listing_page", "labelled_post", "tweet")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``folder`` (NULL and NaN kept apart)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, decimal.Decimal):
        f = float(v)
        return int(f) if f == int(f) else round(f, 6)
    if isinstance(v, (int, bool, str)):
        return v
    try:
        f = float(v)
        if f != f:
            return "NaN"
        return int(v) if float(int(v)) == f else round(f, 6)
    except (TypeError, ValueError):
        return str(v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(data, key=repr)


def same_rows(df, folder: str, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    want_cols, want_raw = duck_rows(folder, sql)
    if want_cols != cols:
        return False, f"columns differ: {cols} vs {want_cols}"
    want = sorted([tuple(_norm(v) for v in rec) for rec in want_raw], key=repr)
    if got == want:
        return True, ""
    extra = [r for r in got if r not in set(want)][:3]
    missing = [r for r in want if r not in set(got)][:3]
    return False, f"{len(got)} vs {len(want)} rows; only spark {extra}; only sql {missing}"

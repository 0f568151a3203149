"""Reading the file formats the system receives: labelled CSV and catalog JSON.

Schemas are explicit (no inference pass over the data). A labelled CSV must
have the columns ``content`` and ``sentiment`` (other columns are ignored);
catalog JSON files hold one object with a list under ``products`` or
``media``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import materialize
from opinio.sources.catalog import load_media_catalog, load_product_catalog, load_sentiment_catalog

PRODUCT_ITEM = ("struct<name: string, website_url: string, logo_url: string, description: string, "
                "sentiments: array<string>, aliases: array<string>>")
MEDIA_ITEM = "struct<name: string, website_url: string, logo_url: string>"


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(content, sentiment)`` rows of a labelled CSV with a header.

    Quoted fields may span lines and contain doubled quotes. A file without
    one of the two columns fails the job before any row is read.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    header = reader.option("inferSchema", False).csv(path).columns
    missing = [c for c in ("content", "sentiment") if c not in header]
    if missing:
        raise ValueError(f"labelled CSV {path} lacks column(s): {', '.join(missing)}")
    return reader.csv(path).select(F.col("content").cast("string"), F.col("sentiment").cast("string"))


def read_labelled_posts(spark: SparkSession, train: str, test: str) -> DataFrame:
    """``(post_id, split, content, sentiment)`` from a training and a test CSV; ids are given anew."""
    parts = [read_labelled_csv(spark, path).select(
        (F.monotonically_increasing_id() * 2 + k).alias("post_id"), F.lit(split).alias("split"), "content", "sentiment")
        for k, (split, path) in enumerate((("train", train), ("test", test)))]
    return materialize(parts[0].unionByName(parts[1]), "labelled-posts")


def _read_list(spark: SparkSession, path: str, key: str, item: str) -> DataFrame:
    raw = spark.read.option("multiLine", True).schema(f"{key} array<{item}>").json(path)
    if raw.where(F.col(key).isNotNull()).limit(1).count() == 0:
        raise ValueError(f"catalog {path} has no list '{key}'")
    return raw.select(F.posexplode(key).alias("_i", "_item")).select(
        (F.col("_i") + 1).cast("int").alias("pos"), "_item.*")


def read_product_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Product catalog rows (``pos`` = 1-based load order) from ``{"products": [...]}``."""
    rows = _read_list(spark, path, "products", PRODUCT_ITEM)
    return rows.withColumn("aliases", F.coalesce(F.col("aliases"), F.array(F.lower("name"))))


def read_media_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Media rows from ``{"media": [...]}``: ids in load order, never-scraped default mark."""
    rows = _read_list(spark, path, "media", MEDIA_ITEM)
    return rows.select(
        F.col("pos").cast("bigint").alias("id"), "name", "website_url", "logo_url",
        F.to_timestamp(F.lit("1970-01-02 00:00:01")).alias("last_scraped_at"),
        F.current_timestamp().alias("inserted_at"), F.current_timestamp().alias("updated_at"))


def load_catalogs(spark: SparkSession, products: str, media: str) -> dict[str, DataFrame]:
    """The tables that a new system starts from, read from its two JSON catalog documents.

    ``product``, ``sentiment`` and ``media``, and ``refused``: the entries whose
    name an earlier one has, ignoring case. Ids are positions in the lists, so
    a refused entry leaves a gap. Only products that were loaded bring sentiments.
    """
    catalog = read_product_catalog_json(spark, products)
    product, refused_products = load_product_catalog(catalog)
    media_rows, refused_media = load_media_catalog(read_media_catalog_json(spark, media))
    loaded = catalog.join(product.select(F.col("id").alias("pos")), "pos", "left_semi")
    columns = ["id", "name", "reason"]
    refused = refused_products.select(F.lit("product").alias("table_name"), *columns).unionByName(
        refused_media.select(F.lit("media").alias("table_name"), *columns))
    return {"product": product, "sentiment": load_sentiment_catalog(loaded), "media": media_rows, "refused": refused}


def catalog_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of :func:`load_catalogs` but the refused ones, in one list."""
    columns = {"id": "bigint", "name": "string", "product_id": "bigint", "website_url": "string", "logo_url": "string"}
    parts = [df.select(F.lit(name).alias("table_name"), *[
        (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])
        for name, df in tables.items() if name != "refused"]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

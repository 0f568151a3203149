"""Dimension tables: products, sentiment labels and media sources.

These tables are small by nature (one row per product, label or source), so
they are read once with a row bound and held as local relations
(``local_dimension``), which Spark broadcasts to joins without a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import materialize

# Default high-water mark of a source that was never scraped.
DEFAULT_MARK = "1970-01-02 00:00:01"


def _first_per_name(df: DataFrame, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first holder of each lower-cased name and the refused rest."""
    w = Window.partitionBy(F.lower("name")).orderBy(order_col)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    kept = ranked.where("_rank = 1").drop("_rank")
    refused = ranked.where("_rank > 1").drop("_rank").withColumn("reason", F.lit("duplicate name"))
    return kept, refused


def load_product_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product rows from the nested catalog: ``(product, refused)``.

    id = catalog position; empty URLs become NULL (no trimming); names are
    unique ignoring case, the smallest position wins and the others are refused.
    """
    rows = catalog.select(
        F.col("pos").cast("bigint").alias("id"),
        "name",
        F.nullif(F.col("website_url"), F.lit("")).alias("website_url"),
        F.nullif(F.col("logo_url"), F.lit("")).alias("logo_url"),
        "description",
    )
    return _first_per_name(rows, "id")


def load_sentiment_catalog(catalog: DataFrame) -> DataFrame:
    """Sentiment labels ``(id, product_id, name)`` in load order, 'oot' last.

    Products in catalog order, labels in list order; a label whose lower-cased
    name was already seen is skipped and takes no number; ids are 1, 2, ...
    The catalog has a handful of rows, so the global ordering window runs on
    a tiny input.
    """
    entries = catalog.select(
        F.col("pos").cast("bigint").alias("product_id"),
        F.posexplode("sentiments").alias("entry_pos", "name"),
    ).select(
        "product_id", "name",
        F.col("product_id").alias("k1"), F.col("entry_pos").cast("bigint").alias("k2"),
    )
    oot = catalog.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("product_id"), F.lit("oot").alias("name"),
        F.lit(None).cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"),
    )
    allrows = entries.unionByName(oot).withColumn("k0", F.when(F.col("k1").isNull(), 1).otherwise(0))
    first = Window.partitionBy(F.lower("name")).orderBy("k0", "k1", "k2")
    dedup = allrows.withColumn("_r", F.row_number().over(first)).where("_r = 1")
    order = Window.orderBy("k0", "k1", "k2")
    return dedup.select(
        F.row_number().over(order).cast("bigint").alias("id"),
        "product_id",
        "name",
    )


def load_media_catalog(media: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalised media rows and refused duplicates: ``(media, refused)``.

    logo_url '' becomes NULL, a missing mark becomes the default mark, and a
    name already held (ignoring case) by a smaller id is refused.
    """
    rows = media.select(
        "id", "name", "website_url",
        F.nullif(F.col("logo_url"), F.lit("")).alias("logo_url"),
        F.coalesce(F.col("last_scraped_at"), F.to_timestamp(F.lit(DEFAULT_MARK))).alias("last_scraped_at"),
    )
    return _first_per_name(rows, "id")


def local_dimension(df: DataFrame) -> DataFrame:
    """A derived dimension, written once to the shared work folder.

    Catalog-derived tables (products, sentiment labels, routes) have few rows.
    Storing them keeps their derivation out of every plan that joins them;
    Spark broadcasts the stored table if its size allows it. Every call reads
    the source anew, so a rewritten catalog is seen at once.
    """
    return materialize(df, "dimension")


def sentiment_table(catalog: DataFrame) -> DataFrame:
    """:func:`load_sentiment_catalog` stored as a dimension."""
    return local_dimension(load_sentiment_catalog(catalog))


def catalog_order(catalog: DataFrame) -> dict[str, int]:
    """``{classifier: catalog position}`` of every product.

    The products are read to the driver to build ordering expressions.
    """
    rows = catalog.select(F.lower("name").alias("c"), F.col("pos").cast("bigint").alias("p")).collect()
    order: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: r["p"]):
        order.setdefault(r["c"], r["p"])
    return order


def product_names(catalog: DataFrame) -> DataFrame:
    """``(product_id, product, classifier)``: classifier = lower-cased product name."""
    return catalog.select(
        F.col("pos").cast("bigint").alias("product_id"),
        F.col("name").alias("product"),
        F.lower("name").alias("classifier"),
    )


def sentiment_dimension(catalog: DataFrame) -> DataFrame:
    """Sentiments with their product: ``(sentiment_id, sentiment, product_id, product, classifier, polarity)``."""
    sent = load_sentiment_catalog(catalog)
    prod = product_names(catalog)
    return local_dimension(sent.join(prod, "product_id", "left").select(
        F.col("id").alias("sentiment_id"),
        F.col("name").alias("sentiment"),
        "product_id",
        "product",
        "classifier",
        F.when(F.col("name").startswith("pos_"), F.lit("pos"))
        .when(F.col("name").startswith("neg_"), F.lit("neg"))
        .alias("polarity"),
    ))


def label_routes(catalog: DataFrame) -> DataFrame:
    """Label to classifier routes ``(label, classifier, classifier_pos)``.

    Every product label routes to its own product's classifier; 'oot' routes
    to every classifier (one row per product).
    """
    sent = load_sentiment_catalog(catalog)
    prod = product_names(catalog).select("product_id", "classifier", F.col("product_id").alias("classifier_pos"))
    own = sent.where(F.col("product_id").isNotNull()).join(prod, "product_id").select(
        F.col("name").alias("label"), "classifier", "classifier_pos")
    oot = prod.select(F.lit("oot").alias("label"), "classifier", "classifier_pos")
    return local_dimension(own.unionByName(oot))

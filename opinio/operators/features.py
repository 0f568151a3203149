"""Training corpus and tf-idf features over 1-3-word phrases.

Model of the features (one per product classifier):

* documents are cleaned posts (``clean_text``), tokens are runs of two or
  more letters of the clean text, terms are contiguous 1-3-token phrases;
* the vocabulary of a classifier holds the terms found in at least
  ``min_df`` (3) of its training documents;
* ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` training documents;
* a document's weight for a term is ``tf * idf`` divided by the L2 norm over
  the document's vocabulary terms.

Plan notes: n-grams are produced by one array expression and one explode per
document; term counts are aggregated map-side before the shuffle. Term
frequencies are computed once per post and then routed to classifiers, so a
post routed to every classifier ('oot') is tokenised once. The vocabulary is
joined by term; Spark broadcasts it when its measured size is small and
otherwise uses a shuffle join (adaptive execution splits hot terms).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.text import clean_text, phrase_terms
from opinio.operators.indexing import dense_index
from opinio.operators.model import LinearModel, document_phrases
from opinio.sources.catalog import label_routes, sentiment_table
from opinio.session import materialize

MIN_DF = 3


def training_corpus(labelled: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route cleaned labelled posts to classifiers: ``(corpus, dropped)``.

    corpus: ``(classifier, post_id, split, label, clean)``; a post labelled
    'oot' gives one row per classifier. dropped: ``(post_id, reason)`` with
    reason 'empty text' (checked first) or 'unknown label' (labels must match
    a catalog sentiment name or 'oot' exactly).
    """
    posts = labelled.select(
        "post_id", "split", F.col("sentiment").alias("label"),
        clean_text(F.coalesce(F.col("content"), F.lit(""))).alias("clean"),
    )
    routes = F.broadcast(label_routes(catalog))
    known = F.broadcast(sentiment_table(catalog).select(F.col("name").alias("label")))
    non_empty = posts.where(F.col("clean") != "")
    corpus = non_empty.join(routes, "label").select("classifier", "post_id", "split", "label", "clean")
    dropped = posts.where(F.col("clean") == "").select("post_id", F.lit("empty text").alias("reason")).unionByName(
        non_empty.join(known, "label", "left_anti").select("post_id", F.lit("unknown label").alias("reason"))
    )
    return corpus, dropped


def document_terms(docs: DataFrame, id_col: str, text_col: str = "clean") -> DataFrame:
    """``(id_col, term, tf)`` for the 1-3-word phrases of each document's clean text."""
    exploded = docs.repartition(id_col).select(id_col, F.explode(phrase_terms(F.col(text_col))).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_frequency(corpus: DataFrame) -> DataFrame:
    """``(classifier, post_id, term, tf)`` over training documents (split 'train')."""
    train = corpus.where(F.col("split") == "train")
    per_post = document_terms(train.select("post_id", "clean").dropDuplicates(["post_id"]), "post_id")
    return train.select("classifier", "post_id").join(per_post, "post_id").select("classifier", "post_id", "term", "tf")


def document_frequency(tf: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Vocabulary: ``(classifier, term, df)`` with df = documents holding the term, df >= min_df."""
    return (
        tf.groupBy("classifier", "term").agg(F.count(F.lit(1)).alias("df"))
        .where(F.col("df") >= min_df)
    )


def corpus_sizes(corpus: DataFrame) -> DataFrame:
    """``(classifier, n)``: training documents per classifier, counted by post id."""
    return corpus.where(F.col("split") == "train").groupBy("classifier").agg(
        F.countDistinct("post_id").alias("n"))


def idf_table(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(classifier, term, df, idf)`` with smoothed ``idf = ln((1+n)/(1+df)) + 1``."""
    return df.join(F.broadcast(sizes), "classifier").select(
        "classifier", "term", "df",
        (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def normalise(raw: DataFrame, doc_cols: list[str]) -> DataFrame:
    """Divide ``raw`` by the L2 norm of the document's raw values; keep weight > 0."""
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*doc_cols)))
    return raw.select(*doc_cols, "term", (F.col("raw") / norm).alias("weight")).where(F.col("weight") > 0)


def tfidf_features(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(classifier, post_id, term, weight)``: L2-normalised tf-idf of vocabulary terms."""
    raw = tf.join(idf.select("classifier", "term", "idf"), ["classifier", "term"]).select(
        "classifier", "post_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    return normalise(raw, ["classifier", "post_id"])


def vocabulary_index(df: DataFrame) -> DataFrame:
    """``(classifier, term, idx)``: 0-based position of each term in its sorted vocabulary."""
    return dense_index(df.select("classifier", "term"), ["term"], group="classifier").select(
        "classifier", "term", F.col("idx").cast("int").alias("idx"))


def features_against_vocabulary(docs: DataFrame, idf: DataFrame, id_col: str = "id",
                                text_col: str = "clean", routed: bool = False) -> DataFrame:
    """Tf-idf of documents against fitted vocabularies; unseen phrases are ignored.

    ``docs`` holds ``(id_col, text_col)`` and, when ``routed``, a
    ``classifier`` column restricting each document to that classifier;
    otherwise every document is scored against every classifier. Output
    ``(classifier, id_col, term, weight)``; documents without vocabulary
    terms give no row for that classifier.
    """
    return document_phrases(docs, idf.select("classifier", "term", "idf"), id_col, text_col, routed)


def article_features(article: DataFrame, idf: DataFrame) -> DataFrame:
    """``(classifier, id, term, weight)`` for articles against every classifier's vocabulary."""
    docs = article.where(F.col("content").isNotNull()).select("id", "content").repartition("id").select(
        "id", clean_text("content").alias("clean"))
    return features_against_vocabulary(docs, idf, "id")


def centroid_weights(corpus: DataFrame, tfidf: DataFrame, vocab: DataFrame) -> DataFrame:
    """Fixed reference model ``(classifier, label, term, weight)``.

    weight = round(mean weight of the term over the classifier's training
    documents with that label - mean over all its training documents, 6);
    absent terms count as 0. One row per (classifier, label, term) for every
    label present in the classifier's training documents and every
    vocabulary term; the intercept of every label is 0.
    """
    train = corpus.where(F.col("split") == "train").select("classifier", "post_id", "label")
    n_label = train.groupBy("classifier", "label").agg(F.count(F.lit(1)).alias("n_l"))
    n_all = train.groupBy("classifier").agg(F.count(F.lit(1)).alias("n_c"))
    # No term comes without a post id. The join below filters them out, and only with the same filter do both sums share a shuffle.
    tfidf = tfidf.where(F.col("post_id").isNotNull())
    labelled = tfidf.join(train, ["classifier", "post_id"])
    sum_label = labelled.groupBy("classifier", "label", "term").agg(F.sum("weight").alias("s_l"))
    sum_all = tfidf.groupBy("classifier", "term").agg(F.sum("weight").alias("s_c"))
    # Labels per classifier are a handful of rows: every vocabulary term gets
    # one row per label of its classifier.
    grid = vocab.select("classifier", "term").join(F.broadcast(n_label), "classifier").join(F.broadcast(n_all), "classifier")
    return (
        grid.join(sum_label, ["classifier", "label", "term"], "left")
        .join(sum_all, ["classifier", "term"], "left")
        .select(
            "classifier", "label", "term",
            F.round(F.coalesce(F.col("s_l"), F.lit(0.0)) / F.col("n_l")
                    - F.coalesce(F.col("s_c"), F.lit(0.0)) / F.col("n_c"), 6).alias("weight"),
        )
    )


class FeatureModel:
    """Corpus, vocabulary, idf and tf-idf of one labelled set, built lazily and shared."""

    def __init__(self, labelled: DataFrame, catalog: DataFrame, min_df: int = MIN_DF):
        self.catalog = catalog
        self.min_df = min_df
        self._corpus, self.dropped = training_corpus(labelled, catalog)

    # The corpus, term counts and idf are each used by several later steps;
    # writing them once to the shared work folder, on first use, cuts the
    # lineage and keeps every later plan small.

    @cached_property
    def corpus(self) -> DataFrame:
        return materialize(self._corpus, "corpus")

    @cached_property
    def tf(self) -> DataFrame:
        return materialize(term_frequency(self.corpus), "term-frequency")

    @cached_property
    def df(self) -> DataFrame:
        return document_frequency(self.tf, self.min_df)

    @cached_property
    def idf(self) -> DataFrame:
        return materialize(idf_table(self.df, corpus_sizes(self.corpus)), "idf")

    @cached_property
    def tfidf(self) -> DataFrame:
        return tfidf_features(self.tf, self.idf)

    def centroids(self) -> DataFrame:
        return centroid_weights(self.corpus, self.tfidf, self.idf)

    def labels(self) -> DataFrame:
        """``(classifier, label)`` of the training documents."""
        return self.corpus.where(F.col("split") == "train").select("classifier", "label").distinct()

    def centroid_model(self) -> LinearModel:
        """The fixed centroid model, written once to the shared work folder."""
        spark = self.corpus.sparkSession
        model = LinearModel(
            self.idf.select("classifier", "term", "idf"),
            self.centroids(),
            self.labels().withColumn("intercept", F.lit(0.0)),
        )
        return model.materialized(spark, "centroid-model")

"""Scoring documents with a fitted linear model and choosing labels.

All functions take the per-document score arrays of
:func:`opinio.operators.model.document_scores` (one row per document), so
picking the best label, ranking candidates or listing every score needs no
further shuffle: each is an expression over the document's own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.model import LinearModel, best_of, document_scores, long_scores, ranked
from opinio.sources.catalog import catalog_order


def decision_scores(docs: DataFrame, model: LinearModel, id_col: str = "id", text_col: str = "clean") -> DataFrame:
    """``(id_col, classifier, label, score)`` for every document and every label of every classifier."""
    return long_scores(document_scores(docs, model, id_col, text_col), id_col)


def best_label(docs: DataFrame, model: LinearModel, catalog: DataFrame, id_col: str = "id",
               text_col: str = "clean") -> DataFrame:
    """``(id_col, label, confident_score)``: the highest non-NaN score over all classifiers.

    Ties go to the classifier first in catalog order, then the smaller label.
    A document without any usable score gets 'oot' with -infinity.
    """
    per_doc = document_scores(docs, model, id_col, text_col)
    best = best_of(F.col("scores"), catalog_order(catalog))
    return per_doc.select(
        id_col,
        F.coalesce(best["label"], F.lit("oot")).alias("label"),
        F.coalesce(best["score"], F.lit(float("-inf"))).alias("confident_score"),
    )


def top_prediction_rank(docs: DataFrame, model: LinearModel, catalog: DataFrame, k: int = 3,
                        id_col: str = "id", text_col: str = "clean") -> DataFrame:
    """``(id_col, rank, classifier, label, score)``: the k best candidates of each document."""
    per_doc = document_scores(docs, model, id_col, text_col)
    top = F.slice(ranked(F.col("scores"), catalog_order(catalog)), 1, k)
    return per_doc.select(id_col, F.posexplode(top).alias("p", "c")).select(
        id_col, (F.col("p") + 1).cast("int").alias("rank"),
        F.col("c.classifier").alias("classifier"), F.col("c.label").alias("label"), F.col("c.score").alias("score"))


def own_prediction(docs: DataFrame, model: LinearModel, id_col: str = "post_id", text_col: str = "clean") -> DataFrame:
    """``(classifier, id_col, pred_label, score)`` for documents routed to one classifier each.

    The label with the highest score wins, ties to the smaller label.
    """
    per_doc = document_scores(docs, model, id_col, text_col, routed=True)
    best = best_of(F.col("scores"))
    return per_doc.select("classifier", id_col, best["label"].alias("pred_label"), best["score"].alias("score"))

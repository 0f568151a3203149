"""Evaluation of classifiers on held-out posts: confusion matrix and micro P/R/F1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import materialize


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """``(classifier, true_label, pred_label, n)`` with zeros for unseen pairs.

    The label set of a classifier is the union of its true and predicted
    labels (a few rows); the square of that set is joined with the counts.
    The counts are stored, as all of this reads them: posts are scored once.
    """
    counts = materialize(
        pred.groupBy("classifier", "true_label", "pred_label").agg(F.count(F.lit(1)).alias("n")), "confusion-counts")
    labels = (
        counts.select("classifier", F.col("true_label").alias("label"))
        .unionByName(counts.select("classifier", F.col("pred_label").alias("label")))
        .distinct()
    )
    grid = labels.withColumnRenamed("label", "true_label").join(
        labels.withColumnRenamed("label", "pred_label"), "classifier")
    return grid.join(counts, ["classifier", "true_label", "pred_label"], "left").select(
        "classifier", "true_label", "pred_label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def confusion_normalised(matrix: DataFrame) -> DataFrame:
    """Rows of the matrix divided by their totals; NULL when a row sums to 0."""
    row = Window.partitionBy("classifier", "true_label")
    return matrix.select(
        "classifier", "true_label", "pred_label",
        F.try_divide(F.col("n").cast("double"), F.nullif(F.sum("n").over(row), F.lit(0)).cast("double")).alias("share"),
    )


def micro_prf(pred: DataFrame) -> DataFrame:
    """``(classifier, n, precision, recall, f1)``.

    With one label per row, micro precision and recall both equal accuracy;
    f1 = 2pr/(p+r), NULL when p + r = 0.
    """
    agg = pred.groupBy("classifier").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("true_label") == F.col("pred_label")).cast("double")).alias("acc"),
    )
    p = F.col("acc")
    return agg.select(
        "classifier", "n", p.alias("precision"), p.alias("recall"),
        F.try_divide(F.lit(2.0) * p * p, F.nullif(p + p, F.lit(0.0))).alias("f1"),
    )

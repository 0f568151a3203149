"""Confusion matrix of a few predictions, with results worked out by hand."""

from __future__ import annotations

from opinio.operators import evaluate as E


def test_matrix_reads_predictions_once(spark, tmp_path):
    rows = [("a", "good", "good"), ("a", "good", "good"), ("a", "good", "bad"), ("a", None, "good"), ("b", "bad", "bad"), (None, "bad", "bad")]
    spark.createDataFrame(rows, "classifier string, true_label string, pred_label string").write.parquet(str(tmp_path / "predictions"))
    pred = spark.read.parquet(str(tmp_path / "predictions"))
    matrix = E.confusion_matrix(pred)
    # The counts are taken when the matrix is made; what it reads later are these.
    assert not set(matrix.inputFiles()) & set(pred.inputFiles())
    # A missing label has a row and a column, but equals no other one.
    labels = [None, "good", "bad"]
    expected = {("a", t, p): 0 for t in labels for p in labels} | {("a", "good", "good"): 2, ("a", "good", "bad"): 1, ("b", "bad", "bad"): 1}
    assert {tuple(r)[:3]: r.n for r in matrix.collect()} == expected
    assert E.confusion_matrix(pred.limit(0)).count() == 0

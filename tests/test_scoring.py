"""Linear scoring against a brute-force computation, and label choice rules."""

from __future__ import annotations

import math
import re

import pytest

from opinio.operators.backlog import label_to_sentiment, predict_best
from opinio.operators.features import features_against_vocabulary
from opinio.operators.model import LinearModel, _phrase_values
from opinio.operators.scoring import best_label, decision_scores, own_prediction, top_prediction_rank

IDF = [("alpha", "good", 1.5), ("alpha", "good product", 2.0), ("alpha", "bad", 1.2),
       ("beta", "bad", 1.1), ("beta", "slow", 1.7), ("beta", "good", 1.3)]
WEIGHTS = [("alpha", "pos_alpha", "good", 0.8), ("alpha", "pos_alpha", "good product", 0.5),
           ("alpha", "neg_alpha", "bad", 0.9), ("alpha", "oot", "good", -0.1),
           ("beta", "neg_beta", "slow", 0.7), ("beta", "neg_beta", "bad", 0.4), ("beta", "oot", "good", 0.2)]
INTERCEPTS = [("alpha", "pos_alpha", 0.0), ("alpha", "neg_alpha", 0.0), ("alpha", "oot", 0.0),
              ("beta", "neg_beta", 0.1), ("beta", "oot", -0.05)]
DOCS = [(1, "good product good"), (2, "bad slow bad"), (3, "nothing here"), (4, "good"), (5, "")]


def _model(spark):
    return LinearModel(
        spark.createDataFrame(IDF, "classifier string, term string, idf double"),
        spark.createDataFrame(WEIGHTS, "classifier string, label string, term string, weight double"),
        spark.createDataFrame(INTERCEPTS, "classifier string, label string, intercept double"),
    )


def _brute(text):
    tokens = re.findall(r"[a-z]{2,}", text)
    grams = [" ".join(tokens[i:i + n]) for i in range(len(tokens)) for n in (1, 2, 3) if i + n <= len(tokens)]
    out = {}
    for c, label, b in INTERCEPTS:
        vocab = {t: w for cc, t, w in IDF if cc == c}
        raw = {}
        for g in grams:
            if g in vocab:
                raw[g] = raw.get(g, 0) + vocab[g]
        norm = math.sqrt(sum(v * v for v in raw.values()))
        w = {t: x for cc, ll, t, x in WEIGHTS if cc == c and ll == label}
        dot = sum(v / norm * w.get(t, 0.0) for t, v in raw.items()) if norm else 0.0
        out[(c, label)] = dot + b
    return out


def test_decision_scores_equal_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "id long, clean string")
    got = {(r["id"], r["classifier"], r["label"]): r["score"] for r in decision_scores(docs, _model(spark)).collect()}
    assert len(got) == len(DOCS) * len(INTERCEPTS)
    for i, text in DOCS:
        for (c, label), want in _brute(text).items():
            assert got[(i, c, label)] == pytest.approx(want, abs=1e-12)


def test_best_label_and_ranking_agree(spark):
    catalog = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "pos int, name string")
    docs = spark.createDataFrame(DOCS, "id long, clean string")
    best = {r["id"]: (r["label"], r["confident_score"]) for r in best_label(docs, _model(spark), catalog).collect()}
    top = {r["id"]: r for r in top_prediction_rank(docs, _model(spark), catalog, 3).collect() if r["rank"] == 1}
    for i, text in DOCS:
        scores = _brute(text)
        order = {"alpha": 1, "beta": 2}
        want = min(scores.items(), key=lambda kv: (-kv[1], order[kv[0][0]], kv[0][1]))
        assert best[i][0] == want[0][1]
        assert best[i][1] == pytest.approx(want[1])
        assert top[i]["label"] == best[i][0]


def test_ties_go_to_catalog_order_then_label(spark):
    tie = [("alpha", "pos_alpha", 0.0), ("alpha", "neg_alpha", 0.0), ("beta", "neg_beta", 0.0)]
    model = LinearModel(
        spark.createDataFrame(IDF, "classifier string, term string, idf double"),
        spark.createDataFrame([], "classifier string, label string, term string, weight double"),
        spark.createDataFrame(tie, "classifier string, label string, intercept double"),
    )
    catalog = spark.createDataFrame([(1, "Beta"), (2, "Alpha")], "pos int, name string")
    docs = spark.createDataFrame([(1, "good")], "id long, clean string")
    assert best_label(docs, model, catalog).first()["label"] == "neg_beta"
    catalog2 = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "pos int, name string")
    assert best_label(docs, model, catalog2).first()["label"] == "neg_alpha"


def test_nan_scores_never_win_and_no_scores_give_oot(spark):
    nan_model = LinearModel(
        spark.createDataFrame(IDF, "classifier string, term string, idf double"),
        spark.createDataFrame([], "classifier string, label string, term string, weight double"),
        spark.createDataFrame([("alpha", "pos_alpha", float("nan")), ("alpha", "neg_alpha", -2.0)],
                              "classifier string, label string, intercept double"),
    )
    catalog = spark.createDataFrame([(1, "Alpha")], "pos int, name string")
    docs = spark.createDataFrame([(1, "good")], "id long, clean string")
    r = best_label(docs, nan_model, catalog).first()
    assert (r["label"], r["confident_score"]) == ("neg_alpha", -2.0)
    all_nan = LinearModel(nan_model.idf, nan_model.weights, spark.createDataFrame(
        [("alpha", "pos_alpha", float("nan"))], "classifier string, label string, intercept double"))
    r = best_label(docs, all_nan, catalog).first()
    assert r["label"] == "oot" and r["confident_score"] == float("-inf")


def test_own_prediction_routed(spark):
    docs = spark.createDataFrame([("beta", 7, "bad slow"), ("alpha", 7, "bad slow")],
                                 "classifier string, post_id long, clean string")
    got = {r["classifier"]: r["pred_label"] for r in own_prediction(docs, _model(spark)).collect()}
    assert got == {"alpha": "neg_alpha", "beta": "neg_beta"}


def test_a_model_may_have_many_labels(spark):
    labels = [f"label_{k:03}" for k in range(600)]
    model = LinearModel(
        spark.createDataFrame([("alpha", "good", 1.5), ("alpha", "bad", 1.0)], "classifier string, term string, idf double"),
        spark.createDataFrame([("alpha", x, "good", k / 600) for k, x in enumerate(labels)],
                              "classifier string, label string, term string, weight double"),
        spark.createDataFrame([("alpha", x, 0.25) for x in labels], "classifier string, label string, intercept double"),
    )
    docs = spark.createDataFrame([(1, "good"), (2, "bad")], "id long, clean string")
    got = {(r["id"], r["label"]): r["score"] for r in decision_scores(docs, model).collect()}
    assert got == {(i, x): pytest.approx((k / 600 if i == 1 else 0) + 0.25) for i in (1, 2) for k, x in enumerate(labels)}


def test_scores_and_features_of_a_model_in_slices(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "id long, clean string")
    scores = lambda: sorted((r["id"], r["classifier"], r["label"], round(r["score"], 9)) for r in decision_scores(docs, _model(spark)).collect())
    features = lambda: sorted((*r[:3], round(r["weight"], 9)) for r in features_against_vocabulary(docs, _model(spark).idf).collect())
    whole = scores(), features()
    monkeypatch.setattr("opinio.operators.model.SLICE", 3)
    assert (scores(), features()) == whole


@pytest.mark.parametrize("result", [
    pytest.param(lambda docs, model, catalog: features_against_vocabulary(docs, model.idf), id="features"),
    pytest.param(best_label, id="best label"),
    pytest.param(lambda docs, model, catalog: decision_scores(docs, model), id="all scores"),
    pytest.param(top_prediction_rank, id="ranks"),
    pytest.param(lambda docs, model, catalog: label_to_sentiment(best_label(docs, model, catalog), catalog)[0], id="sentiments"),
    pytest.param(lambda docs, model, catalog: predict_best(docs.withColumnRenamed("clean", "content"), model, catalog), id="backlog"),
])
def test_phrases_are_never_shuffled_with_their_documents(spark, result):
    catalog = spark.createDataFrame([(1, "Alpha", ["pos_alpha", "neg_alpha"]), (2, "Beta", ["pos_beta", "neg_beta"])],
                                    "pos int, name string, sentiments array<string>")
    docs = spark.createDataFrame(DOCS, "id long, clean string")
    # A model beyond the size that Spark broadcasts by itself.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = result(docs, _model(spark), catalog)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "FlatMapCoGroups" in plan and "SortMergeJoin" not in plan


def test_numbers_of_a_phrase_are_plain_lists(spark):
    rows = spark.createDataFrame([("good", 0, 1.5), ("good", 2, 0.5), ("bad", 1, 1.0)], "term string, place int, value double")
    got = {r["term"]: dict(zip(r["places"], r["values"])) for r in _phrase_values([rows]).collect()}
    assert got == {"good": {0: 1.5, 2: 0.5}, "bad": {1: 1.0}}

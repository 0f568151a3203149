"""Fitted per-product linear text models and the scoring of documents with them.

A model holds, for every product classifier:

* its vocabulary with idf: ``(classifier, term, idf)``;
* one weight per (label, term): ``(classifier, label, term, weight)``;
* one intercept per label: ``(classifier, label, intercept)``.

Both the fixed centroid model and trained support vector machines take this
form, so scoring is the same plan for both. Models are small next to the
article table (they grow with the labelled set, not with the articles); a
fitted model is written once to the shared work folder, which cuts the
lineage of the training plan, and every scoring job reads it back.

Scoring plan: documents and model meet in parts. Documents are dealt to lots by
their id, and every lot gets the model's phrases (in several slices, if they are
many). A lot looks its phrases up and sums their weights there and then, so
phrases never travel with their documents: what is shuffled are the texts and
one copy of the model for each lot. No term or source can become a hot key, and
a task holds one lot and one slice at a time, however large both tables are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import phrases
from opinio.functions.text import clean_tokens
from opinio.session import fresh_path

#: Numbers of a model that a task holds at once (8 bytes each).
SLICE = 1 << 24


@dataclass
class LinearModel:
    """A fitted linear model: vocabulary with idf, label weights, intercepts."""

    idf: DataFrame
    weights: DataFrame
    intercepts: DataFrame

    # ------------------------------------------------------------ persistence
    def save(self, path: str) -> None:
        """Write the three tables below ``path`` (one Parquet folder each)."""
        self.idf.write.mode("errorifexists").parquet(f"{path}/idf")
        self.weights.write.mode("errorifexists").parquet(f"{path}/weights")
        self.intercepts.write.mode("errorifexists").parquet(f"{path}/intercepts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(
            spark.read.parquet(f"{path}/idf"),
            spark.read.parquet(f"{path}/weights"),
            spark.read.parquet(f"{path}/intercepts"),
        )

    def materialized(self, spark: SparkSession, name: str = "model") -> "LinearModel":
        """The same model written to the shared work folder and read back."""
        path = fresh_path(spark, name)
        self.save(path)
        return LinearModel.load(spark, path)


def _dealt(docs: DataFrame, vocabulary: DataFrame, keys: list[str], text_col: str, width: int, lot: int) -> tuple[PandasCogroupedOps, int]:
    """Lots of documents (``keys``, text) beside slices of ``vocabulary`` (term, places, values), and the number of slices.

    ``width`` numbers belong to each phrase. A lot has about ``lot`` documents,
    or more where the model is so large that its copies would outweigh the texts.
    """
    spark = docs.sparkSession
    terms, n = vocabulary.count(), docs.count()
    slices = -(-terms * width // SLICE) or 1
    lots = min(-(-n // max(lot, min(10 * lot, terms // slices // 2))), n) or 1
    lots = max(lots, min(2 * spark.sparkContext.defaultParallelism, -(-n // 1000)))
    words = F.array_join(clean_tokens(text_col), " ").alias("text")
    # Rows of one document share a lot.
    dealt = docs.select(*keys, words, F.pmod(F.xxhash64(keys[0]), F.lit(lots)).alias("lot"))
    dealt = dealt.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))) if slices > 1 else F.lit(0))
    grid = spark.range(lots * slices).select((F.col("id") % lots).alias("lot"), F.floor(F.col("id") / lots).cast("int").alias("slice"))
    sliced = vocabulary.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    copies = sliced.join(F.broadcast(grid), "slice")
    return dealt.groupBy("lot", "slice").cogroup(copies.groupBy("lot", "slice")), slices


def _phrase_values(columns: list[DataFrame]) -> DataFrame:
    """``(term, places, values)``: all ``(term, place, value)`` rows of a phrase in one.

    Two lists of numbers take a third of the room of a list of pairs, and each lot sorts a copy.
    """
    pairs = reduce(DataFrame.unionByName, columns).groupBy("term").agg(F.collect_list(F.struct("place", "value")).alias("pairs"))
    return pairs.select("term", F.col("pairs.place").alias("places"), F.col("pairs.value").alias("values"))


def _classifier_places(spark: SparkSession, idf: DataFrame) -> tuple[list[str], DataFrame]:
    """The classifiers in order, and ``(term, place, value)`` with the idf at the place of its classifier."""
    names = sorted(r["classifier"] for r in idf.select("classifier").distinct().collect())
    places = spark.createDataFrame(list(enumerate(names)), "place int, classifier string")
    return names, idf.join(F.broadcast(places), "classifier").select("term", "place", F.col("idf").alias("value"))


def document_phrases(docs: DataFrame, idf: DataFrame, id_col: str, text_col: str = "clean", routed: bool = False) -> DataFrame:
    """``(classifier, id_col, term, weight)``: the tf-idf of each document's vocabulary phrases by classifier, divided by its L2 norm.

    With ``routed`` the document's own ``classifier`` column restricts it to
    that classifier's vocabulary.
    """
    names, values = _classifier_places(docs.sparkSession, idf)
    keys, width = [id_col] + (["classifier"] if routed else []), len(names)
    # The results of a lot are many times its texts, so lots are smaller here.
    both, slices = _dealt(docs, _phrase_values([values]), keys, text_col, width, 5_000)

    def weigh(lot: pa.Table, model: pa.Table) -> pa.Table:
        first, found = phrases.matches(lot, model["term"], keys)
        table, parts = phrases.dense(model["places"], model["values"], width), []
        for doc, term, tf in found:
            raw = tf[:, None] * table[term]
            if slices == 1:
                starts = np.flatnonzero(np.diff(doc, prepend=-1))
                norms = np.sqrt(np.add.reduceat(raw * raw, starts, axis=0)) if len(doc) else raw
                raw = np.divide(raw, np.repeat(norms, np.diff(starts, append=len(doc)), axis=0), out=np.zeros_like(raw), where=raw != 0)
            parts.append(pa.table({**{k: first[k].take(pa.array(doc)) for k in keys}, "term": model["term"].take(pa.array(term)),
                                   "values": phrases.lists(raw)}))
        return pa.concat_tables(parts) if parts else first.slice(0, 0).append_column("term", pa.array([], pa.string())).append_column(
            "values", pa.array([], pa.list_(pa.float64())))

    kinds = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    rows = both.applyInArrow(weigh, f"{kinds}, term string, values array<double>")
    named = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    pairs = F.filter(F.arrays_zip(named.alias("name"), F.col("values").alias("weight")), lambda x: x["weight"] > 0)
    out = rows.select(*keys, "term", F.inline(pairs).alias("name", "weight"))
    out = (out.where(F.col("name") == F.col("classifier")) if routed else out).select(F.col("name").alias("classifier"), id_col, "term", "weight")
    if slices == 1:
        return out
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("classifier", id_col)))
    return out.withColumn("weight", F.col("weight") / norm)


def document_scores(docs: DataFrame, model: LinearModel, id_col: str = "id", text_col: str = "clean",
                    routed: bool = False) -> DataFrame:
    """One row per document with an array ``scores`` of
    ``struct(classifier, label, score)`` for every label of every classifier
    (only the document's own classifier when ``routed``).

    score = (tf-idf vector / its L2 norm) . label weights + intercept; a
    document without terms of a classifier scores the intercept.
    """
    spark = docs.sparkSession
    names, idf = _classifier_places(spark, model.idf)
    labels = sorted({(r["classifier"], r["label"]) for r in model.intercepts.select("classifier", "label").distinct().collect()})
    places = spark.createDataFrame([(len(names) + i, *x) for i, x in enumerate(labels)], "place int, classifier string, label string")
    weights = model.weights.where(F.col("weight") != 0).join(F.broadcast(places), ["classifier", "label"]).select(
        "term", "place", F.col("weight").alias("value"))
    own = np.array([names.index(c) if c in names else -1 for c, _ in labels], np.int64)
    keys, width, n = [id_col] + (["classifier"] if routed else []), len(names) + len(labels), len(names)
    both, slices = _dealt(docs, _phrase_values([idf, weights]), keys, text_col, width, 40_000)

    def add_up(lot: pa.Table, model: pa.Table) -> pa.Table:
        first, found = phrases.matches(lot, model["term"], keys)
        table = phrases.dense(model["places"], model["values"], width)
        # A weight counts for the phrases of its classifier's vocabulary.
        idf = np.concatenate([table[:, :n], np.zeros((len(table), 1))], axis=1)
        table[:, n:] = np.where(idf[:, own] != 0, table[:, n:] * idf[:, own], 0)
        table[:, :n] *= table[:, :n]
        sums = np.zeros((len(first), width))
        for doc, term, tf in found:
            for at in range(0, len(doc), step := max(1, phrases.BLOCK // max(1, width))):
                d, part = doc[at:at + step], table[term[at:at + step]]
                part *= tf[at:at + step, None]
                part[:, :n] *= tf[at:at + step, None]
                starts = np.flatnonzero(np.diff(d, prepend=-1))
                sums[d[starts]] += np.add.reduceat(part, starts, axis=0)
        return first.append_column("sums", phrases.lists(sums))

    kinds = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    per_doc = both.applyInArrow(add_up, f"{kinds}, sums array<double>")
    if slices > 1:
        per_place = per_doc.select(*keys, F.posexplode("sums").alias("place", "value")).groupBy(*keys, "place").agg(F.sum("value").alias("value"))
        per_doc = per_place.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("sums"))
    place = {x: len(names) + i for i, x in enumerate(labels)}
    rows = [(r["classifier"], r["label"], r["intercept"], place[r["classifier"], r["label"]], names.index(r["classifier"]) if r["classifier"] in names else None)
            for r in model.intercepts.collect()]
    listed = spark.createDataFrame(rows, "classifier string, label string, intercept double, place int, norm int").agg(
        F.array_sort(F.collect_list(F.struct("classifier", "label", "intercept", "place", "norm")))).scalar()

    def score(x: Column) -> Column:
        dot = F.try_divide(F.get("sums", x["place"]), F.sqrt(F.get("sums", x["norm"])))
        return F.struct(x["classifier"].alias("classifier"), x["label"].alias("label"),
                        (F.coalesce(dot, F.lit(0.0)) + x["intercept"]).alias("score"))

    wanted = F.filter("labels", lambda x: x["classifier"] == F.col("classifier")) if routed else F.col("labels")
    return per_doc.select("*", listed.alias("labels")).select(*keys, F.transform(wanted, score).alias("scores"))


def long_scores(per_doc: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id_col, classifier, label, score)``: one row per document and label."""
    return per_doc.select(id_col, F.inline("scores"))


def _rank_key(catalog_pos: dict[str, int]) -> Column:
    return F.create_map(*[x for c, p in catalog_pos.items() for x in (F.lit(c), F.lit(p))])


def best_of(scores: Column, catalog_pos: dict[str, int] | None = None) -> Column:
    """The best candidate of a ``scores`` array, NaN ignored.

    Highest score first; ties go to the classifier first in catalog order
    (or the smaller classifier name when no order is given), then the
    smaller label. NULL when no candidate is usable.
    """
    usable = F.filter(scores, lambda s: ~F.isnan(s["score"]))
    pos = _rank_key(catalog_pos) if catalog_pos else None
    keyed = F.transform(usable, lambda s: F.struct(
        (-s["score"]).alias("neg"),
        (pos[s["classifier"]] if pos is not None else F.lit(0)).alias("cpos"),
        s["classifier"].alias("classifier"), s["label"].alias("label"), s["score"].alias("score")))
    return F.array_min(keyed)


def ranked(scores: Column, catalog_pos: dict[str, int]) -> Column:
    """Usable candidates sorted best first (same order as :func:`best_of`)."""
    usable = F.filter(scores, lambda s: ~F.isnan(s["score"]))
    pos = _rank_key(catalog_pos)
    keyed = F.transform(usable, lambda s: F.struct(
        (-s["score"]).alias("neg"), pos[s["classifier"]].alias("cpos"),
        s["classifier"].alias("classifier"), s["label"].alias("label"), s["score"].alias("score")))
    return F.array_sort(keyed)

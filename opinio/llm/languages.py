"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The label of texts without a letter, or when there is nothing to learn from.
UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
#: Positions times languages that are scored at once.
BLOCK = 1 << 20
#: Texts that a task holds as strings at once; a batch of Arrow rows can be many times larger.
HELD = 500
#: Languages whose n-grams a task counts at once.
COUNTED = 64
NO_LETTERS = re.compile(r"[\W\d_]+")
#: How far below the median of its language a text's mean log-likelihood may lie, and the allowance that all its n-grams share.
MARGIN = 2.0
SLACK = 20.0


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities; the last row, all zero, is for no n-gram."""

    labels: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_buckets(points: np.ndarray, ends: np.ndarray, order: int, lent: np.ndarray | None = None) -> np.ndarray:
    """The bucket of the n-gram that starts at each code point, or ``BUCKETS`` where it would leave its text or the point is ``lent``."""
    found = np.full(len(points), BUCKETS, np.int32)
    n = len(points) - order + 1
    if n > 0:
        h = np.full(n, order, np.uint32)
        for k in range(order):
            h = (h ^ points[k:k + n]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found[:n] = h % np.uint32(BUCKETS)
        for k in range(1, order):
            found[np.maximum(ends - k, 0)] = BUCKETS
    if lent is not None:
        found[lent] = BUCKETS
    return found


def _blocks(texts: list[str], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Code points, their texts' ends within them, the texts' numbers and the places of lent points.

    Long texts go over several blocks. Each part is lent the first points of
    the next one, so that the n-grams across a cut are whole; none starts there.
    """
    rows, parts, lent, total = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), size):
            part = text[at:at + size + ORDERS[-1] - 1]
            rows.append(row)
            parts.append(part)
            total += len(part)
            lent += range(total - max(0, len(part) - size), total)
            if total >= size:
                yield _points(parts), np.cumsum([len(p) for p in parts]), np.array(rows), np.array(lent, np.int64)
                rows, parts, lent, total = [], [], [], 0
    if parts:
        yield _points(parts), np.cumsum([len(p) for p in parts]), np.array(rows), np.array(lent, np.int64)


def _points(parts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)


def log_likelihoods(texts: list[str], model: LanguageModel) -> np.ndarray:
    """One row for each text, one column for each language."""
    scores = np.tile(model.prior, (len(texts), 1))
    for points, ends, rows, lent in _blocks(texts, max(1, BLOCK // len(model.labels))):
        starts = np.concatenate([[0], ends[:-1]])
        for order in ORDERS:
            found = model.weights[ngram_buckets(points, ends, order, lent)]
            np.add.at(scores, rows, np.add.reduceat(found, starts, axis=0, dtype=np.float64))
    return scores


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the labelled rows of ``docs`` (doc_id, text, lang).

    The model counts the n-grams of all of them. Null labels and null texts
    teach nothing.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = sorted(labelled.groupBy("lang").count().collect())
    labels = [row["lang"] for row in known]
    if not labels:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    # An Arrow table becomes a local relation, whose size Spark knows: the texts are not shuffled for the join.
    numbers = docs.sparkSession.createDataFrame(pa.table({"lang": labels, "label": pa.array(range(len(labels)), pa.int32())}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for label, total in totals.items():
                at = np.nonzero(total[:BUCKETS])[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), label, np.int32)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["label", "bucket", "n"])
            totals.clear()

        for part in (batch.slice(at, HELD) for batch in batches for at in range(0, len(batch), HELD)):
            for label, texts in part.to_pandas().groupby("label")["text"]:
                if label not in totals and len(totals) == COUNTED:
                    yield from counted()
                total = totals.setdefault(label, np.zeros(BUCKETS + 1, np.int64))
                for points, ends, _, lent in _blocks(list(texts), BLOCK // 4):
                    for order in ORDERS:
                        total += np.bincount(ngram_buckets(points, ends, order, lent), minlength=BUCKETS + 1)
        yield from counted()

    sums = (labelled.join(numbers, "lang").select("label", "text").mapInArrow(count, "label int, bucket int, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((BUCKETS + 1, len(labels)), -np.log(BUCKETS), np.float32)
    for label, found in sums.groupby("label"):
        counts = np.full(BUCKETS, 0.5)
        counts[found["bucket"]] += found["n"]
        weights[:-1, label] = np.log(counts / counts.sum())
    weights[-1] = 0
    prior = np.array([row["count"] for row in known], float)
    return LanguageModel(labels, np.log(prior / prior.sum()), weights)


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """Struct ``lang, score`` of a text column; the score is the language's posterior probability.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast((model.labels, model.prior, model.weights))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = LanguageModel(*shared.value)
        whole = [t or "" for t in texts]
        known = np.array([bool(model.labels) and any(map(str.isalpha, t)) for t in whole], bool)
        lang, score = np.full(len(whole), UNKNOWN, object), np.zeros(len(whole))
        rows, size = np.nonzero(known)[0], max(1, BLOCK // max(1, len(model.labels)))
        for part in (rows[at:at + size] for at in range(0, len(rows), size)):
            found = log_likelihoods([whole[k] for k in part], model)
            lang[part] = np.array(model.labels, object)[found.argmax(axis=1)]
            score[part] = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": lang, "score": score})

    return identify(text)


def _fits_of_part(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    whole = [NO_LETTERS.sub(" ", (t or "").lower()).strip() for t in texts]
    n = np.array([sum(max(0, len(t) - order + 1) for order in ORDERS) for t in whole], np.int64)
    lang, fit = np.full(len(whole), UNKNOWN, object), np.zeros(len(whole))
    rows, size = np.nonzero(n)[0] if model.labels else [], max(1, BLOCK // max(1, len(model.labels)))
    for part in (rows[at:at + size] for at in range(0, len(rows), size)):
        found = log_likelihoods([whole[k] for k in part], model)
        lang[part] = np.array(model.labels, object)[found.argmax(axis=1)]
        fit[part] = found.max(axis=1) / n[part]
    return pd.DataFrame({"lang": lang, "fit": fit, "n": n})


def fits(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """``lang, fit, n`` of each text (see :func:`likelihood_of`), a few texts at a time."""
    return pd.concat([_fits_of_part(texts[at:at + HELD], model) for at in range(0, len(texts) or 1, HELD)], ignore_index=True)


def likelihood_of(text: Column, model: LanguageModel, spark) -> Column:
    """Struct ``lang, fit, n`` of a text column: the likeliest language, the mean log-likelihood of its n-grams, their number.

    Only letters count, in lower case, so numbers, marks and capitals do not
    make a text look foreign. Texts without a letter are ``und``.
    """
    shared = spark.sparkContext.broadcast((model.labels, np.zeros(len(model.labels)), model.weights))

    @F.pandas_udf("lang string, fit double, n long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return fits(texts, LanguageModel(*shared.value))

    return measure(text)


def lowest_fits(docs: DataFrame) -> dict[str, float]:
    """For each language, the mean log-likelihood below which a text is in another one.

    It rests on all labelled rows. A model of one half of the texts measures
    the other half, so none is measured by a model that knows it: the hundredth
    part that fits least, and anything within ``MARGIN`` of the median, is
    still in the language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Copies of a text are in the same half.
    half = F.pmod(F.xxhash64("text"), F.lit(2))

    def measured(k: int) -> DataFrame:
        found = likelihood_of(F.col("text"), fit(labelled.where(half != k)), docs.sparkSession)
        return labelled.where(half == k).select(found.alias("found")).select("found.*")

    rows = measured(0).unionByName(measured(1)).where(F.col("lang") != UNKNOWN)
    parts = rows.groupBy("lang").agg(F.percentile_approx("fit", [0.01, 0.5]).alias("fits")).collect()
    return {row["lang"]: min(row["fits"][0], row["fits"][1] - MARGIN) for row in parts}


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its labelled rows teach.

    Rejected are null texts, texts without a letter and texts whose n-grams are
    too unlikely in every language. Short texts need to be less likely for
    that, as few n-grams tell little. All columns are returned as they came.
    """
    lowest = lowest_fits(docs)
    found = likelihood_of(F.col("text"), fit(docs), docs.sparkSession)
    # Languages without a held-out row take the most lenient bound.
    bounds = F.from_json(F.lit(json.dumps(lowest)), "map<string,double>")
    bound = F.coalesce(F.element_at(bounds, F.col("found.lang")), F.lit(min(lowest.values(), default=float("-inf"))))
    columns = [docs[c] for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.fit") >= bound - SLACK / F.col("found.n"))).select("row.*")

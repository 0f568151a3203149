"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the base spans. Looser patterns add candidates, on which
three labelers vote: the exact pattern, a gazetteer of known endings and
prefixes, and the words before the span. Expectation maximisation estimates how
reliable the labelers are from their votes on the whole corpus, and a logistic
classifier trained on the result decides about the candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Java patterns of the base spans. Look-behinds and possessive repeats only spare vain attempts.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Patterns of further candidates: addresses spelled out, phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+().-])(?<![0-9+)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
#: A text without a match of these has no span of the kind.
NEEDED = {"email": "@", "phone": "+"}
#: Gazetteer: how well-known values of each kind look.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|co|de|fr|es|it|uk|eu|us|ca|ch|at|nl|be)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|22[4-9]|23|24|25)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^(\+|\(?[2-9])",
}
#: Words that announce each kind, and words that announce other numbers.
ANNOUNCED = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|address|host|server|from|login)\b",
    "card": r"(?i)\b(card|credit|visa|mastercard|amex|payment|paid)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp)\b",
}
OTHER = r"(?i)\b(version|isbn|order|invoice|serial|part|item|figure|section)\b"
BEFORE = 40
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "array<struct<start:int,end:int,text:string>>"


def _spans(text: Column, pattern: str) -> Column:
    """Start, end and text of all matches; Spark gives the matches and what lies between them, but no places."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(pairs, empty, step)["spans"]).otherwise(F.array().cast(SPAN))


def _is_valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
        each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), doubled)
        return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0
    return F.lit(True)


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _is_valid(kind, s["text"]))


def _with_votes(text: Column, spans: Column, kind: str, base: bool) -> Column:
    """Spans with the votes of the labelers: 1 for personal data, -1 against it, 0 for no opinion."""

    def vote(span: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - BEFORE), F.least(F.lit(BEFORE), span["start"]))
        context = F.when(before.rlike(ANNOUNCED[kind]), 1).when(before.rlike(OTHER), -1).otherwise(0)
        return F.struct(
            span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"), F.lit(base).alias("base"),
            F.lit(1 if base else 0).alias("pattern"), F.when(span["text"].rlike(KNOWN[kind]), 1).otherwise(-1).alias("gazetteer"),
            context.alias("context"))

    return F.transform(spans, vote)


VOTES = ("pattern", "gazetteer", "context")


def _candidates(text: Column) -> Column:
    """All base spans and further candidates of a text, with votes."""
    found = []
    for kind in KINDS:
        spans = _valid(kind, _spans(text, BASE[kind]))
        if kind in NEEDED:
            spans = F.when(F.contains(text, F.lit(NEEDED[kind])), spans).otherwise(F.array().cast(SPAN))
        found.append(_with_votes(text, spans, kind, True))
    found += [_with_votes(text, _spans(text, pattern), kind, False) for kind, pattern in LOOSE.items()]
    return F.sort_array(F.concat(*found))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each distinct row of votes, the probability that it is about personal data.

    Expectation maximisation for labelers that err independently of each
    other, from the majority as a start. ``counts`` says how often a row occurs.
    """
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)) + np.zeros(len(votes))
        for column in votes.T:
            for value in (-1, 0, 1):
                here = column == value
                yes = (counts[here] @ truth[here] + 1) / (counts @ truth + 3)
                no = (counts[here] @ (1 - truth[here]) + 1) / (counts @ (1 - truth) + 3)
                odds[here] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-odds))
    return truth


def fit_classifier(votes: np.ndarray, counts: np.ndarray, truth: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic classifier (a constant, then one for each labeler) by Newton's method."""
    x = np.column_stack([np.ones(len(votes)), votes])
    share = counts / max(1, counts.sum())
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (share * (truth - p)) - 1e-3 * weights
        weights += np.linalg.solve((x.T * (share * p * (1 - p))) @ x + 1e-3 * np.eye(len(weights)), gradient)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (doc_id, text).

    ``spans`` lists, by start and then kind, ``start``, ``kind`` (its place in
    ``KINDS``), ``end`` and ``base``: places are code points, the end is
    exclusive. Base spans always stay; of the other candidates, those that the
    trained classifier accepts and that no base span overlaps. Null texts are
    empty and have no spans; null and repeated ``doc_id`` are kept; other
    columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", _candidates(text).alias("spans")).checkpoint()
    # At most 27 rows, however large the corpus is.
    seen = found.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{v}").alias(v) for v in VOTES]).count().collect()
    votes = np.array([[row[v] for v in VOTES] for row in seen], float).reshape(-1, len(VOTES))
    counts = np.array([row["count"] for row in seen], float)
    constant, *weights = fit_classifier(votes, counts, reliabilities(votes, counts)).tolist()

    def accepted(span: Column) -> Column:
        score = sum((F.lit(w) * span[v] for w, v in zip(weights, VOTES, strict=True)), F.lit(constant))
        free = ~F.exists("spans", lambda b: b["base"] & (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return span["base"] | ((score > 0) & free)

    kept = F.transform(F.filter("spans", accepted), lambda s: F.struct(s["start"], s["kind"], s["end"], s["base"]))
    return found.select("doc_id", kept.alias("spans"))

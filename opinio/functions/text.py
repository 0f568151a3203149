"""Text column expressions: cleaning, tokens, n-grams, stop words.

All of them are built from Spark's native expressions (higher-order array
functions and regular expressions), so they run inside whole-stage code
generation with no Python on the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words used by the optional stop-word filter (153 words, one
# list in the order it is distributed with the NLTK stopwords corpus).
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own "
    "same so than too very s t can will just don should now d ll m o re ve y "
    "ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn "
    "shan shouldn wasn weren won wouldn"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Placeholder for characters that become blanks inside a piece; it is itself
# one of the characters replaced, so input text cannot collide with it.
_GAP = "\u0001"


def clean_text(content: Column | str) -> Column:
    """Normalise post text: split on single blanks, normalise each piece,
    drop empty pieces, join with one blank.

    Newlines and tabs are not separators: they stay inside a piece and turn
    into blanks. Inner double blanks can remain (``a.-b`` gives ``a  b``).
    NULL stays NULL, '' gives ''.

    Written as whole-string regular expressions (compiled, code-generated)
    rather than a lambda per word: inside each blank-separated piece, runs
    of characters other than a-z, '-' and blank become one placeholder and
    each '-' one more; placeholders at the edges of a piece are dropped,
    blank runs left by empty pieces collapse, and the remaining
    placeholders become blanks.
    """
    s = F.regexp_replace(F.lower(_col(content)), r"[^a-z\- ]+", _GAP)
    s = F.replace(s, F.lit("-"), F.lit(_GAP))
    s = F.regexp_replace(s, f"(^|(?<= )){_GAP}+|{_GAP}+(?= |$)", "")
    s = F.trim(F.regexp_replace(s, " +", " "))
    return F.replace(s, F.lit(_GAP), F.lit(" "))


def clean_words(content: Column | str) -> Column:
    """Words of the cleaned text: ``clean_text`` split on blanks, empty pieces dropped."""
    return F.filter(F.split(clean_text(content), " "), lambda w: w != F.lit(""))


# Word characters: Unicode letters, digits (all numeric categories) and '_'.
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(content: Column | str) -> Column:
    """Maximal runs of two or more word characters in ``lower(content)``."""
    return F.regexp_extract_all(F.lower(_col(content)), F.lit(f"({WORD_RUN})"), 1)


def clean_tokens(clean: Column | str) -> Column:
    """Tokens of an already cleaned text (only a-z and blanks): runs of >= 2 letters."""
    return F.regexp_extract_all(_col(clean), F.lit("([a-z]{2,})"), 1)



def phrase_terms(clean: Column | str) -> Column:
    """The 1-3-word phrases of a cleaned text (tokens = runs of two or more letters).

    Built with regular expressions only: the tokens are re-joined by single blanks and
    overlapping two- and three-token runs are read with a look-ahead group.
    """
    tokens = clean_tokens(clean)
    joined = F.array_join(tokens, " ")
    bigrams = F.regexp_extract_all(joined, F.lit(r"(?=\b([a-z]+ [a-z]+)\b)"), 1)
    trigrams = F.regexp_extract_all(joined, F.lit(r"(?=\b([a-z]+ [a-z]+ [a-z]+)\b)"), 1)
    return F.concat(tokens, bigrams, trigrams)


def remove_stopwords(words: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Words not in ``stop_words``, order and repeats kept (unlike ``array_except``)."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(_col(words), lambda w: ~F.array_contains(stop, w))


def strip_non_ascii(text: Column | str) -> Column:
    """Remove every character outside ASCII."""
    return F.regexp_replace(_col(text), r"[^\x00-\x7F]", "")


def first_n_words(content: Column | str, n: int = 10) -> Column:
    """The first ``n`` words of a text split on runs of whitespace."""
    words = F.filter(F.split(_col(content), r"(?U)\s+"), lambda w: w != F.lit(""))
    return F.slice(words, 1, n)


def scale_score(raw: Column | str) -> Column:
    """Confidence in [0, 1]: ``min(|raw|, 1)``; infinities give 1, NaN stays NaN."""
    r = F.abs(_col(raw))
    return F.when(F.isnan(r), r).otherwise(F.least(r, F.lit(1.0)))


def product_from_url(url: Column | str, key: str = "product") -> Column:
    """The product name a result page was asked for: query parameter ``key``, upper-cased."""
    return F.upper(F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(key)))


def sentiment_parts(name: Column | str) -> Column:
    """Split a sentiment name ``pos_nimbra`` into polarity and product key."""
    n = _col(name)
    has = F.instr(n, "_") > 0
    return F.struct(
        F.when(has, F.substring_index(n, "_", 1)).alias("polarity"),
        F.when(has, F.substr(n, F.instr(n, "_") + 1)).alias("product_key"),
    )

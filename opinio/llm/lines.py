"""Removal of runs of lines that repeat earlier ones, by a suffix array over line numbers.

Every distinct repeated line gets a number. Prefix doubling then ranks the
positions by their next 1, 2, 4, ... lines until no rank repeats; positions of
equal rank form an interval of the suffix array whose longest common prefix has
that many lines. All of an interval but its first place are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\r\f\v"
#: A key that has at least one in this many of all rows is common. There can be no more common keys than this.
COMMON = 1000


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` that are not blank: their number in the text (``line``) and among these lines (``seq``)."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(BLANK)).alias("text")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("body"),
                       F.posexplode(F.filter(numbered, lambda x: x["text"] != "")).alias("seq", "item"))
    text = F.col("item.text")
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return rows.select("doc_id", "body", "seq", "item.line", words.cast("long").alias("words"),
                       F.xxhash64(text).alias("id1"), F.xxhash64(F.lit(1), text).alias("id2"))


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The values of ``keys`` that occur more than once, with numbers that rise in their order."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias(name)).checkpoint()


def _joined(rows: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` (doc_id, seq and others) whose ``keys`` are in ``names``, which has how often they occur (``n``), with its columns.

    Rows with a common key meet it by broadcast and are then spread evenly, so no task gets all of them.
    """
    total = names.agg(F.sum("n")).first()[0] or 0
    found = F.struct(*[c for c in names.columns if c not in keys])
    is_common = F.col("n") * COMMON >= total
    common = names.where(is_common).select(*keys, found.alias("_common"))
    rare = names.where(~is_common).select(*[F.col(k).alias(f"_{k}") for k in keys], found.alias("_rare"))
    spread = rows.join(F.broadcast(common), keys, "left").withColumn(
        "_key", F.when(F.col("_common").isNull(), F.col(keys[0])).otherwise(F.xxhash64("doc_id", "seq")))
    same = (F.col("_key") == F.col(f"_{keys[0]}")) & F.col("_common").isNull()
    for key in keys[1:]:
        same &= F.col(key) == F.col(f"_{key}")
    both = spread.join(rare, same, "left").withColumn("_name", F.coalesce("_common", "_rare"))
    return both.where("_name is not null").select(*rows.columns, "_name.*")


def copied_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, body, lines, runs, longest``: the numbers of all lines that an earlier place has too, and the runs that they form.

    Places are ordered by ``doc_id``, ``body`` (a hash of the text) and line;
    rows that repeat both are one document. Blank lines are left aside. A run is
    copied from one place: the first one that has its next 2^k lines, for the
    largest k with an earlier place. ``runs`` counts those that lie in no other
    one, and ``longest`` is the number of lines in the longest.
    """
    rows = _lines(docs)
    ids = rows.groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ids = ids.select("*", F.monotonically_increasing_id().alias("rank")).checkpoint()
    places = _joined(rows.drop("words"), ids, ["id1", "id2"]).select("doc_id", "body", "seq", "line", "rank").distinct().checkpoint()
    document = Window.partitionBy("doc_id", "body").orderBy("seq")
    place, size, keys, copies = F.struct("doc_id", "body", "seq"), 1, ["rank"], None
    while True:
        names = places.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
        names = names.orderBy(*keys).select(*keys, "n", "first", F.monotonically_increasing_id().alias("name")).checkpoint()
        if copies is not None and names.isEmpty():
            break
        ranked = _joined(places.select("doc_id", "body", "seq", "line", *keys), names, keys)
        places = ranked.select("doc_id", "body", "seq", "line", "first", F.col("name").alias("rank")).withColumn(
            "next", F.max("rank").over(document.rangeBetween(size, size))).checkpoint()
        later = places.where(place > F.col("first")).select("doc_id", "body", "seq", "line", "first", F.lit(size).alias("size"))
        copies = later if copies is None else copies.unionByName(later)
        places, size, keys = places.where("next is not null"), 2 * size, ["rank", "next"]

    order = Window.partitionBy("doc_id", "body").orderBy("seq", F.desc("size"))
    before = lambda column: F.lag(column).over(order)
    copies = copies.withColumn("_seq", before("seq")).where("_seq is null or _seq < seq")
    goes_on = ((before("seq") + 1 == F.col("seq")) & (before("size") == F.col("size")) & (before("first.seq") + 1 == F.col("first.seq"))
               & (before("first.body") == F.col("first.body")) & before("first.doc_id").eqNullSafe(F.col("first.doc_id")))
    stop = F.col("seq") + F.col("size")
    copies = copies.select(
        "doc_id", "body", "seq", "size", "line", stop.alias("stop"), F.when(goes_on, None).otherwise(F.col("seq")).alias("start"))
    copies = copies.select(
        "doc_id", "body", "line", "stop", F.last("start", ignorenulls=True).over(order).alias("start"),
        F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("reached"))
    own = F.when(F.col("reached").isNull() | (F.col("stop") > F.col("reached")), F.col("start"))
    return copies.groupBy("doc_id", "body").agg(
        F.sort_array(F.collect_list("line")).alias("lines"), F.size(F.collect_set(own)).alias("runs"),
        F.max(F.col("stop") - F.col("start")).alias("longest"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, body, lines``: the numbers of the lines that belong to later copies of repeated runs of some length.

    A run is a sequence of lines, blank ones left aside, with at least
    ``min_words`` words (blanks between them plus one for each line). Of equal runs the first by ``doc_id`` and place stays. ``body`` is a hash of the
    text; rows that repeat both are one document.
    """
    first = _lines(docs)
    ids = _ranked(first, ["id1", "id2"], "rank0")
    places = first.join(ids, ["id1", "id2"]).select("doc_id", "body", "seq", "line", "words", "rank0").distinct().checkpoint()
    document = Window.partitionBy("doc_id", "body").orderBy("seq")
    levels = (min_words - 1).bit_length() + 1
    for k in range(1, levels):
        half = 1 << (k - 1)
        pairs = places.withColumn("next", F.max(f"rank{k - 1}").over(document.rangeBetween(half, half)))
        ranks = _ranked(pairs.where("next is not null and rank%d is not null" % (k - 1)), [f"rank{k - 1}", "next"], f"rank{k}")
        places = pairs.join(ranks, [f"rank{k - 1}", "next"], "left").drop("next").checkpoint()

    ranks = [f"rank{k}" for k in range(levels)]
    before = F.coalesce(F.sum("words").over(document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    item = F.struct("seq", "line", "words", "before", *ranks)
    runs = places.withColumn("before", before).withColumn("run", F.collect_list(item).over(document.rangeBetween(0, min_words - 1)))

    def ends_run(x: Column, i: Column) -> Column:
        """Enough words from the first line to this one, and too few without either of the two."""
        total = x["before"] + x["words"] - F.col("before")
        return (x["seq"] - F.col("seq") == i) & (total >= min_words) & (
            (total - x["words"] < min_words) | (total - F.col("words") < min_words))

    runs = runs.withColumn("end", F.explode(F.filter("run", ends_run))).withColumn("size", F.col("end.seq") - F.col("seq") + 1)
    # Two overlapping prefixes of 2^k lines name a run of any size between 2^k and 2^(k+1).
    level = lambda make: F.coalesce(*[F.when((F.col("size") >= 1 << k) & (F.col("size") < 2 << k), make(k)) for k in range(levels)])
    runs = runs.select(
        "doc_id", "body", "seq", "size", F.slice("run", F.lit(1), F.col("size"))["line"].alias("lines"),
        level(lambda k: F.col(f"rank{k}")).alias("head"),
        level(lambda k: F.get(F.col("run"), F.col("size") - (1 << k))[f"rank{k}"]).alias("tail"),
    ).where("head is not null and tail is not null")
    name, place = ["size", "head", "tail"], F.struct("doc_id", "body", "seq")
    origins = runs.groupBy(*name).agg(F.min(place).alias("origin"), F.max(place).alias("last")).where("origin < last")
    later = runs.join(origins, name).where(place > F.col("origin"))
    return (later.select("doc_id", "body", F.explode("lines").alias("line")).distinct()
            .groupBy("doc_id", "body").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def without_repeated_lines(docs: DataFrame, min_words: int = 1, removed: str | None = None) -> DataFrame:
    """``docs`` without the lines of later copies of repeated runs; all rows and columns stay.

    By default runs of any length go, single lines too; ``min_words`` keeps
    those of fewer words. ``removed`` names a column to add with the number of
    lines taken out of each text. Null texts stay null, and a text may become empty. A null
    ``doc_id`` comes before all others; rows that repeat ``doc_id`` and text
    are one document and stay alike.
    """
    return _without(docs, copied_runs(docs) if min_words <= 1 else repeated_runs(docs, min_words), {removed: F.size("_found.lines")} if removed else {})


def without_copied_runs(docs: DataFrame) -> DataFrame:
    """As ``without_repeated_lines``, with the columns ``n_removed``, ``n_runs`` and ``longest_run``: lines and runs taken out, and lines in the longest run."""
    return _without(docs, copied_runs(docs), {
        "n_removed": F.size("_found.lines"), "n_runs": F.col("_found.runs"), "longest_run": F.col("_found.longest")})


def _without(docs: DataFrame, found: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """``docs`` without the ``lines`` that are ``found`` for them, with ``counts`` made of the other columns found."""
    found = found.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_body"), F.col("lines").alias("_lines"), F.struct("*").alias("_found"))
    columns = [docs[c] for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("_row"))
    rows = rows.join(found, F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("_row.text") == F.col("_body")), "left")
    text = F.split("_row.text", "\n")
    # The lines between each two removed ones, and those before the first and after the last.
    starts = F.concat(F.array(F.lit(0)), F.transform("_lines", lambda x: x + 1))
    gaps = F.arrays_zip(starts.alias("start"), F.concat("_lines", F.array(F.size(text))).alias("stop"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice(text, g["start"] + 1, g["stop"] - g["start"])))
    whole = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    result = [whole.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    return rows.select(*result, *[F.when(F.col("_lines").isNull(), 0).otherwise(count).alias(name) for name, count in counts.items()])

"""Dense, gap-free row numbers computed in parallel.

``row_number() over (order by ...)`` without a partition runs in a single
task. ``dense_index`` instead sorts with a range-partitioned shuffle, tags
each row with its position inside its partition, counts rows per partition
(a tiny table), turns the counts into offsets and adds them back. Every step
is distributed; only the per-partition counts (one row per partition) are
combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import materialize

_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: list[Column | str], group: str | None = None,
                name: str = "idx", start: int = 0) -> DataFrame:
    """Add column ``name`` = 0-based position in ``order`` (within ``group`` if given) + ``start``.

    The sort keys must identify rows uniquely for the numbering to be
    deterministic. The tagged rows are written to the shared work folder
    once, so the numbering does not change if a task is retried.
    """
    keys = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = materialize(df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()), "dense-index")
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_local"))
    if group:
        base = numbered.groupBy(group).agg(F.min("_g").alias("_base"))
        numbered = numbered.join(base, group).withColumn("_g", F.col("_g") - F.col("_base")).drop("_base")
    return numbered.withColumn(name, F.col("_g") + F.lit(start)).drop("_mid", "_pid", "_local", "_off", "_g")

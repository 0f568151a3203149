"""Sharding of documents by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, so there is
no table of shards to keep. When a shard is appended, only the rows that the
new one takes move: about one in ``shards + 1``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import materialize

#: The random numbers of the published algorithm (Lamping and Veach, 2014): x -> x * FACTOR + 1 modulo 2^64.
FACTOR = 2862933555777941757
MODULUS = Decimal(1 << 64)
#: Jumps that every key is given at once; those that need more (hardly one in a million at a million shards) go on.
STEPS = 48
#: Bits of ``monotonically_increasing_id`` that count rows within a task.
ROW_BITS = 33


def jump(key: Column, shards: int) -> Column:
    """Struct ``shard, next`` for a column of long keys.

    ``next`` is the shard that the key jumps to once there are enough shards:
    with one shard more, a key moves to ``shards`` if that is its ``next``, and
    stays otherwise. Keys should be hashes. A null key counts as 0.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    whole = F.coalesce(key, F.lit(0)).cast("decimal(20,0)")
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
                     F.when(whole < 0, whole + F.lit(MODULUS)).otherwise(whole).cast("decimal(20,0)").alias("x"))

    def step(state: Column, _: Column) -> Column:
        # Exact in decimals: a product of longs would overflow.
        x = ((state["x"] * F.lit(FACTOR) + 1) % F.lit(MODULUS)).cast("decimal(20,0)")
        draw = F.floor(x / F.lit(1 << 33)).cast("long") + 1
        landing = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw.cast("double"))).cast("long")
        moved = F.struct(state["next"].alias("shard"), landing.alias("next"), x.alias("x"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    # Each jump leads at least one shard further, so as many jumps as shards always suffice.
    found = F.aggregate(F.sequence(F.lit(1), F.lit(min(STEPS, shards))), start, step)
    if shards > STEPS:
        found = F.aggregate(F.array(found), start, lambda _, s: F.when(s["next"] >= shards, s).otherwise(
            F.aggregate(F.sequence(F.lit(STEPS + 1), F.lit(shards)), s, step)))
    return F.aggregate(F.array(found), F.struct(F.lit(0).alias("shard"), F.lit(0).cast("long").alias("next")),
                       lambda _, s: F.struct(s["shard"].cast("int").alias("shard"), s["next"].alias("next")))


def sharded(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``grown_shard``, the shard if there were one more.

    The shard depends on the column ``key`` and on ``shards`` only. Rows with
    equal keys share a shard, and so do all rows with a null key. Columns of
    the same names are replaced; an empty table gives an empty result.
    """
    found = docs.withColumn("_jump", jump(F.xxhash64(key), shards))
    moved = F.when(F.col("_jump.next") == shards, F.lit(shards)).otherwise(F.col("_jump.shard"))
    return found.withColumn("shard", F.col("_jump.shard")).withColumn("grown_shard", moved.cast("int")).drop("_jump")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column ``shard``) and their ``slot``: 0, 1, 2, ... within each shard.

    The rows are stored once, and each task's rows of a shard are numbered on
    their own, after those of the tasks before. So no task gets a whole shard,
    also if one shard has most of the rows.
    """
    stored = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "shards")
    stored = stored.withColumn("_part", F.shiftright("_row", ROW_BITS))
    part, earlier = Window.partitionBy("shard", "_part"), Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    slot = F.row_number().over(part.orderBy("_row")) - 1 + F.col("_before")
    return stored.join(counts, ["shard", "_part"]).withColumn("slot", slot.cast("long")).drop("_row", "_part", "_before")


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` and their ``slot`` to ``folder`` as Parquet: one folder ``shard=N`` for each shard, in files of bounded size."""
    rows = numbered(sharded(docs, shards, key).drop("grown_shard"))
    # A shard is dealt to as many tasks as it has files, so that a large one is not written by a single task.
    file = F.floor(F.col("slot") / rows_per_file)
    (rows.repartition("shard", file).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(folder))

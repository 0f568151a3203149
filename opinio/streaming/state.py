"""Keyed state of the streams, held in Spark's own state store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Groups of keys that share an entry of the state store; a running stream must keep this number.
GROUPS = 4096


def lowest_so_far(stream: DataFrame, key: str, order: str) -> DataFrame:
    """The rows of ``stream`` whose ``order`` (long) is the lowest that its ``key`` (string) has had up to then.

    The store holds one number for each key, no texts. Keys are looked up in
    groups, as a call for each key would take most of the time; a batch reads
    the numbers of the groups that its rows fall into. A row that arrives late
    with a lower number comes out too; :func:`lowest` then leaves it alone.
    """
    def pick(_: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Of each frame only the first row of every key can count.
        firsts = [f.sort_values(order, kind="stable").drop_duplicates(key) for f in frames]
        first = pd.concat(firsts).sort_values(order, kind="stable").drop_duplicates(key) if len(firsts) > 1 else firsts[0]
        known = dict(zip(*state.get)) if state.exists else {}
        new = np.array([known.get(k) is None or n < known[k] for k, n in zip(first[key], first[order])], bool)
        if new.any():
            known.update(zip(first[key][new], first[order][new].astype(int).tolist()))
            state.update((list(known), list(known.values())))
            yield first[new].drop(columns="_group")

    kept = StructType([StructField("keys", ArrayType(StringType())), StructField("lowest", ArrayType(LongType()))])
    return stream.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("_group").applyInPandasWithState(
        pick, stream.schema, kept, "update", GroupStateTimeout.NoTimeout)


def lowest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Of the rows that :func:`lowest_so_far` gave over time, the one that stands for each key, without ``key``."""
    last = rows.groupBy(key).agg(F.min(order).alias(order))
    return rows.join(last, [key, order], "left_semi").drop(key)

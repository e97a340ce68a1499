"""Order-aware de-duplication.

"First" always means lowest value of an explicit order column; null keys
form one group, as they do in a Spark grouping or window partition.

All keep-first operators filter ``row_number() == 1`` directly over the
window. Spark plans that as a partial ``WindowGroupLimit`` before the shuffle,
so each map task forwards at most one row per key: a key holding a third of
all rows costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per value of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_exact(df: DataFrame, order: str = "row_id", provenance: Sequence[str] = ()) -> DataFrame:
    """Drop rows equal to an earlier row in every column but ``order`` and
    ``provenance`` (sheet columns). Each group of equal rows keeps its first."""
    skip = {order, *provenance}
    data_cols = [c for c in df.columns if c not in skip]
    return keep_first(df, data_cols, order)


def dedup_cascade(df: DataFrame, key_sets: Sequence[Sequence[str]], order: str = "row_id") -> DataFrame:
    """Keep-first by each key set in turn, each step over the previous survivors.

    Not transitive matching: a row dropped at one step never removes anything
    at a later step.
    """
    for keys in key_sets:
        df = keep_first(df, keys, order)
    return df


def flag_repeats(df: DataFrame, keys: Sequence[str], order: str = "row_id", flag: str = "is_repeat") -> DataFrame:
    """Mark rows whose key already appeared at a lower ``order`` value.

    The first row per key is found by a partial (map-side combined) aggregate
    and joined back on the key; adaptive execution splits a hot key's
    partition on the large side of that join.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = df.join(firsts, cond, "left")
    return joined.select(*df.columns, (F.col(order) != F.col("_first")).alias(flag))

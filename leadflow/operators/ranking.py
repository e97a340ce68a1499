"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the place of each row in ``order``, counted from 1 without gaps.

    Rows are dealt into ranges of the order. Each range is ranked by itself and
    adds the number of rows in the ranges before it, of which there is one short
    row for each. ``order`` must tell all rows apart for the same ranks on every run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranges.withColumn("_at", place).join(F.broadcast(before), "_range")
    return placed.withColumn(name, F.col("_before") + F.col("_at")).drop("_range", "_at", "_before")

"""Table profiling: types and null counts, value frequencies, domains and
key cardinality. Each is one scan with one aggregate over all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: declared type, row count, non-null and null counts."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    long = wide.unpivot(
        ids=["n_rows"], values=[f"c{i}" for i in range(len(fields))], variableColumnName="pos", valueColumnName="n_non_null"
    )
    names = F.create_map(
        *[x for i, f in enumerate(fields) for x in (F.lit(f"c{i}"), F.struct(F.lit(f.name).alias("n"), F.lit(f.dataType.simpleString()).alias("t")))]
    )
    meta = names[F.col("pos")]
    return long.select(
        F.lit(table_name).alias("table_name"),
        meta["n"].alias("column_name"),
        meta["t"].alias("data_type"),
        F.col("n_rows").cast("long"),
        F.col("n_non_null").cast("long"),
        (F.col("n_rows") - F.col("n_non_null")).cast("long").alias("n_null"),
    )


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) per row and column, nulls kept, values as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="value"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked most frequent first
    (ties by value in binary order), ranks 1..k without gaps.

    The counts are sorted in ranges, and each range adds the number of rows
    before it, so a free-text column is never ranked in one task."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = _long_form(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked_by = [F.col("n").desc(), F.col("value").asc()]
    ranges = counts.repartitionByRange("column_name", *ranked_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("column_name", "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "column_name", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("column_name", "_range").orderBy(*ranked_by))
    return ranges.withColumn("_at", within).join(F.broadcast(before), ["column_name", "_range"]).select(
        "column_name", "value", "n", (F.col("_before") + F.col("_at")).cast("int").alias("rank")
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's domain, with one null row when the column has nulls."""
    return _long_form(df, cols).distinct()


def key_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per candidate key column, null counted as one value."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append((F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"d{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("long").alias("n_distinct")) for i, c in enumerate(cols)])).alias("k"),
        "n_rows",
    ).select("k.column_name", "k.n_distinct", F.col("n_rows").cast("long"))


def approx_key_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative
    standard deviation ``rsd``) and an exact has-null flag, in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"e{i}"))
        aggs.append(F.max(F.col(c).isNull()).alias(f"h{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"e{i}").cast("long").alias("n_distinct_est"),
                        F.coalesce(F.col(f"h{i}"), F.lit(False)).alias("has_null"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("k")
    ).select("k.*")

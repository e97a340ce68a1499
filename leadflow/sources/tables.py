"""Read the funnel tables and land raw input as typed tables.

Landing keeps every row and its order key, casts to the declared schema with
``try_cast`` (a failing value becomes null instead of failing the job or
dropping the row) and reports how many values failed, per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One funnel table from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base, name))


def typed(raw: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``raw`` to ``schema`` column by column; missing columns are null."""
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(src.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def validation_report(raw: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Row count and, per declared column, values that did not fit its type.

    One pass over the input: a value failed when it is non-null in the raw
    input but null after ``try_cast``.
    """
    present = set(raw.columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            failed = c.isNotNull() & c.try_cast(field.dataType).isNull()
            aggs.append(F.count_if(failed).alias(field.name))
        else:
            aggs.append(F.lit(0).cast("long").alias(field.name))
    wide = raw.agg(*aggs)
    names = [f.name for f in schema.fields]
    return wide.unpivot(
        ids=["n_rows"], values=names, variableColumnName="column_name", valueColumnName="n_failed"
    ).select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_failed")


def land(raw: DataFrame, table: str, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land raw rows as the typed ``table`` and return (table, validation report).

    With ``out_path`` the typed rows are written as parquet there and the
    returned DataFrame reads them back, so later steps start from the landed
    files instead of re-running the cast.
    """
    schema = SCHEMAS[table]
    landed = typed(raw, schema)
    report = validation_report(raw, schema, table)
    if out_path is not None:
        landed.write.mode("overwrite").parquet(out_path)
        landed = raw.sparkSession.read.schema(schema).parquet(out_path)
    return landed, report

"""CSV stage export that keeps text exactly.

Fields are quoted where needed (quotes, commas, line breaks), leading and
trailing spaces are not trimmed, and a null is written as an empty unquoted
field while an empty string is written as "". Reading back maps the quoted
empty field to a private-use marker first and then to the empty string, so
null and empty stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from leadflow.plans.registrations import clean_registrations, load
from leadflow.session import fresh_dir

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Stand-in for a quoted empty field while reading (a private-use character).
EMPTY_MARK = "\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**WRITE_OPTIONS, multiLine="true", emptyValue=EMPTY_MARK).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


def stage_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Write cleaned registrations as CSV and return the rows read back."""
    stage = clean_registrations(load(spark, base))
    path = fresh_dir(spark, "csv/clean_registrations")
    write_csv(stage, path)
    return read_csv(spark, path, stage.schema)

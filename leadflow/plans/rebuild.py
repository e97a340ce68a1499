"""Rebuild the funnel's stored tables step by step.

Each de-duplication step is written once, below a folder of its own, and the
next one reads it. So no step runs twice, every count is that of a stored
table, and all can be looked at afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import dedup
from leadflow.plans import customers as C
from leadflow.plans import domain as D
from leadflow.plans import registrations as R
from leadflow.session import fresh_dir

Stages = list[tuple[str, DataFrame]]


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_registrations(raw: DataFrame, root: str) -> tuple[DataFrame, Stages]:
    """Write the cleaned registrations; return them and the stages before."""
    kept = R.exclude_cancelled(raw)
    exact = stored(dedup.dedup_exact(kept, "row_id", D.SHEET_COLUMNS), f"{root}/registrations_exact")
    email = stored(dedup.keep_first(exact, ["email"]), f"{root}/registrations_email")
    phone = stored(dedup.keep_first(email, ["phone"]), f"{root}/registrations_phone")
    cleaned = stored(R.finish(R.assign_channel(phone)).select(*R.CLEAN_COLUMNS), f"{root}/clean_registrations")
    return cleaned, [("raw", raw), ("excluded", kept), ("exact", exact), ("email", email), ("phone", phone)]


def store_enrollments(raw: DataFrame, root: str) -> tuple[DataFrame, Stages]:
    """Write the cleaned enrollments; return them and the stages before."""
    exact = stored(dedup.dedup_exact(raw, "row_id"), f"{root}/enrollments_exact")
    email = stored(dedup.keep_first(exact, ["email"]), f"{root}/enrollments_email")
    phone = dedup.keep_first(email.withColumnRenamed("contact_phone", "phone"), ["phone"])
    cleaned = stored(phone.select(*C.ENROLLMENT_COLUMNS), f"{root}/clean_enrollments")
    return cleaned, [("raw", raw), ("exact", exact), ("email", email), ("phone", cleaned)]


def store_customers(registrations: DataFrame, enrollments: DataFrame, root: str) -> DataFrame:
    return stored(C.labelled_customers(registrations, enrollments), f"{root}/customers")


def stage_counts(table: str, stages: Stages) -> DataFrame:
    """Rows of each stage, and how many the stage before had more."""
    counts = [df.count() for _, df in stages]
    before = [counts[0], *counts]
    rows = [(table, name, i + 1, n, before[i] - n) for i, ((name, _), n) in enumerate(zip(stages, counts))]
    return stages[0][1].sparkSession.createDataFrame(rows, "table_name string, stage string, step int, n_rows long, n_removed long")


def rebuild(registrations: DataFrame, enrollments: DataFrame, root: str) -> DataFrame:
    """Write all three tables below ``root`` and return the counts."""
    regs, reg_stages = store_registrations(registrations, root)
    enrs, enr_stages = store_enrollments(enrollments, root)
    joined = store_customers(regs, enrs, root)
    tables = [("registrations", reg_stages), ("enrollments", enr_stages), ("customers", [("joined", joined)])]
    return reduce(DataFrame.unionAll, [stage_counts(*t) for t in tables])


def clean_registrations(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned registrations, as stored."""
    return store_registrations(R.load(spark, base), fresh_dir(spark, "funnel"))[0]


def clean_enrollments(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned enrollments, as stored."""
    return store_enrollments(C.load_enrollments(spark, base), fresh_dir(spark, "funnel"))[0]


def build_customer_table(spark: SparkSession, base: str) -> DataFrame:
    """The customer table, as stored."""
    root = fresh_dir(spark, "funnel")
    regs, enrs = store_registrations(R.load(spark, base), root)[0], store_enrollments(C.load_enrollments(spark, base), root)[0]
    return store_customers(regs, enrs, root)


def rebuild_funnel_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all stored tables and report how many rows each stage keeps."""
    return rebuild(R.load(spark, base), C.load_enrollments(spark, base), fresh_dir(spark, "funnel"))

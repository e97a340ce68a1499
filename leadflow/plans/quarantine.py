"""Set raw rows aside that later steps would miscount or fail to match.

Nothing is repaired or removed: the raw tables stay as they are. Every table's
faulty rows are written in full with the rules that they break, next to a
report of how many rows each rule looked at and how many it listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import normalized_phone
from leadflow.operators import clean
from leadflow.plans import domain as D
from leadflow.session import fresh_dir
from leadflow.sources.tables import read_table

#: The column that names a row of each table.
KEYS = {"registrations": "row_id", "enrollments": "row_id", "profiles": "phone", "page_hits": "event_id"}


def no_mobile(phone: str) -> Column:
    """Whether ``phone`` is given but is no mobile number, however it is written."""
    return F.col(phone).isNotNull() & ~F.coalesce(normalized_phone(phone).rlike("^09[0-9]{8}$"), F.lit(False))


def no_flag(flag: str) -> Column:
    return ~F.col(flag).isin(D.YES, D.NO)


def rules(table: str) -> dict[str, Column]:
    """For each column that can be at fault, when it is. Null breaks no rule."""
    return {
        "registrations": {
            "phone": no_mobile("phone"),
            "session_raw": ~F.col("session_raw").isin(*D.SENTINEL_SESSIONS) & F.greatest(*(F.col(c).isNull() for c in ("session_date", "weekday", "venue"))),
            "registered_on": F.col("registered_on") > F.lit(f"{D.SEASON}-12-31").cast("date"),
            "attended": no_flag("attended"),
        },
        "enrollments": {"contact_phone": no_mobile("contact_phone"), "refunded": no_flag("refunded")},
        "profiles": {"age": ~F.col("age").between(1, 120)},
        "page_hits": {"received_at": F.col("received_at") < F.col("ts"), "user_id": ~F.col("user_id").between(0, 99_999_999)},
    }[table]


def checked(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with ``rules``, the names of the rules that each one breaks."""
    seen = clean.split_session(rows, "session_raw") if table == "registrations" else rows
    broken = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in rules(table).items())))
    return seen.withColumn("rules", broken).select(*rows.columns, "rules")


def set_aside(rows: DataFrame, table: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the faulty rows of ``table`` and the report on its rules below
    ``root``; return both. Rows that were delivered again count once."""
    key = KEYS[table]
    marked = checked(rows, table)
    faulty = marked.where(F.size("rules") > 0).dropDuplicates([key])
    faulty.write.parquet(f"{root}/{table}")
    stored = rows.sparkSession.read.schema(faulty.schema).parquet(f"{root}/{table}")
    n_checked = rows.select(key).distinct().agg(F.count(F.lit(1)).alias("n_checked"))
    listed = stored.agg(*(F.count_if(F.array_contains("rules", name)).alias(name) for name in rules(table)))
    wide = n_checked.join(F.broadcast(listed))  # one row each
    report = wide.unpivot("n_checked", list(rules(table)), "rule", "n_listed").select(F.lit(table).alias("table_name"), "rule", "n_checked", "n_listed")
    report.write.mode("append").parquet(f"{root}/report")
    return stored, report


def quarantine_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row of the four tables that breaks a rule, once for each rule."""
    root = fresh_dir(spark, "quarantine")
    listed = []
    for table, key in KEYS.items():
        stored, _ = set_aside(read_table(spark, base, table), table, root)
        listed.append(stored.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.explode("rules").alias("rule")))
    return reduce(DataFrame.unionByName, listed)

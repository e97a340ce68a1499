"""Profiles of raw tables, values that don't fit their type, and model inputs."""

import datetime as dt

from pyspark.sql import functions as F

from leadflow.operators.profile import table_profile
from leadflow.plans import features, insights
from leadflow.plans import domain as D
from leadflow.sources.tables import land


def test_profile_counts_values(spark):
    table = spark.createDataFrame([(1, None, 0.5), (2, None, None), (3, "", None)], "a long, b string, c double")
    got = {tuple(r) for r in table_profile(table, "t").collect()}
    assert got == {("t", "a", "bigint", 3, 3, 0), ("t", "b", "string", 3, 1, 2), ("t", "c", "double", 3, 1, 2)}


def test_values_that_do_not_fit_are_reported(spark):
    # Made-up rows with deliberately wrong numbers and days.
    raw = spark.createDataFrame(
        [("1", "S1", "2018-04-31", "是"), ("x", "S2", "2018-04-30", None), ("3", None, None, "否")],
        "row_id string, student_id string, enrolled_on string, refunded string",
    )
    landed, report = land(raw, "enrollments")
    assert {r.column_name: r.n_failed for r in report.collect() if r.n_failed} == {"row_id": 1, "enrolled_on": 1}
    assert {(r.n_rows, r.table_name) for r in report.collect()} == {(3, "enrollments")}
    assert {(r.row_id, r.student_id, r.enrolled_on, r.name) for r in landed.collect()} == {
        (1, "S1", None, None), (None, "S2", dt.date(2018, 4, 30), None), (3, None, None, None)
    }


def test_propensity_rows_are_customers_with_a_profile(spark):
    # The phone numbers are made up.
    buyers = spark.createDataFrame([("0900000001", D.BOUGHT), ("0900000002", D.NOT_BOUGHT), ("0900000003", D.BOUGHT)], "phone string, bought string")
    profiles = spark.createDataFrame([("0900000001", "F", None, True), ("0900000002", None, 40, None), ("0900000009", "M", 30, False)], "phone string, gender string, age long, technical boolean")
    numbers = [c for c in insights.PROFILE_NUMERIC if c != "age_value"]
    browse = spark.createDataFrame([(1, "0900000001", *map(float, range(1, 7)))], "user_id long, phone string, " + ", ".join(f"{c} double" for c in numbers))
    rows = insights.propensity_rows(buyers, profiles, browse).select("phone", "label", "age_value", F.array(*numbers).alias("n")).collect()
    assert {(r.phone, r.label, r.age_value, tuple(r.n)) for r in rows} == {
        ("0900000001", 1.0, -1.0, (1.0, 2.0, 3.0, 4.0, 5.0, 6.0)), ("0900000002", 0.0, 40.0, (0.0,) * 6)
    }

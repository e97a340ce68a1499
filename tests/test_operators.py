"""Hand-built cases for the cleaning, de-duplication, rate and crosstab
operators, including nulls, repeated rows and repeated keys."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.functions.columns import erfc, half_up_pct, normalized_phone
from leadflow.operators import clean, dedup, profile


def test_half_up_pct(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (1005, 100000)], "n long, d long")
    got = [r.p for r in df.select(half_up_pct("n", "d").alias("p")).collect()]
    assert got == [12.5, 33.33, 66.67, None, 1.01]


def test_erfc_matches_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.7, 2.5, 4.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.e for r in df.select(erfc("x").alias("e")).collect()]
    for x, e in zip(xs, got):
        assert abs(e - math.erfc(x)) < 2e-7


def test_dedup_cascade_is_not_transitive(spark):
    df = spark.createDataFrame(
        [(0, "a", "1"), (1, "a", "2"), (2, "b", "2"), (3, "c", "1")], "row_id long, email string, phone string"
    )
    got = sorted(r.row_id for r in dedup.dedup_cascade(df, [["email"], ["phone"]]).collect())
    assert got == [0, 2]


def test_keep_first_nulls_form_one_group(spark):
    df = spark.createDataFrame(
        [(5, None), (2, None), (3, "A@x"), (4, "a@x"), (1, "a@x ")], "row_id long, email string"
    )
    got = sorted(r.row_id for r in dedup.keep_first(df, ["email"]).collect())
    assert got == [1, 2, 3, 4]


def test_keep_first_survives_repartition(spark):
    rows = [(i, f"e{random.Random(i).randint(0, 20)}") for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, email string")
    a = sorted(r.row_id for r in dedup.keep_first(df, ["email"]).collect())
    b = sorted(r.row_id for r in dedup.keep_first(df.repartition(7), ["email"]).collect())
    assert a == b
    assert sorted(r.row_id for r in dedup.keep_first(dedup.keep_first(df, ["email"]), ["email"]).collect()) == a


def test_flag_repeats_hot_key(spark):
    # one email holds most rows
    rows = [(i, "hot" if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, email string")
    got = {r.row_id: r.is_repeat for r in dedup.flag_repeats(df, ["email"]).collect()}
    assert not got[0] and not got[1]
    assert sum(not v for v in got.values()) == 2


def test_dedup_exact_ignores_provenance(spark):
    df = spark.createDataFrame(
        [(0, 1, "s1", "x", None), (1, 2, "s2", "x", None), (2, 2, "s2", "x ", None), (3, 3, "s3", "x", "y")],
        "row_id long, sheet_idx long, sheet_name string, a string, b string",
    )
    got = sorted(r.row_id for r in dedup.dedup_exact(df, "row_id", ["sheet_idx", "sheet_name"]).collect())
    assert got == [0, 2, 3]


@pytest.mark.parametrize("bits", [1, 2, 3, 20])
def test_bucketed_forward_fill_equals_single_window(spark, bits):
    rng = random.Random(bits)
    rows = [(i * 3 + rng.randint(0, 2), rng.choice([None, None, "a", "b", "c"]), rng.choice([None, 1, 2])) for i in range(300)]
    rows = list({r[0]: r for r in rows}.values())
    rows.insert(0, (-5, None, None))
    df = spark.createDataFrame(rows, "row_id long, s string, n int")
    got = {r.row_id: (r.s, r.n) for r in clean.forward_fill(df, ["s", "n"], "row_id", bucket_bits=bits).collect()}
    w = Window.orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    want_df = df.select("row_id", F.last("s", True).over(w).alias("s"), F.last("n", True).over(w).alias("n"))
    want = {r.row_id: (r.s, r.n) for r in want_df.collect()}
    assert got == want
    assert got[-5] == (None, None)


def test_split_session(spark):
    rows = [
        (1, "台北加開場｜ 4/1 （日）光點共享空間"),
        (2, "新竹場"),
        (3, None),
        (4, "台中場| 3/24 (六)青松文教中心"),
        (5, "台北場｜ 4/11 （三）"),
        (6, "高｜ 5/2 "),
    ]
    df = spark.createDataFrame(rows, "row_id long, s string")
    got = {r.row_id: (r.city, r.session_date, r.weekday, r.venue) for r in clean.split_session(df, "s").collect()}
    assert got[1] == ("台北", " 4/1 ", "日", "光點共享空間")
    assert got[2] == ("新竹", None, None, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == ("台中", None, None, None)
    assert got[5] == ("台北", " 4/11 ", "三", "")
    assert got[6] == (None, " 5/2 ", None, None)


def test_sentinel_to_null(spark):
    df = spark.createDataFrame(
        [(1, "名單型", "名單型"), (2, "活動通", "Accupass 活動通"), (3, "台北場", "名單型")],
        "row_id long, session_raw string, channel string",
    )
    got = {r.row_id: (r.session_raw, r.channel) for r in clean.sentinel_to_null(df, "session_raw", ["名單型", "活動通"]).collect()}
    assert got == {1: (None, None), 2: (None, "Accupass 活動通"), 3: ("台北場", "名單型")}


def test_canonicalize_is_idempotent(spark):
    df = spark.createDataFrame([("a~",), ("a～",), (None,), ("xa~",)], "v string")
    m = {"v": {"a~": "a～"}}
    once = [r.v for r in clean.canonicalize(df, m).collect()]
    twice = [r.v for r in clean.canonicalize(clean.canonicalize(df, m), m).collect()]
    assert once == twice == ["a～", "a～", None, "xa~"]


def test_key_cardinality_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    r = profile.key_cardinality(df, ["name"]).first()
    assert (r.n_distinct, r.n_rows) == (2, 3)


def test_value_counts_rank_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {(r.value, r.n, r.rank) for r in profile.value_counts(df, ["v"]).collect()}
    assert got == {("c", 2, 1), ("a", 1, 2), ("b", 1, 3)}


def test_normalized_phone(spark):
    # made-up phone numbers for the test
    rows = [("0912-345-678",), ("912345678",), ("+886912345678",), ("",), (None,), ("0912 345 678",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.n for r in df.select(normalized_phone("p").alias("n")).collect()]
    assert got == ["0912345678", "0912345678", "0912345678", None, None, "0912345678"]

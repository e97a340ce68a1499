"""Questions about single leads, against plain loops over few rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow.operators.ranking import ranked
from leadflow.plans import domain as D
from leadflow.plans import leads, web
from leadflow.operators.identity import lead_identity_clusters

from test_hits import GAP, SCHEMA, T0

UTC = dt.timezone.utc


def made_up_visits(seed):
    rng, rows = random.Random(seed), []
    for event in range(700):
        kind = rng.choice(["product", "product", "checkout", "home", None])
        path = rng.choice(["/course/a", "/COURSE/A/", "/course/a?x=/B", "/course/b"]) if kind == "product" else "/"
        # Few seconds, so that hits share a time and the event decides.
        ts = T0 + dt.timedelta(seconds=rng.randrange(40) * 600 + rng.choice([0, 0, 1]))
        rows.append((event, rng.choice([7, 7, 7, 1, 2, 3, None]), ts, ts, path, kind))
    return rows + rng.sample(rows, 50)


@pytest.mark.parametrize("seed", [1, 2])
def test_page_report_equals_a_loop_over_visits(spark, seed):
    rows = made_up_visits(seed)
    by_user = defaultdict(list)
    for row in sorted(set(r for r in rows if r[1] is not None), key=lambda r: (r[2], r[0])):
        by_user[row[1]].append(row)
    want = defaultdict(lambda: [0, 0])
    for hits in by_user.values():
        visits = [[hits[0]]]
        for before, hit in zip(hits, hits[1:]):
            visits.append([hit]) if (hit[2] - before[2]).total_seconds() > GAP else visits[-1].append(hit)
        for visit in visits:
            pages = [h[4].split("?")[0].lower().rstrip("/") if h[5] == "product" else None for h in visit]
            for page in set(pages) - {None}:
                want[page][0] += 1
                want[page][1] += any(h[5] == "checkout" for h in visit[pages.index(page) :])
    got = web.page_visits(spark.createDataFrame(rows, SCHEMA)).groupBy("page").agg(F.count(F.lit(1)).alias("n"), F.count_if("to_checkout").alias("to")).collect()
    assert {r.page: [r.n, r.to] for r in got} == dict(want)


def test_later_and_repeated_hits_leave_footprints_alone(spark):
    # The phone numbers are made up.
    regs = spark.createDataFrame(
        [("0900000001", "是", " 4/11 "), ("900000002", "否", "4/11"), ("0900-000-003", None, "4/11"), ("0900000004", "是", "4/11"),
         ("0900000005", "是", "4/31"), ("12", "是", "4/11"), (None, "是", "4/11")],
        "phone string, attended string, session_date string",
    )
    enrs = spark.createDataFrame([("900000002", "否"), ("0900000004", None)], "phone string, refunded string")
    day = lambda d, hour=0: dt.datetime(2018, 4, d, hour, tzinfo=UTC)
    hits = [(1, day(10, 23), "checkout"), (2, day(10), "product"), (2, day(11), "checkout"), (3, day(9), None), (3, day(12), "product"), (4, day(11), "checkout"), (None, day(1), "product")]
    table = spark.createDataFrame(hits + hits[:3], "user_id long, ts timestamp, page_type string")
    got = {r.phone: (r.footprint, r.refunded) for r in leads.footprints(regs, enrs, table).collect()}
    assert got == {"0900000001": ("checkout", None), "900000002": ("product", "否"), "0900-000-003": ("other", None), "0900000004": ("none", None)}


def test_first_session_and_its_channel(spark):
    rows = [
        (1, "a", "x", "台北場｜ 6/9 （六）v"), (2, "a", "y", "台北場｜ 4/9 （六）v"), (3, "a", "z", "台北場｜ 4/9 （六）w"), (4, "b", "x", None),
        (5, "c", "x", "高雄場｜ 5/5 （六）v"), (6, "c", None, "名單型"), (7, None, "x", "台北場｜ 4/9 （六）v"), (8, "d", "x", "台北場"), (9, "e", "x", None),
    ]
    got = leads.first_sessions(spark.createDataFrame(rows, "row_id long, phone string, channel string, session_raw string")).collect()
    day = dt.date(2018, 4, 9)
    # A blank session means the one above; the last label has no day.
    assert {tuple(r) for r in got} == {("a", "y", day), ("b", "x", day), ("c", D.CHANNEL_LEAD_LIST, day)}


def test_ranks_have_no_gaps_over_many_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9), i) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranked(spark.createDataFrame(rows, "x long, y long"), [F.col("x").desc(), F.col("y")]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.x, r.y) for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows, key=lambda r: (-r[0], r[1]))

"""Page steps, late hits, faulty rows, audiences and forecasts against plain
loops over few rows, all made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow.plans import domain as D
from leadflow.plans import models, planning, quarantine, rebuild, web
from leadflow.session import fresh_dir
from leadflow.streaming.hits import Lateness

from test_hits import GAP, SCHEMA, T0
from test_leads import made_up_visits


@pytest.mark.parametrize("seed", [3, 4])
def test_page_steps_equal_a_loop_over_visits(spark, seed):
    rows, by_user, want = made_up_visits(seed), defaultdict(list), Counter()
    for row in sorted(set(r for r in rows if r[1] is not None), key=lambda r: (r[2], r[0])):
        by_user[row[1]].append(row)
    for user, hits in by_user.items():
        before = None
        for hit in hits:
            page = hit[4].split("?")[0].lower().rstrip("/") or "/"
            if before and (hit[2] - before[0]).total_seconds() <= GAP:
                want[user, before[1], page] += 1
            else:
                want[user, "(start)", page] += 1
                if before:
                    want[user, before[1], "(end)"] += 1
            before = hit[2], page
        want[user, before[1], "(end)"] += 1
    steps = web.visit_steps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((s.user_id, s.from_page, s.to_page) for s in steps) == want


def test_late_hits_count_once_in_any_batches(spark):
    day = dt.timedelta(days=1)
    late = [0, 0, 1, 3, 3, -1]
    rows = [(i, 7, T0, T0 + n * day, "/", "home") for i, n in enumerate(late)] + [(99, None, T0, T0 + 9 * day, "/", "home")]
    sink = Lateness(spark, fresh_dir(spark, "late"))
    assert sink.table().count() == 0
    for batch_id, batch in enumerate([rows[:3], rows[2:], [], rows]):
        sink.merge(spark.createDataFrame(batch, SCHEMA), batch_id)
    sink.merge(spark.createDataFrame(rows[2:], SCHEMA), 1)  # runs again after a stop
    assert sorted(map(tuple, sink.table().collect())) == [(0, 3, 3, 50.0), (1, 1, 2, 33.33), (3, 2, 0, 0.0)]


def test_faulty_rows_are_stored_whole_with_a_report(spark):
    rows = spark.createDataFrame(
        [(1, "+886 912-345-678", "否"), (2, "912345678", None), (3, "02-1234567", "no"), (4, "none", "是"), (5, None, "是")],
        "row_id long, contact_phone string, refunded string",
    )
    stored, report = quarantine.set_aside(rows, "enrollments", fresh_dir(spark, "faulty"))
    assert sorted(map(tuple, stored.collect())) == [(3, "02-1234567", "no", ["contact_phone", "refunded"]), (4, "none", "是", ["contact_phone"])]
    assert sorted(map(tuple, report.collect())) == [("enrollments", "contact_phone", 5, 2), ("enrollments", "refunded", 5, 1)]
    _, report = quarantine.set_aside(rows.limit(0), "enrollments", fresh_dir(spark, "faulty"))
    assert {(r.n_checked, r.n_listed) for r in report.collect()} == {(0, 0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_audiences_equal_a_loop_over_all_groups(spark, seed):
    rng = random.Random(seed)
    people = [(rng.choice("xy"), rng.choice(["p", "q", "Unknown", None]), rng.choice("mno"), rng.random()) for _ in range(400)]
    people = [(a, b, c, r < 0.2 + 0.2 * (a == "x") + 0.3 * (b == "p" and c == "m")) for a, b, c, r in people]
    groups = defaultdict(lambda: [0, 0])
    for *values, bought in people:
        known = [(k, v) for k, v in zip("abc", values) if v not in (None, "Unknown")]
        for some in itertools.chain.from_iterable(itertools.combinations(known, n) for n in range(4)):
            groups[some][0] += 1
            groups[some][1] += bought
    rate = lambda g: groups[g][1] / groups[g][0]
    want = {
        " & ".join(f"{k}={v}" for k, v in g): tuple(groups[g])
        for g in groups
        if g and groups[g][0] >= 20 and all(rate(g) > rate(w) for n in range(len(g)) for w in itertools.combinations(g, n))
    }
    got = planning.audiences(spark.createDataFrame(people, "a string, b string, c string, has_bought boolean"), ["a", "b", "c"]).collect()
    assert {r.audience: (r.n, r.n_bought) for r in got} == want and want


def test_forecast_learns_from_earlier_seminars_only(spark):
    def registrants(came_later):
        rows = [(D.YES if i % 10 < (8 if day == "三" else 2) else D.NO, "A", "low", "web", "台北", "hall", day, "4/11") for i in range(200) for day in "三六"]
        rows += [(came_later, "A", "low", "web", "台北", "new", day, date) for day, date in (("三", " 6/6 "), ("六", "6/9")) for _ in range(10)]
        rows += [(D.YES, "A", "low", "web", "台北", "hall", "三", "6/31"), (D.YES, None, None, None, None, None, None, None)]
        return spark.createDataFrame(rows, "attended string, variation string, salary_band string, channel string, city string, venue string, weekday string, session_date string")

    one, other = ({str(r.seminar_day): r for r in planning.expected_attendance(registrants(flag)).collect()} for flag in (D.YES, None))
    assert {day: (r.n_registrants, r.n_attended) for day, r in one.items()} == {"2018-06-06": (10, 10), "2018-06-09": (10, 10)}
    assert {day: r.expected_attendees for day, r in one.items()} == {day: r.expected_attendees for day, r in other.items()}
    assert one["2018-06-06"].expected_attendees == pytest.approx(8, abs=0.5)
    assert one["2018-06-09"].expected_attendees == pytest.approx(2, abs=0.5)
    unknown = planning.expected_attendance(registrants(D.YES), dt.date(2018, 1, 1)).where(F.col("seminar_day") == "2018-06-06").first()
    assert unknown.expected_attendees == 5


def test_both_training_sets_count_their_customers(spark, small_dir):
    got = {r.training_set: r for r in models.registrants_only_accuracy(spark, small_dir).collect()}
    n = {name: table(spark, small_dir).count() for name, table in (("all customers", rebuild.build_customer_table), ("registrants", rebuild.clean_registrations))}
    assert {name: r.n_train + r.n_test for name, r in got.items()} == n
    assert all(r.n_correct <= r.n_test and r.majority_pct >= 50 for r in got.values())

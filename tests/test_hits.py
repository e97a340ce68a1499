"""Sessions and next-hit durations against a brute-force pass in Python,
with hits exactly one gap apart, across bucket edges, redelivered copies and
one visitor holding most hits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from leadflow.operators import hits as H
from leadflow.plans import web

GAP = 1800
T0 = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "event_id long, user_id long, ts timestamp, received_at timestamp, page_path string, page_type string"


def make_hits(seed=7, n=600):
    rng = random.Random(seed)
    rows, eid = [], 0
    for _ in range(n):
        user = 7 if rng.random() < 0.5 else rng.randint(1, 5)
        offset = rng.choice([0, GAP, GAP * 2, GAP + 0.000001, rng.uniform(0, 3 * 86400)])
        ts = T0 + dt.timedelta(seconds=offset + rng.choice([0, rng.uniform(0, 4000)]))
        ptype = rng.choice(["product", "home", None, "article"])
        rows.append((eid, user, ts, ts + dt.timedelta(seconds=1), "/p", ptype))
        if rng.random() < 0.05:
            rows.append(rows[-1])
        eid += 1
    # hits exactly one gap apart, and one microsecond more than a gap
    rows.append((eid, 9, T0, T0, "/", "product"))
    rows.append((eid + 1, 9, T0 + dt.timedelta(seconds=GAP), T0, "/", "home"))
    rows.append((eid + 2, 9, T0 + dt.timedelta(seconds=2 * GAP, microseconds=1), T0, "/", "product"))
    rows.append((eid + 3, None, T0, T0, "/", "product"))
    return rows


def brute(rows):
    seen, by_user = set(), {}
    for r in rows:
        if r[0] in seen or r[1] is None:
            continue
        seen.add(r[0])
        by_user.setdefault(r[1], []).append(r)
    sessions, durations = [], {}
    for u, hs in by_user.items():
        hs.sort(key=lambda r: (r[2], r[0]))
        start = None
        for i, h in enumerate(hs):
            if i == 0 or (h[2] - hs[i - 1][2]).total_seconds() > GAP:
                if start is not None:
                    sessions.append(start)
                start = [u, h[2], h[2], 0, 0]
            start[2] = h[2]
            start[3] += 1
            start[4] += h[5] == "product"
            if h[5] == "product":
                nxt = hs[i + 1][2] if i + 1 < len(hs) else None
                d = (nxt - h[2]).total_seconds() if nxt is not None else None
                durations[h[0]] = round(d, 6) if d is not None and d <= GAP else None
        sessions.append(start)
    return {tuple(s) for s in sessions}, durations


def test_sessions_and_durations_match_brute_force(spark):
    rows = make_hits()
    df = spark.createDataFrame(rows, SCHEMA)
    want_sessions, want_durations = brute(rows)
    got = {
        (r.user_id, r.session_start.astimezone(dt.timezone.utc), r.session_end.astimezone(dt.timezone.utc), r.n_hits, r.n_product_hits)
        for r in web.browse_session_table(df).collect()
    }
    assert got == want_sessions
    got_d = {r.event_id: (None if r.duration_seconds is None else round(r.duration_seconds, 6)) for r in web.product_durations(df).collect()}
    assert got_d == want_durations


def test_one_gap_apart_shares_a_session(spark):
    rows = make_hits(n=0)
    df = spark.createDataFrame(rows, SCHEMA)
    s = sorted((r.n_hits, r.duration_seconds) for r in web.browse_session_table(df).where("user_id = 9").collect())
    assert s == [(1, 0.0), (2, float(GAP))]


def test_daily_reach_ignores_redeliveries(spark):
    rows = make_hits()
    df = spark.createDataFrame(rows, SCHEMA)
    once = {tuple(r) for r in H.daily_reach(df.dropDuplicates(["event_id"]), F.col("page_type") == "product").collect()}
    twice = {tuple(r) for r in H.daily_reach(df.unionByName(df), F.col("page_type") == "product").collect()}
    assert once == twice


def test_top_visitors_exact_threshold(spark):
    rows = make_hits()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.user_id: r.hits_est for r in web.top_visitors(df, share=0.2).collect()}
    uniq = {r[0]: r for r in rows if r[1] is not None}
    counts = {}
    for r in uniq.values():
        counts[r[1]] = counts.get(r[1], 0) + 1
    total = sum(counts.values())
    assert got == {u: c for u, c in counts.items() if c >= 0.2 * total}

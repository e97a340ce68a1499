"""CSV export round trip, exactly-once sheet loading, idempotent hit merge,
a restarted hit stream, and identity clusters against union-find."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from leadflow.operators import identity
from leadflow.operators.identity import connected_components, lead_identity_clusters, record_keys
from leadflow.sources.exports import read_csv, write_csv
from leadflow.sources.tables import read_table
from leadflow.plans.rebuild import rebuild
from leadflow.plans.web import browse_sessions, product_page_reach
from leadflow.streaming import hits as S

from helpers import bag


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text(spark):
    # made-up values with quotes, commas, line breaks, padding and empty strings
    rows = [
        (1, "0912345678", " 4/11 ", 'say "hi", ok', "line1\nline2", ""),
        (2, None, "  ", "全形，逗號", None, "x"),
        (3, "007", "", "a\r\nb", "trailing ", None),
    ]
    df = spark.createDataFrame(rows, "row_id long, phone string, d string, q string, m string, e string")
    path = os.path.join(fresh(), "out")
    write_csv(df, path)
    assert bag(read_csv(spark, path, df.schema).collect()) == bag(rows)


def test_streams_of_an_empty_table_are_empty(spark, small_dir):
    src = fresh()
    spark.read.parquet(f"{small_dir}/page_hits.parquet").limit(0).write.parquet(f"{src}/page_hits.parquet")
    for stream in (S.streaming_hit_dedup, S.streaming_daily_reach, S.streaming_browse_sessions):
        full = stream(spark, small_dir)
        got = stream(spark, src)
        assert got.count() == 0 and got.dtypes == full.dtypes


def test_hit_streams_lose_nothing_in_any_file_order(spark, odd_dir):
    """Files out of order, one for each micro-batch, and a stop halfway."""
    src, hits = fresh(), spark.read.parquet(f"{odd_dir}/page_hits.parquet").orderBy("received_at", "event_id")
    parts = hits.repartitionByRange(8, "received_at").withColumn("part", F.spark_partition_id()).persist()
    jobs = {
        "dedup": (S.streaming_hit_dedup, lambda folder: spark.read.parquet(f"{folder}/page_hits.parquet").dropDuplicates(["event_id"])),
        "reach": (S.streaming_daily_reach, lambda folder: product_page_reach(spark, folder)),
        "sessions": (S.streaming_browse_sessions, lambda folder: browse_sessions(spark, folder)),
    }
    roots = {name: fresh() for name in jobs}
    for arrived in ([5, 0, 7, 2], [6, 1, 3, 4]):
        for part in arrived:
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{src}/page_hits.parquet")
        got = {name: stream(spark, src, root=roots[name], files=1) for name, (stream, _) in jobs.items()}
    for name, (_, batch) in jobs.items():
        assert bag(got[name].collect()) == bag(batch(odd_dir).collect()), name


def test_stage_counts_are_those_of_the_stored_tables(spark, odd_dir):
    root = fresh()
    counts = rebuild(read_table(spark, odd_dir, "registrations"), read_table(spark, odd_dir, "enrollments"), root).collect()
    assert [(r.table_name, r.stage, r.step) for r in counts] == [
        *[("registrations", s, i + 1) for i, s in enumerate(["raw", "excluded", "exact", "email", "phone"])],
        *[("enrollments", s, i + 1) for i, s in enumerate(["raw", "exact", "email", "phone"])], ("customers", "joined", 1),
    ]
    last = {r.table_name: r.n_rows for r in counts}
    for table, path in (("registrations", "clean_registrations"), ("enrollments", "clean_enrollments"), ("customers", "customers")):
        assert last[table] == spark.read.parquet(f"{root}/{path}").count()
    for before, after in zip(counts, counts[1:]):
        assert after.n_removed == (before.n_rows - after.n_rows if after.step > 1 else 0)


def test_connected_components_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (6, "a")]
    nodes = [(i,) for i in range(1, 9)]
    e = spark.createDataFrame(edges, "node long, key string")
    n = spark.createDataFrame(nodes, "node long")
    got = {r.node: r.cluster for r in connected_components(e, n).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 4: 4, 7: 7, 8: 8}


def union_find(n_nodes, edges):
    return union_find_over(list(range(n_nodes)), edges)


def union_find_over(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, key in edges:
        if key in first:
            a, b = find(node), find(first[key])
            parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    return {n: find(n) for n in nodes}


def test_connected_components_long_chain_and_random_graph(spark):
    # A chain whose smallest node sits at the far end, plus a random graph
    # with a hot key shared by many nodes; both checked against union-find.
    chain = [(i, f"c{i}") for i in range(199)] + [(i + 1, f"c{i}") for i in range(199)]
    rng = random.Random(5)
    rand = [(200 + rng.randrange(300), f"r{rng.randrange(250)}") for _ in range(400)] + [(200 + i, "hot") for i in range(0, 300, 3)]
    edges = [(199 - n if n < 200 else n, k) for n, k in chain] + rand
    e = spark.createDataFrame(edges, "node long, key string")
    n = spark.createDataFrame([(i,) for i in range(520)], "node long")
    got = {r.node: r.cluster for r in connected_components(e, n, max_rounds=30).collect()}
    assert got == union_find(520, edges)


def test_lead_identity_clusters_match_union_find(spark, odd_dir):
    nodes, edges = record_keys(read_table(spark, odd_dir, "registrations"), read_table(spark, odd_dir, "enrollments"))
    want = union_find_over(sorted(tuple(r.node) for r in nodes.collect()), [(tuple(r.node), r.key) for r in edges.collect()])
    got = {(r.source, r.row_id): (r.cluster_source, r.cluster_row_id) for r in lead_identity_clusters(spark, odd_dir).collect()}
    assert got == want


def test_only_records_that_share_a_key_take_part_in_the_rounds(spark, monkeypatch):
    # made-up contacts: 1 and 2 share a phone, 2 and the enrollment an email, 3 is alone, 4 and 5 have none
    base, taken, search = fresh(), [], identity.connected_components
    contacts = [(1, "a@x.tw", "0911111111"), (2, "B@x.tw ", "886911111111"), (3, "c@x.tw", "0933333333"), (4, None, None), (5, " ", "")]
    spark.createDataFrame(contacts, "row_id long, email string, phone string").write.parquet(f"{base}/registrations.parquet")
    spark.createDataFrame([(1, "b@x.tw", None)], "row_id long, email string, contact_phone string").write.parquet(f"{base}/enrollments.parquet")

    def noted(edges, nodes):
        taken.append((bag(nodes.select("node.*").collect()), edges.count()))
        return search(edges, nodes)

    monkeypatch.setattr(identity, "connected_components", noted)
    got = {(r.source, r.row_id): (r.cluster_source, r.cluster_row_id) for r in lead_identity_clusters(spark, base).collect()}
    alone = {("registrations", n): ("registrations", n) for n in (3, 4, 5)}
    assert got == alone | dict.fromkeys([("registrations", 1), ("registrations", 2), ("enrollments", 1)], ("enrollments", 1))
    assert taken == [(bag([("enrollments", 1), ("registrations", 1), ("registrations", 2)]), 4)]


def test_session_stream_stores_only_what_sessions_need(spark, small_dir):
    table = S.SessionTable(spark, fresh())
    table.merge(spark.read.parquet(f"{small_dir}/page_hits.parquet"), 0)
    assert table.hits.table().columns == ["event_id", "user_id", "ts", "page_type"]
    assert not {"page_path", "received_at"} & set(spark.read.parquet(table.hits.root).columns)

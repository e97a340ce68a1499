"""Identity clusters: records of the same person linked through a shared
normalized email or phone, transitively (connected components).

The graph is bipartite, records on one side and normalized keys on the
other. Each round every key takes the smallest label of its records and
every record the smallest label of its keys (min-label propagation), until
no label changes, with pointer jumping: after the step every record also
takes the previous round's label of its new label. Labels always name a
record of the same component and never grow, so the fixpoint is still the
smallest record of each component, reached in about log(diameter) rounds
instead of diameter rounds on long chains.

Each round is two map-side combined aggregates, four joins (the jump reads
the previous round's checkpointed labels) and one checkpoint, which also
records whether any label moved, so the convergence test reads it with no
further join. A key shared by a huge number of records is
one aggregate group, combined before the shuffle; the jump joins records to
their label, a hot key for a big component, which adaptive execution splits
as a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.columns import normalized_email, normalized_phone
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``edges``: (node, key). ``nodes``: (node) with a sortable ``node``
    value. Returns (node, cluster) with cluster = smallest node of the
    component; nodes without edges are their own cluster."""
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = edges.join(key_label, "key").groupBy("node").agg(F.min("klabel").alias("nlabel"))
        step = labels.join(via_keys, "node", "left").select(
            "node", "label", F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("stepped")
        )
        parent = labels.select(F.col("node").alias("_parent"), F.col("label").alias("_grand"))
        jumped = step.join(parent, step["stepped"] == parent["_parent"], "left").select(
            "node", "label", F.least(F.col("stepped"), F.coalesce(F.col("_grand"), F.col("stepped"))).alias("new_label")
        )
        new = jumped.select(
            "node", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("_moved")
        ).checkpoint(eager=True)
        changed = new.where(F.col("_moved")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "cluster")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def record_keys(regs: DataFrame, enrs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (source, row_id) and their normalized email / phone keys."""
    r = regs.select(F.lit("registrations").alias("source"), "row_id", "email", F.col("phone").alias("phone"))
    e = enrs.select(F.lit("enrollments").alias("source"), "row_id", "email", F.col("contact_phone").alias("phone"))
    recs = r.unionByName(e).withColumn("node", F.struct("source", "row_id"))
    keys = recs.select(
        "node",
        F.explode(
            F.array(
                F.concat(F.lit("e:"), normalized_email(F.col("email"))),
                F.concat(F.lit("p:"), normalized_phone(F.col("phone"))),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    return recs.select("node"), keys


def linking(edges: DataFrame) -> DataFrame:
    """The ``edges`` of keys that stand in more than one; other keys link nothing."""
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return edges.join(shared, "key", "left_semi").select(*edges.columns)


def lead_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every record. Only records that share a key with another
    take part in the rounds; the rest are their own cluster."""
    ensure_checkpoint_dir(spark)
    nodes, edges = record_keys(read_table(spark, base, "registrations"), read_table(spark, base, "enrollments"))
    links = linking(edges.checkpoint(eager=True)).checkpoint(eager=True)
    linked = connected_components(links, links.select("node").distinct())
    cc = nodes.join(linked, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    return cc.select(
        F.col("node.source").alias("source"),
        F.col("node.row_id").alias("row_id"),
        F.col("cluster.source").alias("cluster_source"),
        F.col("cluster.row_id").alias("cluster_row_id"),
    )

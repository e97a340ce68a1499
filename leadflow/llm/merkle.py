"""A Merkle tree over a table, with a proof for every row.

Rows are leaves. Per group (a source, say) they stand in a given order, and
every ``FANOUT`` neighbours are hashed into a parent until one node is left, the
group's root. Group roots, in the order of the groups, make the table's root in
the same way. Who knows that root can check a single row with its proof: the
hashes that stand beside its path upwards.

A level is one aggregation: each parent spreads its children into ``FANOUT``
columns, one a slot. All columns together hash to the parent; all but a child's
own are its siblings. Levels shrink by the fanout, so the whole tree costs little
more than its lowest level. Places come from a range sort with counts for each
partition, so a group may hold any share of the rows.

Edge cases: null values differ from empty ones in a leaf; a null group is a
group of its own and comes first, as do null ids; repeated rows are leaves of
their own, side by side; a group of one row has that row's leaf as its root; an
empty table has no rows and no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import broadcast_if_small
from leadflow.session import ensure_checkpoint_dir

FANOUT = 3
#: Spark numbers the rows of a partition from a multiple of this on.
PARTITION_BITS = 33


def leaf(*values: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes and its text, so
    that different rows are never written alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, which numbers the groups in ascending order,
    ``place``, counted from 0 within the group, and the group's ``size``."""
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", PARTITION_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    at = F.col("first") + F.col("at") - F.shiftleft("part", PARTITION_BITS)
    counted = dealt.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("at", at).drop("part", "first")
    groups = counted.groupBy(F.col(group).alias("_group")).agg(F.min("at").alias("tree"), F.count("*").alias("size")).checkpoint()
    joined = counted.join(broadcast_if_small(groups), F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, "tree", (F.col("at") - F.col("tree")).alias("place"), "size")


def spread(nodes: DataFrame) -> DataFrame:
    """One row for each parent of ``nodes`` (tree, place, size, node), with its
    children in the columns slot0, slot1, ..."""
    slots = [F.first(F.when(F.col("place") % FANOUT == i, F.col("node")), ignorenulls=True).alias(f"slot{i}") for i in range(FANOUT)]
    return nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("parent"), "size").agg(*slots)


def hashes(slots: range) -> Column:
    """The hashes in ``slots``, written one after another."""
    return F.concat_ws("", *[F.col(f"slot{i}.hash") for i in slots])


def none() -> Column:
    """An empty path."""
    return F.array().cast("array<struct<left:string,right:string>>")


def child(slot: int) -> Column:
    """The node in a slot, its place in its own level, and its path: what stands
    beside it, then the parent's ``path``."""
    beside = F.struct(hashes(range(slot)).alias("left"), hashes(range(slot + 1, FANOUT)).alias("right"))
    return F.struct((F.col("parent") * FANOUT + slot).alias("place"), F.col(f"slot{slot}").alias("node"), F.concat(F.array(beside), "path").alias("path"))


def proven(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (tree, place, size, node), where node is
    a struct with a ``hash``. Returns (tree, node, path) and (tree, root): path
    lists what stands to the left and right of the node and of each one above."""
    largest, levels, nodes = leaves.agg(F.max("size")).first()[0] or 0, [], leaves
    roots = [leaves.where("size = 1").select("tree", F.col("node.hash").alias("root"))]
    while largest > 1:
        levels.append(spread(nodes).checkpoint())
        parent = F.struct(F.sha2(hashes(range(FANOUT)), 256).alias("hash")).alias("node")
        nodes = levels[-1].select("tree", F.col("parent").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"), parent)
        roots.append(nodes.where("size = 1").select("tree", F.col("node.hash").alias("root")))
        largest = -(-largest // FANOUT)

    paths, below = None, leaves.where("size < 1").select("tree", "node", none().alias("path"))
    for level in reversed(levels):
        known = level.withColumn("path", none()) if paths is None else level.join(paths, ["tree", "parent"], "left")
        below = known.withColumn("path", F.coalesce("path", none())).select("tree", F.inline(F.array(*map(child, range(FANOUT))))).where("node is not null")
        paths = below.select("tree", F.col("place").alias("parent"), "path")
    alone = leaves.where("size = 1").select("tree", "node", none().alias("path"))
    return alone.unionByName(below.select("tree", "node", "path")), reduce(DataFrame.unionAll, roots).checkpoint()


def manifest(rows: DataFrame, group: str, order: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, the root of the row's group, ``root``, that of
    the table, and the row's ``path`` to it (see ``folded``).

    ``leaf_col`` has the rows' hashes (see ``leaf``). All columns travel with
    the leaves, so pass few and short ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    node = F.struct(F.col(leaf_col).alias("hash"), F.struct(*[rows[c] for c in rows.columns]).alias("row"))
    named = rows.select(F.col(group).alias("group"), F.col(order).alias("id"), F.col(leaf_col).alias("hash"), node.alias("node")).checkpoint()
    paths, subroots = proven(placed(named, "group", ["id", "hash"]))
    heads = subroots.select(F.lit(0).alias("all"), "tree", F.struct(F.col("root").alias("hash"), "tree", "root").alias("node"))
    upper, root = proven(placed(heads.withColumnRenamed("tree", "own"), "all", ["own"]))
    known = upper.join(F.broadcast(root), "tree").select("node.tree", F.col("node.root").alias("subroot"), "root", F.col("path").alias("_path")).checkpoint()
    return paths.join(broadcast_if_small(known), "tree").select("node.row.*", "subroot", "root", F.concat("path", "_path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path. It is the table's root
    only if the row is the one that was hashed."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)

"""Near-duplicate embeddings by PCA-ordered comparison in tiles.

Vectors are linked if their cosine reaches a threshold, and groups are connected
components of links. All pairs count, so the work lies in leaving most of a
comparison out:

1. Equal vectors are one, with a count.
2. Principal components order the dimensions by how much they tell apart. Vectors
   are sorted by the first two and cut into tiles. Tiles whose first components
   lie too far apart are never compared.
3. Two tiles are compared over their leading dimensions first. What the others
   can still add is at most the product of the norms that are left. Rows and
   columns of a tile that can't reach the threshold any more are dropped, and the
   rest goes on with the next dimensions.

Tiles are packed into blocks, and each pair of blocks is one group of Spark's
shuffle, bounded in size whatever the vectors are. Counts of links are summed
inside a pair, and only as many links leave it as hold its groups together, so a
group of a million near copies gives few rows.

Edge cases: vectors that are null, empty or zero, or hold a null or a value that
is not finite, link with nothing; a shorter vector counts as padded with zeros;
null ids are kept and come last when the smallest of a group is sought; repeated
rows are copies of each other; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.identity import connected_components
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

#: Vectors in a tile, and bytes of vectors in a block at most.
TILE, BLOCK_BYTES = 1024, 128 << 20
#: Dimensions after which a comparison may stop.
STOPS = (8, 16, 32, 128, 512)
#: Cosines this close to the threshold are computed anew from the given values.
CLOSE = 1e-9


def usable(vector: Column) -> Column:
    """The vector in double precision, or null where it has no direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector.cast("array<double>"))


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large and small values leave the range
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Tile:
    """Vectors turned to the principal axes, and the norm each has left after
    every stop."""

    def __init__(self, number: int, first: int, rows: np.ndarray, copies: np.ndarray, axes: np.ndarray):
        self.number, self.place, self.copies = number, first + np.arange(len(rows)), copies
        self.unit = unit(rows)
        self.turned = self.unit @ axes
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.left = np.sqrt(np.column_stack([squares, np.zeros(len(rows))]))
        self.low, self.high = self.turned[:, :2].min(axis=0), self.turned[:, :2].max(axis=0)


def linked(a: Tile, b: Tile, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Rows of ``a``, rows of ``b`` and a matrix of which of them link."""
    gap = np.maximum(0, np.maximum(a.low - b.high, b.low - a.high))
    if gap @ gap > 2 - 2 * least + CLOSE:
        return None
    rows, columns, dots, done = np.arange(len(a.unit)), np.arange(len(b.unit)), 0.0, 0
    for stop in [s for s in STOPS if s < a.unit.shape[1]] + [a.unit.shape[1]]:
        dots = dots + a.turned[rows, done:stop] @ b.turned[columns, done:stop].T
        able = dots + np.outer(a.left[rows, stop], b.left[columns, stop]) >= least - CLOSE
        high, wide = able.any(axis=1), able.any(axis=0)
        if not high.any():
            return None
        rows, columns, dots, done = rows[high], columns[wide], dots[np.ix_(high, wide)], stop
    link = dots >= least
    for i, j in np.argwhere(np.abs(dots - least) <= CLOSE):
        link[i, j] = a.unit[rows[i]] @ b.unit[columns[j]] >= least
    return rows, columns, link


def joined_by(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of ``link`` the first row that it is connected
    to; the number of rows where there is none."""
    n = len(link)
    rows = np.where(link.any(axis=1), np.arange(n), n)
    while True:
        columns = np.where(link, rows[:, None], n).min(axis=0)
        new = np.minimum(rows, np.where(link, columns[None, :], n).min(axis=1))
        if (new == rows).all():
            return rows, columns
        rows = new


class Groups:
    """Which places belong together, as a forest."""

    def __init__(self, size: int):
        self.above = np.arange(size)

    def top(self, places: np.ndarray) -> np.ndarray:
        while (self.above[places] != self.above[self.above[places]]).any():
            self.above[places] = self.above[self.above[places]]
        return self.above[places]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in np.unique(np.column_stack([self.top(a), self.top(b)]), axis=0):
            x, y = self.top(np.array([x, y]))
            self.above[max(x, y)] = min(x, y)


def tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """``vectors`` (number, copies, vector, first, second) sorted by their two
    first components and cut into rows of many vectors each."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame()
        for batch in batches:
            kept = pd.concat([kept, batch], ignore_index=True)
            while len(kept) >= TILE:
                yield packed(kept[:TILE])
                kept = kept[TILE:]
        if len(kept):
            yield packed(kept)

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(rows), len(axes)))
        for i, vector in enumerate(rows["vector"]):
            matrix[i, : len(vector)] = vector
        low, high = rows["first"].min(), rows["first"].max()
        return pd.DataFrame([(len(rows), low, high, *(x.tobytes() for x in (rows["number"].to_numpy(), rows["copies"].to_numpy(), matrix)))])

    dealt = vectors.repartitionByRange("first", "number").sortWithinPartitions("second")
    columns = "size long, low double, high double, numbers binary, copies binary, vectors binary"
    return dealt.mapInPandas(cut, columns).withColumn("tile", F.monotonically_increasing_id())


def block_pairs(cut: DataFrame, most: int, least: float) -> DataFrame:
    """(tile, block, pair): pack neighbouring tiles into blocks of about
    ``most`` vectors, and name the pairs of blocks in which a tile is compared.
    Spark's driver sees one short row for each tile."""
    blocks, found = [], []
    for row in cut.select("tile", "size", "low", "high").orderBy("tile").collect():
        if not blocks or blocks[-1][0] + row["size"] > most:
            blocks.append([0, row["low"], row["high"]])
        size, low, high = blocks[-1]
        blocks[-1] = [size + row["size"], min(low, row["low"]), max(high, row["high"])]
        found.append((row["tile"], len(blocks) - 1))
    reach = math.sqrt(2 - 2 * least) + CLOSE
    near = lambda a, b: blocks[a][1] - blocks[b][2] <= reach and blocks[b][1] - blocks[a][2] <= reach
    pairs = [(a, f"{min(a, b)}-{max(a, b)}") for a in range(len(blocks)) for b in range(len(blocks)) if near(a, b)]
    spark = cut.sparkSession
    return spark.createDataFrame(found, "tile long, block long").join(spark.createDataFrame(pairs, "block long, pair string"), "block")


def compared(cut: DataFrame, pairs: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """(number, links, key): links of a vector found in one pair of blocks, and
    a vector of its group there."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tile")
        numbers = np.concatenate([np.frombuffer(x, np.int64) for x in rows["numbers"]])
        links, groups, held, first = np.zeros(len(numbers), np.int64), Groups(len(numbers)), [], 0
        for row in rows.itertuples():
            matrix = np.frombuffer(row.vectors).reshape(row.size, -1)
            held.append((row.block, Tile(row.tile, first, matrix, np.frombuffer(row.copies, np.int64), axes)))
            first += row.size
        across = rows["block"].nunique() > 1
        for i, (block, a) in enumerate(held):
            for other, b in held[i:]:
                if across and block == other or (found := linked(a, b, least)) is None:
                    continue
                high, wide, link = found
                if a is b:
                    link &= high[:, None] != wide[None, :]
                else:
                    links[b.place[wide]] += a.copies[high] @ link
                links[a.place[high]] += link @ b.copies[wide]
                above, beside = joined_by(link)
                for own, by in ((a.place[high], above), (b.place[wide], beside)):
                    some = by < len(high)
                    groups.join(own[some], a.place[high][by[some]])
        some = np.flatnonzero(links)
        return pd.DataFrame({"number": numbers[some], "links": links[some], "key": numbers[groups.top(some)]})

    dealt = cut.drop("low", "high").join(F.broadcast(pairs), "tile")
    return dealt.groupBy("pair").applyInPandas(compare, "number long, links long, key long")


def vector_groups(rows: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``rows``: ``id``, ``links``, how many others its
    vector is linked with, and ``first``, the smallest id of its group."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    named = rows.select(F.col(id_col).alias("id"), usable(F.col(vector_col)).alias("vector"))
    alone = named.where("vector is null").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("first"))
    kinds = named.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    kinds = kinds.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    count, width = kinds.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count < 2:
        found = kinds.select("vector", (F.col("copies") - 1).alias("links"), F.col("least").alias("first"))
    else:
        padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
        scaled = kinds.withColumn("peak", F.array_max(F.transform("vector", F.abs))).withColumn("direction", F.transform(padded, lambda x: x / F.col("peak")))
        norm = F.sqrt(F.aggregate("direction", F.lit(0.0), lambda total, x: total + x * x))
        directed = scaled.withColumn("norm", norm).withColumn("direction", array_to_vector(F.transform("direction", lambda x: x / F.col("norm"))))
        model = PCA(k=width, inputCol="direction", outputCol="turned").fit(directed)
        axes, turned = model.pc.toArray(), vector_to_array("turned")
        sorted_by = model.transform(directed).select("number", "copies", "vector", turned[0].alias("first"), F.get(turned, F.lit(1)).alias("second"))
        cut = tiles(sorted_by, axes).checkpoint()
        # Enough pairs of blocks for all cores, in blocks that fit into a task.
        blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism) + 1
        pairs = block_pairs(cut, min(BLOCK_BYTES // (8 * width), max(TILE, count // blocks + 1)), least)
        links = compared(cut, pairs, axes, least).checkpoint()
        ties = links.select(F.inline(F.array(
            F.struct(F.col("number").alias("node"), "key"), F.struct(F.col("key").alias("node"), "key")
        ))).distinct().checkpoint()
        clusters = connected_components(ties, ties.select("node").distinct()).withColumnRenamed("node", "number")
        counts = links.groupBy("number").agg(F.sum("links").alias("links"))
        known = kinds.join(counts, "number", "left").join(clusters, "number", "left").withColumn("cluster", F.coalesce("cluster", "number"))
        firsts = known.groupBy("cluster").agg(F.min("least").alias("first"))
        found = known.join(firsts, "cluster").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "first")
    return named.join(found, "vector").select("id", "links", "first").unionAll(alone)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    groups = vector_groups(read_table(spark, folder, "embeddings"))
    return groups.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("first").alias("component_id"), F.col("id").eqNullSafe(F.col("first")).alias("kept")
    )

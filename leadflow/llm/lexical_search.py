"""Ranked lexical search: for every item the documents that match its words best.

Scores follow BM25 in whole numbers, so equal texts score alike on any machine.
No document that belongs into a ranking is missed; most are never scored:

1. Every document becomes a short vector, the counts of those of its terms that
   some item asks for. How common terms are and how long texts are on average is
   summed over all documents.
2. Documents are searched in shards. In a shard each term has a posting list, cut
   into blocks of similar documents. A block's summary is the largest value that
   any of its documents has in each coordinate.
3. An item visits the lists of its terms, the most telling first. The summary
   bounds the score of a whole block, which is skipped if the bound is below the
   item's last place so far. The item is done when all terms that are left can't
   reach that place together.

A task keeps the best few documents of each item, and so does the final ranking.
The first documents are searched ahead: their scores are places to beat for all
tasks from the start, so that few rows leave a task however many there are.

Edge cases: null and empty texts match nothing, and items without terms have no
ranking; equal scores go by ascending id, null ids last; repeated rows of either
table are ranked separately; an empty table gives an empty ranking.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

#: Text of items that are answered in one pass over the documents, in bytes.
ITEM_BYTES = 1 << 18
#: Documents in a block, dimensions in which documents are compared, and cells
#: (documents times terms) in a shard.
BLOCK, SKETCH, CELLS = 64, 16, 1 << 23
#: Documents searched ahead of all others.
FIRST = 4096

#: Letters, digits and all bytes of other scripts belong to terms.
FOLDED = bytes(b if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def vectors(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, missing, length, terms, counts): terms as places in ``places``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = terms(text)
                times = Counter(map(places.get, words))
                times.pop(None, None)
                rows.append((len(words), list(times), list(times.values())))
            yield batch.assign(**dict(zip(("length", "terms", "counts"), zip(*rows)))) if rows else pd.DataFrame()

    key = docs[id_col]
    named = docs.select(F.coalesce(key, F.lit(0).cast(docs.schema[id_col].dataType)).alias("id"), key.isNull().alias("missing"), docs[text_col].alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return named.mapInPandas(count, f"id {kind}, missing boolean, length long, terms array<int>, counts array<int>")


class Shard:
    """Documents as rows of a matrix of what each term is worth in them."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, beside: dict[int, np.ndarray], count: int, total: int):
        rows = np.repeat(np.arange(len(docs)), docs["terms"].str.len())
        times = np.concatenate(docs["counts"].to_list()).astype(np.int64)
        evened = 50 + 50 * docs["length"].to_numpy() * count // total
        self.values = np.zeros((len(docs), len(weights)), np.float32)
        self.values[rows, np.concatenate(docs["terms"].to_list()).astype(np.int64)] = 1_000_000_000 * times // (1000 * times + 20 * evened[rows])
        self.most = self.values.max(axis=0) * weights
        self.beside, self.weights, self.lists, self.held = beside, weights, {}, 0
        sketch = self.values @ (np.random.default_rng(0).normal(size=(len(weights), SKETCH)) * weights[:, None]).astype(np.float32)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a term, block by block, the sizes of the blocks, and
        their summaries over the terms that are asked for beside this one. Each
        document is in the block whose centre is nearest."""
        if term not in self.lists:
            rows = np.flatnonzero(self.values[:, term])
            block = (self.sketch[rows] @ self.sketch[rows[::BLOCK]].T).argmax(axis=1)
            rows = rows[np.argsort(block, kind="stable")]
            sizes = np.bincount(block)
            sizes = sizes[sizes > 0]
            summaries = np.maximum.reduceat(self.values[np.ix_(rows, self.beside[term])], np.cumsum(sizes) - sizes)
            if self.held > CELLS:
                self.lists, self.held = {}, 0
            self.lists[term], self.held = (rows, sizes, summaries), self.held + summaries.size
        return self.lists[term]

    def best(self, wanted: np.ndarray, known: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for the terms ``wanted``, equal ones in their
        order here, and their scores. ``known`` are scores found elsewhere, and
        documents below ``floor`` don't matter."""
        wanted = wanted[np.argsort(-self.most[wanted], kind="stable")]
        weights, scored = self.weights[wanted], np.full(len(self.values), -1.0)
        left = np.cumsum(self.most[wanted][::-1])[::-1]
        for term, reach in zip(wanted, left):
            if reach < floor:
                break
            rows, sizes, summaries = self.postings(term)
            rows = rows[np.repeat(summaries[:, np.searchsorted(self.beside[term], wanted)] @ weights >= floor, sizes)]
            rows = rows[scored[rows] < 0]
            scored[rows] = self.values[np.ix_(rows, wanted)] @ weights
            reached = np.concatenate([known, scored[scored >= floor]])
            if len(reached) >= k:
                floor = max(floor, np.partition(reached, -k)[-k])
        rows = np.flatnonzero(scored >= floor)
        rows = rows[np.argsort(-scored[rows], kind="stable")[:k]]
        return rows, scored[rows]


def rankings(batches: Iterator[pd.DataFrame], items: list[np.ndarray], floors: list[float], weights: np.ndarray, count: int, total: int, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best documents of ``batches`` for every item, as (item, score,
    id, missing)."""
    found: list[list] = [[] for _ in items]
    sought = pd.DataFrame({"term": items, "item": items}).explode("term").groupby("term")["item"]
    beside = sought.agg(lambda of: np.unique(np.concatenate(of.to_list()))).to_dict()
    for batch in batches:
        batch = batch[batch["terms"].str.len() > 0].sort_values(["missing", "id"])
        step = max(1, CELLS // max(1, len(weights)))
        for at in range(0, len(batch), step):
            docs = batch[at : at + step]
            shard, ids, missing = Shard(docs, weights, beside, count, total), docs["id"].to_numpy(), docs["missing"].to_numpy()
            for i, wanted in enumerate(items):
                rows, scores = shard.best(wanted, np.array([-f[0] for f in found[i]]), floors[i], k)
                found[i] = sorted(found[i] + list(zip(-scores, missing[rows], ids[rows])))[:k]
                if len(found[i]) == k:
                    floors[i] = max(floors[i], -found[i][-1][0])
    rows = [(i, int(-score), key, gone) for i, best in enumerate(found) for score, gone, key in best]
    yield pd.DataFrame(rows, columns=["item", "score", "id", "missing"])


def answered(docs: DataFrame, asked: list[tuple], k: int, id_col: str, text_col: str) -> DataFrame:
    """(item, score, id, missing), the best of each part of the documents.
    ``asked`` has (id, text) of the items."""
    wanted = [sorted(set(terms(text))) for _, text in asked]
    places = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    known = vectors(docs, places, id_col, text_col).checkpoint()
    count, total = known.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(places))
    for term, n in known.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * held + 1)))
    items = [np.array([p for t in words if weights[p := places[t]] > 0], np.int64) for words in wanted]

    first = known.where(F.size("terms") > 0).limit(FIRST).toPandas()
    floors = [1.0] * len(items)  # a score is above 0
    for item, rows in next(rankings(iter([first]), items, floors[:], weights, count, total, k)).groupby("item"):
        if len(rows) == k:
            floors[item] = float(rows["score"].min())
    kind = docs.schema[id_col].dataType.simpleString()
    search = lambda batches: rankings(batches, items, floors[:], weights, count, total, k)
    return known.mapInPandas(search, f"item int, score long, id {kind}, missing boolean")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(item, rank, doc, score): for each row of ``items`` the ``k`` documents
    that score highest.

    Items come to Spark's driver in groups of about ``ITEM_BYTES``, each of which
    is one search over all documents.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    asked = items.select(F.col(item_col).alias("id"), F.col(text_col).alias("text"))
    groups = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    results = []
    for group in range(groups):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()]
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(rows)], f"item int, name {asked.schema['id'].dataType.simpleString()}")
        best = answered(docs, rows, k, id_col, text_col)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "missing", "id"))
        kept = best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "item")
        results.append(kept.select(F.col("name").alias("item"), "rank", F.when(~F.col("missing"), F.col("id")).alias("doc"), "score"))
    return reduce(DataFrame.unionAll, results)


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    best = ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return best.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")

"""Find benchmark items that leaked into documents, by greedy string tiling.

A document is contaminated by an item if tiles, runs of at least five words
that both have in the same order, cover 80% of the item's words. Tiles may
stand in any order in the document, so a passage that was cut up and
rearranged is still found.

1. Every run of five words of an item is a seed. A bit map of fixed size,
   however large the benchmark is, tells documents which of their own runs may
   be seeds. Only these stretches of a document go on, as word hashes.
2. Stretches and items are joined by seed. An item's most frequent seeds stay
   out of the join, as many as a covered item can spare, so a stock phrase
   pairs nothing and no leak is lost.
3. Each pair is tiled: running Karp-Rabin hashes find the common runs, the
   longest are marked first, and marked words are not used again.

Edge cases: words are lower-cased runs of letters and digits; items and
documents of fewer than five words, null texts among them, match nothing;
repeated items and repeated documents match alike; an empty benchmark or
table gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from leadflow.llm.frames import row_key, without
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

#: Words in a seed and in the shortest tile, and the covered share of an item.
TILE_WORDS, COVERAGE = 5, 0.8
WORD = re.compile(r"[^\W_]+")
#: Bits of the map of seeds: 2048 rows of 4 KB, 8 MB in all.
MAP_BITS = 26
GAP = 0  # stands between stretches; no word has this hash


def word_hashes(text: str | None) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) or 1 for w in WORD.findall((text or "").lower())], dtype=np.uint64)


def seeds(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    return total ^ (total >> np.uint64(29))


def benchmark_words(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per item its row key, id, word hashes and seeds."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch.pop("text")]
            batch["words"] = [w.view(np.int64) for w in words]
            batch["seeds"] = [seeds(w, size).view(np.int64) for w in words]
            yield batch

    rows = items.select(row_key(id_col, text_col).alias("item"), F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"item string, item_id {kind}, words array<long>, seeds array<long>").dropDuplicates(["item"])


def seed_map(items: DataFrame) -> np.ndarray:
    """A bit for each value that the lowest bits of a seed can take."""
    low = F.col("seed").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    rows = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright(low, 15).cast("int").alias("part"))
        .agg(F.bitmap_construct_agg(low.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    )
    whole = np.zeros((1 << MAP_BITS - 15, 1 << 12), dtype=np.uint8)
    for row in rows.collect():
        whole[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return whole.ravel()


def stretches(words: np.ndarray, known: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``words`` that belong to possible seeds, with a gap where
    others stood between them, and the distinct seeds."""
    own = seeds(words, size)
    low = (own & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    hits = np.flatnonzero(known[low >> 3] >> (low & 7).astype(np.uint8) & 1)
    if not hits.size:
        return words[:0], own[:0]
    held = np.zeros(len(words) + 1, dtype=bool)
    for i in range(size):
        held[hits + i] = True
    kept = np.flatnonzero(held)
    breaks = np.flatnonzero(np.diff(kept) > 1) + 1
    return np.insert(words[kept], breaks, GAP), np.unique(own[hits])


def document_stretches(docs: DataFrame, known: np.ndarray, size: int, id_col: str, text_col: str) -> DataFrame:
    """Documents with possible seeds: row key, id, their stretches and seeds."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(word_hashes(t), shared.value, size) for t in batch.pop("text")]
            batch["stretch"] = [w.view(np.int64) for w, _ in found]
            batch["seeds"] = [s.view(np.int64) for _, s in found]
            yield batch[[len(s) > 0 for _, s in found]]

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(read, f"key string, id {kind}, stretch array<long>, seeds array<long>")


def rare_seeds(items: DataFrame, size: int, coverage: float) -> DataFrame:
    """(seed, item) without the seeds that a covered item can spare.

    Tiles hold the fewest seeds if each is just ``size`` words long and so has
    one. A document that covers an item thus shares at least as many seeds as
    such tiles are needed, and one of the rest if fewer are left out."""
    held = F.ceil(F.ceil(F.size("words") * F.lit(coverage)) / size)
    each = items.select("item", held.alias("held"), F.size("seeds").alias("all"), F.explode("seeds").alias("seed"))
    common = each.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "seed"))
    ranked = each.join(common, "seed").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= F.col("all") - F.col("held") + 1).select("seed", "item").distinct()


def common_runs(item: list[int], text: list[int], length: int) -> dict[int, list[tuple[int, int]]]:
    """Maximal common runs of at least ``length`` unmarked words, by length.
    Marked words are None in ``item`` and GAP in ``text``."""
    places = defaultdict(list)
    for start, value in rolling(item, length):
        places[value].append(start)
    found, reached = defaultdict(list), {}
    for at, value in rolling(text, length):
        for start in places.get(value, ()):
            if reached.get(start - at, -1) >= at + length:  # inside a run that was found from its first word
                continue
            n = 0
            while start + n < len(item) and at + n < len(text) and item[start + n] == text[at + n]:
                n += 1
            if n >= length:
                found[n].append((start, at))
                reached[start - at] = at + n
    return found


def rolling(words: list[int | None], length: int, base: int = 1_000_003, mod: int = (1 << 61) - 1) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of each run of ``length`` unmarked words."""
    lead, value, run = pow(base, length, mod), 0, 0
    for i, word in enumerate(words):
        if not word:
            value = run = 0
            continue
        value, run = (value * base + word) % mod, run + 1
        if run > length:
            value = (value - words[i - length] * lead) % mod
        if run >= length:
            yield i - length + 1, value


def tiled(item: list[int], text: list[int], least: int) -> int:
    """How many words of ``item`` greedy tiles of ``least`` or more cover. The
    longest run is marked first; what it leaves of others waits for its turn."""
    item, text, covered = list(item), list(text), 0
    length = max(least, len(item) // 2)
    while True:
        waiting = [(-n, start, at) for n, places in common_runs(item, text, length).items() for start, at in places]
        heapify(waiting)
        while waiting:
            less, start, at = heappop(waiting)
            n = -less
            free = [i for i in range(n) if item[start + i] and text[at + i]]
            if len(free) == n:
                item[start : start + n], text[at : at + n] = [None] * n, [GAP] * n
                covered += n
                continue
            for _, part in groupby(enumerate(free), lambda x: x[1] - x[0]):
                left = [i for _, i in part]
                if len(left) >= length:
                    heappush(waiting, (-len(left), start + left[0], at + left[0]))
        if length == least:
            return covered
        length = max(least, length // 2)


def leaks(
    docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, coverage: float = COVERAGE,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per contaminated document and item: ``key`` (see ``row_key``),
    ``id``, ``item_id``, ``item_words`` and ``covered``."""
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark_words(benchmark, tile_words, item_id_col, item_text_col).checkpoint()
    found = document_stretches(docs, seed_map(items), tile_words, id_col, text_col).checkpoint()
    pairs = found.select("key", F.explode("seeds").alias("seed")).join(rare_seeds(items, tile_words, coverage), "seed")
    pairs = pairs.select("key", "item").distinct()

    @F.pandas_udf("int")
    def covered(item: pd.Series, stretch: pd.Series) -> pd.Series:
        return pd.Series([tiled(i.tolist(), s.tolist(), tile_words) for i, s in zip(item, stretch)], dtype="int32")

    tiles = pairs.join(found.select("key", "id", "stretch").dropDuplicates(["key"]), "key").join(items.select("item", "item_id", "words"), "item")
    counted = tiles.select("key", "id", "item_id", F.size("words").alias("item_words"), covered("words", "stretch").alias("covered"))
    return counted.where(F.col("covered") >= F.col("item_words") * F.lit(coverage))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = leaks(docs, benchmark, id_col=id_col, text_col=text_col, **settings).select("key").distinct().checkpoint()
    return without(docs, found, id_col, text_col)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the covered share of each."""
    found = leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "item_words", (F.col("covered") / F.col("item_words")).alias("coverage"))

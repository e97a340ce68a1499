"""Remove passages that also stand elsewhere, by suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts
at another place, in the same text or in another. Overlaps count, strings never
cross from one text to the next, and all are judged on the input.

One suffix array over a large corpus would have to sit in one machine, so the
corpus is cut where repeats can be found:

1. Of the strings of half the length inside each string, the one with the
   smallest hash is its anchor. Equal strings have equal anchors at equal
   places, so only texts around equal anchors can share a string.
2. The surroundings of an anchor are what strings through it can reach.
   Equal surroundings are counted, not compared again: a text with thousands
   of copies goes on as one.
3. Surroundings of equal anchors meet in one task. There they are written as
   short sequences of symbols, a symbol for each stretch in which no two of
   them part, so that lengths stay exact to the byte. The suffix array of
   these sequences gives the longest match from every place.
4. What is covered around each anchor goes back to the texts, is merged, and
   is cut out.

Edge cases: null texts are empty; texts shorter than ``length`` stay whole;
repeated rows are copies of each other; very long texts are hashed in blocks;
an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import packed
from leadflow.llm.suffix_array import longest_matches, suffix_array
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

#: Bytes hashed at once.
BLOCK = 1 << 20
#: Surroundings compared at once, unless those of one anchor are more.
COMPARED = 4_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random odd number for each byte value.
BYTE_CODES = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    up, down = np.full(size, BASE), np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    reach, low = 1, h
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    count = len(h) - width + 1
    return np.minimum(low[:count], low[width - reach :][:count])


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """Rows of (start, hash, hash of the surroundings) of all anchors."""
    found, own = [np.empty((0, 3), np.int64)], length // 2
    room, width = length - own, length - own + 1
    up, down = powers(BLOCK + 4 * length)
    for first in range(0, len(text) - length + 1, BLOCK):
        low = max(0, first - room)
        part = text[low : first + BLOCK + 2 * length]
        total = np.r_[np.uint64(0), np.cumsum(BYTE_CODES[part] * up[: len(part)], dtype=np.uint64)]
        begin = first - low
        hashes = mixed((total[begin + own :] - total[begin : len(total) - own]) * down[begin : len(total) - own])[: BLOCK + room]
        least = sliding_min(hashes, width)
        edge = np.zeros(width - 1, np.uint64)
        highest = ~sliding_min(~np.r_[edge, least, edge], width)
        at = np.flatnonzero(hashes == highest)
        left, right = np.maximum(at + begin - room, 0), np.minimum(at + begin + length, len(part))
        around = mixed((total[right] - total[left]) * down[left])
        around = mixed(around + ((at + begin - left) * (2 * length) + right - left).astype(np.uint64))
        found.append(np.column_stack([at + first, hashes[at].view(np.int64), around.view(np.int64)]))
    return np.unique(np.concatenate(found), axis=0) if len(found) > 2 else np.concatenate(found)


def text_anchors(rows: DataFrame, length: int, combined: bool = False) -> DataFrame:
    """(row, at, anchor, around, times) of every anchor in ``rows`` (row,
    text). With ``combined``, equal surroundings in one batch of texts are one
    row, at any of their places, counted in ``times``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(t.encode(), np.uint8), length) for t in batch["text"]]
            table = np.concatenate([np.empty((0, 3), np.int64), *found])
            table = np.column_stack([np.repeat(batch["row"].to_numpy(np.int64), [len(f) for f in found]), table])
            times = np.ones(len(table), np.int64)
            if combined:
                _, first, times = np.unique(table[:, 3], return_index=True, return_counts=True)
                table = table[first]
            yield pd.DataFrame(np.column_stack([table, times]), columns=["row", "at", "anchor", "around", "times"])

    columns = "row long, at long, anchor long, around long, times long"
    return rows.where(F.octet_length("text") >= length).mapInPandas(read, columns)


def side(parts: list[bytes], room: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, and their lengths."""
    joined = np.frombuffer(b"".join(p.ljust(room, b"\xff") for p in parts), np.uint8)
    return joined.reshape(len(parts), room), np.array([len(p) for p in parts])


def shared_prefixes(group: np.ndarray, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which the rows of each group are sorted, and how many bytes
    each has in common with the one before it; -1 where a group begins."""
    padded = np.pad(parts, ((0, 0), (0, -parts.shape[1] % 8)))
    order = np.lexsort([*padded.view(">u8").T[::-1], group])
    a, b = parts[order[:-1]], parts[order[1:]]
    differ = a != b
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), parts.shape[1])
    common = np.minimum(common, np.minimum(lengths[order[:-1]], lengths[order[1:]]))
    return order, np.r_[-1, np.where(group[order[1:]] == group[order[:-1]], common, -1)]


def longest(group: np.ndarray, parts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each row's longest match with another of its group; 0 if it is alone."""
    order, common = shared_prefixes(group, parts, lengths)
    best = np.empty(len(order), np.int64)
    best[order] = np.maximum(np.maximum(common, np.r_[common[1:], -1]), 0)
    return best


def stretch_symbols(group: np.ndarray, parts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of (row, reach, symbol, weight): each row up to its longest match,
    cut where another row parts from it. Rows that agree up to a reach are cut
    alike before it, and have the same symbol there if and only if they agree."""
    order, common = shared_prefixes(group, parts, lengths)
    found, last = [np.empty((0, 4), np.int64)], np.zeros(len(order), np.int64)
    for reach in np.unique(common[common > 0]):
        same = np.cumsum(common < reach)  # numbers the rows that agree so far
        parting = np.zeros(same[-1] + 1, bool)
        parting[same[common == reach]] = True
        here = np.flatnonzero(parting[same])
        found.append(np.column_stack([order[here], np.full(len(here), reach), same[here], reach - last[here]]))
        last[here] = reach
    return np.concatenate(found)


def able_rows(group: np.ndarray, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray], least: int) -> np.ndarray:
    """The rows whose longest matches on both sides, whichever rows they are
    with, add up to ``least``. Rows that can't are left out until none is left."""
    rows, able = np.arange(len(group)), np.zeros(1, bool)
    while len(rows) and not able.all():
        able = sum(longest(group[rows], parts[rows], lengths[rows]) for parts, lengths in (before, after)) >= least
        rows = rows[able]
    return rows


def covered(group: np.ndarray, left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before and after its anchor's start each row is covered by
    repeated strings; both 0 if it isn't. ``left`` is read away from the
    anchor."""
    own, all_low, all_high = length // 2, *np.zeros((2, len(group)), np.int64)
    before, after = side(left, length - own), side(right, length - own)
    some = able_rows(group, before, after, length - own)
    if not len(some):
        return all_low, all_high
    group, n = np.unique(group[some], return_inverse=True)[1], len(some)
    before = stretch_symbols(group, *(x[some] for x in before))
    after = stretch_symbols(group, *(x[some] for x in after))
    # Symbols of the two sides, of anchors and of row ends never meet: (reach, kind) sets them apart.
    rows = np.concatenate([
        np.column_stack([before[:, 0], -before[:, 1], before[:, 2], before[:, 3]]),
        np.column_stack([np.arange(n), np.zeros(n, np.int64), group, np.full(n, own)]),
        np.column_stack([after[:, 0], after[:, 1], after[:, 2], after[:, 3]]),
        np.column_stack([np.arange(n), np.full(n, length), np.arange(n), np.zeros(n, np.int64)]),
    ])
    rows = rows[np.lexsort([rows[:, 1], rows[:, 0]])]
    _, symbols = np.unique(rows[:, 1] * (n + 1) + rows[:, 2], return_inverse=True)
    text = np.r_[symbols + 1, 0]
    matched = longest_matches(text, suffix_array(text), np.r_[rows[:, 3], 0])[:-1]
    reach = -rows[:, 1]
    hit = (reach >= 0) & (matched >= length)
    low, high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    np.maximum.at(low, rows[hit, 0], reach[hit])
    np.maximum.at(high, rows[hit, 0], matched[hit] - reach[hit])
    all_low[some], all_high[some] = low, high
    return all_low, all_high


def covered_surroundings(around: DataFrame, length: int) -> DataFrame:
    """(around, low, high) for ``around`` (anchor, around, again, left,
    right): how far repeated strings cover what lies before and after the
    anchor's start. ``again`` marks surroundings that are themselves repeated."""

    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates(["anchor", "around"], ignore_index=True)
        group = np.unique(batch["anchor"].to_numpy(), return_inverse=True)[1]
        low, high = covered(group, batch["left"].tolist(), batch["right"].tolist(), length)
        whole = batch["again"].to_numpy()
        low = np.where(whole, batch["left"].str.len(), low)
        high = np.where(whole, length // 2 + batch["right"].str.len(), high)
        out = pd.DataFrame({"around": batch["around"], "low": low, "high": high})
        return out[out["high"] > 0]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []  # the last anchor's surroundings may go on in the next batch
        for batch in batches:
            kept.append(batch)
            last = batch["anchor"].iloc[-1] if len(batch) else None
            if sum(map(len, kept)) < COMPARED or kept[0]["anchor"].iloc[0] == last:
                continue
            whole = pd.concat(kept, ignore_index=True)
            yield solve(whole[whole["anchor"] != last].reset_index(drop=True))
            kept = [whole[whole["anchor"] == last]]
        if sum(map(len, kept)):
            yield solve(pd.concat(kept, ignore_index=True))

    dealt = around.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(read, "around long, low long, high long")


def surroundings(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Cut the surroundings of ``wanted`` (row, at, anchor, around, again) out
    of ``rows`` (row, text)."""
    own = length // 2
    places = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "anchor", "around", "again")).alias("places"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["places"]):
                data = text.encode()
                for p in found:
                    at = p["at"]
                    left, right = data[max(0, at - length + own) : at][::-1], data[at + own : at + length]
                    out.append((p["anchor"], p["around"], p["again"], left, right))
            yield pd.DataFrame(out, columns=["anchor", "around", "again", "left", "right"])

    cut = rows.join(places, "row").select("text", "places")
    return cut.mapInPandas(read, "anchor long, around long, again boolean, left binary, right binary")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """(row, spans) of all ``rows`` (row, text) with repeated strings; spans
    are (start, end) in bytes and may overlap."""
    # Dealt by anchor once; both counts follow without another shuffle.
    dealt = text_anchors(rows, length, combined=True).repartition("anchor")
    kinds = dealt.groupBy("anchor", "around").agg(F.sum("times").alias("times"), F.min("row").alias("row"), F.min_by("at", "row").alias("at"))
    wanted = kinds.withColumn("all", F.sum("times").over(Window.partitionBy("anchor"))).where("all > 1")
    wanted = wanted.select("row", "at", "anchor", "around", (F.col("times") > 1).alias("again"))
    found = covered_surroundings(surroundings(rows, wanted, length), length).checkpoint()
    # Finding the anchors again costs less than keeping them. Equal surroundings have the same anchor.
    placed = text_anchors(rows, length).select("row", "at", "around")
    spans = placed.join(found, "around").select("row", F.struct((F.col("at") - F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("end")).alias("span"))
    return spans.groupBy("row").agg(F.collect_set("span").alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of what ``spans`` cover."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as struct ``doc``, with ``kept``, the bytes that stay, and
    ``removed``, an array of maximal (start, end) in bytes."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    rows = packed(docs).withColumn("row", F.xxhash64(F.col("doc")[id_col], text))
    spans = repeated_spans(rows.select("row", text.alias("text")), length)

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data = text.encode()
            runs = merged([(s["start"], s["end"]) for s in found]) if found is not None else []
            ends = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
            out.append((kept, [{"start": a, "end": b} for a, b in runs]))
        return pd.DataFrame(out, columns=["kept", "removed"])

    joined = rows.join(spans, "row", "left")
    return joined.select("doc", cut(text, "spans").alias("cut")).select("doc", "cut.kept", "cut.removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in strings of 400 bytes, and a
    digest of what stays."""
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        F.col("doc.doc_id").alias("doc_id"), (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

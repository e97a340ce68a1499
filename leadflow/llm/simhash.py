"""Near-duplicate documents by SimHash and anchor-point covering.

A document's fingerprint has 64 bits; each is the majority of that bit over
the hashes of its word shingles. Two documents are linked if their
fingerprints differ in at most ``max_bits`` bits, and groups are connected
components of links.

To find the links without comparing all pairs, the bits are cut into enough
blocks that linked fingerprints differ by at most one bit in some block. On
each block the code words of a perfect Hamming code serve as anchors: every
value lies within one bit of an anchor (the covering radius), so two values
that differ by one bit both lie within two bits of the anchor nearest to
either. Each distinct fingerprint is sent to all anchors within that reach,
16 for a block of 31 bits, and compared there.

Edge cases: null, empty and blank texts have the fingerprint zero and are
linked like any other; shorter texts than a shingle are hashed whole; equal
texts share one fingerprint, which is compared once; an empty table has no
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.frames import row_key, without
from leadflow.operators.identity import connected_components
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Buckets up to this size are compared by shifting the whole batch.
SMALL_BUCKET = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(size)))], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        octets = hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return simhash(text)


def as_long(mask: int) -> Column:
    """An unsigned 64-bit mask as a signed literal."""
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def block_anchors(value: Column, block: int, low: int, length: int) -> Column:
    """Array of (block, anchor): the anchors within two bits of the ``length``
    bits of ``value`` from bit ``low`` on."""
    bit = lambda place: 1 << (low + place - 1)
    checks = length.bit_length()
    # The syndrome names the bit to flip to reach the nearest anchor; 0 at an anchor.
    parities = [sum(bit(p) for p in range(1, length + 1) if p >> k & 1) for k in range(checks)]
    syndrome = sum(((F.bit_count(value.bitwiseAND(as_long(m))) % 2) * F.lit(1 << k) for k, m in enumerate(parities)), F.lit(0))
    flips = [[0]] + [[bit(s)] + [bit(p) | bit(p ^ s) for p in range(1, length + 1) if p < p ^ s] for s in range(1, length + 1)]
    table = F.array(*[F.array(*map(as_long, masks)) for masks in flips])
    own = value.bitwiseAND(as_long(sum(bit(p) for p in range(1, length + 1))))
    return F.transform(
        F.element_at(table, syndrome.cast("int") + 1),
        lambda mask: F.struct(F.lit(block).alias("block"), own.bitwiseXOR(mask).alias("anchor")),
    )


def anchors(value: Column, max_bits: int) -> Column:
    """Array of (block, anchor): every anchor whose reach covers ``value``."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    length = (1 << (width + 1).bit_length() - 1) - 1  # the longest perfect code that fits
    return F.concat(*[block_anchors(value, b, b * width, length) for b in range(blocks)])


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """numpy counts the bits of a number's absolute value, so the highest bit
    must not be a sign."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def bucket_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what a bucket's distinct ``values`` connect: a
    spanning forest, fewer links than values, however dense the bucket is."""
    left = values
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            here = reached.pop()
            near = differing_bits(left, here) <= max_bits
            for other in left[near]:
                yield int(here), int(other)
            reached.extend(left[near])
            left = left[~near]


def sorted_bucket_links(starts: np.ndarray, values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """The links of all buckets of a sorted batch; ``starts`` has the row at
    which each bucket begins."""
    sizes = np.diff(np.r_[starts, len(values)])
    buckets = np.repeat(np.arange(len(starts)), sizes)
    links = []
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        links.extend(bucket_links(values[start : start + size], max_bits))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    buckets, values = buckets[small], values[small]
    for lag in range(1, SMALL_BUCKET):
        same = (buckets[lag:] == buckets[:-lag]) & (differing_bits(values[lag:], values[:-lag]) <= max_bits)
        links.extend(zip(values[:-lag][same].tolist(), values[lag:][same].tolist()))
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints`` (fingerprint)
    whose connected components are those of all pairs within ``max_bits``."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # the last bucket may go on in the next batch
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            moved = (batch[["block", "anchor"]].diff() != 0).any(axis=1)
            starts = np.flatnonzero(moved.to_numpy())
            last = int(starts[-1]) if len(starts) else 0
            kept = batch.iloc[last:]
            if last:
                found = sorted_bucket_links(starts[:-1], batch["fingerprint"].to_numpy()[:last], max_bits)
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if kept is not None and len(kept) > 1:
            found = list(bucket_links(kept["fingerprint"].to_numpy(), max_bits))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    reached = prints.select("fingerprint", F.inline(anchors(F.col("fingerprint"), max_bits)))
    return (
        reached.repartition("block", "anchor")
        .sortWithinPartitions("block", "anchor")
        .mapInPandas(link, "a long, b long")
        .distinct()
    )


def near_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``key`` (see ``row_key``),
    ``fingerprint`` (long) and ``first``, the smallest (id, key) of its
    group, ids that are null last.

    Documents are grouped by fingerprint before anything is compared, so a
    text with millions of copies costs one comparison. The texts themselves
    are read once and never shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("key"),
        fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"),
    ).checkpoint()
    member = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    prints = rows.groupBy("fingerprint").agg(F.min(member).alias("first")).checkpoint()
    links = fingerprint_links(prints, max_bits).checkpoint()
    ties = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("a").alias("key")), F.struct(F.col("b").alias("node"), F.col("a").alias("key"))
    ))).distinct()
    clusters = connected_components(ties.checkpoint(), ties.select("node").distinct())
    labelled = prints.join(clusters.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("cluster", "fingerprint").alias("cluster")
    )
    firsts = labelled.groupBy("cluster").agg(F.min("first").alias("first"))
    groups = labelled.select("fingerprint", "cluster").join(firsts, "cluster").select("fingerprint", "first")
    return rows.join(groups, "fingerprint")


def one_per_group(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id;
    of rows that repeat it exactly, one."""
    groups = near_groups(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.where(F.col("key") != F.col("first.key")).select("key").distinct().checkpoint()
    repeated = groups.groupBy("key").count().where("count > 1").limit(1).count() > 0
    kept = without(docs, dropped, id_col, text_col)
    return kept.dropDuplicates([id_col, text_col]) if repeated else kept


#: Words in a shingle, and the bits in which linked fingerprints may differ.
SETTINGS = {"shingle_words": 3, "max_bits": 3}


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_groups(read_table(spark, folder, "documents"), **SETTINGS)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )

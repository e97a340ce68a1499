"""Mix document sources to target weights by repeating documents.

Words are counted per source, a target per source follows from its weight,
and the ratio of target to size is the source's repetition rate. Each document
is emitted floor(rate) times, plus once more with a probability equal to the
fraction, drawn from a hash of the row, so reruns agree.

Edge cases: a null text has no words; a null source is a source of its own;
equal rows draw alike; a source without words gets the target 0 and none of
its documents are emitted; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import broadcast_if_small, packed
from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total_ratio: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    ``total_ratio`` times all words are shared by weight. No target exceeds
    ``max_repeat`` times its source's size; the excess goes to the others by
    weight. Sources are filled in order of cap per weight: a source is full if
    sharing what is left among it and those after it would exceed its cap.
    The window orders one row per source, not documents.
    """
    cap = F.col("source_size") * F.lit(float(max_repeat))
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(total_ratio))
    share = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_level", F.col("_cap") / F.col("weight"))
        .withColumn("_share", share)
        .withColumn("_open", F.when(F.col("_share") <= F.col("_level"), F.col("_share")))
        .withColumn("_water", F.first("_open", ignorenulls=True).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_water") * F.col("weight"), F.col("_cap"))))
        .drop("_cap", "_level", "_share", "_open", "_water")
    )


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, by code point and null last, ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place - 1) % len(weights) + 1))


def with_copies(
    docs: DataFrame,
    weights: list[float],
    total_ratio: float,
    max_repeat: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc`` (all its columns as a struct), ``size``,
    ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    Two passes over the documents: one sums words per source, combined before
    its shuffle; the other looks up the rates. The texts themselves are
    never shuffled while the table of sources is small enough to broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source, text, id_ = F.col("doc")[source_col], F.col("doc")[text_col], F.col("doc")[id_col]
    sized = packed(docs).withColumn("size", word_count(text))
    sources = sized.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"))
    rates = fill_targets(cycled_weights(sources, weights), total_ratio, max_repeat).checkpoint()
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    # 53 bits of the hash as a number from 0 up to 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_, text), 11) / F.lit(float(1 << 53))
    joined = sized.join(broadcast_if_small(rates), source.eqNullSafe(rates["source"]))
    return joined.select(
        "doc", "size", "source_size", "target",
        (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as ``with_copies`` says,
    its columns unchanged."""
    taken = with_copies(docs, **settings).where(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


#: Weights dealt to the sources in turn, words to take per word there is, and
#: the most that a source may be repeated.
SETTINGS = {"weights": [3.0, 1.0, 2.0], "total_ratio": 1.5, "max_repeat": 2.0}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's
    size and target."""
    mixed = with_copies(read_table(spark, folder, "documents"), **SETTINGS)
    return mixed.select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

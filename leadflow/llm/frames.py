"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: A table of at most this many short rows may be sent to every executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count finds at most ``max_rows`` rows;
    otherwise as it is, so that the join shuffles both sides. Pass a
    materialized table: the count reads it."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def row_key(id_col: str | Column, text_col: str | Column) -> Column:
    """Identifies a document row even where its id is null or repeated: two
    rows share a key only if both id and text are equal."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    text_col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.concat_ws("/", F.coalesce(id_col.cast("string"), F.lit("-")), F.hex(F.xxhash64(text_col)))


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct column ``doc``, so that columns an operator adds
    beside it can't clash with the caller's. ``select("doc.*")`` undoes it."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def without(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose row key isn't in ``keys`` (column ``key``,
    materialized). Columns stay as they are."""
    marked = packed(docs).withColumn("key", row_key(F.col("doc")[id_col], F.col("doc")[text_col]))
    return marked.join(broadcast_if_small(keys), "key", "left_anti").select("doc.*")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, chars: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int]]:
    """(text, label) of labelled documents, for fitting a model on Spark's driver:
    at most ``rows``, with ``chars`` characters in all.

    Ids are taken by hash, so reruns agree and texts of any length are among
    them. Labels other than 0 and 1 are ignored.
    """
    by_hash = [F.xxhash64("_id"), "_id"]
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = labelled.orderBy(*by_hash, "_label").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    sizes = texts.join(F.broadcast(chosen), "_id").select("_id", F.length("_text").alias("size")).orderBy(*by_hash, "size").limit(rows)
    kept, left = set(), chars
    for key, size in sizes.collect():
        if size <= left:
            kept.add(key)
            left -= size
    within = docs.sparkSession.createDataFrame([(key,) for key in kept], StructType([StructField("_id", docs.schema[id_col].dataType)]))
    found = texts.join(F.broadcast(chosen.join(within, "_id")), "_id").orderBy(*by_hash, "_text").limit(rows)
    return [(r["_text"], r["_label"]) for r in found.select("_text", "_label").collect()]

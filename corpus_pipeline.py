"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes the documents that the one before it kept. ``run`` writes
each stage's result below the shared work folder and reads it back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import decontamination, mixing, personal_data, simhash, toxicity
from leadflow.session import fresh_dir
from leadflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    grammar = toxicity.fitted_grammar(docs, read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, grammar)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies, the document with the smallest id stays."""
    return simhash.one_per_group(docs, **simhash.SETTINGS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold benchmark items go."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data in the texts gives way to its kind."""
    masked = docs.withColumn("text", personal_data.masked(docs["text"], personal_data.fitted()))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out so that sources reach their weights."""
    return mixing.mix(docs, **mixing.SETTINGS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, root = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs

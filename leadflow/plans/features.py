"""Model inputs built from the customer table: one-hot features, the purchase
label, a reproducible train/test split and standardization.

Levels are the distinct non-null values of each feature over all customers,
sorted; a null value is an all-zero indicator block. Only the vocabularies
(a few dozen strings per feature) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.plans import domain as D
from leadflow.plans.customers import customers

SPLIT_SEED = 42
# Test rows: the first four hex digits of md5("<seed>:<key>") fall below
# 0x4ccd, which is 30.0% of the 16-bit range.
TEST_HEX_BOUND = "4ccd"


@dataclass
class Encoded:
    """Customers with indices, indicator vector and label, plus the level
    names of each feature in vector order."""

    data: DataFrame
    features: tuple[str, ...]
    levels: dict[str, list[str]]

    def slot_names(self) -> list[tuple[str, str]]:
        return [(f, lvl) for f in self.features for lvl in self.levels[f]]


def split_expr(key: str = "phone", seed: int = SPLIT_SEED) -> F.Column:
    """'test' for about 30% of keys, chosen by a hash of the key alone, so
    membership ignores label, partitioning and row order."""
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 4)
    return F.when(h < F.lit(TEST_HEX_BOUND), "test").otherwise("train")


def encoder(features: tuple[str, ...]) -> Pipeline:
    idx = [f"{f}_idx" for f in features]
    vec = [f"{f}_vec" for f in features]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(features), outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=vec, outputCol="features"),
        ]
    )


def encode(cust: DataFrame, features: tuple[str, ...] = D.MODEL_FEATURES) -> Encoded:
    model: PipelineModel = encoder(features).fit(cust.select(*features).distinct())
    labels = model.stages[0].labelsArray
    levels = {f: list(labels[i]) for i, f in enumerate(features)}
    data = (
        model.transform(cust)
        .withColumn("label", (F.col("bought") == D.BOUGHT).cast("int"))
        .withColumn("split", split_expr("phone"))
    )
    return Encoded(data, features, levels)


def encoded_customers(spark: SparkSession, base: str) -> Encoded:
    return encode(customers(spark, base))


# --- registered queries -----------------------------------------------------

def one_hot_features(spark: SparkSession, base: str) -> DataFrame:
    enc = encoded_customers(spark, base)
    rows = []
    for f in enc.features:
        n = len(enc.levels[f])
        idx = F.col(f"{f}_idx")
        rows.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).alias("level"),
                F.when(idx < n, idx.cast("int")).alias("level_index"),
                F.lit(n).alias("n_levels"),
            )
        )
    return enc.data.select("phone", F.explode(F.array(*rows)).alias("r")).select("phone", "r.*")


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    enc = encoded_customers(spark, base)
    return enc.data.select("phone", vector_to_array("features").alias("features"), "label")


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return customers(spark, base).select("phone", split_expr("phone").alias("split"))


def standardize(data: DataFrame, vector_col: str = "features") -> DataFrame:
    """(x - mean) / population std per position, fitted on train rows only;
    a zero deviation leaves x - mean. Applied to every row."""
    train = data.where(F.col("split") == "train")
    stats = train.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(vector_col)).alias("s")).first()
    if stats is None or stats.s is None:
        raise ValueError("standardize needs at least one train row")
    n = float(stats.s["count"])
    means = list(map(float, stats.s["mean"]))
    stds = [((float(v) * (n - 1) / n) ** 0.5 if n > 0 else 0.0) for v in stats.s["variance"]]
    mean_arr = F.array(*[F.lit(m) for m in means])
    std_arr = F.array(*[F.lit(s if s > 0 else 1.0) for s in stds])
    arr = vector_to_array(vector_col)
    scaled = F.transform(arr, lambda x, i: (x - F.element_at(mean_arr, i + 1)) / F.element_at(std_arr, i + 1))
    return data.withColumn("scaled", scaled)


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    enc = encoded_customers(spark, base)
    return standardize(enc.data).select("phone", "split", "scaled")

"""Eight classifier families that predict purchase, and their evaluation.

Customers have a handful of categorical attributes, so many are of the same
kind: equal in all of them. Models are fitted on one row for each kind and label,
weighted by its number of customers, which gives the same loss, counts and
splits as a row for each customer. They score each kind once, and every customer
gets the prediction of their kind.

MLlib fits the models with distributed aggregation. Two families are not in
MLlib and are built from Spark operations:

* k-nearest neighbours by joins over distinct feature patterns (exact);
* an RBF-kernel SVM as a linear SVM over random Fourier features
  (Rahimi and Recht, 2007), which approximates the kernel.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadflow.functions.columns import half_up_pct
from leadflow.plans import domain as D
from leadflow.plans.customers import customers, customers_by_origin, registrant_customers
from leadflow.plans.features import Encoded, encode
from leadflow.plans.rebuild import stored
from leadflow.sources.tables import read_table
from leadflow.session import ensure_checkpoint_dir, fresh_dir

# Functions of this module run inside Python workers; ship them with the task
# instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
BOOSTING_ROUNDS = 200
FOREST_TREES = 100
MODEL_NAMES = {
    "knn": "KNN",
    "logistic_regression": "Logistic Regression",
    "linear_svm": "Linear SVM",
    "kernel_svm": "Kernel SVM",
    "decision_tree": "Decision Tree",
    "random_forest": "Random Forest",
    "gradient_boosting": "Gradient Boosting",
    "naive_bayes": "Naive Bayes",
}

#: Input rows for each partition of the training table.
ROWS_PER_PART = 100_000


def prepared(spark: SparkSession, base: str, table: Callable[[SparkSession, str], DataFrame] = customers) -> Encoded:
    """Encoded customers of ``table`` with lineage cut by checkpoints in the shared
    checkpoint folder, for models fitted on a row for each customer.

    The customer table is built once, hash-partitioned by phone into as many
    parts as its inputs' rows call for, whatever the cluster, and sorted within
    partitions: model fits
    are many small passes over it, and a fixed partitioning and row order
    keep per-partition sampling (random forest bootstraps) reproducible.
    The level vocabulary is fitted on that checkpoint, and the encoding is
    checkpointed again, so no fit re-runs the cleaning pipeline.
    """
    ensure_checkpoint_dir(spark)
    rows = sum(read_table(spark, base, name).count() for name in ("registrations", "enrollments"))
    n_parts = 8 + rows // ROWS_PER_PART
    cust = table(spark, base).repartition(n_parts, "phone").sortWithinPartitions("phone").checkpoint(eager=True)
    enc = encode(cust)
    cols = ["phone", "split", "label", "features", *[f"{f}_idx" for f in enc.features]]
    data = enc.data.select(*cols).withColumn("label", F.col("label").cast("double")).checkpoint(eager=True)
    return Encoded(data, enc.features, enc.levels)


def with_double_label(enc: Encoded) -> Encoded:
    return Encoded(enc.data.withColumn("label", F.col("label").cast("double")), enc.features, enc.levels)


def encoded(spark: SparkSession, base: str, table: Callable[[SparkSession, str], DataFrame] = customers) -> Encoded:
    """Encoded customers of ``table``, which is stored once. Encoding is cheap, and
    few steps read every customer, so it runs as they do."""
    attributes = table(spark, base).select("phone", *D.MODEL_FEATURES, "bought")
    return with_double_label(encode(stored(attributes, fresh_dir(spark, "customers"))))


def _train(data: DataFrame) -> DataFrame:
    return data.where(F.col("split") == "train")


def kinds(enc: Encoded) -> DataFrame:
    """(pattern, features, split, label, n): the number of customers of each
    kind, split and label, stored in a fixed order. Indicator vectors are made
    once for each kind, from its pattern."""
    counts = enc.data.groupBy(_pattern(enc).alias("pattern"), "split", "label").agg(F.count(F.lit(1)).alias("n"))
    ones = [(F.col("pattern")[i] == j).cast("double") for i, f in enumerate(enc.features) for j in range(len(enc.levels[f]))]
    vectors = counts.withColumn("_ones", array_to_vector(F.array(*ones).cast("array<double>")))
    features = F.col("features").alias("features", metadata=enc.data.schema["features"].metadata)
    each = VectorAssembler(inputCols=["_ones"], outputCol="features").transform(vectors)
    return stored(each.select("pattern", features, "split", "label", "n").orderBy("pattern", "split", "label"), fresh_dir(enc.data.sparkSession, "kinds"))


def by_kind(of_kinds: DataFrame, scored: DataFrame) -> DataFrame:
    """The predictions for each kind, beside its number ``n`` of customers in each
    split and with each label: enough to count by, without a row for each customer."""
    return of_kinds.select("pattern", "split", "label", "n").join(scored, "pattern", "left")


def by_customer(enc: Encoded, scored: DataFrame) -> DataFrame:
    """The predictions for each kind, given to its customers."""
    return enc.data.select("phone", "split", "label", _pattern(enc).alias("pattern")).join(scored, "pattern", "left")


def _out(scored: DataFrame, with_probability: bool = False) -> DataFrame:
    cols = [
        "phone",
        "split",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    ]
    if with_probability:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return scored.select(*cols)


# --- k nearest neighbours -----------------------------------------------------

def _pattern(enc: Encoded) -> F.Column:
    """Level index per feature, -1 for null: the customer's feature pattern."""
    parts = []
    for f in enc.features:
        n = len(enc.levels[f])
        idx = F.col(f"{f}_idx")
        parts.append(F.when(idx < n, idx.cast("int")).otherwise(F.lit(-1)))
    return F.array(*parts)


def _sq_distance(a: F.Column, b: F.Column) -> F.Column:
    """Squared Euclidean distance of two one-hot encodings given as patterns:
    0 per equal feature, 1 when exactly one is null, 2 otherwise."""
    per = F.zip_with(a, b, lambda x, y: F.when(x == y, 0).when((x < 0) | (y < 0), 1).otherwise(2))
    return F.aggregate(per, F.lit(0), lambda acc, v: acc + v)


def _vote(nearest: DataFrame) -> DataFrame:
    """(q, prediction) from the neighbours (q, n_label) of each pattern."""
    counts = nearest.groupBy("q").agg(F.sum("n_label").alias("_votes"), F.count(F.lit(1)).alias("_n"))
    return counts.select("q", F.when(2 * F.col("_votes") > F.col("_n"), 1.0).otherwise(0.0).alias("prediction"))


def _subsets(p: F.Column, differing: int) -> F.Column:
    """For every way to leave ``differing`` attributes out of a pattern: which
    are left out, the values of the others, and which of those left out are null."""
    ways = []
    for out in itertools.combinations(range(len(D.MODEL_FEATURES)), differing):
        kept = F.array(*[p[i] for i in range(len(D.MODEL_FEATURES)) if i not in out], F.lit(-2))
        blank = sum((F.when(p[i] < 0, 1 << i).otherwise(0) for i in out), F.lit(0))
        ways.append(F.struct(F.lit(str(out)).alias("out"), kept.alias("kept"), blank.alias("blank")))
    return F.array(*ways)


def nearest_patterns(queries: DataFrame, reps: DataFrame, k: int) -> DataFrame:
    """(q, n_phone, n_label, d2): the ``k`` nearest of ``reps`` for each pattern
    ``q``, searched by a growing number of differing attributes.

    Patterns that differ in ``m`` attributes agree in all others, so they meet in
    a join on those. Of the rows that agree there and have the same nulls among
    the ``m``, only the ``k`` with the lowest phones can be neighbours, as none of
    the others is nearer. So a pattern meets a fixed number of rows at each step,
    however many customers there are. A pattern is done when its ``k``-th
    neighbour is nearer than anything that differs in one more attribute.
    """
    done, found = [], None
    for differing in range(1, len(D.MODEL_FEATURES) + 1):
        lowest = Window.partitionBy("s.out", "s.kept", "s.blank").orderBy("n_phone")
        index = reps.select("pattern", "n_phone", "n_label", F.explode(_subsets(F.col("pattern"), differing)).alias("s"))
        index = index.withColumn("_rn", F.row_number().over(lowest)).where(F.col("_rn") <= k).select("s.out", "s.kept", "pattern", "n_phone", "n_label")
        asked = queries.select("q", F.explode(_subsets(F.col("q"), differing)).alias("s")).select("q", "s.out", "s.kept")
        met = asked.join(index, ["out", "kept"]).select("q", "n_phone", "n_label", _sq_distance(F.col("q"), F.col("pattern")).alias("d2"))
        if found is not None:
            met = met.unionByName(found.join(queries, "q", "left_semi"))
        place = F.row_number().over(Window.partitionBy("q").orderBy("d2", "n_phone"))
        found = met.distinct().withColumn("_r", place).where(F.col("_r") <= k).drop("_r").checkpoint()
        settled = found.groupBy("q").agg(F.count(F.lit(1)).alias("_n"), F.max("d2").alias("_far")).where((F.col("_n") == k) & (F.col("_far") <= differing))
        done.append(found.join(settled, "q", "left_semi"))
        queries = queries.join(settled, "q", "left_anti").checkpoint()
        if queries.isEmpty():
            break
    return reduce(DataFrame.unionByName, [*done, found.join(queries, "q", "left_semi")])


def knn_votes(enc: Encoded, k: int = 3) -> DataFrame:
    """(pattern, prediction): exact k-NN vote with Euclidean distance, ties by
    lower phone.

    Customers with equal attributes have the same neighbours, and of equal
    training rows only the ``k`` with the lowest phones can be among them. So
    the work is over distinct patterns, never over pairs of customers. A pattern
    that at least ``k`` training rows have is settled by these: they lie at
    distance 0. The others are searched for (see ``nearest_patterns``).
    """
    ensure_checkpoint_dir(enc.data.sparkSession)
    data = enc.data.withColumn("pattern", _pattern(enc))
    by_pattern = Window.partitionBy("pattern").orderBy("phone")
    first = _train(data).withColumn("_rn", F.row_number().over(by_pattern)).where(F.col("_rn") <= k)
    reps = first.select("pattern", F.col("phone").alias("n_phone"), F.col("label").alias("n_label")).checkpoint()
    common = reps.groupBy(F.col("pattern").alias("q")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select("q")
    own = reps.withColumnRenamed("pattern", "q")
    rare = data.select(F.col("pattern").alias("q")).distinct().join(common, "q", "left_anti").checkpoint()
    equal = own.join(rare, "q", "left_semi").withColumn("d2", F.lit(0))
    near = nearest_patterns(rare, reps, k).unionByName(equal).distinct()
    place = F.row_number().over(Window.partitionBy("q").orderBy("d2", "n_phone"))
    nearest = near.withColumn("_r", place).where(F.col("_r") <= k).select("q", "n_label")
    votes = _vote(nearest.unionByName(own.join(common, "q", "left_semi").select("q", "n_label")))
    return votes.withColumnRenamed("q", "pattern")


def knn_predict(enc: Encoded, k: int = 3) -> DataFrame:
    """Every customer with the vote of their nearest neighbours."""
    return by_customer(enc, knn_votes(enc, k))


# --- random Fourier features for the RBF kernel --------------------------------

def fourier_features(df: DataFrame, n_in: int, dim: int, gamma: float, seed: int = SEED) -> DataFrame:
    """Map ``features`` to sqrt(2/D) cos(Wx + b) with W ~ N(0, 2 gamma) and
    b ~ U[0, 2 pi): inner products approximate exp(-gamma |x - y|^2).

    The projection runs in an Arrow-batched pandas UDF (one matrix product
    per batch); W is small (inputs x D) and fixed by the seed.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_in, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
    scale = math.sqrt(2.0 / dim)

    @pandas_udf("array<double>")
    def project(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=object)
        x = np.vstack([np.asarray(v, dtype=float) for v in xs])
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    return df.withColumn("features", array_to_vector(project(vector_to_array("features"))))


# --- random forest ---------------------------------------------------------------

def fit_forest(of_kinds: DataFrame, n_trees: int = FOREST_TREES) -> list[RandomForestClassificationModel]:
    """The trees of a random forest, each fitted on its own bootstrap sample.

    MLlib draws every row Poisson(1) times for a tree. ``n`` such customers
    together are drawn Poisson(n) times, so that is the weight of their kind.
    """

    @pandas_udf("array<double>")
    def drawn(kind: pd.Series, n: pd.Series) -> pd.Series:
        draws = (np.random.default_rng([SEED, k % 2**64]).poisson(m, n_trees) for k, m in zip(kind.tolist(), n.tolist()))
        return pd.Series([d.astype(float) for d in draws], dtype=object)

    path = fresh_dir(of_kinds.sparkSession, "samples")
    train = _train(of_kinds).select("features", "label", F.posexplode(drawn(F.xxhash64("pattern", "label"), "n")).alias("tree", "weight"))
    train.write.partitionBy("tree").parquet(path)
    samples = of_kinds.sparkSession.read.schema(train.schema).parquet(path)

    def fit(tree: int) -> RandomForestClassificationModel:
        est = RandomForestClassifier(numTrees=1, bootstrap=False, maxDepth=5, impurity="gini", featureSubsetStrategy="sqrt", seed=SEED + tree, weightCol="weight")
        return est.fit(samples.where(F.col("tree") == tree))

    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(fit, range(n_trees)))


def score_forest(trees: list[RandomForestClassificationModel], of_kinds: DataFrame) -> DataFrame:
    """(pattern, probability, prediction) of each kind by the trees' averaged vote."""
    each = of_kinds.select("pattern", "features").dropDuplicates(["pattern"])
    votes = [
        tree.transform(each).select("pattern", F.struct(F.lit(i).alias("tree"), vector_to_array("probability")[1].alias("p")).alias("vote"))
        for i, tree in enumerate(trees)
    ]
    # Added up in the order of the trees, so that sums are the same in every run.
    total = F.aggregate(F.array_sort(F.collect_list("vote")), F.lit(0.0), lambda acc, v: acc + v["p"])
    chance = reduce(DataFrame.unionByName, votes).groupBy("pattern").agg((total / len(trees)).alias("p"))
    return chance.select("pattern", array_to_vector(F.array(1 - F.col("p"), "p")).alias("probability"), (F.col("p") > 0.5).cast("double").alias("prediction"))


# --- the eight families ----------------------------------------------------------

def _fit_score(estimator, of_kinds: DataFrame) -> DataFrame:
    """Fit on the train rows of ``kinds`` and score each kind once."""
    model = estimator.setWeightCol("n").fit(_train(of_kinds))
    return model.transform(of_kinds.select("pattern", "features").dropDuplicates(["pattern"]))


def _n_train(of_kinds: DataFrame) -> int:
    return _train(of_kinds).agg(F.sum("n")).first()[0]


def score_kinds(name: str, enc: Encoded, of_kinds: DataFrame) -> DataFrame:
    """(pattern, prediction) of one family, with ``probability`` where it has one."""
    if name == "knn":
        return knn_votes(enc, 3)
    if name == "logistic_regression":
        n = _n_train(of_kinds)
        return _fit_score(LogisticRegression(regParam=1.0 / n, elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-8), of_kinds)
    if name == "linear_svm":
        n = _n_train(of_kinds)
        return _fit_score(LinearSVC(regParam=1.0 / n, standardization=False, maxIter=200, tol=1e-8), of_kinds)
    if name == "kernel_svm":
        n_in = len(enc.slot_names())
        mapped = fourier_features(of_kinds, n_in, dim=256, gamma=1.0 / max(n_in, 1))
        n = _n_train(of_kinds)
        return _fit_score(LinearSVC(regParam=1.0 / (100.0 * n), standardization=False, maxIter=300, tol=1e-8), mapped)
    if name == "decision_tree_full":
        return _fit_score(DecisionTreeClassifier(maxDepth=30, impurity="gini", seed=SEED), of_kinds)
    if name == "decision_tree":
        return _fit_score(DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=SEED), of_kinds)
    if name == "random_forest":
        return score_forest(fit_forest(of_kinds), of_kinds)
    if name == "gradient_boosting":
        est = GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=5, stepSize=0.05, lossType="logistic", seed=SEED, checkpointInterval=10)
        return _fit_score(est, of_kinds)
    if name == "naive_bayes":
        return _fit_score(NaiveBayes(modelType="gaussian"), of_kinds)
    raise KeyError(name)


def predict(name: str, enc: Encoded) -> DataFrame:
    with_probability = name in ("logistic_regression", "random_forest")
    scored = score_kinds(name, enc, kinds(enc)).select("pattern", "prediction", *["probability"] * with_probability)
    return _out(by_customer(enc, stored(scored, fresh_dir(enc.data.sparkSession, "scores"))), with_probability)


def score_families(enc: Encoded, of_kinds: DataFrame) -> DataFrame:
    """(pattern, prediction, model) of every family, fitted concurrently.

    Each fit is a sequence of small distributed jobs (gradient boosting alone
    runs its rounds one after another), so the families are submitted from
    separate threads and Spark interleaves their tasks. Each family's
    predictions are stored as soon as its kinds are scored.
    """
    root = fresh_dir(enc.data.sparkSession, "scores")

    def one(item: tuple[str, str]) -> DataFrame:
        key, label = item
        scored = score_kinds(key, enc, of_kinds).select("pattern", "prediction", F.lit(label).alias("model"))
        return stored(scored, f"{root}/{key}")

    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:
        frames = list(pool.map(one, MODEL_NAMES.items()))
    return reduce(DataFrame.unionByName, frames)


def all_predictions(enc: Encoded) -> DataFrame:
    """Every customer with the predictions of every family."""
    scored = by_customer(enc, score_families(enc, kinds(enc)))
    return scored.select("phone", "split", *[F.col(c).cast("int").alias(c) for c in ("label", "prediction")], "model")


def all_kind_predictions(enc: Encoded) -> DataFrame:
    """Every kind, split and label with the predictions of every family and its
    number ``n`` of customers."""
    of_kinds = kinds(enc)
    return by_kind(of_kinds, score_families(enc, of_kinds))


def _total(condition: F.Column, n: F.Column | int) -> F.Column:
    """The customers in rows where ``condition`` holds, with ``n`` in each row."""
    return F.sum(F.when(condition, F.lit(n)).otherwise(0))


def accuracy(scored: DataFrame, n: F.Column | int = 1) -> DataFrame:
    """Share of right predictions; each row of ``scored`` stands for ``n`` customers."""
    acc = scored.groupBy("model", "split").agg(
        F.sum(F.lit(n)).alias("n_rows"),
        _total(F.col("label") == F.col("prediction"), n).alias("n_correct"),
    )
    return acc.withColumn("accuracy_pct", half_up_pct("n_correct", "n_rows"))


def confusion(scored: DataFrame, n: F.Column | int = 1) -> DataFrame:
    """Actual-by-predicted counts on test rows, all four cells per model; each
    row of ``scored`` stands for ``n`` customers."""
    test = scored.where(F.col("split") == "test")
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)])
    per = test.groupBy("model").agg(
        *[_total((F.col("label") == a) & (F.col("prediction") == p), n).alias(f"n{a}{p}") for a in (0, 1) for p in (0, 1)]
    )
    cell = F.when(F.col("c.actual") == 0, F.when(F.col("c.predicted") == 0, F.col("n00")).otherwise(F.col("n01"))).otherwise(
        F.when(F.col("c.predicted") == 0, F.col("n10")).otherwise(F.col("n11"))
    )
    return per.select("model", F.explode(cells).alias("c"), "n00", "n01", "n10", "n11").select(
        "model", F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"), cell.cast("long").alias("n")
    )


# --- registered queries --------------------------------------------------------

def _single(name: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return predict(name, encoded(spark, base))

    run.__name__ = name
    run.__doc__ = f"Per-customer predictions of the {name.replace('_', ' ')} model."
    return run


knn_classifier = _single("knn")
logistic_regression = _single("logistic_regression")
linear_svm = _single("linear_svm")
kernel_svm = _single("kernel_svm")
decision_tree_full = _single("decision_tree_full")
decision_tree = _single("decision_tree")
random_forest = _single("random_forest")
gradient_boosting = _single("gradient_boosting")
gaussian_naive_bayes = _single("naive_bayes")


def model_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return accuracy(all_kind_predictions(encoded(spark, base)), F.col("n"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return confusion(all_kind_predictions(encoded(spark, base)), F.col("n"))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    acc = accuracy(all_kind_predictions(encoded(spark, base)), F.col("n"))
    return acc.where(F.col("split") == "test").select("model", "accuracy_pct")


def registrants_only_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of the random forest on all customers, and on seminar
    registrants only, each beside the share of the more common label."""

    attributes = customers_by_origin(spark, base).select("phone", *D.MODEL_FEATURES, "bought", "registered")
    everyone = stored(attributes, fresh_dir(spark, "customers"))

    def scored(name: str, people: DataFrame) -> DataFrame:
        enc = with_double_label(encode(people))
        of_kinds = kinds(enc)
        return by_kind(of_kinds, score_kinds("random_forest", enc, of_kinds).select("pattern", "prediction")).withColumn("training_set", F.lit(name))

    is_test, bought, n = F.col("split") == "test", F.col("label") == 1, F.col("n")
    counts = scored("all customers", everyone).unionByName(scored("registrants", everyone.where("registered"))).groupBy("training_set").agg(
        _total(~is_test, n).alias("n_train"), _total(is_test, n).alias("n_test"),
        _total(is_test & (F.col("label") == F.col("prediction")), n).alias("n_correct"), _total(is_test & bought, n).alias("_bought"),
    )
    majority = F.greatest("_bought", F.col("n_test") - F.col("_bought"))
    return counts.withColumns({"accuracy_pct": half_up_pct("n_correct", "n_test"), "majority_pct": half_up_pct(majority, "n_test")}).drop("_bought")


def registrant_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of every model fitted and tested on seminar registrants
    only, beside the share of the more common label. Customers who enrolled
    without registering have no seminar attributes, which gives them away."""
    scored, n = all_kind_predictions(encoded(spark, base, registrant_customers)).where(F.col("split") == "test"), F.col("n")
    counts = scored.groupBy("model").agg(
        F.sum(n).alias("n_rows"), _total(F.col("label") == F.col("prediction"), n).alias("n_correct"), _total(F.col("label") == 1, n).alias("n_bought")
    )
    majority = F.greatest("n_bought", F.col("n_rows") - F.col("n_bought"))
    return counts.select(
        "model", "n_rows", half_up_pct("n_correct", "n_rows").alias("accuracy_pct"), half_up_pct(majority, "n_rows").alias("baseline_pct")
    )

"""Model checks: exact k-NN against brute force, the train/test split, the
scaler, and every classifier family beating the baseline on data with a
clear signal."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leadflow.plans import domain as D
from leadflow.plans import features as Fe
from leadflow.plans import models as M


def synthetic_customers(spark, n=600, seed=3):
    """Made-up customers: buyers are those with variation A and a high
    salary, with 3% of labels flipped."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = rng.choice(["A", "B", "C", None])
        s = rng.choice(["hi", "lo", "mid", None])
        ch = rng.choice(["fb", "web", "friend"])
        city = rng.choice(["台北", "台中", None])
        venue = rng.choice(["v1", "v2"])
        wd = rng.choice(["三", "六", None])
        buyer = (v == "A") and (s == "hi")
        flip = rng.random() < 0.03
        bought = D.BOUGHT if buyer != flip else D.NOT_BOUGHT
        rows.append((f"09{i:08d}", v, s, ch, city, venue, wd, bought))
    return spark.createDataFrame(rows, "phone string, variation string, salary_band string, channel string, city string, venue string, weekday string, bought string")


@pytest.fixture(scope="module")
def encoded(spark):
    enc = Fe.encode(synthetic_customers(spark))
    cols = ["phone", "split", "label", "features", *[f"{f}_idx" for f in enc.features]]
    data = enc.data.select(*cols).withColumn("label", F.col("label").cast("double")).cache()
    return Fe.Encoded(data, enc.features, enc.levels)


def test_split_share_and_stability(spark, encoded):
    a = {r.phone: r.split for r in encoded.data.collect()}
    b = {r.phone: r.split for r in encoded.data.repartition(5).select("phone", Fe.split_expr("phone").alias("split")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.22 < share < 0.38


def brute_force_knn(enc, k=3):
    rows = enc.data.select("phone", "split", "label", vector_to_array("features").alias("x")).collect()
    train = [(r.phone, r.label, np.array(r.x)) for r in rows if r.split == "train"]
    want = {}
    for r in rows:
        x = np.array(r.x)
        ranked = sorted(train, key=lambda t: (float(((t[2] - x) ** 2).sum()), t[0]))[:k]
        want[r.phone] = int(sum(t[1] for t in ranked) * 2 > len(ranked))
    return want


def test_knn_matches_brute_force(spark, encoded):
    got = {r.phone: r.prediction for r in M._out(M.knn_predict(encoded, 3)).collect()}
    assert got == brute_force_knn(encoded)


def test_knn_matches_brute_force_on_crowded_patterns(spark):
    """Made-up customers over two levels per feature, so most patterns hold
    many training rows, plus a few rows of all-null and one-off patterns."""
    rng = random.Random(11)
    rows = []
    for i in range(500):
        pick = [rng.choice(["a", "b"]) for _ in range(6)]
        bought = D.BOUGHT if rng.random() < (0.7 if pick[0] == "a" else 0.2) else D.NOT_BOUGHT
        rows.append((f"09{i:08d}", *pick, bought))
    for i in range(500, 512):
        pick = [rng.choice(["a", "b", None]) for _ in range(6)]
        rows.append((f"09{i:08d}", *pick, rng.choice([D.BOUGHT, D.NOT_BOUGHT])))
    rows.append(("0900000999", None, None, None, None, None, None, D.NOT_BOUGHT))
    cust = spark.createDataFrame(rows, "phone string, variation string, salary_band string, channel string, city string, venue string, weekday string, bought string")
    enc = Fe.encode(cust)
    enc = Fe.Encoded(enc.data.withColumn("label", F.col("label").cast("double")), enc.features, enc.levels)
    got = {r.phone: r.prediction for r in M._out(M.knn_predict(enc, 3)).collect()}
    assert got == brute_force_knn(enc)


def test_standardize_uses_train_population_stats(spark, encoded):
    out = Fe.standardize(encoded.data).select("split", vector_to_array("features").alias("x"), "scaled").collect()
    x_train = np.array([r.x for r in out if r.split == "train"])
    mean, std = x_train.mean(axis=0), x_train.std(axis=0)
    std[std == 0] = 1.0
    for r in out[:50]:
        assert np.allclose(r.scaled, (np.array(r.x) - mean) / std)


@pytest.mark.parametrize("name", ["logistic_regression", "linear_svm", "kernel_svm", "decision_tree", "decision_tree_full", "random_forest", "knn"])
def test_model_beats_baseline(spark, encoded, name):
    pred = M.predict(name, encoded)
    acc = M.accuracy(pred.withColumn("model", F.lit(name))).collect()
    test = next(r for r in acc if r.split == "test")
    labels = [r.label for r in encoded.data.where("split = 'test'").select("label").collect()]
    majority = max(sum(labels), len(labels) - sum(labels)) / len(labels)
    assert test.n_correct / test.n_rows >= majority - 0.01


def test_boosting_and_comparison(spark, encoded, monkeypatch):
    monkeypatch.setattr(M, "BOOSTING_ROUNDS", 5)
    scored = M.all_predictions(encoded).persist()
    customers = {r.phone: (r.split, int(r.label)) for r in encoded.data.collect()}
    rows = scored.collect()
    assert {(r.model, r.phone, r.split, r.label) for r in rows} == {(m, p, *c) for m in M.MODEL_NAMES.values() for p, c in customers.items()}
    assert len(rows) == len(M.MODEL_NAMES) * len(customers)
    for r in M.accuracy(scored).collect():
        own = [x for x in rows if x.model == r.model and x.split == r.split]
        assert (r.n_rows, r.n_correct) == (len(own), sum(x.label == x.prediction for x in own))
        if r.model == M.MODEL_NAMES["gradient_boosting"]:
            assert r.n_correct > 0.9 * r.n_rows  # 3% of labels are flipped


def test_confusion_cells_sum_to_test_size(spark, encoded):
    pred = M.predict("logistic_regression", encoded).withColumn("model", F.lit("lr"))
    cells = M.confusion(pred).collect()
    acc = next(r for r in M.accuracy(pred).collect() if r.split == "test")
    assert len(cells) == 4
    assert sum(c.n for c in cells) == acc.n_rows
    assert sum(c.n for c in cells if c.actual == c.predicted) == acc.n_correct


def test_kernel_features_solve_xor(spark):
    rows = [(float(a), float(b), float(a != b)) for a, b in itertools.product([0, 1], repeat=2)] * 40
    df = spark.createDataFrame(rows, "a double, b double, label double")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.classification import LinearSVC

    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    mapped = M.fourier_features(data, 2, dim=256, gamma=0.5)
    model = LinearSVC(regParam=1.0 / (100.0 * 160), maxIter=300).fit(mapped)
    got = model.transform(mapped).where(F.col("prediction") == F.col("label")).count()
    assert got == 160


def test_naive_bayes_closed_form(spark, encoded):
    rows = encoded.data.select("phone", "split", "label", vector_to_array("features").alias("x")).collect()
    xt = np.array([r.x for r in rows if r.split == "train"])
    yt = np.array([r.label for r in rows if r.split == "train"])
    eps = 1e-9 * xt.var(axis=0).max()
    params = []
    for c in (0.0, 1.0):
        xc = xt[yt == c]
        params.append((np.log(len(xc) / len(xt)), xc.mean(axis=0), xc.var(axis=0) + eps))

    def predict(x):
        scores = [lp - 0.5 * np.sum(np.log(2 * np.pi * v)) - 0.5 * np.sum((x - m) ** 2 / v) for lp, m, v in params]
        return int(scores[1] > scores[0])

    want = {r.phone: predict(np.array(r.x)) for r in rows}
    got = {r.phone: r.prediction for r in M.predict("naive_bayes", encoded).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["linear_svm", "kernel_svm", "gradient_boosting"])
def test_fits_read_each_kind_of_customer_once(spark, encoded, monkeypatch, name):
    """Customers that are equal in attributes and label are one weighted row of a
    fit, so that its work doesn't grow with their number."""
    monkeypatch.setattr(M, "BOOSTING_ROUNDS", 2)
    estimator, read = {"gradient_boosting": M.GBTClassifier}.get(name, M.LinearSVC), []
    fit = estimator.fit
    monkeypatch.setattr(estimator, "fit", lambda self, rows, *args: read.append(rows.count()) or fit(self, rows, *args))
    assert M.predict(name, encoded).count() == encoded.data.count()
    assert read == [encoded.data.where("split = 'train'").groupBy("features", "label").count().count()]


def test_weighted_kinds_give_the_model_of_all_customers(spark, encoded):
    n = encoded.data.where("split = 'train'").count()
    plain = M.LinearSVC(regParam=1.0 / n, standardization=False, maxIter=200, tol=1e-8).fit(encoded.data.where("split = 'train'"))
    want = {r.phone: int(r.prediction) for r in plain.transform(encoded.data).collect()}
    assert {r.phone: r.prediction for r in M.predict("linear_svm", encoded).collect()} == want


def test_accuracies_are_counted_by_kind(spark, encoded, monkeypatch):
    """Counts over kinds are those over customers, and need no row for each."""
    monkeypatch.setattr(M, "BOOSTING_ROUNDS", 2)
    monkeypatch.setattr(M, "MODEL_NAMES", {k: M.MODEL_NAMES[k] for k in ("decision_tree", "naive_bayes", "gradient_boosting")})
    by_kind = M.all_kind_predictions(encoded).persist()
    by_customer = M.all_predictions(encoded).persist()
    n_kinds = encoded.data.groupBy("features", "split", "label").count().count()
    assert by_kind.count() == 3 * n_kinds < by_customer.count()
    assert set(M.accuracy(by_kind, F.col("n")).collect()) == set(M.accuracy(by_customer).collect())
    assert set(M.confusion(by_kind, F.col("n")).collect()) == set(M.confusion(by_customer).collect())


def test_kinds_have_the_vectors_of_their_customers(spark, encoded):
    want = {(r.features, r.split, r.label, r["count"]) for r in encoded.data.groupBy("features", "split", "label").count().collect()}
    got = M.kinds(encoded)
    assert {(r.features, r.split, r.label, r.n) for r in got.collect()} == want
    assert got.schema["features"].metadata == encoded.data.schema["features"].metadata

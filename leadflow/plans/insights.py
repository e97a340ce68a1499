"""Model inspection and the browsing-based propensity model: the depth-5
tree's leaves as customer segments, forest feature importances, and a
random forest on profile and browsing features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.columns import half_up_pct
from leadflow.plans import domain as D
from leadflow.plans.customers import customers, load_profiles
from leadflow.plans.features import split_expr
from leadflow.plans.models import SEED, _out, _train, encoded, fit_forest, kinds, prepared
from leadflow.plans.web import browse_features, load_hits
from leadflow.session import ensure_checkpoint_dir, fresh_dir


def _tree_nodes(spark: SparkSession, model) -> dict[int, dict]:
    """Node table of a fitted tree, read from its saved form (at most
    2^(depth+1) - 1 rows for a depth-limited tree)."""
    path = fresh_dir(spark, "tree_model")
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    return {r.id: r.asDict(recursive=True) for r in rows}


def _leaf_rules(nodes: dict[int, dict], slots: list[tuple[str, str]]) -> list[tuple[int, list[tuple[int, bool]]]]:
    """(leaf id, [(slot, indicator is 1?)...]) for every leaf, root first."""
    child_ids = {n["leftChild"] for n in nodes.values()} | {n["rightChild"] for n in nodes.values()}
    root = next(i for i in nodes if i not in child_ids)
    out = []
    stack = [(root, [])]
    while stack:
        nid, path = stack.pop()
        n = nodes[nid]
        if n["leftChild"] < 0:
            out.append((nid, path))
            continue
        split = n["split"]
        j = split["featureIndex"]
        vals = split["leftCategoriesOrThreshold"]
        if split["numCategories"] < 0:
            left_is_one = 1.0 <= vals[0]
        else:
            left_is_one = 1.0 in vals
        stack.append((n["rightChild"], path + [(j, not left_is_one)]))
        stack.append((n["leftChild"], path + [(j, left_is_one)]))
    return sorted(out)


def _rule_text(path: list[tuple[int, bool]], slots: list[tuple[str, str]]) -> str:
    if not path:
        return "all customers"
    parts = []
    for j, one in path:
        f, lvl = slots[j]
        parts.append(f"{f} {'=' if one else '!='} '{lvl}'")
    return " AND ".join(parts)


def _rule_column(path: list[tuple[int, bool]], arr: Column) -> Column:
    cond = F.lit(True)
    for j, one in path:
        cond = cond & ((arr[j] > 0.5) if one else (arr[j] <= 0.5))
    return cond


def tree_segments(spark: SparkSession, base: str) -> DataFrame:
    """Each leaf of the depth-5 tree as a segment: rule, size, purchase rate."""
    enc = prepared(spark, base)
    model = DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=SEED).fit(_train(enc.data))
    slots = enc.slot_names()
    leaves = _leaf_rules(_tree_nodes(spark, model), slots)
    arr = vector_to_array("features")
    leaf = None
    for nid, path in leaves:
        cond = _rule_column(path, F.col("_arr"))
        leaf = F.when(cond, F.lit(nid)) if leaf is None else leaf.when(cond, F.lit(nid))
    rules = F.create_map(*[x for nid, path in leaves for x in (F.lit(nid), F.lit(_rule_text(path, slots)))])
    seg = (
        enc.data.withColumn("_arr", arr)
        .withColumn("leaf", leaf.cast("int"))
        .groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("label") == 1.0).alias("n_bought"))
    )
    return seg.select(
        "leaf", rules[F.col("leaf")].alias("rule"), "n_customers", "n_bought", half_up_pct("n_bought", "n_customers").alias("bought_pct")
    )


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean impurity decrease of each indicator in the 100-tree forest."""
    enc = encoded(spark, base)
    total = sum(tree.featureImportances.toArray() for tree in fit_forest(kinds(enc)))
    imp = total / (total.sum() or 1.0)
    slots = enc.slot_names()
    rows = [(f, lvl, float(imp[j])) for j, (f, lvl) in enumerate(slots)]
    df = spark.createDataFrame(rows, "feature string, level string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature", "level")
    return df.withColumn("rank", F.row_number().over(w))


PROFILE_NUMERIC = ("age_value", "n_sessions", "n_hits", "total_session_seconds", "mean_session_seconds", "n_product_hits", "product_seconds")


def propensity_rows(cust: DataFrame, profiles: DataFrame, browse: DataFrame) -> DataFrame:
    """Customers with a profile, their profile attributes and browsing
    features (0 for visitors without hits)."""
    p = profiles.select("phone", "gender", "age", F.col("technical").cast("string").alias("technical"))
    b = browse.drop("user_id")
    j = cust.select("phone", "bought").join(p, "phone").join(b, "phone", "left")
    zero = {c: 0 for c in PROFILE_NUMERIC if c != "age_value"}
    return (
        j.fillna(zero)
        .withColumn("age_value", F.coalesce(F.col("age").cast("double"), F.lit(-1.0)))
        .withColumn("label", (F.col("bought") == D.BOUGHT).cast("double"))
        .withColumn("split", split_expr("phone"))
    )


def profile_propensity(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows = propensity_rows(customers(spark, base), load_profiles(spark, base), browse_features(load_hits(spark, base)))
    cats = ["gender", "technical"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], dropLast=True),
            VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + list(PROFILE_NUMERIC), outputCol="features"),
        ]
    )
    data = pipe.fit(rows).transform(rows).select("phone", "split", "label", "features").checkpoint(eager=True)
    est = RandomForestClassifier(numTrees=100, maxDepth=5, impurity="gini", featureSubsetStrategy="sqrt", seed=SEED)
    model = est.fit(_train(data))
    return _out(model.transform(data), with_probability=True)

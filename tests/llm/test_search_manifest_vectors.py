"""Rankings, manifests and vector links against plain versions without Spark."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import lexical_search, merkle, vector_links

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_hand(docs, items, k):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
    rows = []
    for item, text in items:
        scores = []
        for key, c in counts:
            evened = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * evened)) for t in set(terms(text)) if t in c)
            scores += [(-score, key is None, key)] if score > 0 else []
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (*s[:2], s[2] or 0))[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("cells, item_bytes", [(1 << 23, 1 << 18), (2000, 300)])
def test_rankings_equal_scoring_every_document(spark, monkeypatch, cells, item_bytes):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "FIRST", 20)
    rng = random.Random(1)
    words = [f"W{int(rng.paretovariate(0.6))}é" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]
    docs = list(enumerate(texts)) + [(None, texts[0]), (900, texts[0]), (900, texts[0]), (901, None), (902, " -- "), (2**62, texts[1])]
    items = [(i, ", ".join(rng.choices(words, k=12))) for i in range(15)] + [(15, None), (16, "unheard"), (None, texts[0]), (3, texts[2])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, length int").repartition(3)
    got = lexical_search.ranked(table, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert Counter(tuple(r) for r in got) == ranked_by_hand(docs, items, 7)


def test_rankings_of_odd_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "you idiot"), (2, "word"), (3, "")], "item_id long, text string")
    assert {(r.item, r.doc) for r in lexical_search.ranked(odd_docs, items).collect()} == {(1, 9), (2, 7)}
    assert lexical_search.ranked(odd_docs.limit(0), items).count() == lexical_search.ranked(odd_docs, items.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """The root over ``nodes`` and each one's siblings, level by level."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), merkle.FANOUT):
            run = nodes[at : at + merkle.FANOUT]
            for i, below in enumerate(under[at : at + merkle.FANOUT]):
                for leaf in below:
                    beside[leaf] += run[:i] + run[i + 1 :]
            above.append(digest(*run))
        under = [sum(under[at : at + merkle.FANOUT], []) for at in range(0, len(nodes), merkle.FANOUT)]
        nodes = above
    return nodes[0], beside


def test_manifest_equals_a_tree_built_by_hand(spark):
    rng = random.Random(2)
    rows = [(i, "hot" if i % 3 else rng.choice(["a", "é", "", None, "B"]), rng.choice([None, "", "a\nb", "ü" * 9])) for i in range(150)]
    rows.append((500, "alone", "x"))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = table.select("*", merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"))
    got = {r.doc_id: r for r in merkle.manifest(leaves, "source", "doc_id").withColumns({
        "folded": merkle.folded(F.col("leaf"), F.col("path")), "wrong": merkle.folded(F.lit("0"), F.col("path")), "proof": merkle.path_digest(F.col("path"))
    }).collect()}
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_by_hand([digest(*map(written, r)) for r in rows if r[1] == s]) for s in sources]
    root, above = tree_by_hand([t[0] for t in trees])
    for source, (subroot, beside), higher in zip(sources, trees, above):
        for row, own in zip([r for r in rows if r[1] == source], beside):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root, found.folded) == (digest(*map(written, row)), subroot, root, root)
            assert found.proof == digest(*own, *higher) and found.wrong != root
    assert len(got) == len(rows)


def test_manifest_of_odd_and_empty_tables(spark, odd_docs):
    leaves = odd_docs.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("text")))
    rows = merkle.manifest(leaves, "source", "doc_id").withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == odd_docs.count() and all(r.folded == r.root for r in rows) and len({r.root for r in rows}) == 1
    assert merkle.manifest(leaves.limit(0), "source", "doc_id").count() == 0


def linked_by_hand(rows, least):
    """Links of every row and the smallest id of its group."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(rows[i][1]) for i in usable)
    matrix = np.array([rows[i][1] + [0.0] * (width - len(rows[i][1])) for i in usable])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    link = matrix @ matrix.T >= least
    np.fill_diagonal(link, False)
    first = np.array([rows[i][0] for i in usable])
    while not (first == (new := np.minimum(first, np.where(link, first, 1 << 60).min(axis=1)))).all():
        first = new
    found = {i: (int(n), int(f)) for i, n, f in zip(usable, link.sum(axis=1), first)}
    return Counter((key, *found.get(i, (0, key))) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("width, tile", [(1, 8), (2, 8), (20, 8), (40, 64)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, width, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(40, width))
    vectors = [list(map(float, centres[rng.integers(40)] + rng.normal(size=width) * rng.choice([0, 0.2, 0.4]))) for _ in range(300)]
    vectors += [vectors[0]] * 60 + [[x * 1e200 for x in vectors[1]], [x * 1e-200 for x in vectors[2]], [-x for x in vectors[3]], vectors[4][:-1] or [1.0]]
    vectors += [None, [], [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] + [1.0] * (width - 1)]
    rows = [(i * 7 % 1009, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = vector_links.vector_groups(table).collect()
    assert Counter(tuple(r) for r in got) == linked_by_hand(rows, 0.9)


def test_vectors_without_ids_and_without_others(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (5, [1.0, 0.01]), (7, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in vector_links.vector_groups(table).collect()} == {(None, 1, 5), (5, 1, 5), (7, 0, 7)}
    assert [tuple(r) for r in vector_links.vector_groups(table.where("vec_id = 7")).collect()] == [(7, 0, 7)]
    assert vector_links.vector_groups(table.limit(0)).count() == 0

"""Tiling, label chains and source targets against plain versions."""

import itertools
import random

import numpy as np
import pytest

from leadflow.llm import decontamination, mixing
from leadflow.llm.chain import Chain


def tiled_by_definition(item, text, least):
    """Mark the longest run that both still have, the first of equal ones, until none is left."""
    item, text, covered = list(item), list(text), 0

    def run(i, j):
        n = 0
        while i + n < len(item) and j + n < len(text) and item[i + n] and item[i + n] == text[j + n]:
            n += 1
        return n

    while True:
        n, i, j = max(((run(i, j), -i, -j) for i in range(len(item)) for j in range(len(text))), default=(0, 0, 0))
        if n < least:
            return covered
        item[-i : n - i], text[-j : n - j] = [None] * n, [0] * n
        covered += n


def test_tiles_equal_their_definition():
    rng = random.Random(5)
    for _ in range(400):
        words = rng.choice([3, 6, 30])
        item = [rng.randint(1, words) for _ in range(rng.randrange(25))]
        parts = [item[a : a + rng.randint(2, 12)] for a in (rng.randrange(25) for _ in range(4))]
        text = [w for part in parts for w in [*part, *(rng.randint(0, words) for _ in range(rng.randrange(3)))]]
        assert decontamination.tiled(item, text, 3) == tiled_by_definition(item, text, 3), (item, text)


def test_chain_equals_all_labelings():
    rng = np.random.default_rng(3)
    lengths, kinds = [3, 0, 1, 5], 3
    chain = Chain(rng.normal(size=(4, kinds)), rng.normal(size=(kinds, kinds)))
    rows = rng.normal(size=(sum(lengths), 4))
    marginals, steps = chain.marginals(rows, lengths)
    best, expected, start = chain.best(rows, lengths), np.zeros((kinds, kinds)), 0
    for n in lengths:
        local, odds = rows[start : start + n] @ chain.weights, {}
        for labels in itertools.product(range(kinds), repeat=n):
            pairs = list(zip(labels, labels[1:]))
            odds[labels] = np.exp(sum(local[i, k] for i, k in enumerate(labels)) + sum(chain.steps[p] for p in pairs))
        total = sum(odds.values())
        for i, k in itertools.product(range(n), range(kinds)):
            assert marginals[start + i, k] == pytest.approx(sum(o for labels, o in odds.items() if labels[i] == k) / total)
        for labels, o in odds.items():
            for p in zip(labels, labels[1:]):
                expected[p] += o / total
        assert tuple(best[start : start + n]) == max(odds, key=odds.get)
        start += n
    assert steps == pytest.approx(expected)


def shared_out(sizes, weights, ratio, most):
    """Share by weight; what is above a source's limit is shared again among the others."""
    target, left, still = dict.fromkeys(sizes, 0.0), ratio * sum(sizes.values()), set(sizes)
    while still and left > 1e-9:
        total = sum(weights[s] for s in still)
        for s in still:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in still)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        still = {s for s in still if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_sharing_step_by_step(spark, seed):
    rng = random.Random(seed)
    names = [*"aZé", "", None][: seed + 2]
    sizes = {s: rng.choice([0, 3, 40, 900]) for s in names}
    docs = [(i, s, " ".join(["w"] * part)) for i, (s, part) in enumerate((s, p) for s, n in sizes.items() for p in (n // 3, n - n // 3))]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    ordered = sorted(names, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}, 1.5, 2.0)
    for r in mixing.with_copies(table, **mixing.SETTINGS).collect():
        source = r.doc.source
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(want[source]))
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= int(rate) + 1

"""What the models say about customers, and rankings over many ranges."""

import random
from collections import Counter

import pytest

from leadflow.operators import profile
from leadflow.plans import insights


def test_importances_sum_to_one(spark, small_dir):
    rows = insights.feature_importance(spark, small_dir).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1)
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, len(rows) + 1))
    assert by_rank == sorted(rows, key=lambda r: (-r.importance, r.feature, r.level.encode()))


def test_value_counts_rank_across_ranges(spark):
    rng = random.Random(5)
    rows = [(f"v{int(rng.expovariate(0.01))}", rng.choice(["a", "b", None])) for _ in range(3000)]
    # Without coalescing, the counts stay in several ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = profile.value_counts(spark.createDataFrame(rows, "x string, y string"), ["x", "y"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = set()
    for at, name in enumerate("xy"):
        counts = Counter(r[at] for r in rows if r[at] is not None)
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        want |= {(name, value, n, i) for i, (value, n) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)

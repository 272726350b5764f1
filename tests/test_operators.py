import pytest
from pairflow.operators.sketches import heavy_hitters

LETTERS = [("a", 10), ("b", 7), ("c", 15), ("d", 11)]


def test_heavy_hitters_bound(spark):
    import random

    rnd = random.Random(1)
    items = [("hot" if rnd.random() < 0.3 else f"x{rnd.randrange(3000)}",) for _ in range(30000)]
    df = spark.createDataFrame(items, "k string").repartition(6)
    summary, n = heavy_hitters(df, "k", 50)
    assert n == len(items)
    est = {r.k: r.est for r in summary.collect()}
    true = {}
    for (k,) in items:
        true[k] = true.get(k, 0) + 1
    for k, e in est.items():
        assert true[k] - len(items) / 51 <= e <= true[k]
    assert "hot" in est

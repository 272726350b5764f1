"""Vector operators against brute force on made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairflow.llm import hard_negatives, top_k
from pairflow.llm.vectors import usable

SCHEMA = "vec_id long, label int, embedding array<double>"


def rows_with_odd_ones(rng):
    centres = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(4)]
    rows = [(i, rng.randint(0, 3), [x + rng.gauss(0, 0.1) for x in centres[i % 4]]) for i in range(300)]
    rows += [(400 + i, i % 3, [0.25] * 8) for i in range(40)]  # many equal vectors
    return rows + [(500, 1, None), (501, 1, [0.1, None] + [0.0] * 6), (502, 1, [math.nan] * 8), (503, 1, [math.inf] + [0.0] * 7),
                   (504, None, [0.2] * 8), (505, 2, [0.5, 0.5]), (550, 2, []), (560, 0, [0.0] * 8)]


def whole(rows):
    held = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, label, v + [0] * (8 - len(v))) for i, label, v in held]


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("factor", [1, 2.0**22])
def test_search_equals_brute_force(spark, monkeypatch, factor):
    monkeypatch.setattr(top_k, "QUERY_VALUES", 100)  # several passes
    rows = [(i, label, v and [x and x * factor for x in v]) for i, label, v in rows_with_odd_ones(random.Random(1))]
    table = usable(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = top_k.search(table, table.where("vec_id % 10 = 0"), 5)
    held, expected = whole(rows), []
    for q, _, a in held:
        if q % 10 == 0:
            near = sorted((-dot(a, b), i) for i, _, b in held if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(near)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k.search(table.limit(0), table.limit(0), 5).count() == 0
    few = top_k.search(table.where("vec_id < 3"), table.where("vec_id < 1"), 5)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE", 7)
    monkeypatch.setattr(hard_negatives, "TREES", 2)
    rows = rows_with_odd_ones(random.Random(2))
    table = usable(spark.createDataFrame(rows, SCHEMA).repartition(4), "label").where("label is not null")
    found = hard_negatives.mined(table, table.where("vec_id % 10 = 0"))
    held, expected = [r for r in whole(rows) if r[1] is not None], []
    for anchor, label, a in held:
        if anchor % 10:
            continue
        scored = sorted((-dot(a, v), i, other) for i, other, v in held if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            expected += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits)]
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.mined(table.limit(0), table.limit(0)).count() == 0


def test_few_rows_are_scored_again():
    rng = np.random.default_rng(3)
    anchors = rng.integers(-50, 50, (40, 16)) // 10 + rng.integers(-50, 50, 16)
    rows = rng.integers(-50, 50, (4000, 16))
    order, parent, distance = hard_negatives.spanning_tree(anchors)
    least = np.sort(rows @ anchors[order].T, axis=0)[-5]
    window = lambda i: (least[i], np.inf, np.ones(len(rows), bool))
    for i, found, _ in hard_negatives.in_window(anchors[order], parent, distance, rows, window):
        assert set(found) == set(np.flatnonzero(rows @ anchors[order[i]] >= least[i]))
    assert (parent[1:] < np.arange(1, 40)).all() and parent[0] == -1


def test_documents_without_change_keep_numbers_whole(spark):
    found = usable(spark.createDataFrame([(1, 0, [-0.001, 0.0, 0.5])], SCHEMA)).select(F.col("vector")).first()[0]
    assert found == [-1, 0, 128]

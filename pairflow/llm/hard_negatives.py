"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels in a score window.

Anchors are many and close to each other, so scores of one bound those of the next.  Blocks of
anchors are joined by minimum spanning trees.  If ``s`` is a row's score at the parent, its
score at the child lies within ``s`` plus or minus the edge's length times the row's norm.  Only
rows whose bounds overlap the window are scored again; the others pass their bounds on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairflow.llm.components import written
from pairflow.llm.vectors import ROWS, Best, matrix, same_width
from pairflow.session import fresh_path

#: Anchors of one tree.  A task holds two bounds for each of them and each of ROWS rows.
TREE = 512
#: Trees that are broadcast at once; more anchors make more passes.
TREES = 32


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which anchors join the tree, the parent's place in it (-1 for the root) and the distance."""
    vectors = vectors.astype(np.float64)
    near, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    order, place, away = [], np.full(len(vectors), -1), np.ones(len(vectors), bool)
    for at in range(len(vectors)):
        new = int(np.argmin(np.where(away, near, np.inf))) if at else 0
        order.append(new)
        place[new], away[new] = at, False
        distance = np.sqrt(((vectors - vectors[new]) ** 2).sum(1))
        closer = away & (distance < near)
        near[closer], parent[closer] = distance[closer], new
    order = np.array(order, np.int64)
    return order, np.where(parent[order] < 0, -1, place[parent[order]]), np.where(parent[order] < 0, 0.0, near[order])


def trees(anchors: DataFrame) -> DataFrame:
    """``anchors`` with their ``tree`` and, in it, ``place``, ``parent`` and ``distance``."""
    blocks = max(1, -(-anchors.count() // TREE))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["vector"]))
        order, parent, distance = spanning_tree(np.array([np.pad(x, (0, width - len(x))) for x in rows["vector"]]))
        return rows.iloc[order].assign(place=np.arange(len(order)), parent=parent, distance=distance)

    dealt = anchors.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("tree"))
    return written(dealt.groupBy("tree").applyInPandas(join, "vec_id long, label int, vector array<long>, tree long, place int, parent int, distance double"), "anchor-trees")


def in_window(vectors: np.ndarray, parent: np.ndarray, distance: np.ndarray, rows: np.ndarray,
              window: Callable[[int], tuple[float, float, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a tree, the rows whose score may lie in its window, and their scores.

    ``window`` gives the lowest and highest score wanted and which rows count at all.
    """
    vectors, rows = same_width(vectors, rows)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(1))
    middle, radius = np.zeros((len(vectors), len(rows))), np.zeros((len(vectors), len(rows)))
    for at in range(len(vectors)):
        low, high, counts = window(at)
        if parent[at] >= 0:
            middle[at], radius[at] = middle[parent[at]], radius[parent[at]] + distance[at] * norms
            spare = 1 + 1e-9 * (np.abs(middle[at]) + radius[at])  # for rounding
            chosen = np.flatnonzero(counts & (middle[at] + radius[at] + spare >= low) & (middle[at] - radius[at] - spare <= high))
        else:
            chosen = np.arange(len(rows))
        score = rows[chosen] @ vectors[at]
        middle[at, chosen], radius[at, chosen] = score, 0
        wanted = counts[chosen] & (score >= low) & (score <= high)
        yield at, chosen[wanted], score[wanted].astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2))


def mined(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``vector`` (whole numbers).  An
    anchor's positives are the other rows of its label with the highest inner products.  A
    negative has another label and between ``low`` and ``high`` percent of the positive's
    score.  Ties go to smaller ids; where fewer rows qualify, fewer are returned.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "hard-negatives")
    rows, joined = rows.select("vec_id", F.col("label").cast("int"), "vector"), trees(anchors)
    passes = -(-((joined.agg(F.max("tree")).first()[0] or 0) + 1) // TREES)
    liked = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    for at in range(passes):
        held = joined.where(F.floor(F.col("tree") / TREES) == at).orderBy("tree", "place").toPandas()
        groups = [(g["vec_id"].to_numpy(), g["label"].to_numpy(), matrix(pa.array(g["vector"].tolist(), pa.list_(pa.int64()))), g["parent"].to_numpy(), g["distance"].to_numpy())
                  for _, g in held.groupby("tree")]
        shared = spark.sparkContext.broadcast(groups)

        def like(batches, shared=shared):
            kept = [Best(len(group[0]), positives) for group in shared.value]
            for ids, labels, vectors in _slices(batches):
                for best, (own, label, wanted, parent, distance) in zip(kept, shared.value):
                    last = lambda i, best=best: -np.inf if best.ids[i, -1] == np.iinfo(np.int64).max else best.scores[i, -1]
                    window = lambda i, own=own, label=label, last=last: (last(i), np.inf, (labels == label[i]) & (ids != own[i]))
                    for i, found, score in in_window(wanted, parent, distance, vectors, window):
                        best.add(np.full(len(found), i), score, ids[found])
            for best, group in zip(kept, shared.value):
                i, score, vec_id = best.found()
                yield pa.RecordBatch.from_arrays([pa.array(group[0][i]), pa.array(vec_id), pa.array(score)], names=["anchor_id", "vec_id", "score"])

        close = (rows.mapInArrow(like, "anchor_id long, vec_id long, score long")
                 .withColumn("rank", F.row_number().over(liked)).where(F.col("rank") <= positives).toPandas())
        of = {a: (g["vec_id"].to_numpy(), g["score"].to_numpy()) for a, g in close.groupby("anchor_id")}
        pairs = spark.sparkContext.broadcast(of)

        def unlike(batches, shared=shared, pairs=pairs):
            none = np.zeros(0, np.int64), np.zeros(0, np.int64)
            aims = [[pairs.value.get(a, none) for a in group[0].tolist()] for group in shared.value]
            kept = [Best(len(group[0]) * positives, negatives) for group in shared.value]
            for ids, labels, vectors in _slices(batches):
                for best, aim, (own, label, wanted, parent, distance) in zip(kept, aims, shared.value):
                    def window(i, best=best, aim=aim, label=label):
                        scores = aim[i][1]
                        full = best.ids[i * positives:i * positives + len(scores), -1] != np.iinfo(np.int64).max
                        least = np.maximum(low / 100 * scores, np.where(full, best.scores[i * positives:i * positives + len(scores), -1], -np.inf))
                        return least.min(initial=np.inf) - 1, (high / 100 * scores).max(initial=-np.inf) + 1, labels != label[i]

                    for i, found, score in in_window(wanted, parent, distance, vectors, window):
                        if len(found):
                            for j, positive in enumerate(aim[i][1].tolist()):
                                fits = (low * positive <= 100 * score) & (100 * score <= high * positive)
                                best.add(np.full(int(fits.sum()), i * positives + j), score[fits], ids[found[fits]])
            for best, aim, group in zip(kept, aims, shared.value):
                at, score, vec_id = best.found()
                i, j = at // positives, at % positives
                positive = [(int(aim[a][0][b]), int(aim[a][1][b])) for a, b in zip(i.tolist(), j.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[0][i]), pa.array([p for p, _ in positive], pa.int64()), pa.array(vec_id), pa.array([s for _, s in positive], pa.int64()), pa.array(score)],
                    names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

        (rows.mapInArrow(unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
         .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path))
    return spark.read.schema("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long").parquet(path)

"""Embeddings as whole numbers, so that inner products are exact and ties are true ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one matrix product inside a task.
ROWS = 4096


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for a null vector or one with a null or non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def usable(rows: DataFrame, *columns: str, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``columns`` and ``vector`` in whole numbers, without the rows that have none."""
    return rows.select(F.col("vec_id").cast("long"), *columns, whole_numbers(F.col(vector)).alias("vector")).where("vector is not null")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values, width = column.flatten().to_numpy(zero_copy_only=False), int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as numbers in which all their inner products are exact; floats where they can be, as these are fast."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    most = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind), b.astype(kind)


class Best:
    """The ``k`` highest scores of each of ``n`` lists, ties to smaller ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), np.iinfo(np.int64).min)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.scores[lists, -1], self.ids[lists, -1]
        new = (scores > last) | (scores == last) & (ids < last_id)
        lists, scores, ids = lists[new], scores[new], ids[new]
        if not len(lists):
            return
        touched = np.unique(lists)
        lists = np.concatenate([lists, np.repeat(touched, self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, lists))  # ~x falls as x grows, without an overflow
        lists, scores, ids = lists[order], scores[order], ids[order]
        first = np.searchsorted(lists, touched)
        place = first[:, None] + np.arange(self.k)
        self.scores[touched], self.ids[touched] = scores[place], ids[place]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of everything held."""
        at, place = np.nonzero(self.ids != np.iinfo(np.int64).max)
        return at, self.scores[at, place], self.ids[at, place]

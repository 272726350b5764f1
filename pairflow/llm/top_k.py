"""Exact search for the vectors with the highest inner products, by MaxScore.

A vector's components are the terms of a document.  In every shard, a term's highest
possible contribution to a query's score is known.  The terms of a query whose bounds add up
to less than its k-th best score so far are non-essential: alone they lift no document into
the result.  The postings of the essential terms are traversed for all documents, and the
other terms are probed, highest bound first, only for documents that can still compete.
Each task keeps the best of what it has seen; Spark merges the tasks' results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm.vectors import ROWS, Best, matrix, same_width, usable
from pairflow.session import fresh_path, read_table

#: Numbers in the queries that are broadcast at once (32 MB); more queries make more passes.
QUERY_VALUES = 4_000_000
#: Queries of one matrix product.
BLOCK = 1024


def competing(queries: np.ndarray, rows: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of all pairs that reach the query's ``least`` score.

    Without a least score (-inf), the pairs that may be among the query's k best of ``rows``.
    """
    queries, rows = same_width(queries, rows)
    postings = np.ascontiguousarray(rows.T)
    exact = queries.dtype != np.int64
    least = least if exact else np.nextafter(least, -np.inf)
    most = np.where(queries > 0, queries * postings.max(1, initial=0), queries * postings.min(1, initial=0)).astype(np.float64)
    order = np.argsort(most, axis=1)
    sums = np.cumsum(np.take_along_axis(most, order, 1), 1)
    others = (sums < least[:, None]).sum(1) if exact else np.zeros(len(queries), np.int64)
    essential = np.empty(queries.shape, bool)
    np.put_along_axis(essential, order, np.arange(queries.shape[1]) >= others[:, None], 1)
    partial = np.where(essential, queries, 0) @ postings
    fresh = np.isneginf(least)
    if fresh.any() and len(rows) > k:  # one more than k, as a query may find itself
        least = least.copy()
        least[fresh] = np.partition(partial[fresh], len(rows) - k - 1, axis=1)[:, len(rows) - k - 1]
    bounds = np.concatenate([np.zeros((len(queries), 1)), sums], 1)
    query, row = np.nonzero(partial + bounds[np.arange(len(queries)), others][:, None] >= least[:, None])
    score = partial[query, row]
    for step in range(int(others.max(initial=0))):
        at = others[query] - 1 - step
        term = order[query, np.maximum(at, 0)]
        score = score + np.where(at >= 0, queries[query, term] * postings[term, row], 0)
        near = score + bounds[query, np.maximum(at, 0)] >= least[query]
        query, row, score = query[near], row[near], score[near]
    return query, row, score.astype(np.int64)


def search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of highest inner product with each query.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  A row with the query's own id
    is left out, ties go to smaller ids, and with fewer than k rows there are fewer results.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "top-k")
    n, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    passes = max(1, -(-n * (width or 0) // QUERY_VALUES))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for at in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == at).select("vec_id", "vector").toArrow()
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), matrix(asked["vector"])))

        def run(batches, shared=shared):
            own, wanted = shared.value
            held = Best(len(own), k)
            for batch in batches:
                ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
                for a in range(0, len(ids), ROWS):
                    for b in range(0, len(own), BLOCK):
                        last = held.scores[b:b + BLOCK, -1]
                        least = np.where(held.ids[b:b + BLOCK, -1] == np.iinfo(np.int64).max, -np.inf, last)
                        query, row, score = competing(wanted[b:b + BLOCK], vectors[a:a + ROWS], least, k)
                        other = own[query + b] != ids[row + a]
                        held.add(query[other] + b, score[other], ids[row[other] + a])
            query, score, vec_id = held.found()
            yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(vec_id), pa.array(score)], names=["query_id", "vec_id", "score"])

        (rows.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    rows = usable(read_table(spark, base_dir, "embeddings"))
    return search(rows, rows.where("vec_id % 50 = 0"), 5)

"""Mergeable summaries for heavy hitters.

A Misra-Gries summary with ``k`` counters undercounts every item by at most
``n / (k + 1)`` for a stream of ``n`` items, and summaries of disjoint parts
add up with the same bound on the whole.  Each task summarises its own rows
(exact counts in Arrow, then cut to ``k`` counters), so the shuffle carries at
most ``k`` rows per task whatever the skew, and a final sum per item merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pairflow.operators.jobs import materialize


def _prune(counts: dict, k: int) -> dict:
    """Cut a summary to at most ``k`` counters: subtract the (k+1)-th largest
    count from every counter and drop those that reach zero."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {x: c - cut for x, c in counts.items() if c > cut}


def _summarise(k: int, col: str, arrow_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        rows = 0
        for b in batches:
            rows += b.num_rows
            vc = pc.value_counts(b.column(col))
            for x, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[x] = counts.get(x, 0) + c
            if len(counts) > 4 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        # One extra row carries the task's row count, flagged as a total.
        yield pa.RecordBatch.from_pydict({
            col: list(counts.keys()) + [None],
            "est": list(counts.values()) + [rows],
            "_total": [False] * len(counts) + [True]}, schema=arrow_schema)

    return run


def heavy_hitters(df: DataFrame, col: str, k: int) -> tuple[DataFrame, int]:
    """Per item of ``col``: an estimate ``est`` with ``c - n/(k+1) <= est <= c``,
    and ``n``, the number of rows.

    Items whose summed estimate is zero are absent; any item with more than
    ``n/(k+1)`` occurrences is present.  Only the per-task summaries (at most
    ``k`` rows each) are materialised, never the items themselves.
    """
    field = df.schema[col]
    schema = StructType([StructField(col, field.dataType, True), StructField("est", LongType()),
                         StructField("_total", BooleanType())])
    partial = materialize(df.select(col).mapInArrow(_summarise(k, col, to_arrow_schema(schema)),
                                                    schema))
    n = partial.where(F.col("_total")).agg(F.sum("est")).first()[0] or 0
    merged = (partial.where(~F.col("_total")).groupBy(col)
              .agg(F.sum("est").cast("bigint").alias("est")))
    return merged, int(n)

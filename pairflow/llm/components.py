"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairflow.session import fresh_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a new table in the shared folder, so that later jobs start from there."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); the component is one of its nodes.

    Each round merges every node into its least neighbour, if that is less, and goes on with
    the edges between merged nodes, so the rounds are few and all of them together handle
    little more than the first.  Node ids should be hashes: a long chain of ascending ids
    would lose only one node a round.
    """
    left = written(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        merged = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("into")), "merged")
        rounds.append(merged)
        a, b = (merged.select(F.col("node").alias(side), F.col("into").alias(f"{side}_into")) for side in "ab")
        left = written(left.join(a, "a").join(b, "b").select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
                       .where("a <> b").distinct(), "edges")
    # Each round knows all nodes that were left at its start, so the first one knows them all.
    found = left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for merged in reversed(rounds):
        later = found.select(F.col("node").alias("into"), "component")
        found = merged.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return written(found, "components")

"""Matching path globs against path tables without a cross join.

A glob's shape says for every segment whether it is literal or how long its literal
beginning and end around the wildcards are.  For each shape of its depth a path yields one
key, its text with the wildcards' places blanked, which is equi-joined with the globs'
own.  So a glob only meets paths that agree with all its literal text, however large a
directory is, and a glob without wildcards only its own path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairflow.functions.paths import glob_regex


def _shape(pattern: str) -> Column:
    """Per segment, the lengths of its literal beginning and end, or null without a wildcard."""
    def of(segment: Column) -> Column:
        begin = F.length(F.regexp_extract(segment, "^([^*?]*)", 1))
        end = F.length(F.regexp_extract(segment, "([^*?]*)$", 1))
        return F.when(segment.rlike("[*?]"), F.struct(begin.alias("begin"), end.alias("end")))

    return F.transform(F.split(pattern, "/"), of)


def _blanked(text: str, shape: str) -> Column:
    """The text with everything but the literal parts of each segment replaced by ``*``."""
    def of(segment: Column, s: Column) -> Column:
        ends = F.concat(F.left(segment, s["begin"]), F.lit("*"), F.right(segment, s["end"]))
        return F.when(s.isNull(), segment).otherwise(ends)

    return F.array_join(F.zip_with(F.split(text, "/"), shape, of), "/")


def glob_join(patterns: DataFrame, pattern_col: str, paths: DataFrame, path_col: str) -> DataFrame:
    """All (pattern row, path row) pairs where the glob matches the path.

    ``*`` matches any run of characters other than ``/``, ``?`` exactly one;
    names starting with ``_`` or ``.`` can match.
    """
    joined = glob_candidates(patterns, pattern_col, paths, path_col)
    return joined.where(F.expr(f"`{path_col}` RLIKE _re")).drop("_re")


def glob_candidates(patterns: DataFrame, pattern_col: str, paths: DataFrame, path_col: str) -> DataFrame:
    """Pairs that agree in all literal text, with the glob's regular expression in ``_re``."""
    p = patterns.withColumn("_shape", _shape(pattern_col)).select(
        "*", _blanked(pattern_col, "_shape").alias("_key"), glob_regex(pattern_col).alias("_re"))
    shapes = p.select("_shape", F.size("_shape").alias("_depth")).distinct()
    q = (paths.withColumn("_depth", F.size(F.split(path_col, "/"))).join(shapes, "_depth")
         .withColumn("_key", _blanked(path_col, "_shape")).drop("_depth"))
    return p.join(q, ["_key", "_shape"]).drop("_key", "_shape")

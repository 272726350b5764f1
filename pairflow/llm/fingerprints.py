"""Winnowed document fingerprints, and the neighbour of every document in id order.

A text's units are its words; of a longer run without white space, every eight successive
characters, so that they don't depend on where the run begins.  Every run of
``GRAM`` units is hashed, and of each ``WINDOW`` successive hashes the smallest is kept, the
rightmost of equal ones.  So two texts that share ``GRAM + WINDOW - 1`` successive units
share a kept hash.  A fingerprint lists kept hashes with their positions.  Everything is
a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm.columns import bind
from pairflow.session import read_table

GRAM, WINDOW = 3, 6
#: Low bits of a kept number: 2^31 less the position, so that the smaller is further right.
PLACES = 1 << 31


def units(text: Column) -> Column:
    one = r"[^\x20\x09-\x0D]"
    # A short run is passed at once, a long one character by character while eight are left.
    pattern = rf"(?=({one}{{1,8}}))(?:(?<!{one}){one}{{1,8}}(?!{one})|{one}(?={one}{{7}}))"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(1))


def winnowed(found: Column) -> Column:
    """Kept hashes (31 bits) and positions of the units' runs, as ``hash << 31 | 2^31 - 1 - position``.
    The runs hash the hashes of their units.

    Fewer units than a run make one run; no units keep nothing.
    """
    def keep(each: Column) -> Column:
        runs = F.slice(each, F.lit(1), F.greatest(F.size(each) - GRAM + 1, F.lit(1)))
        packed = F.transform(runs, lambda x, i: F.xxhash64(x, *[F.get(each, i + j) for j in range(1, GRAM)])
                             .bitwiseOR(F.lit(PLACES - 1)).bitwiseAND(F.lit((1 << 62) - 1)) - i)
        # The least of WINDOW numbers, from the least of every three.
        threes = bind(packed, lambda x: F.transform(x, lambda a, i: F.least(a, F.get(x, i + 1), F.get(x, i + 2))))
        least = bind(threes, lambda x: F.transform(
            F.slice(x, F.lit(1), F.greatest(F.size(x) - WINDOW + 1, F.lit(1))), lambda a, i: F.least(a, F.get(x, i + WINDOW - 3))))
        return F.array_distinct(least)

    return F.when(F.size(found) > 0, bind(F.transform(found, lambda x: F.xxhash64(x)), keep)).otherwise(F.array().cast("array<bigint>"))


def hashes(kept: Column) -> Column:
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 31)))


def fingerprint(kept: Column) -> Column:
    """``position:hash`` of every kept hash in text order, comma-joined."""
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(":", PLACES - 1 - x.bitwiseAND(PLACES - 1), F.shiftright(x, 31))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two kept sets; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def with_next(docs: DataFrame, key: str, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row next in ``key`` order; the last row gets the first's.

    ``derived`` columns are added too, and computed once per row, after the shuffle.

    Rows are dealt to blocks of successive keys, and each block also gets a copy of the
    first row after it, so one shuffle of the rows is enough and no block needs another.
    Equal keys follow each other in the order of ``columns``; null keys come first.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("key"))
    cuts = keys.agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] or []
    cuts = sorted(set(cuts))

    def block_of(value: Column) -> Column:
        """How many cuts are at most the value, by bisection."""
        steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
        bounds = F.array(*[F.lit(x).cast("long") for x in cuts])
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, s: F.when(F.get(bounds, at + s - 1) <= value, at + s).otherwise(at))

    # One row per block: its smallest key opens it.
    opens = sorted(r for r in keys.groupBy((block_of(F.col("key")) if cuts else F.lit(0)).alias("block")).agg(F.min("key").alias("first")).collect())
    if not opens:
        docs = docs.withColumns(derived or {})
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in [*columns, *(derived or {})]])
    before = {first: opens[i - 1][0] for i, (_, first) in enumerate(opens)}
    value = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    guests = F.array(*[F.struct(F.lit(first).cast("long").alias("first"), F.lit(block).alias("block")) for first, block in before.items()])
    own = F.struct((block_of(value) if cuts else F.lit(0)).alias("block"), F.lit(False).alias("guest"))
    copies = F.transform(F.filter(guests, lambda g: g["first"] == value), lambda g: F.struct(g["block"].alias("block"), F.lit(True).alias("guest")))
    placed = docs.select("*", F.explode(F.concat(F.array(own), copies)).alias("_at")).select("*", F.col("_at.block").alias("_block"), F.col("_at.guest").alias("_guest")).drop("_at")
    # The window below asks for no other shuffle than this.
    placed = placed.repartition("_block").withColumns(derived or {})
    order = Window.partitionBy("_block").orderBy("_guest", key, *columns)
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in [*columns, *(derived or {})]])
            .where(~F.col("_guest")).drop("_block", "_guest"))


def neighbour_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the fingerprint of every document holds up when its last quarter is replaced by
    the next document's beginning, and how far it resembles that document's own."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    kept = with_next(docs, "doc_id", ["text"], {"kept": winnowed(units(F.col("text")))}).select(
        "doc_id", n.cast("long").alias("n_chars"), "kept", "next_kept", edited.alias("edited")).select(
        "doc_id", "n_chars", "kept", "next_kept", F.sha2("edited", 256).alias("edited_sha256"), winnowed(units(F.col("edited"))).alias("edited"))
    own = hashes(F.col("kept"))
    return kept.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("kept")).alias("fingerprint"),
                       fingerprint(F.col("edited")).alias("edited_fingerprint"),
                       likeness(own, hashes(F.col("edited"))).alias("near_edited"),
                       likeness(own, hashes(F.col("next_kept"))).alias("near_next"))

"""Quality rules applied as a short-circuit cascade, cheapest rejection first.

All measures are Spark expressions over the whole text.  The order of the rules comes from
a sample: each rule is timed and its share of rejections counted, and rules run by
rejections per second, so most bad documents never reach the costly rules.  Order changes
cost only, never which documents are rejected.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm.columns import SPACE_RUN, bind, total, words
from pairflow.session import read_table

SYMBOLS = "[#*$%&|<>]"


class Rule(NamedTuple):
    name: str
    rejects: Column


def word_chars(found: Column) -> Column:
    return total(F.transform(found, F.length))


def symbols(text: Column) -> Column:
    """Characters that belong to markup and code rather than prose."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(SYMBOLS), F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows become 64-bit hashes whose lowest bits are replaced by their position, so one
    sort of plain numbers brings equal windows together.  In a text of n words,
    64 - log2(n) bits of the hash remain.
    """
    def count(found: Column) -> Column:
        n = F.size(found)
        low = F.pow(F.lit(2.0), F.ceil(F.log2(n))).cast("long")  # positions fit below it
        keys = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).bitwiseAND(-low).bitwiseOR(i.cast("long")))
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(F.lit(0), low - 1), F.lit(False))
        twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))
        places = bind(F.sort_array(keys), lambda s: F.sort_array(F.transform(twice(s), lambda x: x.bitwiseAND(low - 1))))
        return bind(places, lambda p: total(F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))))

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(bind(found, count))


def base_rules(text: Column) -> list[Rule]:
    """Texts too short to learn from, and texts that mostly repeat themselves."""
    found = words(text)
    return [Rule("few_words", F.size(found) < 50),
            Rule("repeated_words", bind(found, lambda w: 100 * repeated_words(w) > 50 * F.size(w)))]


def prose_rules(text: Column) -> list[Rule]:
    """Texts that hold little prose: markup, shouting, odd words, repeated lines."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)
    return [
        Rule("symbols", 10 * symbols(text) > F.size(words(text))),
        Rule("word_length", bind(words(text), lambda w: ~(word_chars(w) / F.greatest(F.size(w), F.lit(1))).between(3, 15))),
        Rule("capitals", F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) * 2 > size),
        Rule("repeated_lines", bind(repeated_lines(text), lambda n: 10 * n > 3 * F.size(F.split(text, "\n")))),
    ]


def ordered(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample_rows`` rows of ``docs``.

    Each rule counts its rejections in the checkpointed sample twice; the shorter time less
    that of a bare count is its cost.
    """
    rows = docs.count()
    if not rows:
        return rules
    sample = docs.sample(min(1.0, sample_rows / rows), seed=1).repartition(1).checkpoint()  # sampled in parallel

    def measured(rejects: Column) -> tuple[float, int]:
        took = []
        for _ in range(2):
            began = time.perf_counter()
            n = sample.agg(F.count_if(rejects)).first()[0]
            took.append(time.perf_counter() - began)
        return min(took), n

    idle, _ = measured(F.lit(False))
    worth = {}
    for rule in rules:
        cost, rejected = measured(rule.rejects)
        worth[rule.name] = (rejected + 0.5) / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, or null; later rules are not evaluated."""
    return F.coalesce(*[F.when(rule.rejects, F.lit(rule.name)) for rule in rules])


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.  A null text is rejected as empty."""
    texts = docs.select("text")
    rules = ordered(texts, base_rules(F.col("text")) + prose_rules(F.col("text")))
    return docs.where(first_rejection(rules).isNull())


def quality_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    rules = ordered(docs.select("text"), prose_rules(text))
    measured = docs.select("doc_id", "text", words(text).alias("words")).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), word_chars(F.col("words")).alias("word_chars"),
        symbols(text).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"), repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejection = F.when(failed, "base").otherwise(first_rejection(rules))
    return (measured.withColumn("base_failed", failed).withColumn("rejected_by", rejection)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("rejected_by").isNull().alias("kept")))

"""Secrets in texts: known patterns, and strings that pass as random by statistical tests.

A candidate is a long run of the characters of one kind of key, so a key is also found
behind a path or a prefix.  Its encoding (letters, hexadecimal, base 32, letters and
digits, base 64) gives the alphabet, against which four tests ask whether the string is
random: chi-squared for even use of the alphabet, the number of runs above and below its
middle, the serial correlation of neighbours, and whether vowels and consonants take turns
as they do in words.  Strings that the
tests show to be structured are dismissed under a Benjamini-Hochberg limit on wrong
dismissals, taken per length band because the tests grow sharper with length.  The rest
are reported.  Everything is a Spark expression; offsets count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm.columns import bind
from pairflow.session import read_table

#: Kind: (pattern, group whose length counts, least length), in the order of equal starts.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Runs of letters and digits, alone or with the other characters of either base 64 alphabet.
CANDIDATES = [rf"(?<![{x}])[{x}]{{20,}}+={{0,2}}" for x in ("A-Za-z0-9", "A-Za-z0-9+/", "A-Za-z0-9_-")]
#: Encodings tried in order: the form of the string and the alphabet in value order.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = [
    ("[a-z]+", LOWER),
    ("[A-Z]+", UPPER),
    ("[A-Za-z]+", UPPER + LOWER),
    ("[0-9a-f]*[a-f][0-9a-f]*", DIGITS + "abcdef"),
    ("[0-9A-F]*[A-F][0-9A-F]*", DIGITS + "ABCDEF"),
    ("[A-Z2-7]*[A-Z][A-Z2-7]*=*", UPPER + "234567"),
    ("[A-Za-z0-9]*[A-Za-z][A-Za-z0-9]*", UPPER + LOWER + DIGITS),
    ("[A-Za-z0-9+/]*[A-Za-z][A-Za-z0-9+/]*=*", UPPER + LOWER + DIGITS + "+/"),
    ("[A-Za-z0-9_-]*[A-Za-z][A-Za-z0-9_-]*=*", UPPER + LOWER + DIGITS + "-_"),
]
SPAN = "array<struct<start:int,end:int,kind:string,counted:int,token:string>>"


def matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as spans, those with a shorter counted group dropped.

    What lies between the matches gives their positions.
    """
    def walk() -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("token"), counted.alias("counted"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(state: Column, row: Column) -> Column:
            begin = state["at"] + F.length(row["gap"])
            end = begin + F.coalesce(F.length(row["token"]), F.lit(0))
            span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.length(row["counted"]).alias("counted"), row["token"].alias("token"))
            return F.struct(end.alias("at"), F.when(F.length(row["counted"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).cast(SPAN).alias("spans"))

        return F.aggregate(rows, start, add, lambda state: state["spans"])

    return F.when(text.rlike(pattern), walk()).otherwise(F.array().cast(SPAN))


def two_sided(z: Column) -> Column:
    """Chance of a normal value at least as far from 0 as z (Abramowitz and Stegun 7.1.26)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-x * x)


def randomness(token: Column) -> Column:
    """The chance that a random string of the token's encoding looks as structured as it, or null.

    The four tests are combined by Bonferroni's rule.  A token of no known encoding, such
    as a plain number, gives null.
    """
    def tests(body: Column, alphabet: str) -> Column:
        k = len(alphabet)

        def of(x: Column) -> Column:
            n = F.size(x).cast("double")
            counts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.length(body) - F.length(F.replace(body, F.substring(F.lit(alphabet), c + 1, F.lit(1)), F.lit(""))))
            chi = k / n * F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) - n
            uneven = (chi - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n)
            pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            middle = (k - 1) / 2
            turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
            runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
            serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
            return F.least(F.lit(1.0), 4 * F.least(two_sided(F.greatest(uneven, F.lit(0.0))), two_sided(runs), two_sided(serial), spoken))

        return bind(F.transform(F.split(body, ""), lambda c: F.instr(F.lit(alphabet), c) - 1), of)

    body = F.regexp_replace(token, "=+$", "")
    # A vowel is 5 of 26 letters, so 0.311 of random pairs mix; changes next to each other are correlated.
    pairs = F.regexp_count(body, F.lit("[A-Za-z](?=[A-Za-z])"))
    mixed = F.regexp_count(body, F.lit("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"))
    spoken = two_sided(F.greatest((mixed - 0.311 * pairs) / F.sqrt(0.332 * F.greatest(pairs, F.lit(1))), F.lit(0.0)))
    return F.coalesce(*[F.when(token.rlike(f"^(?:{form})$"), tests(body, alphabet)) for form, alphabet in ENCODINGS])


def band(length: Column) -> Column:
    """Lengths of one band differ by less than twice."""
    return F.floor(F.log2(length)).cast("int")


def step(p: Column) -> Column:
    """Steps of half a power of two that p lies below 1, at most 80."""
    return F.least(F.floor(-2 * F.log2(F.greatest(p, F.lit(1e-30)))), F.lit(80)).cast("int")


def candidates(text: Column) -> Column:
    """Candidate spans, which may overlap, with their chance ``p`` under randomness."""
    spans = F.array_distinct(F.concat(*[matches(text, "random", pattern) for pattern in CANDIDATES]))
    scored = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), randomness(s["token"]).alias("p")))
    return F.filter(scored, lambda s: s["p"].isNotNull())


def dismissals(texts: DataFrame, wrong: float = 0.05) -> dict[int, int]:
    """For every length band, the step from which candidates count as structured.

    Benjamini and Hochberg's rule over all candidates: at most the share ``wrong`` of the
    dismissed strings is expected to be random.  At most 81 counts for each of 31 bands
    reach the driver.
    """
    each = texts.select(F.explode(candidates(F.col("text"))).alias("c"))
    counts = each.groupBy(band(F.col("c.end") - F.col("c.start")).alias("band"), step(F.col("c.p")).alias("step")).count().collect()
    limits = {}
    for b in {row.band for row in counts}:
        own = {row.step: row["count"] for row in counts if row.band == b}
        passed = [s for s in own if 2 ** (-s / 2) * sum(own.values()) <= wrong * sum(n for t, n in own.items() if t >= s)]
        limits[b] = min(passed, default=81)
    return limits


def secret_spans(text: Column, limits: dict[int, int]) -> Column:
    """All spans of a text by start and kind: pattern matches, then random strings outside them."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*[matches(text, kind, *how) for kind, how in PATTERNS.items()])

    def with_random(base: Column) -> Column:
        def reported(c: Column) -> Column:
            size = c["end"] - c["start"]
            cut = F.coalesce(*[F.when(band(size) == b, F.lit(s)) for b, s in limits.items()], F.lit(81))
            return (step(c["p"]) < cut) & ~F.exists(base, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

        # Of candidates inside each other the longest counts, so that no part of a key is left.
        inside = lambda c, o: (o["start"] <= c["start"]) & (c["end"] <= o["end"]) & (c["end"] - c["start"] < o["end"] - o["start"])
        found = bind(F.filter(candidates(text), reported), lambda x: F.filter(x, lambda c: ~F.exists(x, lambda o: inside(c, o))))
        extra = F.transform(found, lambda c: F.struct(c["start"], c["end"], F.lit("random"), F.lit(0), F.lit("")))
        rank = lambda s: F.array_position(F.array(*map(F.lit, [*PATTERNS, "random"])), s["kind"])
        return F.array_sort(F.concat(base, extra.cast(SPAN)), lambda a, b: F.coalesce(F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)), F.signum(rank(a) - rank(b))).cast("int"))

    return bind(base, with_random)


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every stretch covered by spans (ordered by start) replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        done = F.when(s["start"] >= state["at"], F.concat(state["done"], kept, F.lit(mask))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), done.alias("done"))

    whole = F.aggregate(spans, start, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; no row goes, and a null text stays null."""
    spans = secret_spans(F.col("text"), dismissals(docs.select("text")))
    return docs.withColumn("text", bind(spans, lambda s: redacted(F.col("text"), s)))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    limits = dismissals(docs.select("text"))
    found = docs.select("doc_id", secret_spans(F.col("text"), limits).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
